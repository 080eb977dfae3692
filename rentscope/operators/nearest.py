"""Distance from each place to the nearest place of another table, without pairing all places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
#: Sides of the cells, as powers of two of the sphere's radius: from one cell around everything to about 3 km.
COARSEST, FINEST = 2, -11


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees (haversine formula)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _on_sphere(places: DataFrame) -> DataFrame:
    """Add the place's point on a unit sphere, moved so that no coordinate is negative."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1})


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level)).cast("int")


def with_nearest_km(places: DataFrame, others: DataFrame) -> DataFrame:
    """``places`` with ``nearest_km``, the distance to the nearest of ``others``.

    Both have ``latitude`` and ``longitude`` in degrees; a place without them is
    left out on either side. Without ``others`` there are no rows.

    Space is cut into cells of many sizes. The smallest cell that a place shares
    with one of the others gives a first distance, and the nearest one is then
    looked for in the few cells, about as wide as that distance, that it can be in.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    levels = F.explode(F.sequence(F.lit(FINEST), F.lit(COARSEST)))
    points = _on_sphere(others.where(located).select("latitude", "longitude").distinct())
    points = points.withColumn("level", levels).select(
        "level", *(_cell(F.col(axis), F.col("level")).alias(f"c{axis}") for axis in AXES),
        F.struct(*AXES, "latitude", "longitude").alias("other"),
    )
    cell = ["level", "cx", "cy", "cz"]
    spots = _on_sphere(places.where(located).select("latitude", "longitude").distinct())

    shared = spots.withColumn("level", levels).select("*", *(_cell(F.col(axis), F.col("level")).alias(f"c{axis}") for axis in AXES))
    first = shared.join(points.groupBy(*cell).agg(F.min("other").alias("other")), cell)
    first = first.groupBy("latitude", "longitude", *AXES).agg(F.min_by("other", "level").alias("other"))
    reach = F.sqrt(sum((F.col(axis) - F.col(f"other.{axis}")) ** 2 for axis in AXES)) + 1e-9
    first = first.withColumn("reach", reach).withColumn("level", F.greatest(F.ceil(F.log2("reach")), F.lit(FINEST)).cast("int"))

    around = first.select("latitude", "longitude", "level", "reach", *AXES)
    for axis in AXES:
        ends = [_cell(F.col(axis) + side * F.col("reach"), F.col("level")) for side in (-1, 1)]
        around = around.withColumn(f"c{axis}", F.explode(F.sequence(*ends)))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    nearest = around.join(points, cell).groupBy("latitude", "longitude").agg(F.min(km).alias("nearest_km"))
    return places.join(nearest, ["latitude", "longitude"]).select(*places.columns, "nearest_km")
