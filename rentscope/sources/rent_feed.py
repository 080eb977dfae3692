"""Landed rent-series responses -> observation rows.

A landed response row carries the request's attributes and the raw body. A
body is usable when the call returned HTTP 200 and the body is a JSON array
whose first element has status ``SUCCESS``; every element of its
``object.vectorDataPoint`` array becomes one observation. Bodies are parsed
with a declared schema, so a malformed body yields no rows instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DATA_POINT = StructType(
    [
        StructField("refPer", StringType()),
        StructField("value", DoubleType()),
        StructField("symbolCode", IntegerType()),
        StructField("decimals", IntegerType()),
        StructField("statusCode", IntegerType()),
    ]
)

OBSERVATION_BODY = ArrayType(
    StructType(
        [
            StructField("status", StringType()),
            StructField(
                "object",
                StructType(
                    [
                        StructField("productId", LongType()),
                        StructField("coordinate", StringType()),
                        StructField("vectorId", LongType()),
                        StructField("vectorDataPoint", ArrayType(DATA_POINT)),
                    ]
                ),
            ),
        ]
    )
)

# Unit types of the rent cube, by the unit member id used in series coordinates.
UNIT_TYPES = {1: "Bachelor", 2: "1-Bedroom", 3: "2-Bedroom", 4: "3-Bedroom"}

# Place attributes carried onto observations.
PLACE_COLUMNS = ["city_name", "province", "province_code", "population", "latitude", "longitude", "treatment_group"]


def unit_name(unit_id) -> F.Column:
    """Unit type name for a unit member id (NULL for other ids)."""
    expr = F.lit(None).cast("string")
    for k, v in UNIT_TYPES.items():
        expr = F.when(unit_id == k, F.lit(v)).otherwise(expr)
    return expr


def array_body(body: F.Column) -> F.Column:
    """The body if it is one JSON array and nothing else, otherwise NULL.

    Spark's JSON functions ignore what follows the first value. So the body is
    made the first entry of an array and must be followed by the second.
    """
    followed = F.concat(F.lit("["), body, F.lit(',"end of body"]'))
    return F.when(body.rlike(r"^\s*\[") & (F.get_json_object(followed, "$[1]") == "end of body"), body)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``points`` (the data points of a usable body, else NULL) to each response."""
    body = F.from_json(array_body(F.col("body")), OBSERVATION_BODY)
    first = F.get(body, 0)
    usable = (F.col("http_status") == 200) & (first["status"] == F.lit("SUCCESS"))
    return responses.withColumn("points", F.when(usable, first["object"]["vectorDataPoint"]))


def producing(parsed: DataFrame) -> F.Column:
    """True for a parsed response that yields at least one observation."""
    return F.coalesce(F.size(F.col("points")) > 0, F.lit(False))


def data_points(responses: DataFrame) -> DataFrame:
    """One row per data point of every usable response (refetches included).

    Columns: request_id, coordinate, geo_id, unit_id, fetched_at, position (of
    the point in its body), ref_period (date), value, symbol_code.
    """
    parsed = parse_responses(
        responses.select("request_id", "coordinate", "geo_id", "unit_id", "fetched_at", "http_status", "body")
    )
    points = parsed.where(producing(parsed)).select(
        "request_id", "coordinate", "geo_id", "unit_id", "fetched_at", F.posexplode("points").alias("position", "p")
    )
    return points.select(
        "request_id", "coordinate", "geo_id", "unit_id", "fetched_at", "position",
        F.try_to_date(F.col("p.refPer"), "yyyy-MM-dd").alias("ref_period"),
        F.col("p.value").alias("value"),
        F.col("p.symbolCode").alias("symbol_code"),
    )


def cube_observations(responses: DataFrame) -> DataFrame:
    """The data points of every usable response with their year and month (always 1)."""
    return data_points(responses).select(
        "request_id", "coordinate", "geo_id", "unit_id", "fetched_at", "ref_period",
        F.year("ref_period").alias("year"), F.lit(1).alias("month"), "value", "symbol_code",
    )


def with_places(observations: DataFrame, geographies: DataFrame) -> DataFrame:
    """Left-join place attributes by ``geo_id`` (NULL when no place matches).

    Places are a dimension-sized table; the planner broadcasts it when small.
    """
    places = geographies.select("geo_id", *PLACE_COLUMNS)
    return observations.join(places, "geo_id", "left").select(*observations.columns, *PLACE_COLUMNS)


def rent_feed_rows(responses: DataFrame, geographies: DataFrame) -> DataFrame:
    """Observation rows with the place's attributes, in the published column order."""
    obs = with_places(cube_observations(responses), geographies)
    return obs.select(
        "request_id", "coordinate", "geo_id", "unit_id", "fetched_at", "ref_period", "year", "month",
        "value", "symbol_code", *PLACE_COLUMNS,
    )


def reject_reason() -> F.Column:
    """The first reason a response yields no observations, in a fixed order."""
    body = array_body(F.col("body"))
    n = F.json_array_length(body)
    status = F.get_json_object(body, "$[0].status")
    return (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(body.isNull() | n.isNull(), F.lit("not_json"))
        .when(n == 0, F.lit("empty_array"))
        .when(F.coalesce(status != F.lit("SUCCESS"), F.lit(True)), F.lit("status_not_success"))
        .otherwise(F.lit("no_data_points"))
    )


def response_rejects(responses: DataFrame) -> DataFrame:
    """Every response that yields no observations, with the first failing reason.

    The rows are exactly the complement of :func:`cube_observations`' producing
    responses, because both use the same parsed test.
    """
    parsed = parse_responses(responses.select("request_id", "coordinate", "http_status", "fetched_at", "body"))
    return parsed.where(~producing(parsed)).select(
        "request_id", "coordinate", "http_status", "fetched_at", reject_reason().alias("reason")
    )
