"""Jobs over the landed feed responses: observations, rejects, rates, cubes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.session import read_table
from rentscope.sources import cube_metadata as cube
from rentscope.sources import rates as rates_src
from rentscope.sources import rent_feed

# Search terms and per-term limit of the member search job.
MEMBER_SEARCH_TERMS = ["mar", "Émile", "BAY", "bedroom"]
MEMBER_SEARCH_K = 5
# Newest periods kept per series.
LATEST_PERIODS_N = 20
# Structure member of the rent cube's series coordinates (apartment structures).
STRUCTURE_ID = 3


def rent_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data point of every usable rent response, with its place's attributes."""
    return rent_feed.rent_feed_rows(read_table(spark, data_dir, "rent_responses"), read_table(spark, data_dir, "geographies"))


def rent_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine view: responses that yield no observations, with the first reason."""
    return rent_feed.response_rejects(read_table(spark, data_dir, "rent_responses"))


def policy_rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily policy rate (series V80001, 2005-2025); fails on a bad current response."""
    return rates_src.series_observations(read_table(spark, data_dir, "rate_responses"))


def annual_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily policy rate per calendar year, rounded to 2 places (ties to even)."""
    return rates_src.annual_mean(policy_rate_ingest(spark, data_dir))


def cube_dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and per-dimension position, name and member count of each cube description."""
    return cube.cube_summary(read_table(spark, data_dir, "cube_metadata"))


def cube_member_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every dimension of every usable cube description."""
    return cube.cube_members(read_table(spark, data_dir, "cube_metadata"))


def member_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five members per search term, case-insensitive and accent-sensitive."""
    return cube.search_members(cube_member_list(spark, data_dir), MEMBER_SEARCH_TERMS, MEMBER_SEARCH_K)


def series_coordinate(geo_id, unit_id) -> F.Column:
    """Series coordinate ``<geo>.<structure>.<unit>.0.0.0.0.0.0.0``."""
    return F.concat_ws(".", geo_id.cast("string"), F.lit(str(STRUCTURE_ID)), unit_id.cast("string"), *[F.lit("0")] * 7)


def cube_coordinate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place x unit type with its coordinate, request count and data flag.

    The four unit ids are a fixed list attached per place (no join); the
    response side is aggregated per coordinate before the join.
    """
    geos = read_table(spark, data_dir, "geographies").select("geo_id")
    targets = geos.select(
        "geo_id", F.explode(F.array(*[F.lit(u) for u in rent_feed.UNIT_TYPES])).alias("unit_id")
    ).withColumn("coordinate", series_coordinate(F.col("geo_id"), F.col("unit_id")))
    parsed = rent_feed.parse_responses(read_table(spark, data_dir, "rent_responses").select("coordinate", "http_status", "body"))
    per_coord = parsed.groupBy("coordinate").agg(
        F.count(F.lit(1)).alias("request_count"), F.max(rent_feed.producing(parsed)).alias("has_data")
    )
    return targets.join(per_coord, "coordinate", "left").select(
        "geo_id",
        F.col("unit_id").cast("int").alias("unit_id"),
        "coordinate",
        F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count"),
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
    )


def latest_periods_of(observations: DataFrame, n: int = LATEST_PERIODS_N) -> DataFrame:
    """Newest ``n`` reference periods per coordinate, valued from the latest fetch.

    The per-period winner is a partial ``max(struct)`` aggregate; the ranking is
    a window per coordinate, whose size is bounded by the number of periods.
    """
    best = observations.groupBy("coordinate", "ref_period").agg(
        F.max(F.struct("fetched_at", "request_id", "value")).alias("b")
    )
    w = Window.partitionBy("coordinate").orderBy(F.col("ref_period").desc())
    return (
        best.withColumn("period_rank", F.row_number().over(w))
        .where(F.col("period_rank") <= n)
        .select("coordinate", "ref_period", "period_rank", F.col("b.value").alias("value"))
    )


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest twenty periods of each rent series from the latest usable fetch."""
    return latest_periods_of(rent_feed.cube_observations(read_table(spark, data_dir, "rent_responses")))


def revisions(points: DataFrame) -> DataFrame:
    """Every value a series ever gave for a period, with the time in which it was the current one.

    Of the points of one fetch, the last of the latest request counts. Responses
    that repeat the current value add no row. The history of one period is as
    long as the number of its fetches.
    """
    period = ["coordinate", "ref_period"]
    fetched = points.where(F.col("ref_period").isNotNull()).groupBy(*period, "fetched_at").agg(
        F.max(F.struct("request_id", "position", "value"))["value"].alias("value")
    )
    in_order = Window.partitionBy(*period).orderBy("fetched_at")
    numbered = fetched.select("*", F.row_number().over(in_order).alias("fetch"), F.lag("value").over(in_order).alias("previous"))
    changed = numbered.where((F.col("fetch") == 1) | ~F.col("value").eqNullSafe(F.col("previous")))
    return changed.select(
        *period, F.row_number().over(in_order).alias("revision"), "value",
        F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(in_order).alias("known_to"),
    )


def rent_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values of every rent series and period, so that past analyses can be reproduced."""
    return revisions(rent_feed.data_points(read_table(spark, data_dir, "rent_responses")))
