"""Incremental merge of landed rent responses into the fact, by natural key.

The fact has one row per place, unit and year. Each merge reads only the files
of ``rent_responses`` that have landed since the last one, takes them in
batches by the time they were fetched, and appends a batch's newest row of each
key under ``<location>/fact``; nothing stored is rewritten. A reader takes the
newest row of each key among the committed batches.

A batch commits by adding its files to the log, after its data. What a run
that stopped has written without a log entry is never read, and the next run
merges those files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from rentscope.session import input_files, new_run_id, read_table, stream_dir
from rentscope.sources import rent_feed
from rentscope.storage import read_stored, write_stored

# Landing batches of the merge job: everything before the cutoff, then the rest.
BATCH_CUTOFFS = [dt.datetime(2025, 2, 15)]
KEY = ["geo_id", "unit_id", "year"]

FACT = (
    StructType().add("geo_id", "long", False).add("unit_id", "integer", False).add("fetched_at", "timestamp_ntz", False)
    .add("request_id", "long", False).add("value", "double").add("batch", "string", False).add("year", "integer")
)
#: The files merged so far; ``part`` is the number of the batch, from 0, among those of one call.
LOG = (
    StructType().add("path", "string").add("length", "long").add("modificationTime", "timestamp")
    .add("part", "integer").add("batch", "string")
)
FILE = ["path", "length", "modificationTime"]


def batch_bounds(cutoffs: list[dt.datetime] = BATCH_CUTOFFS) -> list[tuple[dt.datetime | None, dt.datetime | None]]:
    edges = [None, *cutoffs, None]
    return list(zip(edges[:-1], edges[1:]))


def batch_points(responses: DataFrame, lo: dt.datetime | None = None, hi: dt.datetime | None = None) -> DataFrame:
    """Data points of the usable responses fetched in ``[lo, hi)`` for the units of the warehouse."""
    r = responses
    if lo is not None:
        r = r.where(F.col("fetched_at") >= F.lit(lo))
    if hi is not None:
        r = r.where(F.col("fetched_at") < F.lit(hi))
    parsed = rent_feed.parse_responses(r.select("request_id", "geo_id", "unit_id", "fetched_at", "http_status", "body"))
    usable = parsed.where(rent_feed.producing(parsed) & F.col("unit_id").isin(list(rent_feed.UNIT_TYPES)))
    pts = usable.select("request_id", "geo_id", "unit_id", "fetched_at", F.explode("points").alias("p"))
    return pts.select(
        "geo_id", "unit_id", F.year(F.try_to_date(F.col("p.refPer"), "yyyy-MM-dd")).alias("year"),
        "fetched_at", "request_id", F.col("p.value").alias("value"),
    )


def newest_per_key(points: DataFrame) -> DataFrame:
    """One row per place, unit and year: the one fetched last (ties: larger request id)."""
    newest = points.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "request_id", "value")).alias("w"))
    return newest.select(*KEY, "w.fetched_at", "w.request_id", "w.value")


def merged_files(spark: SparkSession, location: str) -> DataFrame:
    """The log: each merged file with the batches it went into."""
    return read_stored(spark, f"{location}/log", LOG)


def current_fact(spark: SparkSession, location: str) -> DataFrame:
    """The newest row of each key among the committed batches."""
    done = [row.batch for row in merged_files(spark, location).select("batch").distinct().collect()]
    return newest_per_key(read_stored(spark, f"{location}/fact", FACT).where(F.col("batch").isin(done)))


def merge_files(spark: SparkSession, location: str, files: DataFrame, part: int) -> None:
    """Merge one batch of the given landed files into the fact, then log them."""
    paths = [row.path for row in files.select("path").collect()]
    if not paths:
        return
    batch = new_run_id()
    newest = newest_per_key(batch_points(spark.read.parquet(*paths), *batch_bounds()[part]))
    write_stored(newest.withColumn("batch", F.lit(batch)), f"{location}/fact", FACT, ["batch", "year"], mode="append")
    entries = files.withColumns({"part": F.lit(part), "batch": F.lit(batch)})
    write_stored(entries.coalesce(1), f"{location}/log", LOG, mode="append")


def upsert_batches(spark: SparkSession, data_dir: str, location: str) -> None:
    """Merge what has landed since the last call; without new files this changes nothing."""
    landed = input_files(spark, data_dir, ["rent_responses"])
    for part in range(len(batch_bounds())):
        done = merged_files(spark, location).where(F.col("part") == part)
        merge_files(spark, location, landed.join(done, FILE, "left_anti"), part)


def fact_view(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """The fact of the known places, with their names."""
    fact = current_fact(spark, location)
    places = read_table(spark, data_dir, "geographies").select("geo_id", "city_name", "province_code")
    return fact.join(places, "geo_id").select(
        "geo_id", "city_name", "province_code", rent_feed.unit_name(F.col("unit_id")).alias("type_name"), "year",
        F.col("value").cast(DecimalType(10, 2)).alias("avg_rent_cad"), F.col("request_id").alias("source_request_id"),
    )


def rent_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newly landed responses into the fact; return the whole fact.

    A further call reads only files that have landed since. When a merged file
    was replaced or removed, a new fact is started.
    """
    location = stream_dir(spark, data_dir, "rent_fact_upsert", "rent_responses")
    upsert_batches(spark, data_dir, location)
    return fact_view(spark, data_dir, location)
