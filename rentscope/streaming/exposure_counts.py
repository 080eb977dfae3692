"""Running exposure and conversion counts from the exposure log as it lands.

Both jobs de-duplicate re-sent copies in streaming state and aggregate in
update mode. Each micro-batch's updated rows are written under a folder named
by the batch id (overwrite, so a replay is idempotent); the current result is
the newest update of each key (merge on read).

* Running totals per experiment and arm: a copy can arrive at any time, so
  the de-duplication state keeps every exposure id; it is partitioned by
  exposure id across the cluster and should use the RocksDB state store.
* Hourly counts by event time: rows may land up to 72 hours after
  ``logged_at``, so a 72-hour watermark bounds both the de-duplication state
  and the window state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import stream_dir, stream_table, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
LATENESS = "72 hours"
COUNT_KEY = ["experiment_id", "arm"]
HOURLY_KEY = ["experiment_id", "arm", "window_start"]


def exposure_stream(spark: SparkSession, landed: str, files_per_trigger: int | None = None) -> DataFrame:
    """The exposures of both arms as they land in the table at ``landed``."""
    return stream_table(spark, landed, files_per_trigger).where(F.col("arm").isin("A", "B"))


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_PROVIDER_KEY, None) or spark.conf.get(STATE_PROVIDER_KEY).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)


def _start_update_log(counts: DataFrame, out_dir: str, checkpoint_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/updates/b={batch_id}")

    return (
        counts.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def latest_updates(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """The newest update of each key across all written micro-batches."""
    log = spark.read.parquet(f"{out_dir}/updates").drop("b")
    values = [c for c in log.columns if c not in key and c != "batch_id"]
    best = log.groupBy(*key).agg(F.max(F.struct("batch_id", *values)).alias("u"))
    return best.select(*key, *[F.col(f"u.{c}").alias(c) for c in values])


def start_experiment_counts(spark: SparkSession, landed: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None):
    """Running exposures, conversions and missing conversion flags per experiment and arm."""
    _use_rocksdb(spark)
    units = exposure_stream(spark, landed, files_per_trigger).dropDuplicates(["exposure_id"])
    counts = units.groupBy(*COUNT_KEY).agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_if(F.col("converted") == 1).alias("conversions"),
        F.count_if(F.col("converted").isNull()).alias("missing_converted"),
    )
    return _start_update_log(counts, out_dir, checkpoint_dir)


def event_time_utc(ntz: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as an instant in UTC, whatever the session zone."""
    c = F.col(ntz)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def start_hourly_exposures(spark: SparkSession, landed: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None):
    """Exposures and conversions per experiment, arm and clock hour of ``logged_at``."""
    _use_rocksdb(spark)
    units = (
        exposure_stream(spark, landed, files_per_trigger)
        .withColumn("event_time", event_time_utc("logged_at"))
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(["exposure_id"])
    )
    # The event-time window bounds the state; the wall-clock hour is the same key, kept for output.
    counts = units.groupBy(
        F.window("event_time", "1 hour").alias("w"),
        F.date_trunc("HOUR", F.col("logged_at")).cast("timestamp_ntz").alias("window_start"),
        "experiment_id",
        "arm",
    ).agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(F.col("converted") == 1).alias("conversions")
    ).select("experiment_id", "arm", "window_start", "exposures", "conversions")
    return _start_update_log(counts, out_dir, checkpoint_dir)


def streaming_experiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream what has landed of the exposure log since the last call; return the running counts per experiment and arm."""
    run = stream_dir(spark, data_dir, "experiment_counts", "ab_exposures")
    start_experiment_counts(spark, table_path(data_dir, "ab_exposures"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return latest_updates(spark, f"{run}/out", COUNT_KEY)


def streaming_hourly_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream what has landed of the exposure log since the last call; return the hourly counts per experiment and arm."""
    run = stream_dir(spark, data_dir, "hourly_exposures", "ab_exposures")
    start_hourly_exposures(spark, table_path(data_dir, "ab_exposures"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return latest_updates(spark, f"{run}/out", HOURLY_KEY)
