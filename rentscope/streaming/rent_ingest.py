"""Continuous ingest of landed rent responses with exactly-once output.

A file stream over the landed table feeds ``foreachBatch``; each micro-batch
writes its observations and its rejected responses under a folder named by
the batch id, with overwrite, so a batch replayed after a restart replaces
its own output instead of duplicating it. Progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import input_version, read_table, stream_dir, stream_table, table_path
from rentscope.sources import rent_feed


def start_rent_ingest(
    spark: SparkSession,
    landed: str,
    geographies: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
):
    """Start the ingest of the table at ``landed``; it stops when the data present at start is processed."""
    stream = stream_table(spark, landed, files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rent_feed.rent_feed_rows(batch, geographies).write.mode("overwrite").parquet(f"{out_dir}/observations/batch_id={batch_id}")
        rent_feed.response_rejects(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The appended observation rows (without the batch id)."""
    return spark.read.parquet(f"{out_dir}/observations").drop("batch_id")


def streaming_rent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed rent responses into an observation table; return what it holds.

    A further call reads only files that have landed since. Changed geographies
    start a new table, as earlier rows carry the old place attributes.
    """
    places = input_version(spark, data_dir, ["geographies"])
    run = stream_dir(spark, data_dir, f"rent_ingest/{places}", "rent_responses")
    q = start_rent_ingest(
        spark, table_path(data_dir, "rent_responses"), read_table(spark, data_dir, "geographies"), f"{run}/out", f"{run}/checkpoint",
    )
    q.awaitTermination()
    return observations(spark, f"{run}/out").select(
        "request_id", "coordinate", "geo_id", "unit_id", "fetched_at", "ref_period", "year", "month", "value",
        "symbol_code", *rent_feed.PLACE_COLUMNS,
    ).withColumn("year", F.col("year").cast("int"))
