import os
import tempfile

import small_tables
from pyspark.sql import functions as F

from rentscope.operators import experiments as X
from rentscope.session import read_table
from rentscope.sources import rent_feed
from rentscope.streaming import exposure_counts, rent_ingest


def _land_in_parts(spark, df, order_col, folder, parts):
    """Split a table into landing files in ``order_col`` order."""
    pdf = df.toPandas().sort_values(order_col, kind="stable").reset_index(drop=True)
    size = -(-len(pdf) // parts)
    for i in range(parts):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_experiment_counts_survive_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="rentscope-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    exposures = read_table(spark, odd, "ab_exposures")
    pdf = exposures.toPandas().reset_index(drop=True)
    pdf.iloc[: len(pdf) // 2].to_parquet(os.path.join(landing, "a.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    exposure_counts.start_experiment_counts(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    pdf.iloc[len(pdf) // 2:].to_parquet(os.path.join(landing, "b.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    # Restart from the same checkpoint: only the new file is read, nothing is counted twice.
    exposure_counts.start_experiment_counts(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    got = {(r.experiment_id, r.arm): (r.exposures, r.conversions, r.missing_converted)
           for r in exposure_counts.latest_updates(spark, out, exposure_counts.COUNT_KEY).collect()}
    units = X.exposure_units(exposures)
    expected = units.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("e"), F.count_if(F.col("converted") == 1).alias("c"), F.count_if(F.col("converted").isNull()).alias("m"))
    assert got == {(r.experiment_id, r.arm): (r.e, r.c, r.m) for r in expected.collect()}


def test_hourly_exposures_equal_batch_counts(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="rentscope-hourly-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    exposures = read_table(spark, src, "ab_exposures")
    _land_in_parts(spark, exposures, "received_at", landing, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    exposure_counts.start_hourly_exposures(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    got = {(r.experiment_id, r.arm, r.window_start): (r.exposures, r.conversions)
           for r in exposure_counts.latest_updates(spark, out, exposure_counts.HOURLY_KEY).collect()}
    units = X.exposure_units(exposures, keep=["logged_at"])
    expected = units.groupBy("experiment_id", "arm", F.date_trunc("HOUR", "logged_at").cast("timestamp_ntz").alias("w")).agg(
        F.count(F.lit(1)).alias("e"), F.count_if(F.col("converted") == 1).alias("c"))
    assert got == {(r.experiment_id, r.arm, r.w): (r.e, r.c) for r in expected.collect()}


def test_rent_ingest_appends_exactly_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="rentscope-ingest-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    responses = read_table(spark, sf001, "rent_responses")
    _land_in_parts(spark, responses, "fetched_at", landing, 2)
    geos = read_table(spark, sf001, "geographies")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    rent_ingest.start_rent_ingest(spark, landing, geos, out, ckpt, files_per_trigger=1).awaitTermination()
    rent_ingest.start_rent_ingest(spark, landing, geos, out, ckpt, files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, rent_ingest.observations(spark, out).collect()))
    expected = sorted(map(tuple, rent_feed.rent_feed_rows(responses, geos).collect()))
    assert got == expected
    rejects = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert rejects == rent_feed.response_rejects(responses).count()


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    folder = small_tables.write(spark, str(tmp_path))
    counts = {(r.experiment_id, r.arm): (r.exposures, r.conversions, r.missing_converted)
              for r in exposure_counts.streaming_experiment_counts(spark, folder).collect()}
    assert counts == {("exp", "A"): (2, 1, 0), ("exp", "B"): (2, 1, 1)}
    hours = exposure_counts.streaming_hourly_exposures(spark, folder).collect()
    assert {(r.arm, r.window_start.hour, r.exposures, r.conversions) for r in hours} == {("A", 10, 2, 1), ("B", 10, 2, 1)}
    assert {(r.geo_id, r.year, r.value) for r in rent_ingest.streaming_rent_ingest(spark, folder).collect()} == {
        (place, year, rent) for place, rents in small_tables.RENTS.items() for year, rent in rents.items()
    }
    # A file that lands later is added by the next call.
    late = spark.createDataFrame([small_tables.response(9, 1, {2021: 5.0}, day=3)], small_tables.RESPONSES)
    late.coalesce(1).write.mode("append").parquet(f"{folder}/rent_responses.parquet")
    assert rent_ingest.streaming_rent_ingest(spark, folder).where("request_id = 9").count() == 1
    assert rent_ingest.streaming_rent_ingest(spark, folder).count() == 5


def test_stream_reads_a_table_stored_as_one_file(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    expected = rent_feed.rent_feed_rows(read_table(spark, src, "rent_responses"), read_table(spark, src, "geographies"))
    assert rent_ingest.streaming_rent_ingest(spark, src).count() == expected.count() > 0
