import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
import small_tables
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.plans import rent_star, survey, upsert
from rentscope.plans import warehouse as W
from rentscope.session import read_table
from rentscope.storage import read_stored, write_stored

SF = "sf0.001"


def _copy_inputs(spark, src, dst, geographies=None):
    for name in ["rent_responses", "rate_responses", "rent_survey"]:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    geo = geographies if geographies is not None else read_table(spark, src, "geographies")
    geo.toPandas().to_parquet(os.path.join(dst, "geographies.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def _table_rows(spark, location, name, run_id):
    df = W.read_snapshot(spark, location, name, run_id)
    return sorted(tuple(r) for r in df.drop("loaded_at").collect())


def test_refresh_is_repeatable_and_validates_first(spark, data_root):
    src = os.path.join(data_root, SF)
    work = tempfile.mkdtemp(prefix="rentscope-refresh-")
    inputs = os.path.join(work, "in")
    os.makedirs(inputs)
    _copy_inputs(spark, src, inputs)
    location = os.path.join(work, "star")
    first = rent_star.refresh(spark, inputs, location)
    second = rent_star.refresh(spark, inputs, location)
    for name in ["dim_city", "dim_time", "dim_property_type", "fact_rent", "analytical_dataset"]:
        assert _table_rows(spark, location, name, first) == _table_rows(spark, location, name, second)
    fact = W.read_snapshot(spark, location, "fact_rent")
    assert fact.count() == W.read_snapshot(spark, location, "analytical_dataset").count() > 0

    # A second place with the same name and province code must stop the load before any write.
    geo = read_table(spark, src, "geographies")
    clash = geo.limit(1).withColumn("geo_id", F.col("geo_id") + 10_000_000).withColumn("population", F.col("population") + 1)
    responses = read_table(spark, src, "rent_responses")
    borrowed = (
        responses.join(geo.limit(1).select("geo_id"), "geo_id")
        .withColumn("geo_id", F.col("geo_id") + 10_000_000)
        .withColumn("coordinate", F.concat_ws(".", F.col("geo_id").cast("string"), F.substring_index("coordinate", ".", -9)))
    )
    bad = os.path.join(work, "bad")
    os.makedirs(bad)
    _copy_inputs(spark, src, bad, geographies=geo.unionByName(clash))
    responses.unionByName(borrowed.select(*responses.columns)).toPandas().to_parquet(os.path.join(bad, "rent_responses.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    with pytest.raises(ValueError, match="geographies.unique"):
        rent_star.refresh(spark, bad, location)
    assert W.current_snapshot(spark, location) == second

    # Tables of a run that stopped before it finished are never read.
    W.read_snapshot(spark, location, "dim_time").write.parquet(os.path.join(location, "snapshots", "99991231T000000", "dim_time"))
    assert W.current_snapshot(spark, location) == second


def test_returned_rows_match_current_observations(spark, data_root):
    src = os.path.join(data_root, SF)
    location = tempfile.mkdtemp(prefix="rentscope-star-")
    run = rent_star.refresh(spark, src, location)
    got = rent_star.returned_rows(spark, location, run)
    lazy = rent_star.star_rows(spark, src).select(*rent_star.RETURNED)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lazy.collect()))


def test_survey_load_quarantines_and_keeps_keys_unique(spark, odd):
    location = tempfile.mkdtemp(prefix="rentscope-survey-")
    run = survey.load_survey(spark, odd, location)
    fact = W.read_snapshot(spark, location, "fact_rent", run)
    quarantine = W.read_snapshot(spark, location, "quarantine", run)
    assert fact.groupBy("city_id", "time_id", "property_type_id").count().where("count > 1").count() == 0
    reasons = {r.reject_reason for r in quarantine.select("reject_reason").distinct().collect()}
    assert {"month_range", "province_code_length", "vacancy_range"} <= reasons
    deduped = read_table(spark, odd, "rent_survey").dropDuplicates().count()
    assert fact.count() + quarantine.count() == deduped


def test_upsert_rerun_is_idempotent_and_matches_brute_force(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    location = tempfile.mkdtemp(prefix="rentscope-upsert-")
    upsert.upsert_batches(spark, src, location)
    once = sorted(map(tuple, upsert.fact_view(spark, src, location).collect()))
    upsert.upsert_batches(spark, src, location)
    assert sorted(map(tuple, upsert.fact_view(spark, src, location).collect())) == once
    # Brute force: the latest point per key over all usable responses at once.
    pts = upsert.batch_points(read_table(spark, src, "rent_responses"))
    best = pts.groupBy(*upsert.KEY).agg(F.max(F.struct("fetched_at", "request_id", "value")).alias("w"))
    expected = {(r.geo_id, r.unit_id, r.year): (r.w.request_id, r.w.value) for r in best.collect()}
    fact = upsert.current_fact(spark, location).collect()
    assert {(r.geo_id, r.unit_id, r.year): (r.request_id, r.value) for r in fact} == expected


def _upserted(spark, folder):
    return {(r.geo_id, r.year): (float(r.avg_rent_cad), r.source_request_id) for r in upsert.rent_fact_upsert(spark, folder).collect()}


def test_upsert_reads_only_newly_landed_files(spark, tmp_path, monkeypatch):
    folder = small_tables.write(spark, str(tmp_path))
    assert _upserted(spark, folder) == {(1, 2017): (1000.0, 1), (1, 2019): (1100.0, 1), (2, 2017): (800.0, 2), (2, 2019): (840.0, 2)}
    read, batch_points = [], upsert.batch_points
    monkeypatch.setattr(upsert, "batch_points", lambda landed, lo, hi: read.append(landed.inputFiles()) or batch_points(landed, lo, hi))
    assert len(_upserted(spark, folder)) == 4 and read == []
    revised = [small_tables.response(7, 1, {2019: 1150.0}, day=20), small_tables.response(8, 99, {2019: 1.0})]
    spark.createDataFrame(revised, small_tables.RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/rent_responses.parquet")
    assert _upserted(spark, folder) == {(1, 2017): (1000.0, 1), (1, 2019): (1150.0, 7), (2, 2017): (800.0, 2), (2, 2019): (840.0, 2)}
    assert len(read) == 2 and len({file for files in read for file in files}) == 1


def test_upsert_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    folder = small_tables.write(spark, str(tmp_path))
    with monkeypatch.context() as patch:  # stop after the data of the first batch is written, before it is logged
        patch.setattr(upsert, "LOG", None)
        patch.setattr(upsert, "merged_files", lambda spark, location: spark.createDataFrame([], "path string, length bigint, modificationTime timestamp, part int"))
        with pytest.raises(AttributeError):
            upsert.rent_fact_upsert(spark, folder)
    assert len(_upserted(spark, folder)) == 4


def test_nothing_usable_has_landed(spark, tmp_path):
    folder = small_tables.write(spark, str(tmp_path), responses=[(1, 1, "1.3.3.0.0.0.0.0.0.0", 1, 3, dt.datetime(2025, 2, 1), 503, None)])
    assert rent_star.rent_star_refresh(spark, folder).isEmpty() and upsert.rent_fact_upsert(spark, folder).isEmpty()


def test_equal_places_are_not_merged(spark, tmp_path):
    twin = (3, *small_tables.PLACES[0][1:])
    folder = small_tables.write(spark, str(tmp_path), places=[*small_tables.PLACES, twin])
    with pytest.raises(ValueError, match="geographies.unique"):
        rent_star.rent_star_refresh(spark, folder)


def test_rents_beyond_the_fact_are_quarantined(spark, tmp_path):
    rows = [*small_tables.SURVEY_ROWS, small_tables.survey_row(1, 2020, 1, "Bachelor", 1e9, 1.0)]
    folder = small_tables.write(spark, str(tmp_path), survey=rows)
    location = str(tmp_path / "star")
    run = survey.load_survey(spark, folder, location)
    assert W.read_snapshot(spark, location, "quarantine", run).where("reject_reason = 'rent_range'").count() == 1


def test_stored_tables_keep_their_declared_form(spark, tmp_path):
    schema = StructType.fromDDL("id bigint NOT NULL, rent decimal(5,2), year int")
    path = str(tmp_path / "rents")
    assert read_stored(spark, path, schema).isEmpty()
    given = spark.createDataFrame([(2020, 1, 3.456, "x")], "year bigint, id int, rent double, other string")
    write_stored(given.limit(0), path, schema, ["year"])
    assert read_stored(spark, path, schema).isEmpty()
    write_stored(given, path, schema, ["year"], mode="append")
    stored = read_stored(spark, path, schema)
    assert stored.dtypes == [("id", "bigint"), ("rent", "decimal(5,2)"), ("year", "int")]
    assert [tuple(row) for row in stored.collect()] == [(1, Decimal("3.46"), 2020)]
    for row in [(2020, None, 1.0, "x"), (2020, 1, 1e6, "x")]:
        with pytest.raises(PySparkException, match="rents"):
            write_stored(spark.createDataFrame([row], given.schema), path, schema, mode="append")
