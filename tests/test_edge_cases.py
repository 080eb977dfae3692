"""Rare inputs that once stopped a whole job; all values are made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentscope.operators import experiments as X
from rentscope.operators import ols
from rentscope.plans import survey
from rentscope.sources import rates, rent_feed, sinks

POINT = {"status": "SUCCESS", "object": {"vectorDataPoint": [{"refPer": "2019-01-01", "value": 1.0}]}}


@pytest.mark.parametrize("body", [json.dumps(POINT), *(json.dumps([POINT]) + more for more in (" and more", " [1]", ", 1", "]", ",2]", "],[1"))])
def test_only_one_whole_array_is_a_body(spark, body):
    row = (1, "1.3.1.0.0.0.0.0.0.0", 1, 1, dt.datetime(2025, 2, 1), 200, body)
    landed = spark.createDataFrame([row], "request_id long, coordinate string, geo_id long, unit_id int, fetched_at timestamp_ntz, http_status int, body string")
    assert rent_feed.cube_observations(landed).count() == 0
    assert rent_feed.response_rejects(landed).first().reason == "not_json"


@pytest.mark.parametrize("rate", ["n/a", "1.5d", "NaN", "", "1,5"])
def test_bad_rate_fails_a_mere_count(spark, rate):
    body = json.dumps({"observations": [{"d": "2019-01-02", "V80001": {"v": rate}}]})
    row = (1, "V80001", "V80001/2019", dt.datetime(2025, 2, 1), 200, body)
    landed = spark.createDataFrame([row], "request_id long, series_id string, request_key string, fetched_at timestamp_ntz, http_status int, body string")
    with pytest.raises(PySparkException, match="non-numeric rate"):
        rates.series_observations(landed).count()


def test_billions_of_users_per_arm(spark):
    wide = spark.range(1).select(*(F.lit(v).cast("bigint").alias(c) for c, v in {"users_a": 10**10, "conversions_a": 5 * 10**9, "users_b": 10**10, "conversions_b": 5 * 10**9}.items()))
    row = X.contingency(wide, []).first()
    assert (row.exp_a_converted, row.exp_b_not) == (5e9, 5e9)


def test_arm_without_known_outcomes_has_no_interval(spark):
    low, high = X.wilson(F.lit(None).cast("double"), F.lit(0))
    assert tuple(spark.range(1).select(low, high).first()) == (None, None)


def test_constant_outcome_leaves_other_segments_alone(spark):
    rows = [("flat", x, 7.0) for x in (0, 0, 1, 1)] + [("steep", 0, 1.0), ("steep", 0, 2.0), ("steep", 1, 4.0), ("steep", 1, 5.0)]
    fit = ols.fit_ols(spark.createDataFrame(rows, "segment string, x int, y double"), "y", ["x"], ["segment"], ["Intercept", "x"])
    slopes = {r.segment: r.estimate for r in ols.coefficient_table(fit, ["segment"]).where("term = 'x'").collect()}
    assert slopes == {"flat": pytest.approx(0.0), "steep": pytest.approx(3.0)}
    assert {r.segment for r in ols.fit_summary(fit, ["segment"]).collect()} == {"flat", "steep"}


def test_vacancy_is_judged_as_it_is_stored(spark):
    columns = "city_name string, province string, province_code string, population int, latitude double, longitude double, year int, month int, property_type string, avg_rent_cad double, vacancy_rate double, data_source string"
    rows = [("Aville", "Ontario", "ON", 10, 1.0, 2.0, 2020, month, "Bachelor", 900.0, vacancy, "x") for month, vacancy in [(1, 999.996), (2, 999.99), (3, 1e40), (4, None)]]
    reasons = {r.month: r.reject_reason for r in survey.screened_rows(spark.createDataFrame(rows, columns)).collect()}
    assert reasons == {1: "vacancy_range", 2: None, 3: "vacancy_range", 4: None}


def test_csv_keeps_blanks_quotes_and_empty_strings(spark, tmp_path):
    rows = [(1, "  both ends "), (2, ""), (3, None), (4, 'say "hi", twice'), (5, "two\nlines")]
    table = spark.createDataFrame(rows, "id int, text string")
    sinks.export_csv(table, str(tmp_path / "out"))
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "out"), table.schema).collect())) == rows
