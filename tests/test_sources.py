import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentscope.sources import cube_metadata, rates, rent_feed

# Response bodies below are made up for the test.
GOOD = json.dumps([{"status": "SUCCESS", "object": {"vectorDataPoint": [
    {"refPer": "2019-01-01", "value": 1000.5, "symbolCode": 0}, {"refPer": "2020-01-01", "value": None, "symbolCode": 1}]}}])
CASES = [
    (1, 500, None, "http_error"),
    (2, 200, "<html>oops</html>", "not_json"),
    (3, 200, None, "not_json"),
    (4, 200, "[]", "empty_array"),
    (5, 200, json.dumps([{"status": "FAILED", "object": "Invalid coordinate"}]), "status_not_success"),
    (6, 200, json.dumps([{"status": "success", "object": {"vectorDataPoint": [{"refPer": "2019-01-01", "value": 1.0}]}}]), "status_not_success"),
    (7, 200, json.dumps([{"status": "SUCCESS", "object": {"coordinate": "x"}}]), "no_data_points"),
    (8, 200, json.dumps([{"status": "SUCCESS", "object": {"vectorDataPoint": []}}]), "no_data_points"),
    (9, 200, GOOD, None),
    (10, 200, json.dumps({"status": "SUCCESS"}), "not_json"),
]


def _responses(spark):
    rows = [(rid, "1.3.1.0.0.0.0.0.0.0", 1, 1, dt.datetime(2025, 2, 1, 0, 0, rid), status, body) for rid, status, body, _ in CASES]
    return spark.createDataFrame(
        rows, "request_id long, coordinate string, geo_id long, unit_id int, fetched_at timestamp_ntz, http_status int, body string"
    )


def test_observations_and_rejects_partition_responses(spark):
    resp = _responses(spark)
    obs = rent_feed.cube_observations(resp).collect()
    assert [(r.request_id, str(r.ref_period), r.year, r.month, r.value) for r in obs] == [
        (9, "2019-01-01", 2019, 1, 1000.5), (9, "2020-01-01", 2020, 1, None)]
    rejects = {r.request_id: r.reason for r in rent_feed.response_rejects(resp).collect()}
    assert rejects == {rid: reason for rid, _, _, reason in CASES if reason}


def _rate_rows(spark, bodies):
    rows = [(i, "V80001", key, dt.datetime(2025, 2, 1, i), status, body) for i, (key, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, series_id string, request_key string, fetched_at timestamp_ntz, http_status int, body string")


def _rate_body(obs):
    return json.dumps({"observations": [{"d": d, "V80001": {"v": v}} for d, v in obs]})


def test_rates_latest_fetch_wins_and_repeats_count_once(spark):
    bodies = [
        ("V80001/2019", 200, _rate_body([("2019-01-02", "n/a")])),
        ("V80001/2019", 503, None),
        ("V80001/2019", 200, _rate_body([("2019-01-02", "1.75"), ("2019-01-03", "1.75"), ("2019-01-03", "1.75")])),
        ("V80001/2026", 200, _rate_body([])),
    ]
    daily = rates.series_observations(_rate_rows(spark, bodies)).orderBy("date").collect()
    assert [(str(r.date), r.policy_rate) for r in daily] == [("2019-01-02", 1.75), ("2019-01-03", 1.75)]
    annual = rates.annual_mean(rates.series_observations(_rate_rows(spark, bodies))).collect()
    assert [(r.year, r.avg_policy_rate) for r in annual] == [(2019, 1.75)]


@pytest.mark.parametrize("bad", [
    ("V80001/2019", 503, None),
    ("V80001/2019", 200, _rate_body([("2019-01-02", "NaN")])),
    ("V80001/2019", 200, _rate_body([("2019-01-02", "")])),
])
def test_rates_fail_on_bad_current_response(spark, bad):
    with pytest.raises(PySparkException):
        rates.series_observations(_rate_rows(spark, [bad])).collect()


def test_cube_metadata_summary_and_members(spark):
    body = json.dumps([{"status": "SUCCESS", "object": {"cubeTitleEn": "Rents", "frequencyCode": 9, "dimension": [
        {"dimensionNameEn": "Geography", "member": [{"memberId": 10000000001, "memberNameEn": "Saint-Émile"}, {"memberId": 2, "memberNameEn": None}]},
        {"dimensionNameEn": None, "member": []},
        {"member": None}]}}])
    df = spark.createDataFrame([(1, 5, 200, body), (2, 5, 503, None)], "request_id long, product_id long, http_status int, body string")
    summary = cube_metadata.cube_summary(df).orderBy("dimension_position").collect()
    assert [(r.dimension_position, r.dimension_name, r.member_count) for r in summary] == [(1, "Geography", 2), (2, "N/A", 0), (3, "N/A", 0)]
    assert summary[0].cube_title_fr == "N/A" and summary[0].dimension_count == 3
    members = cube_metadata.cube_members(df).collect()
    assert [(m.member_position, m.member_id, m.member_name) for m in members] == [(1, 10000000001, "Saint-Émile"), (2, 2, None)]
    found = cube_metadata.search_members(cube_metadata.cube_members(df), ["émile", "emile", "ÉMILE"], 5).collect()
    assert sorted(r.term for r in found) == ["ÉMILE", "émile"]
