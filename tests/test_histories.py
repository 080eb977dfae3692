"""Histories of revised rents and of running experiments, on made-up rows."""

import datetime as dt
import math

import pytest
import small_tables

from rentscope.plans import experiments, feeds
from rentscope.sources import rent_feed

DAY = dt.date


def test_revisions(spark):
    def fetched(request, day, *points):
        row = list(small_tables.response(request, 1, {}, day))
        row[-1] = '[{"status":"SUCCESS","object":{"vectorDataPoint":[%s]}}]' % ",".join(
            '{"refPer":"%s","value":%s}' % (period, value) for period, value in points
        )
        return tuple(row)

    a, b = "2020-01-01", "2021-01-01"
    responses = [
        fetched(1, 1, (a, 5)), fetched(2, 2, (a, 5), (b, 1)), fetched(3, 3, (b, 1)), fetched(4, 4, (a, 9), (a, 6)),
        fetched(6, 5, (a, "null")), fetched(5, 5, (a, 7)), fetched(7, 6, (a, "null")), fetched(8, 7, (a, 5), ("soon", 3)),
    ]
    got = feeds.revisions(rent_feed.data_points(spark.createDataFrame(responses, small_tables.RESPONSES).repartition(3)))
    at = {day: dt.datetime(2025, 2, day) for day in range(1, 8)}
    assert sorted((tuple(row)[1:] for row in got.collect()), key=lambda row: row[:2]) == [
        (DAY(2020, 1, 1), 1, 5.0, at[1], at[4]), (DAY(2020, 1, 1), 2, 6.0, at[4], at[5]), (DAY(2020, 1, 1), 3, None, at[5], at[7]),
        (DAY(2020, 1, 1), 4, 5.0, at[7], None), (DAY(2021, 1, 1), 1, 1.0, at[2], None),
    ]


def _p_values(days):
    """The monitored p-values of one experiment, one day after the other."""
    total, smallest, out = [0, 0, 0, 0], 1.0, []
    for day in days:
        total = [a + b for a, b in zip(total, day)]
        users_a, won_a, users_b, won_b = total
        if users_a and users_b and 0 < won_a + won_b < users_a + users_b:
            p = (won_a + won_b) / (users_a + users_b)
            v, lift = p * (1 - p) * (1 / users_a + 1 / users_b), won_b / users_b - won_a / users_a
            evidence = math.sqrt(v / (v + 0.0025)) * math.exp(0.0025 * lift**2 / (2 * v * (v + 0.0025)))
            smallest = min(smallest, 1 / evidence)
        out.append(smallest)
    return out


def test_daily_evidence(spark):
    days = {
        "clear": [(100, 10, 0, 0), (100, 12, 200, 50), (300, 30, 300, 90), (500, 200, 500, 20)],
        "none": [(50, 0, 50, 0), (50, 10, 50, 10)],
        "one arm": [(0, 0, 9, 3)],
    }
    rows = [(name, DAY(2024, 9, i + 1), *counts) for name, some in days.items() for i, counts in enumerate(some)]
    rows += [("huge", DAY(2024, 9, 1), 10**6, 10**5, 10**6, 9 * 10**5)]
    schema = "experiment_id string, day date, users_a long, conversions_a long, users_b long, conversions_b long"
    got = {}
    for row in experiments.daily_evidence(spark.createDataFrame(rows, schema)).orderBy("experiment_id", "day").collect():
        got.setdefault(row.experiment_id, []).append(row)
    for name, some in days.items():
        assert [row.p_value for row in got[name]] == pytest.approx(_p_values(some))
    assert [row.can_stop for row in got["clear"]] == [False, True, True, True]
    assert (got["clear"][0].abs_lift, got["clear"][0].users_b) == (None, 0) and got["clear"][1].abs_lift == pytest.approx(0.25 - 0.11)
    assert (got["huge"][0].p_value, got["huge"][0].can_stop) == (0.0, True)


def test_monitor_counts_units_once(spark, tmp_path):
    folder = small_tables.write(spark, str(tmp_path))
    assert [tuple(row)[:5] for row in experiments.experiment_daily_monitor(spark, folder).collect()] == [("exp", DAY(2024, 9, 1), 2, 1, 0.5)]
