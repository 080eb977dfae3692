"""Residual diagnostics against numpy, and on panels that cannot be judged; all rents are made up."""

import numpy as np
import pytest

from rentscope.operators import ols
from rentscope.plans import did

PANEL = "city_name string, province_code string, unit_type string, year int, treatment_group int, post_2018 int, avg_rent_cad double, avg_policy_rate double"


def panel(rents, rate=lambda year: (year - 2000) ** 2 / 100.0):
    cells = [(f"City {i % 9}", "PP", unit, year, int(i % 9 < 3), int(year >= 2018)) for i in range(9) for unit in ("a", "b") for year in range(2014, 2022)]
    return [(*cell, rents(i), rate(cell[3])) for i, cell in enumerate(cells)]


def expected(rows, with_rate):
    rows = sorted(rows, key=lambda row: row[:4])
    treated, post, y, rate = (np.array([row[i] for row in rows], float) for i in (4, 5, 6, 7))
    x = np.column_stack([np.ones(len(y)), treated, post, treated * post, *([rate] if with_rate else [])])
    e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    n, m2 = len(e), (e**2).mean()
    skew, kurtosis = (e**3).mean() / m2**1.5, (e**4).mean() / m2**2
    # The published skewness and kurtosis tests, written out.
    b = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w = np.sqrt(2 * (b - 1)) - 1
    zs = np.arcsinh(skew * np.sqrt((n + 1) * (n + 3) / 6 / (n - 2)) / np.sqrt(2 / (w - 1))) / np.sqrt(np.log(w) / 2)
    x4 = (kurtosis - 3 * (n - 1) / (n + 1)) / np.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    r = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / r * (2 / r + np.sqrt(1 + 4 / r**2))
    zk = (1 - 2 / 9 / a - np.cbrt((1 - 2 / a) / (1 + x4 * np.sqrt(2 / (a - 4))))) / np.sqrt(2 / 9 / a)
    jb, k2 = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4), zs**2 + zk**2
    return [skew, kurtosis, jb, np.exp(-jb / 2), k2, np.exp(-k2 / 2), (np.diff(e) ** 2).sum() / (e**2).sum()]


def diagnosed(spark, rows):
    sample = did.regression_sample(spark.createDataFrame(rows, PANEL).repartition(5))
    return {row.model: list(row)[1:] for row in did.residual_diagnostics(sample).collect()}


def test_statistics_match_numpy(spark):
    random = np.random.default_rng(8).gamma(2.0, 100.0, 200)
    rows = panel(lambda i: 900.0 + float(random[i]))
    incomplete = [("City X", "PP", "a", 2015, None, 0, 5.0, 1.0), ("City X", "PP", "a", 2016, 1, 0, None, 1.0), ("City X", "PP", "a", 2017, 1, 0, 5.0, None)]
    got = diagnosed(spark, rows + incomplete)
    assert got == {"base": pytest.approx(expected(rows, False)), "rate_control": pytest.approx(expected(rows, True))}


@pytest.mark.parametrize("rows", [panel(lambda i: 1000.1), panel(float, rate=lambda year: None), [], panel(float)[:3]], ids=["constant", "no rates", "empty", "few rows"])
def test_panels_without_residuals(spark, rows):
    assert diagnosed(spark, rows) == {"base": [None] * 7, "rate_control": [None] * 7}


def test_steps_between_neighbours_in_any_number_of_tasks(spark):
    values = np.random.default_rng(1).normal(size=500)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double").repartition(7)
    assert ols.squared_steps(df, ["i"], ["v"]).first().v == pytest.approx((np.diff(values) ** 2).sum())
    assert ols.squared_steps(df.limit(1), ["i"], ["v"]).first().v == 0
