"""Policy checks against regressions on full design matrices."""

import numpy as np
import pandas as pd
import pytest

from rentscope.plans import did_robustness as R
from rentscope.plans import experiments


@pytest.fixture(scope="module")
def panel():
    """An uneven made-up panel: 9 cities, two unit types, some years missing."""
    rng = np.random.default_rng(3)
    rows = []
    for city in range(9):
        for year in range(2014, 2021):
            for unit in range(2):
                if rng.random() < 0.8:
                    treated, post = int(city < 4), int(year >= 2018)
                    rent = 900 + 40 * city + 12 * (year - 2014) + 35 * treated * post + rng.normal(0, 20)
                    rows.append((f"c{city}", "PP", treated, year, f"u{unit}", float(rent), 0.5 + 0.1 * (year % 4), post, treated * post))
    return pd.DataFrame(rows, columns=["city_name", "province_code", "treatment_group", "year", "unit_type", "avg_rent_cad", "avg_policy_rate", "post_2018", "did"])


def _fit(x, y, groups=None):
    """Estimates and errors, clustered by ``groups`` if given."""
    n, k = x.shape
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    e = y - x @ beta
    if groups is None:
        return beta, np.sqrt(np.diag(inverse) * (e @ e) / (n - k))
    scores = np.array([x[groups == g].T @ e[groups == g] for g in np.unique(groups)])
    g = len(scores)
    return beta, np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse) * g / (g - 1) * (n - 1) / (n - k))


def test_fixed_effects(spark, panel):
    cities = pd.get_dummies(panel.city_name).to_numpy(float)
    x = np.column_stack([panel[["post_2018", "did", "avg_policy_rate"]].to_numpy(float), cities])
    beta, errors = _fit(x, panel.avg_rent_cad.to_numpy(), panel.city_name.to_numpy())
    got = R.fixed_effects(spark.createDataFrame(panel)).collect()
    assert [row.term for row in got] == ["post_2018", "treatment_group:post_2018", "avg_policy_rate"]
    assert [row.estimate for row in got] == pytest.approx(beta[:3])
    assert [row.std_error for row in got] == pytest.approx(errors[:3])
    assert {(row.n_obs, row.n_cities) for row in got} == {(len(panel), 9)}


@pytest.mark.parametrize("part", ["year < 2018", "city_name = 'c1'", "false"])
def test_fixed_effects_without_a_solution(spark, panel, part):
    got = R.fixed_effects(spark.createDataFrame(panel).where(part)).collect()
    assert len(got) == 3 and all(row.estimate is None and row.p_value is None for row in got)


def test_event_study(spark, panel):
    years = sorted(set(panel.year) - {2017})
    in_year = np.array([[float(y == year) for year in years] for y in panel.year])
    treated = panel.treatment_group.to_numpy(float)[:, None]
    x = np.column_stack([in_year * treated, in_year, treated, np.ones(len(panel))])
    beta, errors = _fit(x, panel.avg_rent_cad.to_numpy(), panel.city_name.to_numpy())
    got = R.event_study(spark.createDataFrame(panel)).orderBy("year").collect()
    assert [row.year for row in got] == years
    assert [row.estimate for row in got] == pytest.approx(beta[: len(years)])
    assert [row.std_error for row in got] == pytest.approx(errors[: len(years)])


def test_event_study_keeps_years_without_treated_cities(spark, panel):
    some = spark.createDataFrame(panel).where("NOT (year = 2015 AND treatment_group = 1)")
    got = {row.year: row.estimate for row in R.event_study(some).collect()}
    assert got[2015] is None and got[2016] is not None


def test_placebo_years(spark, panel):
    before = panel[panel.year < 2018]
    got = R.placebo_effects(spark.createDataFrame(before)).orderBy("placebo_year").collect()
    assert [row.placebo_year for row in got] == [2015, 2016, 2017]
    for row in got:
        post, treated = (before.year >= row.placebo_year).to_numpy(float), before.treatment_group.to_numpy(float)
        beta, errors = _fit(np.column_stack([np.ones(len(before)), treated, post, treated * post]), before.avg_rent_cad.to_numpy())
        assert (row.estimate, row.std_error, row.n_obs) == (pytest.approx(beta[3]), pytest.approx(errors[3]), len(before))
    assert R.placebo_effects(spark.createDataFrame(before).where("year = 2014")).count() == 0


def test_corrected_p_values(spark):
    table = [("e1", "conversion", 0.01, "SHIP"), ("e1", "time_on_page", 0.02, "SHIP"), ("e2", "conversion", 0.02, "SHIP"),
             ("e2", "time_on_page", 0.2, "SHIP"), ("e3", "conversion", None, "DO NOT SHIP"), ("e3", "time_on_page", 0.9, "DO NOT SHIP")]
    got = experiments.correct_for_tests(spark.createDataFrame(table, "experiment_id string, metric string, p_value double, recommendation string"))
    rows = {(row.experiment_id, row.metric): (row.q_value, row.discovery, row.recommendation) for row in got.collect()}
    tied = pytest.approx(5 * 0.02 / 3)  # the smallest p-value takes the value of the tie above it
    assert rows == {
        ("e1", "conversion"): (tied, True, "SHIP"), ("e1", "time_on_page"): (tied, True, "SHIP"), ("e2", "conversion"): (tied, True, "DO NOT SHIP"),
        ("e2", "time_on_page"): (pytest.approx(0.25), False, "DO NOT SHIP"), ("e3", "conversion"): (None, None, "DO NOT SHIP"),
        ("e3", "time_on_page"): (pytest.approx(0.9), False, "DO NOT SHIP"),
    }


def test_experiment_validity(spark):
    wide = [("even", 1000, 1000, 1000, 1000, 150), ("uneven", 1000, 700, 1000, 700, 150), ("one arm", 50, None, 50, None, 5), ("known", 1000, 1000, 1000, 900, 150)]
    got = experiments.validity(spark.createDataFrame(wide, "experiment_id string, units_a long, units_b long, users_a long, users_b long, conversions_a long"))
    rows = {row.experiment_id: (row.units_b, row.split_ok, row.n_required, row.size_ok, row.valid) for row in got.collect()}
    assert rows["even"] == (1000, True, 902, True, True)
    assert rows["uneven"] == (700, False, 902, False, False)
    assert rows["known"] == (1000, True, 902, False, False)
    assert rows["one arm"][:2] == (0, False) and not rows["one arm"][4]
