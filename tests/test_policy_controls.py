"""Control places: nearest distances, matched cities and mixed provinces against plain restatements."""

import itertools
import math

import numpy as np
import pytest
import small_tables

from rentscope.operators.nearest import with_nearest_km
from rentscope.operators.simplex import mix_weights
from rentscope.plans import policy_controls as P

PANEL = "city_name string, province_code string, treatment_group int, year int, unit_type string, avg_rent_cad double"


def _km(a, b):
    (lat, lon), (lat2, lon2) = np.radians(a), np.radians(b)
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


@pytest.mark.parametrize("others", [1, 60])
def test_nearest_distance_matches_all_pairs(spark, others):
    rng = np.random.default_rng(others)

    def points(n):
        anywhere = np.column_stack([rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)])
        return np.vstack([anywhere, rng.normal((45, -75), 0.05, (n, 2))]).tolist()

    here, there = [*points(80), [90.0, 0.0], [0.0, 180.0], [0.0, -180.0]], points(others)
    places = [(i, *point) for i, point in enumerate([*here, there[0]])] + [(900, math.nan, 1.0), (901, None, 1.0)]
    schema = "id int, latitude double, longitude double"
    got = with_nearest_km(spark.createDataFrame(places, schema), spark.createDataFrame([(0, *p) for p in there] + [(1, math.nan, 0.0)], schema))
    rows = {row.id: row.nearest_km for row in got.collect()}
    expected = {i: min(_km(point, other) for other in there) for i, point in enumerate([*here, there[0]])}
    assert rows == {i: pytest.approx(km, abs=1e-6) for i, km in expected.items()}


def test_without_treated_places_there_are_no_distances(spark):
    places = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert with_nearest_km(places, places.limit(0)).count() == 0


def test_spillover_bands(spark):
    # One degree along the equator is 111.2 km. The second treated place has no rents, the last city no position.
    places = [("t", 0.0, 0.0, 1), ("far", 0.0, 50.0, 1), ("a", 0.0, 0.5, 0), ("b", 0.0, -0.6, 0), ("c", 0.0, 48.9, 0), ("lost", math.nan, 0.0, 0)]
    rows = [(i, name, "P", "PP", 1, lat, lon, group) for i, (name, lat, lon, group) in enumerate(places)]
    changes = [("t", "PP", 1, 9.0), ("a", "PP", 0, 2.0), ("b", "PP", 0, 4.0), ("c", "PP", 0, 7.0), ("lost", "PP", 0, 1.0)]
    got = P.spillover(
        spark.createDataFrame(changes, "city_name string, province_code string, treatment_group int, change_pct double"),
        spark.createDataFrame(rows, small_tables.GEOGRAPHIES),
    )
    assert sorted(map(tuple, got.collect())) == [(0, 2, 3.0, pytest.approx(1.0)), (100, 1, 7.0, None)]


@pytest.fixture(scope="module")
def panel():
    """A made-up panel with missing rents, a copy of a city at twice its rents, and tied cities."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(24):
        rents = np.exp(np.cumsum(rng.normal(0.03, 0.02, 17))) * rng.uniform(500, 1500)
        for name, factor in ((f"c{i:02}", 1), *(((f"tie{i}", 1), (f"twice{i}", 2)) if i == 9 else ())):
            rows += [
                (name, f"P{i % 6}", int(i < 7), year, "2-Bedroom", float(rent * factor))
                for year, rent in zip(range(2009, 2026), rents) if i % 5 or rng.random() < 0.9
            ]
    return [*rows, ("c00", "P0", 1, 2008, "2-Bedroom", 1.0), ("none", "P1", None, 2010, "2-Bedroom", 700.0), ("c08", "P2", 0, 2010, "Bachelor", 5.0)]


@pytest.mark.parametrize("block", [500, 5])
def test_matched_controls_match_all_pairs(spark, panel, block):
    logs = {}
    for city, province, group, year, unit, rent in panel:
        if year in range(2009, 2018) and unit == "2-Bedroom" and group is not None:
            logs.setdefault((group, city, province), {})[year] = math.log(rent)
    expected = set()
    for group, *treated in logs:
        if group == 1:
            found = []
            for other, *control in logs:
                both = [logs[1, *treated][y] - logs[0, *control][y] for y in logs[1, *treated] if other == 0 and y in logs[0, *control]]
                if len(both) >= 8:
                    found.append((round(float(np.std(both)), 9), *control, len(both)))
            expected |= {(*treated, rank, *match[1:3], match[0], match[3]) for rank, match in enumerate(sorted(found)[:4], 1)}
    got = {tuple(row) for row in P.matched_controls(spark.createDataFrame(panel, PANEL), block).collect()}
    assert {row[:5] + row[6:] for row in got} == {row[:5] + row[6:] for row in expected} and len(expected) > 20
    assert [row[5] for row in sorted(got)] == pytest.approx([row[5] for row in sorted(expected)], abs=2e-9)


def test_no_match_without_controls(spark, panel):
    for group in (0, 1):
        assert P.matched_controls(spark.createDataFrame(panel, PANEL).where(f"treatment_group = {group}")).count() == 0


def _best_weights(series, target):
    """Try every set of columns, with a slight preference for even weights."""
    n, best = series.shape[1], (math.inf, None)
    square, pull = series.T @ series + 1e-9 * np.eye(n), series.T @ target
    for size in range(1, n + 1):
        for some in map(list, itertools.combinations(range(n), size)):
            system = np.block([[square[np.ix_(some, some)], np.ones((size, 1))], [np.ones((1, size)), np.zeros((1, 1))]])
            weights = np.zeros(n)
            weights[some] = np.linalg.solve(system, np.append(pull[some], 1.0))[:size]
            if (weights >= -1e-12).all():
                best = min(best, (weights @ square @ weights / 2 - pull @ weights, weights.tolist()))
    return best[1]


@pytest.mark.parametrize("years, columns, inside", [(9, 6, False), (9, 6, True), (3, 7, False), (3, 7, True), (9, 1, False)])
def test_mix_weights_match_a_search_of_all_sets(years, columns, inside):
    rng = np.random.default_rng(years * columns)
    for _ in range(5):
        series = 1 + 0.05 * rng.normal(size=(years, columns))
        series[:, -1] = series[:, 0]
        target = series @ rng.dirichlet(np.ones(columns)) if inside else 1 + 0.03 * rng.normal(size=years)
        assert mix_weights(series, target) == pytest.approx(_best_weights(series, target), abs=2e-4)


def test_counterfactual(spark):
    # Two donors with steady indices; the treated province follows their even mix until 2018 and then leaves it.
    def rents(name, group, rent, skip=()):
        return [(f"{name}{group}", name, group, year, "Bachelor", float(rent(year - 2013))) for year in range(2009, 2026) if year not in skip]

    rows = rents("A", 0, lambda t: 100 + 2 * t) + rents("B", 0, lambda t: 200 - 4 * t) + rents("C", 0, lambda t: 50 + 9 * t * t, skip=[2025])
    rows += rents("T", 1, lambda t: 300 if t < 5 else 400) + rents("A", 1, lambda t: 10 + t, skip=[2012])
    got = {(row.province_code, row.year): row[3:] for row in P.counterfactual(spark.createDataFrame(rows, PANEL)).collect()}
    assert len(got) == 17 + 16
    assert got["T", 2025] == (400.0, pytest.approx(300)) and got["T", 2010] == (300.0, pytest.approx(300))
    assert got["A", 2020] == (17.0, None)
    alone = P.counterfactual(spark.createDataFrame(rows, PANEL).where("treatment_group = 1")).collect()
    assert len(alone) == 33 and all(row.counterfactual_rent is None for row in alone)
