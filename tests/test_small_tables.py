"""Every report over tables small enough to work out its rows by hand."""

import datetime as dt
from decimal import Decimal

import pytest
import small_tables

from rentscope.plans import did, experiments, feeds, places, policy_controls, rent_star, survey


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return small_tables.write(spark, str(tmp_path_factory.mktemp("landed")))


A, B = ("Aville", "WV"), ("Béton", "NM")
A_PLACE, B_PLACE = ("Aville", "Westvale", "WV", 45.0, -75.0), ("Béton", "Northmere", "NM", 46.0, -71.0)
B_MISSPELT = ("BETON ", "Northmere", "NOR", 46.0, -71.0)
TWO, DAY = "2-Bedroom", dt.date

EXPECTED = {
    did.did_panel: [
        (*A, 1, 2017, TWO, 1000.0, 0.75, 0), (*A, 1, 2019, TWO, 1100.0, 1.75, 1),
        (*B, 0, 2017, TWO, 800.0, 0.75, 0), (*B, 0, 2019, TWO, 840.0, 1.75, 1),
    ],
    did.rent_period_change: [(*A, 1, 1000.0, 1100.0, 10.0, 100.0), (*B, 0, 800.0, 840.0, 5.0, 40.0)],
    did.naive_did: [(10.0, 5.0, 5.0, 1, 1)],
    did.parallel_trends: [(2017, 0, 800.0, 1), (2017, 1, 1000.0, 1), (2019, 0, 840.0, 1), (2019, 1, 1100.0, 1)],
    did.treatment_period_crosstab: [(0, 1, 1), (1, 1, 1)],
    did.rent_pivot_by_year: [(*A, TWO, 1000.0, 1100.0), (*B, TWO, 800.0, 840.0)],
    rent_star.star_table_counts: [("dim_city", 2), ("dim_time", 2), ("dim_property_type", 4), ("fact_rent", 4), ("analytical_dataset", 4)],
    rent_star.rent_mart_partitioned: [
        (*A, TWO, 2017, Decimal("1000.00"), 0.75), (*A, TWO, 2019, Decimal("1100.00"), 1.75),
        (*B, TWO, 2017, Decimal("800.00"), 0.75), (*B, TWO, 2019, Decimal("840.00"), 1.75),
    ],
    feeds.latest_periods: [
        (f"{place}.3.3.0.0.0.0.0.0.0", DAY(year, 1, 1), rank, small_tables.RENTS[place][year])
        for place in (1, 2) for rank, year in enumerate((2019, 2017), 1)
    ],
    feeds.cube_coordinate_grid: [
        (place, unit, f"{place}.3.{unit}.0.0.0.0.0.0.0", int(unit == 3), unit == 3) for place in (1, 2) for unit in (1, 2, 3, 4)
    ],
    feeds.rent_revision_history: [
        (f"{place}.3.3.0.0.0.0.0.0.0", DAY(year, 1, 1), 1, rent, dt.datetime(2025, 2, 1), None)
        for place, rents in small_tables.RENTS.items() for year, rent in rents.items()
    ],
    policy_controls.policy_spillover: [(300, 1, 5.0, None)],
    policy_controls.policy_counterfactual: [("WV", TWO, 2017, 1000.0, None), ("WV", TWO, 2019, 1100.0, None)],
    policy_controls.matched_control_cities: [],
    survey.survey_duplicate_rows: [(8, 7, 1)],
    survey.rent_box_stats: [(TWO, 6, 750.0, 950.0, 1000.0, 250.0, 700.0, 1200.0, 0), ("Bachelor", 1, 500.0, 500.0, 500.0, 0.0, 500.0, 500.0, 0)],
    survey.city_monthly_series: [
        (*A, DAY(2019, 5, 1), 900.0, 1000, "survey"), (*A, DAY(2024, 1, 1), 1000.0, 1000, "survey"),
        (*A, DAY(2024, 2, 1), 1200.0, 1000, "survey"), (*B, DAY(2024, 1, 1), 700.0, 2000, "survey"),
    ],
    survey.survey_time_dimension: [
        (1, 2019, 3, 1, "2019-03"), (2, 2019, 4, 2, "2019-04"), (3, 2019, 5, 2, "2019-05"),
        (4, 2024, 1, 1, "2024-01"), (5, 2024, 2, 1, "2024-02"), (6, 2024, 13, 5, "2024-13"),
    ],
    survey.star_constraint_violations: [
        ("dim_city", "not_null", 0), ("dim_city", "length", 1), ("dim_city", "unique", 0),
        ("dim_time", "month_range", 1), ("dim_time", "quarter_range", 1), ("dim_time", "unique", 0),
        ("fact_rent", "not_null", 0), ("fact_rent", "vacancy_range", 0), ("fact_rent", "unique", 1),
        ("fact_rent", "reference", 0), ("fact_rent", "duplicate_row", 1),
    ],
    survey.lookup_match_report: [("city", 7, 1, 0), ("time", 8, 0, 0), ("property_type", 8, 0, 0)],
    survey.records_per_city: [(*A, 3), (*B, 2)],
    survey.city_snapshot: [(*A, Decimal("1100.00"), Decimal("2.00")), (*B, Decimal("700.00"), Decimal("4.00"))],
    survey.province_comparison: [("WV", 2019, Decimal("900.00"))],
    experiments.approx_metric_median: [("exp", "A", 2, 10.0), ("exp", "B", 1, 20.0)],
    experiments.approx_experiment_reach: [("exp", "A", 2), ("exp", "B", 1)],
    experiments.ab_results_csv_export: [
        ("exp", 1, "A", "web", 0, 10.0), ("exp", 2, "A", "web", 1, 40.0), ("exp", 3, "B", "web", 1, 20.0), ("exp", 3, "B", "web", None, None),
    ],
    places.survey_place_resolution: [(*A_PLACE, 1, "exact", 1, 4), (*B_PLACE, 2, "exact", 1, 3), (*B_MISSPELT, 2, "repaired", 1, 1)],
    places.rent_source_reconciliation: [
        (*A, TWO, 2017, "feed", 1000.0, None, 0, None, None), (*A, TWO, 2019, "both", 1100.0, 900.0, 1, -200.0, -200 / 11),
        (*A, TWO, 2024, "survey", None, 1100.0, 2, None, None), (*B, TWO, 2017, "feed", 800.0, None, 0, None, None),
        (*B, TWO, 2019, "feed", 840.0, None, 0, None, None), (*B, TWO, 2024, "survey", None, 700.0, 1, None, None),
        (*B, "Bachelor", 2019, "survey", None, None, 0, None, None), ("BETON ", "NOR", "Bachelor", 2019, "survey", None, 500.0, 1, None, None),
    ],
}


def _sorted(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, folder, report):
    assert _sorted(report(spark, folder).collect()) == _sorted(EXPECTED[report])


def test_city_dimension(spark, folder):
    rows = survey.survey_city_dimension(spark, folder).collect()
    assert sorted(row.city_id for row in rows) == [1, 2, 3]
    assert {(row.city_name, row.treatment_group) for row in rows} == {("Aville", 1), ("Béton", 0), ("BETON ", None)}


def test_column_profile_counts_nan_as_missing(spark, folder):
    rows = {row.column_name: (row.position, row.data_type, row.non_null, row.null_count) for row in survey.survey_column_profile(spark, folder).collect()}
    assert len(rows) == 12
    assert (rows["city_name"], rows["avg_rent_cad"], rows["vacancy_rate"]) == ((1, "string", 8, 0), (10, "double", 7, 1), (11, "double", 7, 1))


def test_histogram_closes_its_last_bin(spark, folder):
    rows = experiments.time_on_page_histogram(spark, folder).where("arm = 'A'").orderBy("bin").collect()
    assert [row["count"] for row in rows] == [1] + [0] * 28 + [1]
    assert (rows[0].bin_low, rows[-1].bin_high, rows[0].group_mean) == (10.0, 40.0, 25.0)


def test_population_runs(spark):
    # Month 3 is disputed; the population returns to 10 in month 6, after a gap.
    seen = [(1, 10), (2, 10), (2, 10), (3, 10), (3, 20), (4, None), (6, 10), (13, 99)]
    rows = [small_tables.survey_row(1, 2020, month, TWO, 1.0, 1.0, population=people) for month, people in seen]
    got = places.population_history(spark.createDataFrame(rows, small_tables.SURVEY)).orderBy("valid_from").collect()
    assert [tuple(row)[5:] for row in got] == [
        (10, DAY(2020, 1, 1), DAY(2020, 4, 1), False, 2), (None, DAY(2020, 4, 1), DAY(2020, 6, 1), False, 1), (10, DAY(2020, 6, 1), None, True, 1),
    ]


def test_twins_are_told_apart_by_coordinates(spark):
    twins = [(1, "Saint-É", "P", "PP", 1, 1.0, 1.0, 0), (2, "Saint-E", "P", "PP", 1, 2.0, 2.0, 0)]
    surveyed = [("SAINT-E", "P", "PP", 1, at, at, 2020, 1, TWO, 1.0, 1.0, "survey") for at in (1.0, 2.0, 3.0)]
    got = places.resolve_places(spark.createDataFrame(surveyed, small_tables.SURVEY), spark.createDataFrame(twins, small_tables.GEOGRAPHIES))
    assert {row.latitude: (row.geo_id, row.match, row.candidates) for row in got.collect()} == {
        1.0: (1, "repaired", 2), 2.0: (2, "repaired", 2), 3.0: (None, "ambiguous", 2),
    }
