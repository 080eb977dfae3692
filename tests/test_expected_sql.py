import math
import os

import duckdb
import pytest

from rentscope.plans import experiments, survey

CASES = [
    ("survey_coverage", survey.survey_coverage, survey.SURVEY_COVERAGE_SQL),
    ("survey_value_counts", survey.survey_value_counts, survey.SURVEY_VALUE_COUNTS_SQL),
    ("distinct_place_keys", survey.distinct_place_keys, survey.DISTINCT_PLACE_KEYS_SQL),
    ("unmatched_lookup_keys", survey.unmatched_lookup_keys, survey.UNMATCHED_LOOKUP_KEYS_SQL),
    ("province_vacancy_series", survey.province_vacancy_series, survey.PROVINCE_VACANCY_SERIES_SQL),
    ("city_rank_by_mean_rent", survey.city_rank_by_mean_rent, survey.CITY_RANK_BY_MEAN_RENT_SQL),
    ("survey_describe", survey.survey_describe, survey.SURVEY_DESCRIBE_SQL),
    ("arm_conversion_summary", experiments.arm_conversion_summary, experiments.ARM_CONVERSION_SUMMARY_SQL),
    ("arm_metric_summary", experiments.arm_metric_summary, experiments.ARM_METRIC_SUMMARY_SQL),
    ("conversion_contingency", experiments.conversion_contingency, experiments.CONVERSION_CONTINGENCY_SQL),
    ("exposure_quality_report", experiments.exposure_quality_report, experiments.EXPOSURE_QUALITY_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ["rent_survey", "geographies", "ab_exposures"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    got = job(spark, path)
    cols, expected = _duck(path, sql)
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(expected)
