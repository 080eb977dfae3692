"""Jobs over the monthly rent survey: profiling, the warehouse load and reports.

The survey lands with dirt: exact repeated rows, month 13, vacancy 1000, NaN
rents, three-letter province codes, places whose population changes, and
names spelled with and without accents. Profiling shows it; the load
quarantines rows that would break the warehouse rules instead of failing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rentscope.functions.rounding import decimal_mean, nan_to_null
from rentscope.operators import constraints as C
from rentscope.operators import joins as J
from rentscope.operators import profile as P
from rentscope.operators.keys import dense_rank_desc, with_dense_ids
from rentscope.operators.quantiles import approx_quantiles
from rentscope.plans import warehouse as W
from rentscope.session import job_dir, read_table

TYPE_NAMES = [name for name, _ in W.PROPERTY_TYPES]
PLACE_KEY = ["city_name", "province", "province_code"]
FACT_KEY = ["city_name", "province_code", "year", "month", "property_type"]
# Report parameters: snapshot year and unit type, compared provinces and years.
SNAPSHOT_YEAR, REPORT_TYPE = 2024, "2-Bedroom"
COMPARE_PROVINCES, COMPARE_YEARS = ["WV", "NM"], [2017, 2019]
VACANCY_PROVINCES = ["WV", "NM", "AS"]


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rent_survey")


def survey_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles of each numeric column."""
    s = survey(spark, data_dir)
    return P.describe(s, P.numeric_columns(s))


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing counts of every survey column."""
    return P.column_profile(survey(spark, data_dir))


def survey_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in every column."""
    return C.duplicate_count(survey(spark, data_dir))


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct cities, provinces and unit types, and the year and month ranges."""
    return survey(spark, data_dir).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("city_name").alias("distinct_cities"),
        F.count_distinct("province_code").alias("distinct_provinces"),
        F.count_distinct("property_type").alias("distinct_property_types"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.min("month").alias("min_month"), F.max("month").alias("max_month"),
    )


def survey_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the categorical survey columns."""
    return P.value_counts(survey(spark, data_dir), ["property_type", "province_code", "data_source"])


def distinct_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, province, code) tuples as written."""
    return survey(spark, data_dir).select(*PLACE_KEY).distinct()


def rent_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of rent per property type."""
    return P.box_stats(survey(spark, data_dir), "property_type", "avg_rent_cad")


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of rent per city, code and unit type."""
    return approx_quantiles(
        survey(spark, data_dir), ["city_name", "province_code", "property_type"], "avg_rent_cad", [0.5, 0.9], ["p50", "p90"]
    )


def city_rank_by_mean_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities by mean rent over all years and types, dense rank 1 for the dearest."""
    means = (
        survey(spark, data_dir)
        .groupBy("city_name")
        .agg(F.avg(nan_to_null(F.col("avg_rent_cad"))).alias("mean_rent"))
    )
    return dense_rank_desc(means, "mean_rent").select("city_name", "mean_rent", "rank")


def _vacancy_too_large() -> F.Column:
    """Whether the vacancy, rounded as it is stored, has more than three digits before the point."""
    stored = F.col("vacancy_rate").try_cast(DecimalType(38, 2))
    return F.col("vacancy_rate").isNotNull() & ~F.isnan("vacancy_rate") & F.coalesce(F.abs(stored) >= 1000, F.lit(True))


def _rent_too_large() -> F.Column:
    """Whether the fact's column cannot hold the rent."""
    return F.col("avg_rent_cad").isNotNull() & F.col("avg_rent_cad").try_cast(DecimalType(10, 2)).isNull()


def _valid_month() -> F.Column:
    return F.col("month").between(1, 12)


def city_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 2-bedroom rent per city, dated the first of the month."""
    rows = survey(spark, data_dir).where((F.col("property_type") == REPORT_TYPE) & _valid_month()).dropDuplicates()
    return rows.select(
        "city_name", "province_code", F.make_date("year", "month", F.lit(1)).alias("period"),
        nan_to_null(F.col("avg_rent_cad")).alias("avg_rent_cad"), "population", "data_source",
    )


def province_vacancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean 2-bedroom vacancy for the chosen provinces."""
    rows = survey(spark, data_dir).where(
        (F.col("property_type") == REPORT_TYPE) & F.col("province_code").isin(VACANCY_PROVINCES) & _valid_month()
    )
    return rows.groupBy(F.make_date("year", "month", F.lit(1)).alias("period"), "province_code").agg(
        F.avg(nan_to_null(F.col("vacancy_rate"))).alias("mean_vacancy"), F.count(F.lit(1)).alias("rows")
    )


def place_treatment(geographies: DataFrame) -> DataFrame:
    """Treatment flag per (city_name, province_code) of the surveyed places."""
    return geographies.groupBy("city_name", "province_code").agg(F.max("treatment_group").alias("treatment_group"))


def city_dimension_of(places: DataFrame, geographies: DataFrame) -> DataFrame:
    """Distinct place attribute sets with the treatment flag and dense ids."""
    distinct = places.select(*W.CITY_ATTRS).distinct()
    flagged = distinct.join(place_treatment(geographies), ["city_name", "province_code"], "left")
    ids = with_dense_ids(flagged, "city_id", W.CITY_ATTRS)
    return ids.select("city_id", *W.CITY_ATTRS, "treatment_group")


def survey_city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """City dimension of the survey: every distinct attribute set, with treatment flag."""
    return city_dimension_of(survey(spark, data_dir), read_table(spark, data_dir, "geographies"))


def survey_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of the observed survey months; invalid months kept for validation."""
    return W.time_dimension(survey(spark, data_dir))


def lookup_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the survey that match each dimension lookup, and rows that do not.

    The time dimension holds every period of the survey, so there only a period
    with a missing part finds no match.
    """
    geographies = read_table(spark, data_dir, "geographies")
    return J.match_report(survey(spark, data_dir), {
        "city": (["city_name", "province_code"], geographies.select("city_name", "province_code")),
        "time": (["year", "month"], None),
        "property_type": (["property_type"], spark.createDataFrame([(t,) for t in TYPE_NAMES], "type_name string")),
    })


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey place keys with no exactly matching geography, with their row counts."""
    s = survey(spark, data_dir).select("city_name", "province_code")
    orphans = J.unmatched_keys(s, read_table(spark, data_dir, "geographies"), ["city_name", "province_code"])
    return orphans.groupBy("city_name", "province_code").agg(F.count(F.lit(1)).alias("survey_rows"))


def screened_rows(s: DataFrame) -> DataFrame:
    """Survey rows after de-duplication, each with the first rule it breaks (or NULL).

    Rules, in order: month outside 1-12, province code over 2 characters,
    absolute vacancy of 1000 or more, a rent that the fact cannot hold, unknown
    unit type, a place key with more than one attribute set, and a fact key
    shared with another remaining row.
    """
    d = s.dropDuplicates().withColumn("avg_rent_cad", nan_to_null(F.col("avg_rent_cad"))).withColumn(
        "vacancy_rate", nan_to_null(F.col("vacancy_rate"))
    )
    ambiguous = (
        d.select("city_name", "province_code", "province", "population", "latitude", "longitude").distinct()
        .groupBy("city_name", "province_code").agg(F.count(F.lit(1)).alias("__sets"))
        .where(F.col("__sets") > 1).select("city_name", "province_code", F.lit(True).alias("__ambiguous"))
    )
    d = d.join(ambiguous, ["city_name", "province_code"], "left")
    first = (
        F.when(~_valid_month(), F.lit("month_range"))
        .when(F.length("province_code") > 2, F.lit("province_code_length"))
        .when(_vacancy_too_large(), F.lit("vacancy_range"))
        .when(_rent_too_large(), F.lit("rent_range"))
        .when(~F.col("property_type").isin(TYPE_NAMES), F.lit("unknown_property_type"))
        .when(F.col("__ambiguous"), F.lit("ambiguous_place"))
    )
    d = d.withColumn("reject_reason", first).drop("__ambiguous")
    # Rows per fact key among the remaining rows; a key holds a handful of rows at most.
    w = Window.partitionBy(*FACT_KEY)
    remaining = F.when(F.col("reject_reason").isNull(), F.lit(1)).otherwise(F.lit(0))
    d = d.withColumn("__key_rows", F.sum(remaining).over(w))
    return d.withColumn(
        "reject_reason",
        F.coalesce(F.col("reject_reason"), F.when(F.col("__key_rows") > 1, F.lit("duplicate_key"))),
    ).drop("__key_rows")


def accepted_fact_rows(s: DataFrame) -> DataFrame:
    """Accepted survey rows in fact form (decimal rent and vacancy, type_name)."""
    return fact_form(screened_rows(s).where(F.col("reject_reason").isNull()))


def fact_form(ok: DataFrame) -> DataFrame:
    return ok.select(
        *W.CITY_ATTRS, "year", "month", F.col("property_type").alias("type_name"),
        F.col("avg_rent_cad").cast(DecimalType(10, 2)).alias("avg_rent_cad"),
        F.col("vacancy_rate").cast(DecimalType(5, 2)).alias("vacancy_rate"),
        "data_source",
    )


LOAD_COLUMNS = ["city_name", "province_code", "year", "month", "type_name", "avg_rent_cad", "vacancy_rate", "data_source"]


def survey_star_tables(spark: SparkSession, screened: DataFrame, geographies: DataFrame) -> dict[str, DataFrame]:
    """Dimensions, fact and quarantine of one survey load (nothing written)."""
    rejected = screened.where(F.col("reject_reason").isNotNull())
    accepted = fact_form(screened.where(F.col("reject_reason").isNull()))
    dim_city = city_dimension_of(accepted, geographies)
    dim_time = W.time_dimension(accepted)
    dim_type = W.property_type_dimension(spark)
    keyed = (
        accepted.join(
            dim_city.select("city_id", "city_name", "province_code", F.col("population").alias("__pop")),
            ["city_name", "province_code"], "left",
        )
        .join(F.broadcast(dim_time.select("time_id", "year", "month")), ["year", "month"], "left")
        .join(F.broadcast(dim_type.select("property_type_id", "type_name")), "type_name", "left")
    )
    numbered = with_dense_ids(
        keyed.select("city_id", "time_id", "property_type_id", "avg_rent_cad", "vacancy_rate", "data_source"),
        "rent_id", ["city_id", "time_id", "property_type_id"],
    )
    fact = numbered.select(
        "rent_id", "city_id", "time_id", "property_type_id", "avg_rent_cad", "vacancy_rate", "data_source",
        F.localtimestamp().alias("loaded_at"),
    )
    return {
        "dim_city": dim_city, "dim_time": dim_time, "dim_property_type": dim_type,
        "fact_rent": fact, "quarantine": rejected,
    }


def load_survey(spark: SparkSession, data_dir: str, location: str) -> str:
    """Load the survey into a new star snapshot, quarantining broken rows; returns its id."""
    screened = screened_rows(survey(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    tables = W.materialize(survey_star_tables(spark, screened, read_table(spark, data_dir, "geographies")))
    try:
        C.assert_no_violations(C.violations_of(W.star_checks(tables)))
        return W.write_snapshot(spark, location, tables)
    finally:
        W.release({**tables, "screened": screened})


def monthly_survey_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly survey into the star with vacancy; return the accepted fact rows."""
    location = job_dir(spark, data_dir, "survey_star")
    run_id = load_survey(spark, data_dir, location)

    def read(name: str) -> DataFrame:
        return W.read_snapshot(spark, location, name, run_id)

    return (
        read("fact_rent").join(read("dim_city"), "city_id").join(read("dim_time"), "time_id")
        .join(F.broadcast(read("dim_property_type")), "property_type_id")
        .select(*LOAD_COLUMNS)
    )


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted fact rows with their dimension attributes, computed without writing."""
    return accepted_fact_rows(survey(spark, data_dir))


def records_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded fact rows per city and province code."""
    return loaded_rows(spark, data_dir).groupBy("city_name", "province_code").agg(F.count(F.lit(1)).alias("record_count"))


def city_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2-bedroom rent and vacancy per city in 2024, dearest first."""
    rows = loaded_rows(spark, data_dir).where((F.col("year") == SNAPSHOT_YEAR) & (F.col("type_name") == REPORT_TYPE))
    return (
        rows.groupBy("city_name", "province_code")
        .agg(decimal_mean(F.col("avg_rent_cad"), 10, 2).alias("avg_rent"), decimal_mean(F.col("vacancy_rate"), 5, 2).alias("avg_vacancy"))
        .orderBy(F.col("avg_rent").desc_nulls_first())
    )


def province_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2-bedroom rent per province and year for the compared provinces and years."""
    rows = loaded_rows(spark, data_dir).where(
        F.col("province_code").isin(COMPARE_PROVINCES) & F.col("year").isin(COMPARE_YEARS) & (F.col("type_name") == REPORT_TYPE)
    )
    return rows.groupBy("province_code", "year").agg(decimal_mean(F.col("avg_rent_cad"), 10, 2).alias("avg_rent"))


def naive_load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The load without screening: dimensions of all rows and one fact row per survey row."""
    s = survey(spark, data_dir)
    dim_city = city_dimension_of(s, read_table(spark, data_dir, "geographies"))
    dim_time = W.time_dimension(s)
    dim_type = W.property_type_dimension(spark)
    city_key = dim_city.groupBy("city_name", "province_code").agg(F.min("city_id").alias("city_id"))
    fact = (
        s.join(city_key, ["city_name", "province_code"], "left")
        .join(F.broadcast(dim_time.select("time_id", "year", "month")), ["year", "month"], "left")
        .join(F.broadcast(dim_type.select("property_type_id", F.col("type_name").alias("property_type"))), "property_type", "left")
        .select(
            "city_id", "time_id", "property_type_id", "avg_rent_cad",
            nan_to_null(F.col("vacancy_rate")).alias("vacancy_rate"), "data_source",
        )
    )
    return {"dim_city": dim_city, "dim_time": dim_time, "dim_property_type": dim_type, "fact_rent": fact}


def star_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of a naive survey load that would break each warehouse rule."""
    tables = naive_load(spark, data_dir)
    return C.violations_of([
        C.check_table(tables["dim_city"], "dim_city", W.CITY_RULES, W.CITY_KEY),
        C.check_table(tables["dim_time"], "dim_time", W.TIME_RULES, W.TIME_KEY),
        C.check_table(tables["fact_rent"], "fact_rent", W.FACT_RULES, W.FACT_KEY, W.fact_references(tables), duplicates=True),
    ])


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what some of these jobs return; the tests compare each job with it.

SURVEY_COVERAGE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT city_name) AS distinct_cities,
       count(DISTINCT province_code) AS distinct_provinces, count(DISTINCT property_type) AS distinct_property_types,
       min(year) AS min_year, max(year) AS max_year, min(month) AS min_month, max(month) AS max_month
FROM rent_survey
"""

SURVEY_VALUE_COUNTS_SQL = """
SELECT 'property_type' AS column_name, property_type AS value, count(*) AS rows FROM rent_survey WHERE property_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'province_code', province_code, count(*) FROM rent_survey WHERE province_code IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'data_source', data_source, count(*) FROM rent_survey WHERE data_source IS NOT NULL GROUP BY 2
"""

DISTINCT_PLACE_KEYS_SQL = "SELECT DISTINCT city_name, province, province_code FROM rent_survey"

UNMATCHED_LOOKUP_KEYS_SQL = """
SELECT s.city_name, s.province_code, count(*) AS survey_rows
FROM rent_survey s
WHERE NOT EXISTS (SELECT 1 FROM geographies g WHERE g.city_name = s.city_name AND g.province_code = s.province_code)
GROUP BY 1, 2
"""

PROVINCE_VACANCY_SERIES_SQL = """
SELECT make_date(year, month, 1) AS period, province_code,
       avg(CASE WHEN isnan(vacancy_rate) THEN NULL ELSE vacancy_rate END) AS mean_vacancy, count(*) AS rows
FROM rent_survey
WHERE property_type = '2-Bedroom' AND province_code IN ('WV', 'NM', 'AS') AND month BETWEEN 1 AND 12
GROUP BY 1, 2
"""

CITY_RANK_BY_MEAN_RENT_SQL = """
WITH m AS (
  SELECT city_name, avg(CASE WHEN isnan(avg_rent_cad) THEN NULL ELSE avg_rent_cad END) AS mean_rent
  FROM rent_survey GROUP BY 1
)
SELECT city_name, mean_rent, CAST(dense_rank() OVER (ORDER BY mean_rent DESC NULLS LAST) AS INTEGER) AS rank FROM m
"""

SURVEY_DESCRIBE_SQL = """
WITH v AS (
  SELECT 'population' AS column_name, CAST(population AS DOUBLE) AS x FROM rent_survey
  UNION ALL SELECT 'latitude', latitude FROM rent_survey
  UNION ALL SELECT 'longitude', longitude FROM rent_survey
  UNION ALL SELECT 'year', CAST(year AS DOUBLE) FROM rent_survey
  UNION ALL SELECT 'month', CAST(month AS DOUBLE) FROM rent_survey
  UNION ALL SELECT 'avg_rent_cad', avg_rent_cad FROM rent_survey
  UNION ALL SELECT 'vacancy_rate', vacancy_rate FROM rent_survey
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY 1
"""
