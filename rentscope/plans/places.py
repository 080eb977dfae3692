"""Places of the monthly survey: their geography, their population over time, and both rent sources compared."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentscope.functions.rounding import nan_to_null
from rentscope.plans.rent_star import validated_mart
from rentscope.session import read_table

PLACE = ["city_name", "province", "province_code", "latitude", "longitude"]
RENT_KEY = ["city_name", "province_code", "unit_type", "year"]


@F.pandas_udf(StringType())
def folded(text: pd.Series) -> pd.Series:
    """Lower case without accents or surplus white space."""

    def fold(value: str | None) -> str | None:
        if value is None:
            return None
        letters = unicodedata.normalize("NFD", value.lower())
        return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())

    return text.map(fold)


def resolve_places(survey: DataFrame, geographies: DataFrame) -> DataFrame:
    """The geography of each distinct survey place, found by folded city and province.

    Of several candidates the one at the survey's own coordinates is taken;
    if that leaves none or several, the place is ambiguous. Names are folded
    once per distinct place, not per survey row.
    """
    key = [folded("city_name").alias("city_key"), folded("province").alias("province_key")]
    places = survey.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("survey_rows")).select("*", *key)
    known = geographies.select(
        *key, F.struct("geo_id", F.col("city_name").alias("name"), F.col("province_code").alias("code"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("geo")
    )
    here = (F.col("geo.lat") == F.col("latitude")) & (F.col("geo.lon") == F.col("longitude"))
    found = places.join(known, ["city_key", "province_key"], "left").groupBy(*PLACE, "survey_rows").agg(
        F.count("geo").alias("candidates"), F.count_if(here).alias("near"), F.max("geo").alias("any"), F.max(F.when(here, F.col("geo"))).alias("nearest")
    )
    geo = F.when(F.col("candidates") == 1, F.col("any")).when(F.col("near") == 1, F.col("nearest"))
    as_written = (F.col("geo.name") == F.col("city_name")) & (F.col("geo.code") == F.col("province_code"))
    match = (
        F.when(F.col("candidates") == 0, "none").when(F.col("geo").isNull(), "ambiguous").when(as_written, "exact").otherwise("repaired")
    )
    return found.withColumn("geo", geo).select(*PLACE, F.col("geo.geo_id").alias("geo_id"), match.alias("match"), "candidates", "survey_rows")


def survey_place_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey place: its geography, also where spelling or province code defeat an exact lookup."""
    return resolve_places(read_table(spark, data_dir, "rent_survey"), read_table(spark, data_dir, "geographies"))


def population_history(survey: DataFrame) -> DataFrame:
    """Per place, one row for each run of months with the same population, with the time it was valid.

    Months in which a place shows several populations are left out. A place has
    at most one row per calendar month when its runs are found.
    """
    months = survey.where(F.col("month").between(1, 12)).groupBy(*PLACE, F.make_date("year", "month", F.lit(1)).alias("at")).agg(
        F.min("population").alias("population"), F.max("population").alias("highest"), F.count("population").alias("present"), F.count(F.lit(1)).alias("rows")
    )
    agreed = (F.col("present") == 0) | ((F.col("present") == F.col("rows")) & (F.col("population") == F.col("highest")))
    in_order = Window.partitionBy(*PLACE).orderBy("at")
    starts = (F.row_number().over(in_order) == 1) | ~F.col("population").eqNullSafe(F.lag("population").over(in_order))
    runs = months.where(agreed).withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    spans = runs.groupBy(*PLACE, "run").agg(F.max("population").alias("population"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("months"))
    following = F.lead("valid_from").over(Window.partitionBy(*PLACE).orderBy("valid_from"))
    return spans.withColumn("valid_to", following).select(
        *PLACE, "population", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "months"
    )


def city_population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surveyed place's population with the months for which it was valid."""
    return population_history(read_table(spark, data_dir, "rent_survey"))


def compare_rents(feed: DataFrame, survey: DataFrame) -> DataFrame:
    """Annual feed rents beside the survey's yearly means, with rows that only one source has.

    ``feed`` has ``city_name, province_code, unit_type, year, feed_rent``.
    Repeated survey rows count once; missing rents are skipped.
    """
    rent = nan_to_null(F.col("avg_rent_cad"))
    yearly = survey.where(F.col("month").between(1, 12)).dropDuplicates().withColumnRenamed("property_type", "unit_type").groupBy(*RENT_KEY).agg(
        F.avg(rent).alias("survey_rent"), F.size(F.collect_set(F.when(rent.isNotNull(), F.col("month")))).cast("bigint").alias("survey_months")
    )
    both = feed.withColumn("in_feed", F.lit(True)).join(yearly.withColumn("in_survey", F.lit(True)), RENT_KEY, "full")
    source = F.when(F.col("in_feed") & F.col("in_survey"), "both").when(F.col("in_feed"), "feed").otherwise("survey")
    diff = F.col("survey_rent") - F.col("feed_rent")
    return both.select(
        *RENT_KEY, source.alias("source"), "feed_rent", "survey_rent", F.coalesce("survey_months", F.lit(0)).cast("bigint").alias("survey_months"),
        diff.alias("diff"), (F.try_divide(diff, F.col("feed_rent")) * 100).alias("diff_pct"),
    )


def rent_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, unit type and year: the annual feed's rent against the monthly survey's."""
    feed = validated_mart(spark, data_dir).select(
        "city_name", "province_code", F.col("type_name").alias("unit_type"), "year", F.col("avg_rent_cad").alias("feed_rent")
    )
    return compare_rents(feed, read_table(spark, data_dir, "rent_survey"))
