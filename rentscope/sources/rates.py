"""Landed daily-rate responses -> one dated rate per day, and annual means.

Each request key (``SERIES/YEAR``) may have been fetched several times; only
the latest fetch counts. A bad current response or a value that is not a
number fails the job: the failure is an expression (``raise_error``) inside
the plan, so any action on the result fails rather than returning partial
rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from rentscope.functions.rounding import round_half_even

RATE_BODY = StructType([StructField("observations", ArrayType(MapType(StringType(), StringType())))])

#: A decimal number; casts to double also take type suffixes such as ``1.5d``.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the largest ``order`` tuple per ``key`` (partial aggregate)."""
    cols = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__{c}") for c in cols])).alias("__b"))
    return best.select(*key, *[F.col(f"__b.__{c}").alias(c) for c in cols])


def series_observations(
    responses: DataFrame,
    series_id: str = "V80001",
    start: dt.date = dt.date(2005, 1, 1),
    end: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """``(date, policy_rate)`` for one series, one row per date within ``[start, end]``."""
    current = latest_per_key(
        responses.where(F.col("series_id") == series_id).select("request_key", "fetched_at", "request_id", "http_status", "body"),
        ["request_key"],
        ["fetched_at", "request_id"],
    )
    parsed = current.withColumn("obs", F.from_json("body", RATE_BODY)["observations"])
    bad_response = (F.col("http_status") != 200) | F.col("obs").isNull()
    checked = parsed.withColumn(
        "obs",
        F.when(bad_response, F.raise_error(F.concat(F.lit("bad current rate response for "), F.col("request_key")))).otherwise(F.col("obs")),
    )
    rows = checked.select("request_key", F.explode("obs").alias("o"))
    text = F.get_json_object(F.col("o")[series_id], "$.v")
    day = F.try_to_date(F.col("o")["d"], "yyyy-MM-dd")
    in_range = day.between(F.lit(start), F.lit(end))
    num = F.when(text.rlike(NUMBER), text.try_cast("double"))
    bad_value = num.isNull() | F.isnan(num) | (F.abs(num) == F.lit(float("inf")))
    # Raised in a filter, which stays in the plan also where only dates or rows are asked for.
    is_number = F.when(bad_value, F.raise_error(F.concat(F.lit("non-numeric rate on "), F.coalesce(F.col("o")["d"], F.lit("?")))).cast("boolean")).otherwise(True)
    dated = rows.select(day.alias("date"), F.col("o").alias("o")).where(in_range).where(is_number)
    return (
        dated.select("date", num.alias("policy_rate"))
        .groupBy("date")
        .agg(F.min("policy_rate").alias("policy_rate"))
    )


def annual_mean(daily: DataFrame, date: str = "date", value: str = "policy_rate", out: str = "avg_policy_rate") -> DataFrame:
    """Unweighted mean per calendar year, rounded pandas-style to 2 places."""
    return daily.groupBy(F.year(date).alias("year")).agg(round_half_even(F.avg(value), 2).alias(out))
