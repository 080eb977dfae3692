"""Profiling operators: column profiles, descriptions, value counts, box stats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from rentscope.operators.quantiles import exact_quantiles, exact_quantiles_of


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Per column (1-based position): SQL type, present and missing counts (NaN is missing)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_missing(df, f.name)).alias(f"m{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', m{i}" for i, f in enumerate(fields)
    )
    return agg.selectExpr("__rows", f"stack({len(fields)}, {rows}) as (position, column_name, data_type, null_count)").select(
        F.col("position").cast("int"), "column_name", "data_type",
        (F.col("__rows") - F.col("null_count")).alias("non_null"), F.col("null_count").cast("bigint"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    A column with no values reports count 0 and NULL elsewhere.
    """
    found = exact_quantiles_of(
        df, [], cols, [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
        extra={"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max},
    )
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("d")) for c in cols))
    return found.select(F.explode(rows).alias("r")).select(
        "r.column_name", F.col("r.d.n").alias("count"), *(f"r.d.{name}" for name in ("mean", "std", "min", "p25", "p50", "p75", "max"))
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-NULL value of each listed column, as ``(column_name, value, rows)``."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, value)").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers (the extreme values inside the fences) and outlier counts."""
    qs = exact_quantiles(df.where(F.col(group).isNotNull()), [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col(value).cast("double")
    vals = df.select(group, F.when(~F.isnan(v), v).alias("_v")).where(F.col("_v").isNotNull() & F.col(group).isNotNull())
    fences = qs.select(group, (F.col("q1") - 1.5 * F.col("iqr")).alias("lf"), (F.col("q3") + 1.5 * F.col("iqr")).alias("uf"))
    whiskers = (
        vals.join(fences, group)
        .groupBy(group)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("lf"), F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(F.col("_v") <= F.col("uf"), F.col("_v"))).alias("upper_whisker"),
        )
    )
    counted = (
        vals.join(whiskers, group)
        .groupBy(group, "lower_whisker", "upper_whisker")
        .agg(F.count_if((F.col("_v") < F.col("lower_whisker")) | (F.col("_v") > F.col("upper_whisker"))).alias("outliers"))
    )
    return qs.join(counted, group).select(group, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
