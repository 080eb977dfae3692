"""Warehouse constraints checked as data: each check returns violation counts.

Parquet tables do not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so the
load runs these checks before it writes anything. A report has rows
``(table_name, rule, violations)``; a CHECK that evaluates to NULL passes, and
a key holding NULL never conflicts, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_table(
    df: DataFrame,
    table: str,
    rules: dict[str, str] | None = None,
    unique: Sequence[str] = (),
    references: dict[str, DataFrame] | None = None,
    duplicates: bool = False,
) -> DataFrame:
    """Check every rule of a table in one pass over its rows.

    ``rules`` maps names to SQL conditions that are true for offending rows.
    ``unique`` names a key; the rows beyond the first of a key count.
    ``references`` maps columns of that key to their dimension's keys (a
    table of one column); a row with a value that its dimension lacks counts once, however
    many it has. With ``duplicates``, rows that repeat another in all columns
    count too.

    Rows are counted per key first, so only distinct keys meet the dimensions.
    """
    rules = rules or {}
    broken = {f"__r{i}": F.expr(cond) for i, cond in enumerate(rules.values())}
    rows, copies = df, F.lit(1)
    if duplicates:
        rows, copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")), F.col("__copies")
    counted = rows.groupBy(*unique).agg(
        F.sum(copies).alias("__rows"), F.sum(copies - 1).alias("__repeated"),
        *(F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in broken.items()),
    )
    orphan = F.lit(False)
    for i, (column, dimension_key) in enumerate((references or {}).items()):
        known = dimension_key.toDF(f"__key{i}").where(F.col(f"__key{i}").isNotNull()).distinct()
        counted = counted.join(known, F.col(column) == F.col(f"__key{i}"), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"__key{i}").isNull())
    complete = F.lit(True)
    for column in unique:
        complete = complete & F.col(column).isNotNull()

    counts = {rule: F.col(f"__r{i}") for i, rule in enumerate(rules)}
    if unique:
        counts["unique"] = F.when(complete, F.col("__rows") - 1)
    if references:
        counts["reference"] = F.when(orphan, F.col("__rows"))
    if duplicates:
        counts["duplicate_row"] = F.col("__repeated")
    totals = counted.agg(*(F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias(rule) for rule, count in counts.items()))
    report = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in counts)))
    return totals.select(report.alias("found")).select(F.lit(table).alias("table_name"), "found.rule", "found.violations")


def duplicate_count(df: DataFrame) -> DataFrame:
    """``total_rows``, ``distinct_rows`` and ``duplicate_rows`` over all columns.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def violations_of(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def assert_no_violations(report: DataFrame) -> None:
    """Raise when any rule has violations; the report has one row per rule."""
    bad = [r for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise ValueError(f"constraint violations: {detail}")
