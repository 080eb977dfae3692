"""Surrogate keys and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import shared_dir


def with_dense_ids(df: DataFrame, id_col: str, key: Sequence[str] | None = None) -> DataFrame:
    """Number rows ``1..n`` in the order of ``key``, by default all columns, without gaps.

    Equal inputs get equal ids, however they are partitioned, if ``key`` is
    unique. The sorted rows are stored in the shared folder first: a row's id is
    its place in its part plus the rows of the parts before it, and parts that
    were computed anew could begin elsewhere. Spark sizes the parts, so there is
    no limit on how many tasks share the work.
    """
    shared_dir(df.sparkSession)  # makes sure that there is a place for the checkpoint
    rows = df.orderBy(*(F.col(c).asc_nulls_first() for c in key or df.columns)).checkpoint()
    # The upper bits of Spark's row numbers count the parts, the lower 33 the rows of each.
    number = F.monotonically_increasing_id()
    rows = rows.select("*", F.shiftright(number, 33).alias("__part"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("__row"))
    counts = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__before"))
    numbered = rows.join(F.broadcast(before), "__part")
    return numbered.withColumn(id_col, F.col("__before") + F.col("__row") + 1).drop("__part", "__row", "__before")


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of ``value``, 1 for the largest, NULL values last.

    Meant for summaries with one row per place or month: one ordered window
    ranks them, and the values are computed once.
    """
    return df.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.col(value).desc_nulls_last())))
