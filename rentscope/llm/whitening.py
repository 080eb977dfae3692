"""Whiten embeddings on a grid: uncorrelated components of equal variance.

Vectors are given as whole numbers, so that repeated ones are equal. They are
counted first; each distinct vector then enters the covariance once, weighted
by its copies, and is whitened once. The results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import written

#: A vector that more than one row in so many holds is joined in as many slices; there are fewer of those.
HOT_SHARE = 1000
SLICES = 32

WHITENED = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def on_grid(vector: Column, steps: int = 1024) -> Column:
    """The vector's entries in whole steps, ``steps`` to the unit; NULL and non-finite entries become NULL."""

    def whole(entry: Column) -> Column:
        entry = entry.cast("double")
        return F.when(F.abs(entry) < float("inf"), F.floor(entry * steps))  # false for infinite entries, NaN counts as larger

    return F.transform(vector, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _center(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each of their entries."""
    entries = distinct.select("copies", F.posexplode("x").alias("at", "entry"))
    sums = entries.groupBy("at").agg(F.sum("copies").alias("n"), F.sum(F.col("entry").cast("decimal(38,0)") * F.col("copies")).alias("total"))
    rows = sorted(sums.collect())  # one row per dimension
    return rows[0].n, np.array([int(row.total) for row in rows], dtype=object)


def _covariance(distinct: DataFrame, n: int, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Covariance of all vectors; each task multiplies its centred vectors, and each matrix row is added up on its own."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(base), len(base)))
        for batch in batches:
            centred = (_matrix(batch.column("x")) - base) - rest
            total += (centred * batch.column("copies").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(base)), pa.int32()), pa.array(list(total))], ["row", "products"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": part["row"].iloc[:1], "products": [np.sum(np.stack(part["products"]), axis=0)]})

    schema = "row int, products array<double>"
    rows = distinct.select("x", "copies").mapInArrow(products, schema).groupBy("row").applyInPandas(add, schema).collect()
    return np.array([row.products for row in sorted(rows)]) / n


def _identity_error(whitened: DataFrame, n: int, size: int) -> float | None:
    """Largest entry of the whitened vectors' covariance minus the identity, without its sign."""
    if size == 0:
        return None
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    w, copies = F.col("whitened"), F.col("copies")
    means = [F.sum(w[i] * copies) / n for i in range(size)]
    products = [F.sum(w[i] * w[j] * copies) / n for i, j in pairs]
    row = whitened.agg(*means, *products).first()
    return max(abs(row[size + k] - row[i] * row[j] - (i == j)) for k, (i, j) in enumerate(pairs))


def whiten(rows: DataFrame, row_id: str, vector: str, components: int = 8) -> DataFrame:
    """One row per vector and leading component, up to ``components``.

    ``vector`` is an array of whole numbers. ``whitened`` is the centred vector
    along the component, divided by the component's standard deviation;
    components are numbered from 1 by falling variance, of which ``explained``
    is the share. ``n`` is the number of vectors, ``deviation`` the exact sum of
    the squares of ``n`` times each entry minus the entry's total, and
    ``identity_error`` tells how far the covariance of the results is from the
    identity.

    Rows are left out whose vector is NULL or empty, holds a NULL, or has
    another length than most (of equally frequent lengths, the largest is
    kept). Repeated rows count as often as they stand there. A component
    without variance has NULL in ``whitened``. An empty table gives an empty
    one. Other columns are ignored.
    """
    rows = rows.select(F.col(row_id).alias("row_id"), F.col(vector).cast("array<bigint>").alias("x"))
    rows = rows.where((F.size("x") > 0) & ~F.exists("x", F.isnull)).withColumn("code", F.xxhash64("x"))
    distinct = written(rows.groupBy("code", "x").agg(F.count("*").alias("copies")), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], f"`{row_id}` {rows.schema['row_id'].dataType.simpleString()}, {WHITENED}")
    distinct = distinct.where(F.size("x") == usual["size"])

    n, sums = _center(distinct)
    base = np.array([int(total) // n for total in sums], dtype=np.int64)
    over = sums - n * base.astype(object)  # what the rounded means leave, exactly
    rest = np.array([int(part) / n for part in over])
    covariance = _covariance(distinct, n, base, rest)
    variances, axes = np.linalg.eigh(covariance)
    size = min(components, len(base))
    variances, axes = variances[::-1][:size], axes[:, ::-1][:, :size]
    total = float(np.trace(covariance))
    varied = variances > len(base) * np.finfo(float).eps * total
    scaled = axes[:, varied] / np.sqrt(variances[varied])
    over_squares = sum(int(part) ** 2 for part in over)
    whitened_type = pa.list_(pa.float64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) - base
            whitened = np.full((len(x), size), np.nan)
            whitened[:, varied] = (x - rest) @ scaled
            largest = int(np.abs(x).max(initial=0))
            whole = x if largest * max(largest, n) * len(base) < 2**63 else x.astype(object)
            squares, mixed = (whole * whole).sum(axis=1), whole @ over.astype(whole.dtype)
            deviation = [n * n * int(a) - 2 * n * int(b) + over_squares for a, b in zip(squares, mixed)]
            columns = [*(batch.column(name) for name in ("code", "x", "copies")), pa.array([str(value) for value in deviation]), pa.array(list(whitened), whitened_type)]
            yield pa.RecordBatch.from_arrays(columns, ["code", "x", "copies", "deviation", "whitened"])

    schema = "code bigint, x array<bigint>, copies bigint, deviation string, whitened array<double>"
    whitened = written(distinct.select("code", "x", "copies").mapInArrow(project, schema), "whitened-vectors")
    error = _identity_error(whitened, n, int(varied.sum()))

    joined = _joined_back(rows, whitened, n)
    shares = F.array(*(F.lit(float(v) / total if total else None).cast("double") for v in variances))
    out = joined.select("row_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return out.select(
        F.col("row_id").alias(row_id), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def _joined_back(rows: DataFrame, whitened: DataFrame, n: int) -> DataFrame:
    """Join each row to its vector's result; the rows of a very common vector are dealt into slices."""
    hot = F.broadcast(whitened.where(F.col("copies") * HOT_SHARE > n).select("code", F.lit(SLICES).alias("slices")).distinct())
    slices = F.coalesce("slices", F.lit(1))
    rows = rows.join(hot, "code", "left").withColumn("slice", F.pmod(F.xxhash64("row_id"), slices))
    whitened = whitened.join(hot, "code", "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices.cast("bigint") - 1)))
    return rows.select("row_id", "code", "x", "slice").join(whitened.select("code", "x", "slice", "deviation", "whitened"), ["code", "x", "slice"])
