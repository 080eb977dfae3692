"""Whitening against numpy on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm import whitening

SCHEMA = "vec_id bigint, x array<bigint>, code string, n string"


def vectors():
    random = np.random.default_rng(2)
    made = random.integers(-500, 500, (60, 5)) @ random.integers(-3, 4, (5, 5)) + 100_000
    made = np.concatenate([made, np.repeat(made[:1], 40, axis=0), made[5:9]])  # copies, one of them hot
    return {i: [int(v) for v in row] for i, row in enumerate(made)}


def test_matches_numpy(spark):
    good = vectors()
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5]), (903, [1, 2])]
    rows = [(i, x, "a", "b") for i, x in [*good.items(), *odd]]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "x", components=3).collect()
    x = np.array(list(good.values()))
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(got) == 3 * n
    for component in (1, 2, 3):
        rows = {r.vec_id: r for r in got if r.component == component}
        assert {r.n for r in rows.values()} == {n}
        assert {i: int(r.deviation) for i, r in rows.items()} == {i: int(((n * x[i] - sums) ** 2).sum()) for i in good}
        ours = np.array([rows[i].whitened for i in good])
        plain = centred @ axes[:, component - 1] / np.sqrt(variances[component - 1])
        assert np.abs(ours * np.sign(ours @ plain) - plain).max() < 1e-9
        assert rows[0].explained == pytest.approx(variances[component - 1] / variances.sum())
        assert rows[0].identity_error < 1e-9


def test_deviation_beyond_a_long(spark):
    rows = [(1, [2**40, 0]), (2, [-(2**40), 3])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, x array<bigint>"), "vec_id", "x")
    assert {int(r.deviation) for r in got.collect()} == {2**82 + 9}


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [7, 7]), (2, [7, 7])], "vec_id bigint, x array<bigint>")
    got = whitening.whiten(same, "vec_id", "x").collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in got] == [(None, 0, None)] * 4
    empty = whitening.whiten(same.limit(0), "vec_id", "x")
    assert empty.isEmpty() and empty.columns == whitening.whiten(same, "vec_id", "x").columns


def test_entries_on_the_grid(spark):
    row = spark.createDataFrame([([0.5, -0.0001, float("nan"), float("inf"), None],)], "v array<float>")
    assert row.select(whitening.on_grid(F.col("v"))).first()[0] == [512, -1, None, None, None]
