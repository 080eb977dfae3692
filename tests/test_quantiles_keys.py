import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentscope.operators import quantiles
from rentscope.operators.keys import dense_rank_desc, with_dense_ids
from rentscope.operators.quantiles import approx_quantiles, exact_quantiles


def _data(spark, seed=3, n=6000):
    rng = np.random.default_rng(seed)
    g = rng.integers(0, 4, n)
    v = rng.normal(100, 25, n).round(2)
    v[g == 1] = rng.exponential(1, (g == 1).sum()) ** 8
    v[g == 2] = 5.0
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf.loc[::97, "v"] = np.nan
    pdf = pd.concat([pdf, pd.DataFrame({"g": [9], "v": [42.0]})], ignore_index=True)
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("most_held", [10_000, 1_000, 100])
def test_exact_quantiles_match_numpy(spark, monkeypatch, most_held):
    monkeypatch.setattr(quantiles, "MOST_HELD", most_held)  # small, so that brackets are narrowed first
    pdf, df = _data(spark)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, ["g"], "v", probs).toPandas().set_index("g").sort_index()
    exp = pdf.dropna().groupby("g")["v"].quantile(probs).unstack().sort_index()
    assert np.array_equal(got[[f"q{i}" for i in range(len(probs))]].to_numpy(), exp.to_numpy())
    assert got.n.tolist() == pdf.dropna().groupby("g").size().sort_index().tolist()


def test_approx_quantiles_rank_bound(spark):
    pdf, df = _data(spark)
    got = approx_quantiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(pdf[pdf.g == r.g].v.dropna().to_numpy())
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            ranks = np.nonzero(vals == r[col])[0] + 1
            target = np.ceil(q * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n


def test_exact_quantiles_over_all_magnitudes(spark):
    values = [sign * 10.0**e for e in range(-300, 301, 3) for sign in (-1, 1)] + [0.0] * 5 + [1.0 + i * 2.0**-50 for i in range(300)]
    probs = [i / (len(values) - 1) for i in range(0, len(values), 37)]
    got = exact_quantiles(spark.createDataFrame([(1, v) for v in values], "g int, v double"), ["g"], "v", probs).first()
    assert list(got[2:]) == pytest.approx(sorted(values)[::37], rel=1e-12)


def test_dense_ids_do_not_depend_on_partitions(spark):
    df = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), (F.col("id") * 2).alias("v"))
    ids = [{r.v: r.rid for r in with_dense_ids(df.repartition(n), "rid", ["k"]).collect()} for n in (1, 7)]
    assert ids[0] == ids[1] and sorted(ids[0].values()) == list(range(1, 2001))


def test_dense_rank_nulls_last(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", None), ("c", 5.0), ("d", 7.0), ("e", 1.0)], "k string, m double")
    got = {r.k: r["rank"] for r in dense_rank_desc(df, "m").collect()}
    assert got == {"d": 1, "a": 2, "c": 2, "e": 3, "b": 4}


def test_quartiles_of_small_groups_share_ranks(spark):
    rows = [(size, float(value * value)) for size in range(1, 12) for value in range(size)]
    got = exact_quantiles(spark.createDataFrame(rows, "size int, v double"), ["size"], "v", [0.25, 0.5, 0.75]).collect()
    for row in got:
        assert tuple(row)[2:] == pytest.approx(tuple(np.quantile([v for size, v in rows if size == row.size], [0.25, 0.5, 0.75])))
    assert len(got) == 11


def test_quantiles_of_several_columns(spark):
    random = np.random.default_rng(6)
    pdf = pd.DataFrame({"a": random.normal(size=3000), "b": random.integers(0, 3, 3000), "c": [None] * 3000})
    row = quantiles.exact_quantiles_of(spark.createDataFrame(pdf, "a double, b int, c double"), [], list("abc"), [0.1, 0.5], ["low", "mid"]).first()
    assert [tuple(row[c]) for c in "ab"] == [pytest.approx((3000, *np.quantile(pdf[c], [0.1, 0.5]))) for c in "ab"]
    assert tuple(row.c) == (0, None, None)
