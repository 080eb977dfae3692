import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from rentscope.functions import distributions as D
from rentscope.functions.rounding import decimal_mean, round_half_even


def test_pandas_rounding(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,), (0.545,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 2.68, 1.01, 0.55]


def test_decimal_mean_is_exact(spark):
    rows = [("0.01",)] * 10000 + [("0.00",)] * 10001
    df = spark.createDataFrame(rows, "x string").select(F.col("x").cast("decimal(10,2)").alias("x"))
    assert str(df.agg(decimal_mean(F.col("x"), 10, 2)).first()[0]) == "0.00"


def test_tail_probabilities(spark):
    df = spark.createDataFrame([(3.0, 4, 2.0)], "t double, df int, z double")
    row = df.select(
        D.t_two_sided_p(F.col("t"), F.col("df")).alias("p"),
        D.normal_cdf(F.col("z")).alias("phi"),
        D.chi2_sf_1df(F.col("z") * F.col("z")).alias("chi"),
    ).first()
    assert row.p == pytest.approx(0.039942, abs=1e-6)
    assert row.phi == pytest.approx(NormalDist().cdf(2.0), rel=1e-12)
    assert row.chi == pytest.approx(math.erfc(2.0 / math.sqrt(2)), rel=1e-12)


def _cornish_fisher(d, x=1.959963984540054):
    g = [(x**3 + x) / 4, (5 * x**5 + 16 * x**3 + 3 * x) / 96, (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384,
         (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160]
    return x + sum(gi / d ** (i + 1) for i, gi in enumerate(g))


@pytest.mark.parametrize(
    "df_,expected",
    [(1, 12.706204736), (4, 2.776445105), (9, 2.262157163), (335, _cornish_fisher(335)), (2755, _cornish_fisher(2755))],
)
def test_t_quantile(spark, df_, expected):
    df = spark.createDataFrame([(df_,)], "d bigint")
    q = D.with_t_quantile(df, "q", "d", 0.025).first().q
    assert q == pytest.approx(expected, rel=2e-6)


def test_effect_labels(spark):
    df = spark.createDataFrame([(0.1,), (-0.3,), (0.58,), (None,)], "x double")
    assert [r[0] for r in df.select(D.effect_label(F.col("x"))).collect()] == ["Small", "Medium", "Large", None]
