"""Tail probabilities and quantiles as Spark column expressions.

Spark SQL has no distribution functions, but the special functions of the
commons-math3 library bundled with Spark are reachable through ``try_reflect``
(static methods, NULL in -> NULL out). These are meant for aggregated rows
(one per segment), never for per-row work on a large table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"

# Two-sided 95% normal quantile and the 80% power quantile, to double precision.
Z_975 = 1.959963984540054
Z_80 = 0.8416212335729143


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return _call(_ERF, "erfc", x)


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * erfc(-x / F.lit(math.sqrt(2.0)))


def normal_pdf(x: Column) -> Column:
    return F.exp(-x * x / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta function I_x(a, b)."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def log_gamma(x: Column) -> Column:
    return _call(_GAMMA, "logGamma", x)


def chi2_sf_1df(stat: Column) -> Column:
    """Upper tail of chi-square with one degree of freedom."""
    return erfc(F.sqrt(stat / F.lit(2.0)))


def chi2_sf_2df(stat: Column) -> Column:
    """Upper tail of chi-square with two degrees of freedom: exp(-x/2)."""
    return F.exp(-stat / F.lit(2.0))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    d = df.cast("double")
    return regularized_beta(d / (d + t * t), d / F.lit(2.0), F.lit(0.5))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    a = d1.cast("double")
    b = d2.cast("double")
    return regularized_beta(b / (b + a * f), b / F.lit(2.0), a / F.lit(2.0))


def t_pdf(t: Column, df: Column) -> Column:
    d = df.cast("double")
    return F.exp(
        log_gamma((d + 1.0) / 2.0)
        - log_gamma(d / 2.0)
        - F.lit(0.5) * F.log(d * F.lit(math.pi))
        - (d + 1.0) / 2.0 * F.log1p(t * t / d)
    )


def t_upper_quantile_steps(tail: float) -> list:
    """Cornish-Fisher start for the upper ``tail`` quantile of Student's t.

    Returns the expansion of Abramowitz and Stegun 26.7.5 as a function of the
    degrees of freedom; callers refine it with Newton steps on the exact tail.
    """
    from statistics import NormalDist

    x = NormalDist().inv_cdf(1.0 - tail)
    g1 = (x ** 3 + x) / 4.0
    g2 = (5 * x ** 5 + 16 * x ** 3 + 3 * x) / 96.0
    g3 = (3 * x ** 7 + 19 * x ** 5 + 17 * x ** 3 - 15 * x) / 384.0
    g4 = (79 * x ** 9 + 776 * x ** 7 + 1482 * x ** 5 - 1920 * x ** 3 - 945 * x) / 92160.0
    return [x, g1, g2, g3, g4]


def with_t_quantile(df, out: str, df_col: str, tail: float = 0.025, newton_steps: int = 6):
    """Add column ``out`` = upper ``tail`` quantile of Student's t with ``df_col`` df.

    Starts from the Cornish-Fisher expansion and takes Newton steps on
    ``0.5 * I_{d/(d+t^2)}(d/2, 1/2) - tail``; each step is its own projection so
    the expression does not grow with the number of steps. Six steps reach
    double precision from one degree of freedom upwards.
    """
    x, g1, g2, g3, g4 = t_upper_quantile_steps(tail)
    d = F.col(df_col).cast("double")
    start = F.lit(x) + F.lit(g1) / d + F.lit(g2) / (d * d) + F.lit(g3) / (d * d * d) + F.lit(g4) / (d * d * d * d)
    tmp = f"__{out}_t"
    df = df.withColumn(tmp, F.when(d >= 1, start))
    for _ in range(newton_steps):
        t = F.col(tmp)
        upper = F.lit(0.5) * regularized_beta(d / (d + t * t), d / F.lit(2.0), F.lit(0.5))
        step = (upper - F.lit(tail)) / t_pdf(t, F.col(df_col))
        df = df.withColumn(tmp, F.when(t.isNotNull(), t + step))
    return df.withColumnRenamed(tmp, out)


def effect_label(size: Column, small: float = 0.2, medium: float = 0.5) -> Column:
    """'Small' below ``small``, 'Medium' below ``medium``, else 'Large', by magnitude."""
    a = F.abs(size)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < small, F.lit("Small"))
        .when(a < medium, F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )
