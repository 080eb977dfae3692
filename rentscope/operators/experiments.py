"""A/B test statistics for many experiments (or segments) in one Spark job.

The data is scanned once per summary: a partial aggregate per (group, arm)
gives counts, conversions and the moments of the metric. Everything else
(contingency tables, chi-square with Yates' correction, pooled t-test, Cohen's
h and d, Wilson and Wald intervals, lifts, the ship decision) is a column
expression over the one-row-per-group result. Arm ``A`` is the control and
``B`` the treatment. A degenerate group (missing arm, empty cell, zero
variance) gets NULL statistics without affecting the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions import distributions as D
from rentscope.functions.rounding import nan_to_null

CONTROL, TREATMENT = "A", "B"
# Half-width multiplier the lift intervals use (a rounded normal quantile).
WALD_Z = 1.96


def exposure_units(exposures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each distinct exposure once, arms exactly 'A' or 'B', NaN metric as NULL.

    Re-sent copies are identical rows, so one row per ``exposure_id`` is kept.
    The columns are pruned before the de-duplicating shuffle, which is keyed
    by ``exposure_id`` and so spreads a hot experiment over all tasks.
    """
    cols = ["exposure_id", "experiment_id", "user_id", "arm", "converted", "time_on_page", *keep]
    cols = list(dict.fromkeys(cols))
    return (
        exposures.select(*cols)
        .where(F.col("arm").isin(CONTROL, TREATMENT))
        .dropDuplicates(["exposure_id"])
        .withColumn("time_on_page", nan_to_null(F.col("time_on_page")))
    )


def arm_summary(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and arm: units, conversion counts, and metric moments."""
    conv = F.col("converted")
    m = F.col("time_on_page")
    return units.groupBy(*by, "arm").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(conv).alias("users"),
        F.count_if(conv == 1).alias("conversions"),
        F.count(m).alias("n"),
        F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("std"),
    )


def by_arm_wide(summary: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per group with ``<col>_a`` and ``<col>_b`` (NULL when the arm is absent)."""
    aggs = []
    for c in cols:
        for arm in (CONTROL, TREATMENT):
            aggs.append(F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{c}_{arm.lower()}"))
    return summary.groupBy(*by).agg(*aggs)


def conversion_rate() -> Column:
    return F.try_divide(F.col("conversions").cast("double"), F.col("users").cast("double"))


def contingency(wide: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds observed and expected 2x2 counts (arms by converted 1/0) to the wide rows."""
    a1 = F.coalesce(F.col("conversions_a"), F.lit(0)).cast("bigint")
    b1 = F.coalesce(F.col("conversions_b"), F.lit(0)).cast("bigint")
    a0 = (F.coalesce(F.col("users_a"), F.lit(0)) - a1).cast("bigint")
    b0 = (F.coalesce(F.col("users_b"), F.lit(0)) - b1).cast("bigint")
    t = wide.select("*", a1.alias("a_converted"), a0.alias("a_not"), b1.alias("b_converted"), b0.alias("b_not"))
    n = (F.col("a_converted") + F.col("a_not") + F.col("b_converted") + F.col("b_not")).cast("double")
    ra = (F.col("a_converted") + F.col("a_not")).cast("double")  # products of counts would overflow
    rb = (F.col("b_converted") + F.col("b_not")).cast("double")
    c1 = F.col("a_converted") + F.col("b_converted")
    c0 = F.col("a_not") + F.col("b_not")
    return t.select(
        "*",
        F.try_divide(ra * c1, n).alias("exp_a_converted"),
        F.try_divide(ra * c0, n).alias("exp_a_not"),
        F.try_divide(rb * c1, n).alias("exp_b_converted"),
        F.try_divide(rb * c0, n).alias("exp_b_not"),
    )


def chi_square(table: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Chi-square with Yates' continuity correction; NULL when an expected count is 0."""
    cells = [("a_converted", "exp_a_converted"), ("a_not", "exp_a_not"), ("b_converted", "exp_b_converted"), ("b_not", "exp_b_not")]
    ok = F.lit(True)
    stat = F.lit(0.0)
    for o, e in cells:
        ok = ok & (F.col(e) > 0)
        dev = F.greatest(F.abs(F.col(o) - F.col(e)) - F.lit(0.5), F.lit(0.0))
        stat = stat + F.try_divide(dev * dev, F.col(e))
    chi2 = F.when(ok, stat)
    out = table.select("*", chi2.alias("chi2"), F.lit(1).alias("dof"))
    out = out.withColumn("p_value", D.chi2_sf_1df(F.col("chi2")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def pooled_sd() -> Column:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    sa, sb = F.coalesce(F.col("std_a"), F.lit(0.0)), F.coalesce(F.col("std_b"), F.lit(0.0))
    sp2 = F.try_divide((na - 1) * sa * sa + (nb - 1) * sb * sb, na + nb - 2)
    return F.sqrt(sp2)


def t_test(wide: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled-variance Student t-test; t has the sign of A minus B."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    df_ = (F.col("n_a") + F.col("n_b") - 2).cast("bigint")
    sp = pooled_sd()
    valid = F.col("n_a").isNotNull() & F.col("n_b").isNotNull() & (df_ >= 1) & (sp > 0)
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / (sp * F.sqrt(F.lit(1.0) / na + F.lit(1.0) / nb)))
    out = wide.select("*", t.alias("t"), F.when(F.col("n_a").isNotNull() & F.col("n_b").isNotNull(), df_).alias("df"))
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), D.t_two_sided_p(F.col("t"), F.col("df"))))
    return out.withColumn("reject", F.col("p_value") < alpha)


def cohens_h() -> Column:
    pa = F.try_divide(F.col("conversions_a").cast("double"), F.col("users_a").cast("double"))
    pb = F.try_divide(F.col("conversions_b").cast("double"), F.col("users_b").cast("double"))
    return F.lit(2.0) * (F.asin(F.sqrt(pb)) - F.asin(F.sqrt(pa)))


def cohens_d() -> Column:
    sp = pooled_sd()
    ok = F.col("n_a").isNotNull() & F.col("n_b").isNotNull() & ((F.col("n_a") + F.col("n_b")) >= 3) & (sp > 0)
    return F.when(ok, (F.col("mean_b") - F.col("mean_a")) / sp)


def wilson(rate: Column, n: Column, z: float = D.Z_975) -> tuple[Column, Column]:
    """Wilson score interval of a proportion; NULL without observations."""
    nn = F.nullif(n.cast("double"), F.lit(0.0))
    z2 = F.lit(z * z)
    centre = rate + z2 / (F.lit(2.0) * nn)
    half = F.lit(z) * F.sqrt(rate * (F.lit(1.0) - rate) / nn + z2 / (F.lit(4.0) * nn * nn))
    denom = F.lit(1.0) + z2 / nn
    return (centre - half) / denom, (centre + half) / denom


def conversion_lift() -> tuple[Column, Column, Column, Column]:
    """Absolute lift B - A with the unpooled Wald half-width, and relative lift."""
    na, nb = (F.nullif(F.col(c).cast("double"), F.lit(0.0)) for c in ("users_a", "users_b"))
    pa = F.try_divide(F.col("conversions_a").cast("double"), na)
    pb = F.try_divide(F.col("conversions_b").cast("double"), nb)
    lift = pb - pa
    half = F.lit(WALD_Z) * F.sqrt(pa * (1 - pa) / na + pb * (1 - pb) / nb)
    rel = F.when(pa != 0, lift / pa)
    return lift, lift - half, lift + half, rel


def mean_lift() -> tuple[Column, Column, Column, Column]:
    """Mean difference B - A with the unpooled normal half-width, and relative lift."""
    na, nb = (F.nullif(F.col(c).cast("double"), F.lit(0.0)) for c in ("n_a", "n_b"))
    sa = F.coalesce(F.col("std_a"), F.lit(0.0))
    sb = F.coalesce(F.col("std_b"), F.lit(0.0))
    diff = F.col("mean_b") - F.col("mean_a")
    half = F.lit(WALD_Z) * F.sqrt(sa * sa / na + sb * sb / nb)
    rel = F.when(F.col("mean_a") != 0, diff / F.col("mean_a"))
    return diff, diff - half, diff + half, rel


def sample_size(wide: DataFrame, by: Sequence[str], mde: float = 0.05, power_z: float = D.Z_80, alpha_z: float = D.Z_975) -> DataFrame:
    """Users per arm to detect an absolute lift ``mde`` over the control rate."""
    base = F.try_divide(F.col("conversions_a").cast("double"), F.col("users_a").cast("double"))
    target = base + F.lit(mde)
    ok = base.isNotNull() & (target <= 1)
    h = F.lit(2.0) * (F.asin(F.sqrt(target)) - F.asin(F.sqrt(base)))
    n_raw = F.lit(2.0) * F.pow(F.lit(alpha_z + power_z) / h, 2)
    return wide.select(
        *by,
        F.when(ok, base).alias("baseline_rate"),
        F.when(ok, target).alias("target_rate"),
        F.when(ok, h).alias("cohens_h"),
        F.when(ok, n_raw).alias("n_raw"),
    ).select(
        "*",
        F.floor("n_raw").cast("bigint").alias("n_per_arm"),
        F.ceil("n_raw").cast("bigint").alias("n_per_arm_ceil"),
        (F.floor("n_raw") * 2).cast("bigint").alias("n_total"),
    )


def two_tailed_power(h: Column, n: Column, z: float = D.Z_975) -> Column:
    s = F.abs(h) * F.sqrt(n / F.lit(2.0))
    return D.normal_cdf(s - F.lit(z)) + D.normal_cdf(-s - F.lit(z))


def solve_power(sizes: DataFrame, by: Sequence[str], power: float = 0.80, steps: int = 8, z: float = D.Z_975) -> DataFrame:
    """Per-arm n at which the two-tailed power equals ``power`` (Newton on n).

    Starts from the one-tailed closed form; each step is its own projection.
    """
    df = sizes.select(*by, "cohens_h", F.col("n_raw").alias("__n"))
    for _ in range(steps):
        n = F.col("__n")
        s = F.abs(F.col("cohens_h")) * F.sqrt(n / F.lit(2.0))
        deriv = (D.normal_pdf(s - F.lit(z)) - D.normal_pdf(-s - F.lit(z))) * F.abs(F.col("cohens_h")) / (F.lit(4.0) * F.sqrt(n / F.lit(2.0)))
        df = df.withColumn("__n", n - (two_tailed_power(F.col("cohens_h"), n, z) - F.lit(power)) / deriv)
    return df.select(*by, "cohens_h", F.col("__n").alias("n_solved"), two_tailed_power(F.col("cohens_h"), F.col("__n"), z).alias("achieved_power"))


READOUT_COLUMNS = [
    "metric", "control", "treatment", "abs_lift", "rel_lift", "ci_low", "ci_high",
    "p_value", "effect_size", "effect_label", "significant", "recommendation",
]


def readout(wide: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Decision table: two rows per group (conversion, time_on_page) and a ship call.

    Ship only when both metrics improve significantly and the conversion
    interval lies above zero.
    """
    # One lineage: every statistic is a column added to the same wide rows, so
    # the exposure log is scanned and de-duplicated once.
    both = chi_square(contingency(wide, by), by, alpha).withColumnRenamed("p_value", "p_conv").drop("reject", "t")
    both = t_test(both, by, alpha).withColumnRenamed("p_value", "p_time")
    c_lift, c_lo, c_hi, c_rel = conversion_lift()
    m_lift, m_lo, m_hi, m_rel = mean_lift()
    h = cohens_h()
    d = cohens_d()
    arm_ok = F.col("users_a").isNotNull() & F.col("users_b").isNotNull()
    metric_ok = F.col("n_a").isNotNull() & F.col("n_b").isNotNull()
    rate_a = F.try_divide(F.col("conversions_a").cast("double"), F.col("users_a").cast("double"))
    rate_b = F.try_divide(F.col("conversions_b").cast("double"), F.col("users_b").cast("double"))
    conv = F.struct(
        F.lit("conversion").alias("metric"), rate_a.alias("control"), rate_b.alias("treatment"),
        F.when(arm_ok, c_lift).alias("abs_lift"), F.when(arm_ok, c_rel).alias("rel_lift"),
        F.when(arm_ok, c_lo).alias("ci_low"), F.when(arm_ok, c_hi).alias("ci_high"),
        F.col("p_conv").alias("p_value"), F.when(arm_ok, h).alias("effect_size"),
    )
    time = F.struct(
        F.lit("time_on_page").alias("metric"), F.col("mean_a").alias("control"), F.col("mean_b").alias("treatment"),
        F.when(metric_ok, m_lift).alias("abs_lift"), F.when(metric_ok, m_rel).alias("rel_lift"),
        F.when(metric_ok, m_lo).alias("ci_low"), F.when(metric_ok, m_hi).alias("ci_high"),
        F.col("p_time").alias("p_value"), d.alias("effect_size"),
    )
    conv_good = (F.col("_c.abs_lift") > 0) & (F.col("_c.p_value") < alpha) & (F.col("_c.ci_low") > 0)
    time_good = (F.col("_t.abs_lift") > 0) & (F.col("_t.p_value") < alpha)
    ship = F.when(F.coalesce(conv_good & time_good, F.lit(False)), F.lit("SHIP")).otherwise(F.lit("DO NOT SHIP"))
    rows = both.select(*by, conv.alias("_c"), time.alias("_t")).select(
        *by, ship.alias("recommendation"), F.explode(F.array("_c", "_t")).alias("r")
    )
    return rows.select(
        *by, "r.metric", "r.control", "r.treatment", "r.abs_lift", "r.rel_lift", "r.ci_low", "r.ci_high",
        "r.p_value", "r.effect_size",
        D.effect_label(F.col("r.effect_size")).alias("effect_label"),
        (F.col("r.p_value") < alpha).alias("significant"),
        "recommendation",
    )
