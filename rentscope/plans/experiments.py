"""Experiment analysis jobs over the exposure log.

Every job starts from the same units: one row per distinct exposure, arms
exactly 'A' (control) or 'B' (treatment). Per-arm summaries are one partial
aggregate; the statistics are expressions over one row per experiment.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from rentscope.functions import distributions as D
from rentscope.functions.rounding import nan_to_null
from rentscope.operators import experiments as X
from rentscope.operators.quantiles import exact_quantiles
from rentscope.session import job_dir, read_table
from rentscope.sources.sinks import export_csv, read_csv

EXP = ["experiment_id"]
# Minimum detectable absolute lift, test level and power of the sample-size plan.
MDE, ALPHA, POWER = 0.05, 0.05, 0.80
HISTOGRAM_BINS = 30
# Rows that one task of the quality report groups.
ROWS_PER_TASK = 1_000_000
# Lift for which the daily monitor is most sensitive.
MONITORED_LIFT = 0.05


def units(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return X.exposure_units(read_table(spark, data_dir, "ab_exposures"), keep)


def arm_stats(spark: SparkSession, data_dir: str, by: Sequence[str] = EXP) -> DataFrame:
    """Per group and arm: units, users with a conversion flag, conversions, metric moments."""
    s = X.arm_summary(units(spark, data_dir, keep=by), by)
    return s.withColumn("n", F.when(F.col("n") > 0, F.col("n")))


def wide_stats(spark: SparkSession, data_dir: str, by: Sequence[str] = EXP) -> DataFrame:
    return X.by_arm_wide(arm_stats(spark, data_dir, by), by, ["users", "conversions", "n", "mean", "std"])


def arm_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: units with a conversion flag, conversions and the rate."""
    s = arm_stats(spark, data_dir)
    return s.select("experiment_id", "arm", "users", "conversions", X.conversion_rate().alias("conversion_rate"))


def arm_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: count, mean, sample deviation and exact median of time on page."""
    u = units(spark, data_dir)
    # Moments ride along in the quantile operator's first pass: one scan, one de-duplication.
    out = exact_quantiles(
        u, ["experiment_id", "arm"], "time_on_page", [0.5], ["median"],
        extra={"mean": F.avg, "std": F.stddev_samp},
    )
    return out.select("experiment_id", "arm", "n", "mean", "std", "median")


CONTINGENCY_COLUMNS = ["a_converted", "a_not", "b_converted", "b_not", "exp_a_converted", "exp_a_not", "exp_b_converted", "exp_b_not"]


def conversion_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: observed and expected counts of arm by converted."""
    return X.contingency(wide_stats(spark, data_dir), EXP).select(*EXP, *CONTINGENCY_COLUMNS)


def conversion_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: chi-square of conversion against arm with Yates' correction."""
    table = X.contingency(wide_stats(spark, data_dir), EXP)
    return X.chi_square(table, EXP, ALPHA).select(*EXP, "chi2", "dof", "p_value", "reject")


def _with_metric(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("n_a").isNotNull() | F.col("n_b").isNotNull())


def metric_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: two-sided pooled-variance t-test of time on page (A minus B)."""
    return X.t_test(_with_metric(wide_stats(spark, data_dir)), EXP, ALPHA).select(*EXP, "t", "df", "p_value", "reject")


def conversion_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: Cohen's h of B against A with its size label."""
    w = wide_stats(spark, data_dir)
    return w.select("experiment_id", X.cohens_h().alias("cohens_h")).withColumn("effect_label", D.effect_label(F.col("cohens_h")))


def wilson_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: 95% Wilson interval of the conversion rate and error bars."""
    s = arm_stats(spark, data_dir).withColumn("rate", X.conversion_rate())
    lo, hi = X.wilson(F.col("rate"), F.col("users"))
    return s.select("experiment_id", "arm", "rate", lo.alias("lower"), hi.alias("upper")).select(
        "*", (F.col("rate") - F.col("lower")).alias("err_low"), (F.col("upper") - F.col("rate")).alias("err_high")
    )


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: absolute and relative lift of B over A with a Wald interval."""
    lift, lo, hi, rel = X.conversion_lift()
    return wide_stats(spark, data_dir).select("experiment_id", lift.alias("abs_lift"), lo.alias("ci_low"), hi.alias("ci_high"), rel.alias("rel_lift"))


def metric_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: Cohen's d of time on page (B minus A over the pooled deviation)."""
    w = _with_metric(wide_stats(spark, data_dir))
    return w.select("experiment_id", X.cohens_d().alias("cohens_d")).withColumn("effect_label", D.effect_label(F.col("cohens_d")))


def metric_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: mean time-on-page difference B - A with a normal interval."""
    diff, lo, hi, rel = X.mean_lift()
    w = _with_metric(wide_stats(spark, data_dir))
    return w.select("experiment_id", diff.alias("diff"), lo.alias("ci_low"), hi.alias("ci_high"), rel.alias("rel_lift"))


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: the two-metric decision table with a ship recommendation."""
    return X.readout(wide_stats(spark, data_dir), EXP, ALPHA).select(*EXP, *X.READOUT_COLUMNS)


def segment_ab_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision table for every experiment and platform segment in one job."""
    by = ["experiment_id", "segment"]
    s = X.arm_summary(units(spark, data_dir, keep=["segment"]).where(F.col("segment").isNotNull()), by)
    s = s.withColumn("n", F.when(F.col("n") > 0, F.col("n")))
    wide = X.by_arm_wide(s, by, ["users", "conversions", "n", "mean", "std"])
    return X.readout(wide, by, ALPHA).select(*by, *X.READOUT_COLUMNS)


def experiment_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: users per arm to detect a 5-point lift over the control rate."""
    return X.sample_size(wide_stats(spark, data_dir), EXP, MDE)


def segment_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for every experiment and platform segment; units without a segment are left out."""
    by = [*EXP, "segment"]
    return X.sample_size(wide_stats(spark, data_dir, by).where(F.col("segment").isNotNull()), by, MDE)


def experiment_power_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: per-arm size at which the two-tailed test has 80% power."""
    return X.solve_power(experiment_sample_size(spark, data_dir), EXP, POWER)


def correct_for_tests(readout: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values over all rows of a decision table, and what then still merits shipping.

    The table has two rows per experiment, so single ordered windows serve.
    Rows without a p-value stay and do not count as tests.
    """
    up_to = Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tested = readout.where(F.col("p_value").isNotNull())
    ranked = tested.withColumn("rank", F.count(F.lit(1)).over(up_to)).withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy()))
    adjusted = F.least(F.min(F.col("tests") * F.col("p_value") / F.col("rank")).over(from_here), F.lit(1.0))
    # Equal p-values share a rank; rounding must not put the result below the p-value itself.
    judged = ranked.withColumn("q_value", F.greatest(adjusted, F.col("p_value"))).drop("rank", "tests")
    rows = judged.unionByName(readout.where(F.col("p_value").isNull()), allowMissingColumns=True)
    rows = rows.withColumn("discovery", F.col("q_value") < alpha)
    found = F.count_if("discovery").over(Window.partitionBy(*EXP))
    ship = F.when((F.col("recommendation") == "SHIP") & (found == 2), "SHIP").otherwise("DO NOT SHIP")
    return rows.select(*EXP, "metric", "p_value", "q_value", "discovery", ship.alias("recommendation"))


def experiment_portfolio_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """All experiments judged together, with p-values corrected for the number of tests."""
    return correct_for_tests(ab_test_readout(spark, data_dir))


def validity(wide: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Whether units split evenly between the arms and both arms are as large as the power analysis demands."""
    a, b = (F.coalesce(F.col(f"units_{arm}"), F.lit(0)) for arm in "ab")
    gap = (a - b).cast("double")
    known = F.least(*(F.coalesce(F.col(f"users_{arm}"), F.lit(0)) for arm in "ab"))
    needed = X.sample_size(wide, [*EXP, "units_a", "units_b", "users_a", "users_b"], MDE)
    out = needed.select(
        *EXP, a.alias("units_a"), b.alias("units_b"), D.chi2_sf_1df(gap * gap / (a + b)).alias("split_p_value"),
        F.col("n_per_arm").alias("n_required"), (known >= F.col("n_per_arm")).alias("size_ok"),
    ).withColumn("split_ok", F.col("split_p_value") >= alpha)
    valid = F.coalesce(F.col("split_ok") & F.col("size_ok"), F.lit(False))
    return out.select(*EXP, "units_a", "units_b", "split_p_value", "split_ok", "n_required", "size_ok", valid.alias("valid"))


def experiment_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: whether its arms are even and large enough for its result to be trusted."""
    stats = X.by_arm_wide(arm_stats(spark, data_dir), EXP, ["units", "users", "conversions"])
    return validity(stats)


def approx_metric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: approximate median time on page (mergeable sketch)."""
    u = units(spark, data_dir).where(F.col("time_on_page").isNotNull())
    return u.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("time_on_page", 0.5, 10000).alias("median")
    )


def approx_experiment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: approximate distinct users (HyperLogLog++, 1% error)."""
    return units(spark, data_dir).groupBy("experiment_id", "arm").agg(
        F.approx_count_distinct("user_id", 0.01).alias("users_approx")
    )


EXPORT_SCHEMA = StructType(
    [
        StructField("experiment_id", StringType()),
        StructField("user_id", LongType()),
        StructField("group", StringType()),
        StructField("segment", StringType()),
        StructField("converted", IntegerType()),
        StructField("time_on_page", DoubleType()),
    ]
)


def export_units(units_df: DataFrame, path: str) -> DataFrame:
    """Write the cleaned units as a CSV folder and return what reads back from it."""
    rows = units_df.select(
        "experiment_id", "user_id", F.col("arm").alias("group"), "segment", "converted", "time_on_page"
    )
    export_csv(rows, path)
    return read_csv(units_df.sparkSession, path, EXPORT_SCHEMA)


def ab_results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned experiment units to a CSV folder for desktop dashboards."""
    return export_units(units(spark, data_dir, keep=["segment"]), f"{job_dir(spark, data_dir, 'exports')}/ab_results_csv")


def exposure_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: re-sent rows, missing fields, late rows and users in both arms.

    Nearly every exposure and user is a group of its own, so each task's memory
    follows its rows. Both shuffles therefore deal out a bounded number to each.
    """
    raw = read_table(spark, data_dir, "ab_exposures")
    tasks = max(spark.sparkContext.defaultParallelism, -(-raw.count() // ROWS_PER_TASK))
    arm = F.col("arm")
    defects = {
        "null_arm": arm.isNull(),
        "other_arm": ~arm.isin(X.CONTROL, X.TREATMENT),
        "null_converted": F.col("converted").isNull(),
        "missing_metric": F.col("time_on_page").isNull() | F.isnan("time_on_page"),
        "late": F.col("received_at") > F.col("logged_at") + F.expr("INTERVAL 1 HOUR"),
    }
    flags = [*defects.values(), arm == X.CONTROL, arm == X.TREATMENT]
    bits = reduce(Column.bitwiseOR, (F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags)))
    arms = 0b11 << len(defects)
    # Copies are identical, so one row per exposure carries every field; the copy count rides along.
    per_exposure = raw.select("exposure_id", "experiment_id", "user_id", bits.alias("bits")).repartition(tasks, "exposure_id").groupBy("exposure_id").agg(
        F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ["experiment_id", "user_id", "bits"])
    )
    per_user = per_exposure.repartition(tasks, "experiment_id", "user_id").groupBy("experiment_id", "user_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("exposures"),
        *(F.count_if(F.col("bits").bitwiseAND(1 << i) > 0).alias(name) for i, name in enumerate(defects)),
        F.bit_or(F.col("bits").bitwiseAND(arms)).alias("arms"),
    )
    in_both = (F.col("arms") == arms) & F.col("experiment_id").isNotNull()
    return per_user.groupBy("experiment_id").agg(
        *(F.sum(c).alias(c) for c in ["rows", "exposures"]), (F.sum("rows") - F.sum("exposures")).alias("resent_rows"),
        *(F.sum(c).alias(c) for c in defects), F.count_if(in_both).alias("users_in_both_arms"),
    )


def metric_histogram(units_df: DataFrame, by: Sequence[str], value: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram per group over the group's own range, empty bins kept.

    A constant group is widened to ``[v - 0.5, v + 0.5]``; the last bin is
    closed. Group ranges (one row per group) are joined back behind a size
    check; all bins are generated per group with ``sequence``.
    """
    by = list(by)
    vals = units_df.select(*by, nan_to_null(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("_v").alias("vmin"), F.max("_v").alias("vmax"), F.avg("_v").alias("group_mean"))
    rng = rng.select(
        *by, "group_mean",
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(b):
        return F.col("lo") + (b - F.lit(1)) * F.col("w")

    b0 = F.least(F.greatest(F.floor((F.col("_v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    b1 = F.when((F.col("_v") < edge(b0)) & (b0 > 1), b0 - 1).when((F.col("_v") >= edge(b0 + 1)) & (b0 < bins), b0 + 1).otherwise(b0)
    counts = (
        vals.join(rng.select(*by, "lo", "w"), by)
        .groupBy(*by, b1.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = rng.select(*by, "lo", "w", "group_mean", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "group_mean",
    )


def time_on_page_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of time on page per experiment and arm, with the group mean."""
    return metric_histogram(units(spark, data_dir), ["experiment_id", "arm"], "time_on_page")


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating
# what some of these jobs return; the tests compare each job with it.

_UNITS_SQL = """
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY exposure_id) AS rn FROM ab_exposures WHERE arm IN ('A', 'B')
  ) WHERE rn = 1
)
"""

ARM_CONVERSION_SUMMARY_SQL = _UNITS_SQL + """
SELECT experiment_id, arm, count(converted) AS users, count(*) FILTER (WHERE converted = 1) AS conversions,
       count(*) FILTER (WHERE converted = 1) / NULLIF(count(converted), 0) AS conversion_rate
FROM u GROUP BY 1, 2
"""

ARM_METRIC_SUMMARY_SQL = _UNITS_SQL + """
SELECT experiment_id, arm, count(t) AS n, avg(t) AS mean, stddev_samp(t) AS std, median(t) AS median
FROM (SELECT experiment_id, arm, CASE WHEN isnan(time_on_page) THEN NULL ELSE time_on_page END AS t FROM u)
WHERE t IS NOT NULL GROUP BY 1, 2
"""

CONVERSION_CONTINGENCY_SQL = _UNITS_SQL + """
, c AS (
  SELECT experiment_id,
         count(*) FILTER (WHERE arm = 'A' AND converted = 1) AS a_converted,
         count(*) FILTER (WHERE arm = 'A' AND converted = 0) AS a_not,
         count(*) FILTER (WHERE arm = 'B' AND converted = 1) AS b_converted,
         count(*) FILTER (WHERE arm = 'B' AND converted = 0) AS b_not
  FROM u GROUP BY 1
)
SELECT *,
  (a_converted + a_not) * (a_converted + b_converted) / NULLIF(a_converted + a_not + b_converted + b_not, 0) AS exp_a_converted,
  (a_converted + a_not) * (a_not + b_not) / NULLIF(a_converted + a_not + b_converted + b_not, 0) AS exp_a_not,
  (b_converted + b_not) * (a_converted + b_converted) / NULLIF(a_converted + a_not + b_converted + b_not, 0) AS exp_b_converted,
  (b_converted + b_not) * (a_not + b_not) / NULLIF(a_converted + a_not + b_converted + b_not, 0) AS exp_b_not
FROM c
"""

EXPOSURE_QUALITY_REPORT_SQL = """
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY exposure_id) AS rn FROM ab_exposures) WHERE rn = 1
), r AS (SELECT experiment_id, count(*) AS rows FROM ab_exposures GROUP BY 1),
b AS (
  SELECT experiment_id, count(*) AS users_in_both_arms FROM (
    SELECT experiment_id, user_id FROM e WHERE arm IN ('A', 'B') GROUP BY 1, 2 HAVING count(DISTINCT arm) = 2
  ) GROUP BY 1
)
SELECT e.experiment_id, r.rows, count(*) AS exposures, r.rows - count(*) AS resent_rows,
       count(*) FILTER (WHERE arm IS NULL) AS null_arm,
       count(*) FILTER (WHERE arm IS NOT NULL AND arm NOT IN ('A', 'B')) AS other_arm,
       count(*) FILTER (WHERE converted IS NULL) AS null_converted,
       count(*) FILTER (WHERE time_on_page IS NULL OR isnan(time_on_page)) AS missing_metric,
       count(*) FILTER (WHERE received_at > logged_at + INTERVAL 1 HOUR) AS late,
       coalesce(max(b.users_in_both_arms), 0) AS users_in_both_arms
FROM e JOIN r USING (experiment_id) LEFT JOIN b USING (experiment_id)
GROUP BY e.experiment_id, r.rows
"""


def daily_evidence(days: DataFrame, lift: float = MONITORED_LIFT, alpha: float = ALPHA) -> DataFrame:
    """Per experiment and day: the lift so far and a p-value that stays valid however often one looks.

    ``days`` has ``experiment_id, day, users_a, conversions_a, users_b,
    conversions_b``, counted per day. The evidence is the likelihood ratio of
    lifts spread normally around zero, with deviation ``lift``, against no lift.
    It is kept as a logarithm, because it soon leaves the range of a double. The
    p-value is its smallest inverse so far.
    """
    so_far = Window.partitionBy("experiment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["users_a", "conversions_a", "users_b", "conversions_b"]
    total = days.select("experiment_id", "day", *(F.sum(c).over(so_far).alias(c) for c in counts))
    users_a, conversions_a, users_b, conversions_b = (F.col(c).cast("double") for c in counts)
    both = (conversions_a + conversions_b) / (users_a + users_b)
    total = total.select(
        "*", (F.try_divide(conversions_b, users_b) - F.try_divide(conversions_a, users_a)).alias("abs_lift"),
        (both * (1 - both) * (F.try_divide(F.lit(1.0), users_a) + F.try_divide(F.lit(1.0), users_b))).alias("v"),
    )
    v, prior = F.col("v"), lift * lift
    evidence = F.log(v / (v + prior)) / 2 + prior * F.col("abs_lift") * F.col("abs_lift") / (2 * v * (v + prior))
    best = F.greatest(F.max(F.when(v > 0, evidence).otherwise(0.0)).over(so_far), F.lit(0.0))
    p_value = F.exp(-F.col("best"))
    return total.withColumn("best", best).withColumn("p_value", F.when(p_value < 1e-300, 0.0).otherwise(p_value)).select(
        "experiment_id", "day", "users_a", "users_b", "abs_lift", "p_value", (F.col("p_value") < alpha).alias("can_stop")
    )


def experiment_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's conversion lift day by day, and from when on it could have been stopped."""
    known = units(spark, data_dir, keep=["logged_at"]).where(F.col("converted").isNotNull())
    arms = {"a": X.CONTROL, "b": X.TREATMENT}
    days = known.groupBy("experiment_id", F.to_date("logged_at").alias("day")).agg(*(
        F.count_if((F.col("arm") == arm) & condition).alias(f"{name}_{letter}")
        for letter, arm in arms.items() for name, condition in (("users", F.lit(True)), ("conversions", F.col("converted") == 1))
    ))
    return daily_evidence(days)
