"""Checks of the policy effect: city fixed effects, effects by year, placebo policy years.

All three work from sums per city or per year, so only small tables are joined.
Errors are clustered by city where a city's rents are compared over time,
because its rents are not independent of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import distributions as D
from rentscope.plans.did import BEFORE_YEAR, OUTCOME, POLICY_YEAR, panel_rows, regression_sample

CITY = ["city_name", "province_code"]
SLOPES = {"post_2018": "post_2018", "did": "treatment_group:post_2018", "avg_policy_rate": "avg_policy_rate"}


def with_inference(estimates: DataFrame, df: Column, alpha: float = 0.05) -> DataFrame:
    """Add t, its two-sided p and the interval to ``estimate`` and ``std_error``, with ``df`` degrees of freedom."""
    out = estimates.withColumn("__df", F.when(F.col("std_error").isNotNull(), df))
    out = D.with_t_quantile(out, "__tq", "__df", alpha / 2.0).withColumn("t_value", F.try_divide("estimate", "std_error"))
    margin = F.col("__tq") * F.col("std_error")
    return out.select(
        "*", D.t_two_sided_p(F.col("t_value"), F.col("__df")).alias("p_value"),
        (F.col("estimate") - margin).alias("ci_low"), (F.col("estimate") + margin).alias("ci_high"),
    )


def _solve(slopes: int):
    """Function for ``mapInPandas`` over one row of summed products: slopes and inverse, NULL if singular."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sums in batches:
            solved = []
            for _, row in sums.iterrows():
                products = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in range(slopes + 1)] for i in range(slopes)], dtype=float)
                xx, xy = products[:, :slopes], products[:, slopes]
                scale = np.sqrt(np.diag(xx))
                if row["n"] and (scale > 0).all() and np.linalg.eigvalsh(xx / np.outer(scale, scale)).min() > 1e-10:
                    inverse = np.linalg.inv(xx)
                    solved.append((row["n"], row["cities"], (inverse @ xy).tolist(), inverse.tolist()))
                else:
                    solved.append((row["n"], row["cities"], None, None))
            yield pd.DataFrame(solved, columns=["n", "cities", "slope", "inverse"])

    return run


def fixed_effects(sample: DataFrame, slopes: dict[str, str] = SLOPES) -> DataFrame:
    """OLS with one intercept per city and errors clustered by city; one row per slope.

    Centring each city's values removes its intercept. A city then adds its sums
    of products to the normal equations and, once the slopes are known, one
    score to the variance. Statistics are NULL for a singular design, fewer than
    two cities, or no more rows than coefficients.
    """
    names = [*slopes, OUTCOME]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    by_city = sample.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.covar_pop(F.col(names[i]).cast("double"), F.col(names[j]).cast("double")) * F.count(F.lit(1))).alias(f"s{i}_{j}") for i, j in pairs],
    )
    sums = by_city.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("cities"), *[F.sum(f"s{i}_{j}").alias(f"s{i}_{j}") for i, j in pairs]
    )
    fit = sums.mapInPandas(_solve(len(slopes)), "n bigint, cities bigint, slope array<double>, inverse array<array<double>>")

    count = range(len(slopes))
    score = [F.col(f"s{i}_{len(slopes)}") - sum(F.col(f"s{min(i, j)}_{max(i, j)}") * F.col("slope")[j] for j in count) for i in count]
    pull = [sum(F.col("inverse")[i][a] * score[a] for a in count) for i in count]
    spread = by_city.drop("n").crossJoin(F.broadcast(fit)).agg(*[F.sum(p * p).alias(f"v{i}") for i, p in enumerate(pull)])

    n, cities = F.col("n").cast("double"), F.col("cities").cast("double")
    spare = n - cities - len(slopes)
    enough = (cities >= 2) & (spare > 0)
    correction = F.try_divide(cities, cities - 1) * F.try_divide(n - 1, spare)
    terms = F.array(*[
        F.struct(F.lit(term).alias("term"), F.when(enough, F.col("slope")[i]).alias("estimate"), F.when(enough, F.sqrt(correction * F.col(f"v{i}"))).alias("std_error"))
        for i, term in enumerate(slopes.values())
    ])
    rows = fit.crossJoin(F.broadcast(spread)).select("n", "cities", F.explode(terms).alias("t")).select("t.*", "n", "cities")
    return with_inference(rows, F.col("cities") - 1).select(
        "term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high", F.col("n").alias("n_obs"), F.col("cities").alias("n_cities")
    )


def did_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy's effect on rent within cities, controlling for the policy rate."""
    return fixed_effects(regression_sample(panel_rows(spark, data_dir)))


def event_study(sample: DataFrame, base_year: int = BEFORE_YEAR) -> DataFrame:
    """Per year: how much more the treated cities' mean rent has changed since ``base_year`` than the others'.

    Errors are clustered by city. Statistics are NULL where a year or the base
    year lacks treated or other cities.
    """
    cells = sample.groupBy("treatment_group", "year").agg(F.count(F.lit(1)).alias("cell_n"), F.avg(OUTCOME).alias("cell_mean"))
    side = F.when(F.col("treatment_group") == 1, 1.0).otherwise(-1.0)
    share = side * (F.col(OUTCOME) - F.col("cell_mean")) / F.col("cell_n")
    by_city = (
        sample.join(F.broadcast(cells), ["treatment_group", "year"])
        .groupBy(*CITY, "year").agg(F.sum(share).alias("share"))
        .groupBy(*CITY).agg(F.map_from_entries(F.collect_list(F.struct("year", "share"))).alias("shares"))
    )

    def mean_of(group: int, year: Column) -> Column:
        return F.max(F.when((F.col("treatment_group") == group) & year, F.col("cell_mean")))

    base = F.col("year") == base_year
    whole = cells.agg(
        F.sum("cell_n").alias("n"), F.count(F.lit(1)).alias("cells"), F.collect_set("year").alias("years"),
        (mean_of(1, base) - mean_of(0, base)).alias("base_gap"),
    )
    gaps = cells.where(~base).groupBy("year").agg((mean_of(1, F.lit(True)) - mean_of(0, F.lit(True))).alias("gap"))

    def change(year: Column) -> Column:
        return F.coalesce(F.try_element_at("shares", year), F.lit(0.0)) - F.coalesce(F.try_element_at("shares", F.lit(base_year)), F.lit(0.0))

    spread = (
        by_city.crossJoin(F.broadcast(whole.select("years"))).select("shares", F.explode("years").alias("year"))
        .groupBy("year").agg(F.sum(change(F.col("year")) ** 2).alias("spread"), F.count(F.lit(1)).alias("cities"))
    )
    cities, n = F.col("cities").cast("double"), F.col("n").cast("double")
    known = F.col("gap").isNotNull() & F.col("base_gap").isNotNull() & (cities >= 2) & (n > F.col("cells"))
    correction = F.try_divide(cities, cities - 1) * F.try_divide(n - 1, n - F.col("cells"))
    rows = gaps.join(spread, "year").crossJoin(F.broadcast(whole)).select(
        "year", "cities", F.when(known, F.col("gap") - F.col("base_gap")).alias("estimate"), F.when(known, F.sqrt(correction * F.col("spread"))).alias("std_error")
    )
    return with_inference(rows, F.col("cities") - 1).select("year", "estimate", "std_error", "p_value", "ci_low", "ci_high")


def did_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the treated cities' extra rent change since the last year before the policy."""
    return event_study(regression_sample(panel_rows(spark, data_dir)))


def placebo_effects(sample: DataFrame) -> DataFrame:
    """The policy model refitted as if the policy had begun in each year of the sample but the first.

    The model has one mean per treatment group and period, so counts, means and
    variances per group and year hold all that every fit needs. A year with an
    empty cell keeps its row, with NULL statistics.
    """
    by_year = sample.groupBy("treatment_group", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg(OUTCOME).alias("mean"), (F.var_pop(OUTCOME) * F.count(F.lit(1))).alias("within")
    )
    starts = by_year.agg(F.array_sort(F.collect_set("year")).alias("years")).select(F.expr("slice(years, 2, greatest(size(years) - 1, 0))").alias("years"))
    cells = (
        by_year.crossJoin(F.broadcast(starts)).withColumn("placebo_year", F.explode("years"))
        .groupBy("placebo_year", "treatment_group", (F.col("year") >= F.col("placebo_year")).alias("post"))
        .agg(
            F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
            F.collect_list(F.struct("n", "mean", "within")).alias("parts"),
        )
    )
    squares = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part["within"] + part["n"] * (part["mean"] - F.col("mean")) ** 2)
    sign = F.when((F.col("treatment_group") == 1) == F.col("post"), 1.0).otherwise(-1.0)
    fits = cells.withColumn("squares", squares).groupBy("placebo_year").agg(
        F.sum("n").alias("n_obs"), F.count(F.lit(1)).alias("cells"), F.sum("squares").alias("squares"),
        F.sum(sign * F.col("mean")).alias("effect"), F.sum(1.0 / F.col("n")).alias("weight"),
    )
    known = (F.col("cells") == 4) & (F.col("n_obs") > 4)
    rows = fits.select(
        "placebo_year", "n_obs", F.when(known, F.col("effect")).alias("estimate"),
        F.when(known, F.sqrt(F.try_divide(F.col("squares"), F.col("n_obs") - 4) * F.col("weight"))).alias("std_error"),
    )
    return with_inference(rows, F.col("n_obs") - 4).select(
        "placebo_year", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high", "n_obs"
    )


def did_placebo_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy effect for every possible placebo year before the real policy."""
    return placebo_effects(regression_sample(panel_rows(spark, data_dir).where(F.col("year") < POLICY_YEAR)))
