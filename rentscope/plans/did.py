"""Difference-in-differences evaluation of the rent policy.

The panel is one row per city x unit type x year from the refreshed mart,
with the place's treatment flag and a post-policy flag. The policy effect is
the interaction coefficient of ``rent ~ treated + post + treated:post``,
optionally controlling for the annual policy rate, fitted by grouped OLS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import distributions as D
from rentscope.functions.rounding import round_half_even
from rentscope.operators import ols
from rentscope.plans.rent_star import validated_mart

POLICY_YEAR = 2018
TREND_TYPE = "2-Bedroom"
BEFORE_YEAR, AFTER_YEAR = 2017, 2019
PIVOT_YEARS = [2017, 2019]
PANEL_ORDER = ["city_name", "province_code", "unit_type", "year"]
OUTCOME = "avg_rent_cad"
BASE_TERMS = ["treatment_group", "post_2018", "did"]
TERM_NAMES = ["Intercept", "treatment_group", "post_2018", "treatment_group:post_2018"]
MODELS = {
    "base": (BASE_TERMS, TERM_NAMES),
    "rate_control": ([*BASE_TERMS, "avg_policy_rate"], [*TERM_NAMES, "avg_policy_rate"]),
}
COEF_COLUMNS = ["term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high", "df_resid", "n_obs"]


def with_post_flag(df: DataFrame, year: str = "year", cutoff: int = POLICY_YEAR, name: str = "post_2018") -> DataFrame:
    """1 when ``year >= cutoff``, else 0."""
    return df.withColumn(name, F.when(F.col(year) >= cutoff, 1).otherwise(0))


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel without ordering: validated mart rows with treatment and post flags."""
    rows = validated_mart(spark, data_dir).select(
        "city_name", "province_code", "treatment_group", "year", F.col("type_name").alias("unit_type"), OUTCOME, "avg_policy_rate",
    )
    return with_post_flag(rows)


def did_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """City x unit type x year panel with treatment and post-2018 flags, in panel order."""
    return panel_rows(spark, data_dir).orderBy(*PANEL_ORDER)


def regression_sample(panel: DataFrame) -> DataFrame:
    """Complete cases (rent, treatment and rate present) with the interaction term."""
    return panel.dropna(subset=[OUTCOME, "treatment_group", "avg_policy_rate"]).withColumn(
        "did", F.col("treatment_group") * F.col("post_2018")
    )


def _fit(panel: DataFrame, model: str, by: list[str] | None = None) -> DataFrame:
    xs, names = MODELS[model]
    return ols.fit_ols(regression_sample(panel), OUTCOME, xs, by or [], names)


def did_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS difference-in-differences effect of the policy on rent, per term."""
    fit = _fit(panel_rows(spark, data_dir), "base")
    return ols.coefficient_table(fit).orderBy("term_index").select(*COEF_COLUMNS)


def did_rate_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same effect, controlling for the annual policy interest rate."""
    fit = _fit(panel_rows(spark, data_dir), "rate_control")
    return ols.coefficient_table(fit).orderBy("term_index").select(*COEF_COLUMNS)


def did_by_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base model fitted separately for every unit type in one job."""
    fit = _fit(panel_rows(spark, data_dir), "base", ["unit_type"])
    return ols.coefficient_table(fit, ["unit_type"]).orderBy("unit_type", "term_index").select("unit_type", *COEF_COLUMNS)


def did_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness of fit of both models: R squared, F test, likelihood, AIC, BIC, condition number."""
    fit = ols.fit_models(regression_sample(panel_rows(spark, data_dir)), OUTCOME, MODELS)
    return ols.fit_summary(fit, ["model"])


def did_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus and Durbin-Watson of both models."""
    return residual_diagnostics(regression_sample(panel_rows(spark, data_dir)))


def residual_diagnostics(sample: DataFrame) -> DataFrame:
    """One row per model; its statistics are NULL if it cannot be fitted or leaves no residuals.

    Residuals count as none if their squares are within rounding of the outcome's.
    """
    sample = ols.with_residuals(sample, ols.fit_models(sample, OUTCOME, MODELS), OUTCOME, MODELS)
    moments = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(OUTCOME) * F.col(OUTCOME)).alias("outcome")]
    for model in MODELS:
        e = F.col(model)
        moments += [F.skewness(e).alias(f"{model}_skew"), (F.kurtosis(e) + 3).alias(f"{model}_kurtosis"), F.sum(e * e).alias(f"{model}_squares")]
    steps = ols.squared_steps(sample.dropna(subset=list(MODELS)), PANEL_ORDER, list(MODELS))
    stats = sample.agg(*moments).crossJoin(steps)
    per_model = F.explode(F.array(*(
        F.struct(
            F.lit(model).alias("model"), F.col(f"{model}_skew").alias("skew"), F.col(f"{model}_kurtosis").alias("kurtosis"),
            F.col(f"{model}_squares").alias("squares"), F.col(model).alias("steps"),
        )
        for model in MODELS
    )))
    stats = stats.select("n", "outcome", per_model.alias("m")).select("n", "outcome", "m.*")
    left = F.col("squares") > 1e-24 * F.col("outcome")
    stats = stats.withColumns({c: F.when(left, F.col(c)) for c in ("skew", "kurtosis", "squares")})
    excess = F.col("kurtosis") - 3
    stats = stats.withColumn("jarque_bera", F.col("n") / 6.0 * (F.col("skew") * F.col("skew") + excess * excess / 4.0))
    stats = stats.withColumn("omnibus", ols.omnibus(F.col("n"), F.col("skew"), F.col("kurtosis")))
    return stats.select(
        "model", "skew", "kurtosis", "jarque_bera", D.chi2_sf_2df(F.col("jarque_bera")).alias("jb_p_value"),
        "omnibus", D.chi2_sf_2df(F.col("omnibus")).alias("omnibus_p_value"), F.try_divide("steps", "squares").alias("durbin_watson"),
    )


def _two_bedroom(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("unit_type") == TREND_TYPE)


def period_change(panel: DataFrame, before: int = BEFORE_YEAR, after: int = AFTER_YEAR) -> DataFrame:
    """Per place: mean rent in the two years, change in percent (2 places) and absolute (0 places)."""
    rows = panel.where(F.col("year").isin(before, after))
    g = rows.groupBy("city_name", "province_code", "treatment_group").agg(
        F.avg(F.when(F.col("year") == before, F.col(OUTCOME))).alias("rent_before"),
        F.avg(F.when(F.col("year") == after, F.col(OUTCOME))).alias("rent_after"),
    )
    ok = F.col("rent_before").isNotNull() & F.col("rent_after").isNotNull() & (F.col("rent_before") != 0)
    pct = (F.col("rent_after") - F.col("rent_before")) / F.col("rent_before") * 100.0
    return g.select(
        "*",
        F.when(ok, round_half_even(pct, 2)).alias("change_pct"),
        F.when(ok, round_half_even(F.col("rent_after") - F.col("rent_before"), 0)).alias("change_abs"),
    )


def rent_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: change in mean 2-bedroom rent between 2017 and 2019."""
    return period_change(_two_bedroom(panel_rows(spark, data_dir)))


def naive_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated places' mean rent change minus the controls' mean change, in points."""
    ch = rent_period_change(spark, data_dir).where(F.col("change_pct").isNotNull())
    out = ch.agg(
        F.avg(F.when(F.col("treatment_group") == 1, F.col("change_pct"))).alias("treated_change_pct"),
        F.avg(F.when(F.col("treatment_group") == 0, F.col("change_pct"))).alias("control_change_pct"),
        F.count_if(F.col("treatment_group") == 1).alias("n_treated"),
        F.count_if(F.col("treatment_group") == 0).alias("n_control"),
    )
    return out.select(
        "treated_change_pct", "control_change_pct",
        (F.col("treated_change_pct") - F.col("control_change_pct")).alias("naive_did"), "n_treated", "n_control",
    )


def parallel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2-bedroom rent per year for treated and control places."""
    p = _two_bedroom(panel_rows(spark, data_dir)).where(F.col("treatment_group").isNotNull())
    return p.groupBy("year", "treatment_group").agg(F.avg(OUTCOME).alias("mean_rent"), F.count(F.lit(1)).alias("places"))


def treatment_period_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per treatment group (NULL its own row) before and after the policy."""
    p = panel_rows(spark, data_dir)
    g = p.groupBy("treatment_group").agg(
        F.count_if(F.col("post_2018") == 0).alias("pre"), F.count_if(F.col("post_2018") == 1).alias("post")
    )
    return g.select("treatment_group", F.when(F.col("pre") > 0, F.col("pre")).alias("pre"), F.when(F.col("post") > 0, F.col("post")).alias("post"))


def rent_pivot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean panel rent per city and unit type, one column per chosen year."""
    p = panel_rows(spark, data_dir).where(F.col("year").isin(PIVOT_YEARS))
    return p.groupBy("city_name", "province_code", "unit_type").agg(
        *[F.avg(F.when(F.col("year") == y, F.col(OUTCOME))).alias(f"y{y}") for y in PIVOT_YEARS]
    )
