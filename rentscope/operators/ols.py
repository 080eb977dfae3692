"""Ordinary least squares for many segments in one job.

Only moments cross the shuffle: per segment, Spark aggregates the count, the
means and the population covariances of the outcome and regressors (stable,
mergeable aggregates). The k x k solve then runs once per segment with numpy
inside ``mapInPandas`` over that one-row-per-segment table. Classical
(homoskedastic) errors; a singular design or ``N <= k`` gives NULL statistics
for that segment only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rentscope.functions import distributions as D



def _pairs(names: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(names)) for j in range(i, len(names))]


def moments(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per segment: n, means, and population covariances of ``[*xs, y]``."""
    names = [*xs, y]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(names)]
    aggs += [F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in _pairs(names)]
    return df.groupBy(*by).agg(*aggs)


def _solve_segment(n: int, means: np.ndarray, cov: np.ndarray, terms: Sequence[str]) -> tuple[list, dict]:
    """Estimates and standard errors of one segment from its moments, the outcome's last."""
    p = len(means) - 1
    k = p + 1
    sxx = cov[:p, :p] * n
    sxy = cov[:p, p] * n
    syy = cov[p, p] * n
    xtx = np.empty((k, k))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * means[:p]
    xtx[1:, 1:] = sxx + n * np.outer(means[:p], means[:p])
    fit = {"n_obs": n, "k": k, "df_resid": n - k, "sst": float(syy), "sse": None, "condition_number": None}
    null_terms = [(t, None, None) for t in terms]
    if n <= k:
        return null_terms, fit
    eig = np.linalg.eigvalsh(sxx) if p else np.array([1.0])
    scale = max(1.0, float(np.max(np.abs(np.diag(sxx))))) if p else 1.0
    if p and (eig.min() <= 1e-10 * scale):
        return null_terms, fit
    slopes = np.linalg.solve(sxx, sxy) if p else np.zeros(0)
    intercept = means[p] - float(slopes @ means[:p])
    sse = max(float(syy - slopes @ sxy), 0.0)
    sigma2 = sse / (n - k)
    inv = np.linalg.inv(sxx) if p else np.zeros((0, 0))
    var_int = sigma2 * (1.0 / n + float(means[:p] @ inv @ means[:p]))
    var_slopes = sigma2 * np.diag(inv)
    est = [intercept, *slopes.tolist()]
    se = [math.sqrt(max(var_int, 0.0)), *[math.sqrt(max(v, 0.0)) for v in var_slopes]]
    xeig = np.linalg.eigvalsh(xtx)
    fit["sse"] = sse
    fit["condition_number"] = float(math.sqrt(xeig[-1] / xeig[0])) if xeig[0] > 0 else None
    return list(zip(terms, est, se)), fit


def fit_models(
    df: DataFrame, y: str, models: dict[str, tuple[Sequence[str], Sequence[str]]], by: Sequence[str] = ()
) -> DataFrame:
    """Fit several models of one outcome on the same rows, from one matrix of moments.

    ``models`` maps names to regressors and the terms they are reported as, the
    intercept first. Rows with a NULL in the outcome or any model's regressor
    are left out of all. Returns per model, segment and term: estimate,
    std_error, and the fit's counts and sums of squares.
    """
    by = list(by)
    xs = list(dict.fromkeys(x for regressors, _ in models.values() for x in regressors))
    sample = df.dropna(subset=[y, *xs]).select(*by, *[F.col(c).cast("double").alias(c) for c in [*xs, y]])
    mom = moments(sample, y, xs, by)
    schema = StructType(
        [StructField(df.schema[c].name, df.schema[c].dataType) for c in by]
        + [
            StructField("model", StringType()),
            StructField("term", StringType()),
            StructField("term_index", LongType()),
            StructField("estimate", DoubleType()),
            StructField("std_error", DoubleType()),
            StructField("n_obs", LongType()),
            StructField("k", LongType()),
            StructField("df_resid", LongType()),
            StructField("sse", DoubleType()),
            StructField("sst", DoubleType()),
            StructField("condition_number", DoubleType()),
        ]
    )
    pairs = _pairs([*xs, y])
    used = {model: [*(xs.index(x) for x in regressors), len(xs)] for model, (regressors, _) in models.items()}

    def solve(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                means = np.array([row[f"m{i}"] for i in range(len(xs) + 1)], float)
                cov = np.zeros((len(means), len(means)))
                for i, j in pairs:
                    cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
                for model, (_, terms) in models.items():
                    rows, fit = _solve_segment(int(row["n"]), means[used[model]], cov[np.ix_(used[model], used[model])], terms)
                    for idx, (term, est, se) in enumerate(rows):
                        out.append({**{c: row[c] for c in by}, "model": model, "term": term, "term_index": idx, "estimate": est, "std_error": se, **fit})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return mom.mapInPandas(solve, schema)


def fit_ols(
    df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str] = (), terms: Sequence[str] | None = None
) -> DataFrame:
    """Per segment and term: estimate, std_error, and the fit's counts and sums of squares.

    ``terms`` names the intercept and each regressor (default ``Intercept`` and
    the column names). Rows with a NULL outcome or regressor are left out.
    """
    return fit_models(df, y, {"": (xs, terms or ["Intercept", *xs])}, by).drop("model")


def coefficient_table(fit: DataFrame, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Add t, two-sided p and the t-based interval to :func:`fit_ols` rows."""
    out = fit.withColumn("t_value", F.try_divide("estimate", "std_error"))
    out = out.withColumn("p_value", D.t_two_sided_p(F.col("t_value"), F.col("df_resid")))
    out = D.with_t_quantile(out, "__tq", "df_resid", alpha / 2.0)
    out = out.withColumn("ci_low", F.col("estimate") - F.col("__tq") * F.col("std_error"))
    out = out.withColumn("ci_high", F.col("estimate") + F.col("__tq") * F.col("std_error"))
    valid = F.col("std_error").isNotNull()
    return out.select(
        *by, "term", *[F.when(valid, F.col(c)).alias(c) for c in ["estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high"]],
        "df_resid", "n_obs", "term_index",
    )


def fit_summary(fit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """R squared, adjusted R squared, F test, log-likelihood, AIC, BIC and condition number."""
    one = fit.where(F.col("term_index") == 0)
    n = F.col("n_obs").cast("double")
    k = F.col("k").cast("double")
    sse, sst = F.col("sse"), F.col("sst")
    r2 = F.lit(1.0) - F.try_divide(sse, sst)
    ll = -n / 2.0 * (F.log(F.lit(2 * math.pi) * sse / n) + F.lit(1.0))
    fstat = F.try_divide(F.try_divide(sst - sse, k - 1), F.try_divide(sse, n - k))
    out = one.select(
        *by, "n_obs", (F.col("k") - 1).alias("df_model"), "df_resid",
        F.when(sse.isNotNull(), r2).alias("r_squared"),
        F.when(sse.isNotNull(), F.lit(1.0) - F.try_divide((F.lit(1.0) - r2) * (n - 1), n - k)).alias("adj_r_squared"),
        F.when(sse.isNotNull(), fstat).alias("f_statistic"),
        F.when(sse.isNotNull(), ll).alias("log_likelihood"),
        "condition_number", "k",
    )
    out = out.withColumn("f_p_value", D.f_sf(F.col("f_statistic"), F.col("df_model"), F.col("df_resid")))
    out = out.withColumn("aic", F.lit(2.0) * F.col("k") - F.lit(2.0) * F.col("log_likelihood"))
    out = out.withColumn("bic", F.col("k") * F.log(F.col("n_obs").cast("double")) - F.lit(2.0) * F.col("log_likelihood"))
    return out.select(
        *by, "n_obs", "df_model", "df_resid", "r_squared", "adj_r_squared", "f_statistic", "f_p_value",
        "log_likelihood", "aic", "bic", "condition_number",
    )


def with_residuals(df: DataFrame, fit: DataFrame, y: str, models: dict[str, tuple[Sequence[str], Sequence[str]]]) -> DataFrame:
    """``df`` with a column per model, named after it, of the outcome minus what :func:`fit_models` predicts.

    The coefficients, one row for all models, are joined to every row.
    """
    names = {(model, i): f"__{model}_{i}" for model, (xs, _) in models.items() for i in range(len(xs) + 1)}
    coef = fit.agg(*(
        F.max(F.when((F.col("model") == model) & (F.col("term_index") == i), F.col("estimate"))).alias(name) for (model, i), name in names.items()
    ))
    out = df.crossJoin(F.broadcast(coef))
    for model, (xs, _) in models.items():
        predicted = F.col(names[model, 0])
        for i, x in enumerate(xs, 1):
            predicted = predicted + F.col(names[model, i]) * F.col(x)
        out = out.withColumn(model, F.col(y).cast("double") - predicted)
    return out.drop(*names.values())


def squared_steps(df: DataFrame, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row with each column's sum of squared differences between neighbours, in the given order of all rows.

    Rows are dealt to tasks by ranges of the order. Each task sums the steps
    between its own rows and passes on its first and last value; only those
    edges, one row per task, meet in the end. ``order`` must be unique and the
    values not NULL. Without two rows, the sums are 0.
    """
    names = [f"{part}_{i}" for part in ("first", "last", "steps") for i in range(len(values))]
    schema = "task int, " + ", ".join(f"{name} double" for name in names)

    def steps(batches):
        first = last = None
        total = np.zeros(len(values))
        for pdf in batches:
            rows = pdf[list(values)].to_numpy(float)
            if len(rows):
                first = rows[0] if first is None else first
                rows = rows if last is None else np.vstack([last, rows])
                total += (np.diff(rows, axis=0) ** 2).sum(axis=0)
                last = rows[-1]
        if first is not None:
            yield pd.DataFrame([[TaskContext.get().partitionId(), *first, *last, *total]], columns=["task", *names])

    edges = df.select(*order, *values).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(steps, schema)
    following = Window.orderBy("task")
    between = [F.coalesce((F.lead(f"first_{i}").over(following) - F.col(f"last_{i}")) ** 2, F.lit(0.0)) + F.col(f"steps_{i}") for i in range(len(values))]
    sums = edges.select(*(step.alias(value) for step, value in zip(between, values)))
    return sums.agg(*(F.coalesce(F.sum(value), F.lit(0.0)).alias(value) for value in values))


def omnibus(n: Column, skew: Column, kurtosis: Column) -> Column:
    """D'Agostino and Pearson's K squared, from biased moments (normal kurtosis = 3).

    It adds the squares of the skewness test of D'Agostino and the kurtosis
    test of Anscombe and Glynn. NULL below eight rows and without variance.
    """
    over, one = F.try_divide, F.lit(1.0)
    y = skew * F.sqrt(over((n + 1) * (n + 3), 6.0 * (n - 2)))
    beta2 = over(3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3), (n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    ratio = over(F.when(y == 0, one).otherwise(y), F.sqrt(over(F.lit(2.0), w2 - 1)))
    zs = over(F.log(ratio + F.sqrt(ratio * ratio + 1)), F.sqrt(0.5 * F.log(w2)))

    spread = over(24.0 * n * (n - 2) * (n - 3), (n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = over(kurtosis - over(3.0 * (n - 1), n + 1), F.sqrt(spread))
    root_beta1 = over(6.0 * (n * n - 5 * n + 2), (n + 7) * (n + 9)) * F.sqrt(over(6.0 * (n + 3) * (n + 5), n * (n - 2) * (n - 3)))
    a = 6.0 + over(F.lit(8.0), root_beta1) * (over(F.lit(2.0), root_beta1) + F.sqrt(1.0 + over(F.lit(4.0), root_beta1 * root_beta1)))
    below = 1.0 + x * F.sqrt(over(F.lit(2.0), a - 4))
    cube_root = F.signum(below) * F.pow(over(1.0 - over(F.lit(2.0), a), F.abs(below)), F.lit(1.0 / 3.0))
    zk = over(1.0 - over(F.lit(2.0), 9.0 * a) - cube_root, F.sqrt(over(F.lit(2.0), 9.0 * a)))
    return F.when(n >= 8, zs * zs + zk * zk)
