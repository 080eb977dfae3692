import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentscope.operators import ols

TERMS = ["Intercept", "treated", "post", "treated:post"]


def _panel(spark):
    """Hand-worked panel: control pre 5, 7; control post 9, 11; treated pre 10, 12; treated post 20, 22."""
    rows = [(0, 0, 5.0), (0, 0, 7.0), (0, 1, 9.0), (0, 1, 11.0), (1, 0, 10.0), (1, 0, 12.0), (1, 1, 20.0), (1, 1, 22.0)]
    df = spark.createDataFrame(rows, "treated int, post int, y double")
    return df.withColumn("did", df.treated * df.post)


def test_hand_worked_panel(spark):
    fit = ols.fit_ols(_panel(spark), "y", ["treated", "post", "did"], [], TERMS)
    coef = {r.term: r for r in ols.coefficient_table(fit).collect()}
    assert [coef[t].estimate for t in TERMS] == pytest.approx([6, 5, 4, 6])
    eff = coef["treated:post"]
    assert (eff.std_error, eff.t_value, eff.df_resid) == (pytest.approx(2.0), pytest.approx(3.0), 4)
    assert eff.p_value == pytest.approx(0.039942, abs=1e-6)
    assert (eff.ci_low, eff.ci_high) == pytest.approx((0.447110, 11.552890), abs=1e-6)
    summary = ols.fit_summary(fit).first()
    assert summary.r_squared == pytest.approx(0.968254, abs=1e-6)


def test_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(7)
    n = 400
    pdf = pd.DataFrame({"t": rng.integers(0, 2, n), "p": rng.integers(0, 2, n), "rate": rng.normal(2, 1, n)})
    pdf["did"] = pdf.t * pdf.p
    pdf["y"] = 1000 + 50 * pdf.t + 80 * pdf.p + 30 * pdf.did + 12 * pdf.rate + rng.normal(0, 40, n)
    xs = ["t", "p", "did", "rate"]
    fit = ols.fit_ols(spark.createDataFrame(pdf), "y", xs, [], ["Intercept", *xs])
    got = ols.coefficient_table(fit).orderBy("term_index").toPandas()
    X = np.column_stack([np.ones(n), pdf[xs].to_numpy(float)])
    beta, sse, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    cov = sse[0] / (n - X.shape[1]) * np.linalg.inv(X.T @ X)
    assert got.estimate.to_numpy() == pytest.approx(beta, rel=1e-9)
    assert got.std_error.to_numpy() == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-8)
    s = ols.fit_summary(fit).first()
    ev = np.linalg.eigvalsh(X.T @ X)
    assert s.condition_number == pytest.approx(np.sqrt(ev[-1] / ev[0]), rel=1e-8)
    resid = pdf.y.to_numpy() - X @ beta
    ll = -n / 2 * (np.log(2 * np.pi * (resid @ resid) / n) + 1)
    assert s.log_likelihood == pytest.approx(ll, rel=1e-10)


def test_singular_segment_is_null_and_isolated(spark):
    panel = _panel(spark)
    single = panel.where("treated = 0").withColumn("seg", F.lit("0"))
    df = single.unionByName(panel.withColumn("seg", F.lit("full")))
    fit = ols.fit_ols(df, "y", ["treated", "post", "did"], ["seg"], TERMS)
    rows = {(r.seg, r.term): r for r in ols.coefficient_table(fit, ["seg"]).collect()}
    assert rows[("0", "treated:post")].estimate is None
    assert rows[("full", "treated:post")].estimate == pytest.approx(6.0)
