import pytest
from pyspark.sql import functions as F

from rentscope.operators import experiments as X
from rentscope.plans import experiments


def _units(spark, groups):
    """Exposure units built for the test: (experiment, arm, converted, metric) tuples."""
    rows = []
    i = 0
    for exp, arm, conv, metric in groups:
        i += 1
        rows.append((i, exp, i, arm, "web", conv, metric))
    return spark.createDataFrame(
        rows, "exposure_id long, experiment_id string, user_id long, arm string, segment string, converted int, time_on_page double"
    )


def _published(spark, exp="e1", swap=False):
    a, b = ("B", "A") if swap else ("A", "B")
    groups = [(exp, a, 1, None)] * 141 + [(exp, a, 0, None)] * 761 + [(exp, b, 1, None)] * 183 + [(exp, b, 0, None)] * 719
    return _units(spark, groups)


def _wide(units, by=("experiment_id",)):
    s = X.arm_summary(units, list(by)).withColumn("n", F.when(F.col("n") > 0, F.col("n")))
    return X.by_arm_wide(s, list(by), ["users", "conversions", "n", "mean", "std"])


def test_published_conversion_result(spark):
    w = _wide(_published(spark))
    chi = X.chi_square(X.contingency(w, ["experiment_id"]), ["experiment_id"]).first()
    assert chi.chi2 == pytest.approx(6.324082, abs=1e-6)
    assert chi.p_value == pytest.approx(0.011911, abs=1e-6)
    lift, lo, hi, rel = X.conversion_lift()
    r = w.select(lift.alias("l"), lo.alias("lo"), hi.alias("hi"), rel.alias("rel"), X.cohens_h().alias("h")).first()
    assert (r.l, r.rel, r.lo, r.hi) == pytest.approx((0.046563, 0.297872, 0.011201, 0.081925), abs=1e-6)
    assert r.h == pytest.approx(0.121536, abs=1e-6)


def test_wilson_intervals(spark):
    s = X.arm_summary(_published(spark), ["experiment_id"]).withColumn("rate", X.conversion_rate())
    lo, hi = X.wilson(F.col("rate"), F.col("users"))
    got = {r.arm: (r.lo, r.hi) for r in s.select("arm", lo.alias("lo"), hi.alias("hi")).collect()}
    assert got["A"] == pytest.approx((0.134083, 0.181471), abs=1e-6)
    assert got["B"] == pytest.approx((0.177924, 0.230361), abs=1e-6)


def test_sample_size_and_power(spark):
    units = _units(spark, [("e", "A", 1, None)] * 15 + [("e", "A", 0, None)] * 85 + [("e", "B", 0, None)])
    w = _wide(units)
    sz = X.sample_size(w, ["experiment_id"], 0.05).first()
    assert sz.cohens_h == pytest.approx(0.131896, abs=1e-6)
    assert (sz.n_per_arm, sz.n_per_arm_ceil, sz.n_total) == (902, 903, 1804)
    p = X.solve_power(X.sample_size(w, ["experiment_id"], 0.05), ["experiment_id"]).first()
    assert p.n_solved == pytest.approx(902.3412, rel=1e-6)
    assert p.achieved_power == pytest.approx(0.80, abs=1e-9)


def test_continuous_metric(spark):
    groups = [("e", "A", 0, float(v)) for v in [1, 2, 3, 4, 5]] + [("e", "B", 0, float(v)) for v in [2, 4, 6, 8, 10, 12]]
    w = _wide(_units(spark, groups))
    t = X.t_test(w, ["experiment_id"]).first()
    assert t.t == pytest.approx(-2.215647, abs=1e-6)
    assert t.df == 9
    assert t.p_value == pytest.approx(0.053946, abs=1e-6)
    diff, lo, hi, _ = X.mean_lift()
    r = w.select(X.cohens_d().alias("d"), diff.alias("diff"), lo.alias("lo"), hi.alias("hi")).first()
    assert (r.d, r.diff, r.lo, r.hi) == pytest.approx((1.341641, 4.0, 0.700828, 7.299172), abs=1e-6)


def test_swapping_arms_flips_signs_keeps_p(spark):
    base = X.readout(_wide(_published(spark)), ["experiment_id"]).where("metric = 'conversion'").first()
    swap = X.readout(_wide(_published(spark, swap=True)), ["experiment_id"]).where("metric = 'conversion'").first()
    assert swap.abs_lift == pytest.approx(-base.abs_lift)
    assert swap.p_value == pytest.approx(base.p_value)


def test_degenerate_groups_do_not_affect_others(spark):
    good = [("ok", "A", 1, 3.0), ("ok", "A", 0, 5.0), ("ok", "B", 1, 4.0), ("ok", "B", 1, 9.0)]
    only_a = [("solo", "A", 1, 2.0), ("solo", "A", 0, 3.0)]
    const = [("flat", "A", 0, 7.0), ("flat", "A", 1, 7.0), ("flat", "B", 0, 7.0), ("flat", "B", 1, 7.0)]
    w = _wide(_units(spark, good + only_a + const))
    t = {r.experiment_id: r for r in X.t_test(w, ["experiment_id"]).collect()}
    assert t["solo"].p_value is None and t["flat"].p_value is None and t["ok"].p_value is not None
    ro = {(r.experiment_id, r.metric): r for r in X.readout(w, ["experiment_id"]).collect()}
    assert ro[("solo", "conversion")].abs_lift is None
    assert ro[("ok", "time_on_page")].abs_lift == pytest.approx(2.5)
    single = _wide(_units(spark, good)).select(X.cohens_h().alias("h")).first().h
    assert {r.experiment_id: r for r in w.select("experiment_id", X.cohens_h().alias("h")).collect()}["ok"].h == pytest.approx(single)


def test_segments_equal_separate_runs(spark):
    rows = [("e", "A", 1, 3.0)] * 3 + [("e", "A", 0, 6.0)] * 5 + [("e", "B", 1, 9.0)] * 4 + [("e", "B", 0, 1.0)] * 2
    units = _units(spark, rows)
    units = units.withColumn("segment", F.when(F.col("exposure_id") % 2 == 0, "ios").otherwise("web"))
    by = ["experiment_id", "segment"]
    s = X.arm_summary(units, by).withColumn("n", F.when(F.col("n") > 0, F.col("n")))
    joint = {(r.segment, r.metric): r.p_value for r in X.readout(X.by_arm_wide(s, by, ["users", "conversions", "n", "mean", "std"]), by).collect()}
    for seg in ["ios", "web"]:
        alone = X.readout(_wide(units.where(F.col("segment") == seg)), ["experiment_id"]).collect()
        for r in alone:
            assert joint[(seg, r.metric)] == pytest.approx(r.p_value, nan_ok=True) or (joint[(seg, r.metric)] is None and r.p_value is None)


def test_units_deduplicate_and_filter_arms(spark):
    rows = [(1, "e", 1, "A", "web", 1, 3.0), (1, "e", 1, "A", "web", 1, 3.0), (2, "e", 2, "C", "web", 0, 4.0), (3, "e", 3, None, "web", 0, 5.0), (4, "e", 4, "B", "web", None, float("nan"))]
    df = spark.createDataFrame(rows, "exposure_id long, experiment_id string, user_id long, arm string, segment string, converted int, time_on_page double")
    u = X.exposure_units(df).orderBy("exposure_id").collect()
    assert [r.exposure_id for r in u] == [1, 4]
    assert u[1].time_on_page is None


def test_quality_report_groups_a_bounded_number_of_rows_per_task(spark, tmp_path, monkeypatch):
    """Exposures 0 and 1 were sent twice, and user 0 saw both arms."""
    exposures = spark.range(200).selectExpr(
        "id DIV 2 + 98 * int(id > 3) AS exposure_id", "'e1' AS experiment_id", "id DIV 4 AS user_id", "if(id DIV 2 % 2 = 0 OR id > 3, 'A', 'B') AS arm",
        "int(null) AS converted", "1.0D AS time_on_page", "timestamp'2024-01-01' AS logged_at", "timestamp'2024-01-02' AS received_at",
    ).where("id < 4 OR id % 2 = 0")
    exposures.write.parquet(f"{tmp_path}/ab_exposures.parquet")
    monkeypatch.setattr(experiments, "ROWS_PER_TASK", 1, raising=False)
    report = experiments.exposure_quality_report(spark, str(tmp_path))
    assert [tuple(row) for row in report.collect()] == [("e1", 102, 100, 2, 0, 0, 100, 0, 100, 1)]
    plan = report._jdf.queryExecution().toString()
    assert "exposure_id" in plan and plan.count(", 102, REPARTITION_BY_NUM") + plan.count(", 102), REPARTITION_BY_NUM") >= 2
