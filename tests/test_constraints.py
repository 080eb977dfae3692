from rentscope.operators.constraints import check_table


def _violations(report):
    return {row.rule: row.violations for row in report.collect()}


def test_each_rule_counts_its_own_rows(spark):
    rows = [(1, 1, 5.0), (1, 1, 5.0), (1, 1, 6.0), (9, 8, 5.0), (None, 1, -1.0), (None, 1, -1.0), (2, None, None)]
    fact = spark.createDataFrame(rows, "a int, b int, v double")
    known = {"a": spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int"), "b": spark.createDataFrame([(1,)], "id int")}
    report = check_table(fact, "fact", {"missing": "a IS NULL OR b IS NULL", "negative": "v < 0"}, ["a", "b"], known, duplicates=True)
    assert _violations(report) == {"missing": 3, "negative": 2, "unique": 2, "reference": 1, "duplicate_row": 2}
    assert set(_violations(check_table(fact.limit(0), "fact", {"negative": "v < 0"}, ["a"], {"a": known["a"]})).values()) == {0}
