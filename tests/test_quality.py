from triplake.operators.quality import Check, run_checks


def test_failure_counts_per_test(spark):
    t = spark.createDataFrame([(1, "a"), (1, "x"), (2, "x"), (None, "y"), (None, None)], "id int, kind string")
    empty = t.limit(0)
    suite = [
        Check("t", "not_null", ("id",)),
        Check("t", "accepted_values", ("kind",), ("a", "b")),
        Check("t", "accepted_values", ("id",), (1, 2)),
        Check("t", "unique", ("id",)),
        Check("t", "unique_combination_of_columns", ("id", "kind")),
        Check("empty", "not_null", ("id",)),
    ]
    got = sorted(map(tuple, run_checks(spark, {"t": t, "empty": empty}, suite).collect()))
    assert got == [
        ("empty", "not_null", "id", 0, True),
        ("t", "accepted_values", "id", 0, True),
        ("t", "accepted_values", "kind", 2, False),
        ("t", "not_null", "id", 2, False),
        ("t", "unique", "id", 1, False),
        ("t", "unique_combination_of_columns", "id,kind", 0, True),
    ]


def test_rows_that_pass_are_left_out_while_reading(spark, scratch):
    spark.createDataFrame([(1, "Y"), (None, "Y"), (3, "x"), (3, None), (3, "x")], "a int, b string").write.parquet(f"{scratch}/t")
    suite = [Check("t", "not_null", ("a",)), Check("t", "accepted_values", ("b",), ("Y", "N"))]
    found = run_checks(spark, {"t": spark.read.parquet(f"{scratch}/t")}, suite)
    assert {r.columns: r.failures for r in found.collect()} == {"a": 1, "b": 1}
    assert "PushedFilters: [Or(IsNull(a)" in found._jdf.queryExecution().executedPlan().toString()
