import math

import pytest
from pyspark.sql import functions as F

from tabscope.operators import profile as P
from tabscope.operators import stats as S


def _one(spark, values, dtype="double"):
    return spark.createDataFrame([(1, v) for v in values], f"k int, x {dtype}")


def test_zero_iqr_means_no_outliers(spark):
    out = P.iqr_outliers(_one(spark, [1.0, 1.0, 1.0, 1.0, 100.0]), ["k"], ["x"]).first()
    assert out["outlier_count"] == 0


def test_nan_counts_as_missing(spark):
    df = _one(spark, [1.0, float("nan"), None, 4.0])
    m = P.missing_profile(df, ["k"], ["x"]).first()
    assert m["missing_count"] == 2 and m["missing_pct"] == 50.0


def test_pairwise_correlation(spark):
    rows = [(1, 1.0, 1.0), (1, 2.0, 5.0), (1, None, 9.0), (1, 4.0, None), (1, 7.0, 6.0)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in P.correlation_matrix(df, ["k"], ["a", "b"]).collect()}
    assert cells[("a", "b")] == 0.7643 == cells[("b", "a")]
    assert cells[("a", "a")] == 1.0


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 1.0, 3.0), (1, 1.0, 5.0)], "k int, a double, b double")
    cells = P.correlation_cells(df, ["k"], ["a", "b"]).collect()
    assert all(r["corr"] is None for r in cells if "a" in (r["col_a"], r["col_b"]))


def test_duplicates_treat_null_and_nan_alike(spark):
    rows = [(1, None, "x"), (1, float("nan"), "x"), (1, 2.0, "x"), (1, 2.0, "X"), (2, 1.0, None)]
    df = spark.createDataFrame(rows, "k int, v double, t string")
    got = {r["k"]: (r["row_count"], r["duplicate_rows"]) for r in P.duplicate_count(df, ["k"], ["v", "t"]).collect()}
    assert got == {1: (4, 1), 2: (1, 0)}


def test_distinct_counts_exact_text_and_numbers_by_value(spark):
    rows = [(1, "North", 1.0), (1, "north", 1.0), (1, " North", 2.0), (1, None, None), (1, "", 2.0)]
    df = spark.createDataFrame(rows, "k int, t string, v double")
    got = {r["column_name"]: r["unique_count"]
           for r in P.distinct_counts(df, ["k"], ["t", "v"], {"v"}).collect()}
    assert got == {"t": 4, "v": 2}


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (1, None, "b")], "k int, `a.b` double, `a b` string")
    got = P.missing_profile(df, ["k"], ["a.b", "a b"]).collect()
    assert sorted(r["missing_count"] for r in got) == [0, 1]


def test_empty_table_has_zero_percentages(spark):
    df = spark.createDataFrame([], "k int, x double")
    assert P.missing_profile(df, ["k"], ["x"]).count() == 0


def test_outliers_are_counted_without_grouping_by_value(spark, capsys):
    import re

    from tabscope.operators.profile import iqr_outliers
    rows = spark.createDataFrame([(1, float(v), 5.0) for v in [*range(10), 99]] + [(2, None, 1.0), (None, 3.0, 1.0)],
                                 "id long, a double, b double")
    quarts = spark.createDataFrame([(1, "a", 2.0, 8.0), (1, "b", 5.0, 5.0), (2, "b", 1.0, 1.0)],
                                   "id long, column_name string, q_0 double, q_1 double")
    found = iqr_outliers(rows, ["id"], ["a", "b"], quarts)
    assert sorted(((r.id or 0, r.column_name, r.q1, r.q3, r.outlier_count) for r in found.collect()), key=str) == sorted([
        (1, "a", 2.0, 8.0, 1), (1, "b", 5.0, 5.0, 0), (2, "a", None, None, 0), (2, "b", 1.0, 1.0, 0),
        (0, "a", None, None, 0), (0, "b", None, None, 0)], key=str)
    found.explain()
    assert not re.search(r"keys=\[[^]]*\bv#", capsys.readouterr().out)
