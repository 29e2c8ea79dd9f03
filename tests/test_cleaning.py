from pyspark.sql import functions as F

from tabscope.operators import clean as C
from tabscope.plans.recipe import advise


def test_mean_fill_widens_integers(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, None)], "k int, row_no int, x bigint")
    got = [r["x"] for r in C.fill_missing(df, ["k"], "x", "mean").orderBy("row_no").collect()]
    assert got == [1.0, 2.0, 1.5]


def test_mode_fill_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(["b", "b", "a", "a", None])],
                               "k int, row_no int, x string")
    out = C.fill_missing(df, ["k"], "x", "mode").where("row_no = 4").first()
    assert out["x"] == "a" and out["filled"] and out["step_ok"]


def test_all_null_fill_fails(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None)], "k int, row_no int, x double")
    out = C.fill_missing(df, ["k"], "x", "mean").collect()
    assert all(not r["step_ok"] and r["x"] is None for r in out)


def test_normalize_fails_on_zero_range(spark):
    df = spark.createDataFrame([(1, i, 5.0) for i in range(3)], "k int, row_no int, x double")
    out = C.normalize(df, ["k"], "x", "minmax").collect()
    assert all(r["x"] == 5.0 and not r["step_ok"] for r in out)


def _steps(spark, rows):
    return spark.createDataFrame(
        rows, "k int, step_no int, action string, column_name string, "
              "params struct<strategy: string, drop: string, dtype: string, method: string>")


def test_advice_thresholds(spark):
    steps = _steps(spark, [(1, 1, "fill_missing", "a", ("mean", None, None, None)),
                           (1, 2, "fill_missing", "b", ("mean", None, None, None)),
                           (1, 3, "drop_column", "c", (None, None, None, None)),
                           (1, 4, "drop_column", "d", (None, None, None, None)),
                           (1, 5, "drop_column", "e", (None, None, None, None)),
                           (1, 6, "fill_missing", "b", ("mode", None, None, None)),
                           (1, 7, "fill_missing", "Missing", ("mode", None, None, None))])
    measures = spark.createDataFrame(
        [(1, "a", 40.0, 0.1), (1, "b", 40.01, 0.1), (1, "c", 0.0, 0.1), (1, "d", 4.99, 2.0),
         (1, "e", 5.0, 0.1)], "k int, column_name string, missing_pct double, skewness double")
    got = {r["step_no"]: (r["verdict"], r["action"], r["param"])
           for r in advise(steps, measures, ["k"], ["a", "b", "c", "d", "e"], ["a", "b", "c", "d", "e"]).collect()}
    assert got[1] == ("kept", "fill_missing", "mean")
    assert got[2] == ("fill_to_drop", "drop_missing", "column")
    assert got[3][0] == "kept" and got[5][0] == "kept"
    assert got[4] == ("drop_to_fill", "fill_missing", "median")
    assert got[6][0] == "removed" and got[7][0] == "removed"


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([1.0, 2.0, 10.0, 4.0, None, float("nan")])],
                               "k int, row_no int, x double")
    got = [(r.x, r.filled) for r in C.fill_missing(df, ["k"], "x", "median").orderBy("row_no").collect()]
    assert got == [(1.0, False), (2.0, False), (10.0, False), (4.0, False), (3.0, True), (3.0, True)]


def test_row_and_column_drops(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, None), (1, 3, float("nan"))], "k int, row_no int, x double")
    assert [r.row_no for r in C.drop_null_rows(df, "x").collect()] == [1]
    assert C.drop_column(df, "x").columns == ["k", "row_no"]


def test_duplicates_keep_the_first_row_of_each_dataset(spark):
    rows = [(1, 3, None, "a"), (1, 1, float("nan"), "a"), (1, 2, 1.0, "a"), (1, 4, 1.0, "A"), (1, 5, 1.0, "a"), (2, 9, 1.0, "a")]
    df = spark.createDataFrame(rows, "k int, row_no int, x double, t string")
    got = sorted(tuple(r) for r in C.drop_duplicates(df, ["k"], ["x", "t"], "row_no").collect())
    assert got == [(1, 1, None, "a"), (1, 2, 1.0, "a"), (1, 4, 1.0, "A"), (2, 9, 1.0, "a")]


def test_strict_cast_fails_for_the_whole_dataset(spark):
    df = spark.createDataFrame([(1, 1, 127), (1, 2, None), (2, 1, 5), (2, 2, 128), (3, 1, -128)], "k int, row_no int, x long")
    out = C.cast_range_check(df, ["k"], "x", -128, 127, "tinyint", "small").orderBy("k", "row_no").collect()
    assert [(r.small, r.step_ok) for r in out] == [(127, True), (None, True), (None, False), (None, False), (-128, True)]


def test_numbers_from_text_and_text_from_numbers(spark):
    texts = ["1", " 2.5 ", "-.5e1", "1,5", "inf", "nan", "", None, "0x1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.x for r in df.select("i", C.to_float(F.col("t")).alias("x")).orderBy("i").collect()]
    assert got == [1.0, 2.5, -5.0] + [None] * 6
    df = spark.createDataFrame([(1, 4.5), (2, None), (3, float("nan"))], "i int, x double")
    assert [r.x for r in C.to_text(df, "x").orderBy("i").collect()] == ["4.5", None, None]


def test_minmax_scales_each_dataset(spark):
    df = spark.createDataFrame([(1, 1, -5.0), (1, 2, 0.0), (1, 3, 15.0), (1, 4, None), (2, 1, 1.0), (2, 2, 3.0)],
                               "k int, row_no int, x double")
    assert [r.x for r in C.normalize(df, ["k"], "x").orderBy("k", "row_no").collect()] == [0.0, 0.25, 1.0, None, 0.0, 1.0]
