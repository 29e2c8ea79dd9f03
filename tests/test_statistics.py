from datetime import datetime

from pyspark.sql import functions as F
from tabscope.operators import stats as S


def test_datetime_role_needs_more_than_sixty_percent(spark):
    def roles(good):
        rows = [(1, "2024-01-05" if i < good else "junk") for i in range(10)]
        df = spark.createDataFrame(rows, "k int, d string")
        return S.column_roles(df, ["k"], ["d"], set()).first()["role"]
    assert roles(6) == "categorical"
    assert roles(7) == "datetime"


def test_top_and_least_common_order(spark):
    rows = [(1, v) for v in ["b", "b", "a", "a", "c", None]]
    df = spark.createDataFrame(rows, "k int, t string")
    freq = S.text_frequencies(df, ["k"], ["t"])
    summ = S.categorical_summary(freq, ["k"]).first()
    assert (summ["unique_count"], summ["most_common"], summ["least_common"]) == (3, "a", "c")
    top = [(r["rank"], r["value"], r["pct"]) for r in S.top_categories(freq, ["k"], 5).orderBy("rank").collect()]
    assert top == [(1, "a", 40.0), (2, "b", 40.0), (3, "c", 20.0)]


def _obs(spark, points):
    return spark.createDataFrame([(1, "v", datetime.fromisoformat(t), float(v)) for t, v in points],
                                 "k int, column_name string, ts timestamp_ntz, v double")


def test_describe_all_counts_text_values_once(spark, tmp_path):
    from tabscope.jobs.statistics import describe_all
    from tabscope.operators.profile import quartiles
    from tabscope.tables import SHEET_NUMERIC_COLUMNS, SHEET_TEXT_COLUMNS
    schema = ", ".join(["upload_id long", *(f"{c} double" for c in SHEET_NUMERIC_COLUMNS), *(f"{c} string" for c in SHEET_TEXT_COLUMNS)])
    rows = [(1, *[float(i)] * 6, "d", v, None, "r", "n") for i, v in enumerate(["b", "b", "a", "a", "c", None])]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    found = describe_all(spark, str(tmp_path))
    got = {r.stat: (r.num_value, r.text_value) for r in found.where("column_name = 'product'").collect()}
    assert got == {"count": (5.0, None), "unique": (3.0, None), "top": (None, "a"), "freq": (2.0, None)}
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    sheets = spark.read.parquet(f"{tmp_path}/sheet_rows.parquet")
    # besides the quartiles: moments, missing values and text values
    assert scans(found) == scans(quartiles(sheets, ["upload_id"], SHEET_NUMERIC_COLUMNS)) + 3
