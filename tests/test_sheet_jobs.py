"""Whole jobs over two small sheets, checked value by value."""

import tempfile

import pytest

from tabscope.jobs import  statistics
from tabscope.tables import SHEET_DATA_COLUMNS

# order_date, product, category, region, sales, quantity, discount, profit, customer_age, rating, note
FIRST = [("2025-01-01", "A", "c", "N", 20.0, 1, 0.1, 1.0, 30, 4.0, None),
         ("2025-01-01", "A", "c", "N", 20.0, 1, 0.1, 1.0, 30, 4.0, None),  # a repeated record
         ("2025-01-02", "B", "c", None, 10.0, 2, 0.1, 2.0, 40, 4.0, None),
         ("2025-01-03", "B", "c", "N", None, 3, 0.1, 3.0, 50, 4.0, None),
         ("2025-01-04", "C", "d", "S", 30.0, 4, 0.1, 4.0, 60, 4.0, None)]
SECOND = [("2025-02-01", "A", "c", "N", 1.0, 1, 0.0, 0.0, 20, 1.0, "x"),
          ("2025-02-02", "A", "c", "N", 3.0, 1, 0.0, 0.0, 20, 1.0, "x")]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    types = ["string"] * 4 + ["double", "long", "double", "double", "long", "double", "string"]
    schema = "upload_id long, row_no long, " + ", ".join(f"{c} {t}" for c, t in zip(SHEET_DATA_COLUMNS, types))
    rows = [(u, n, *r) for u, sheet in ((1, FIRST), (2, SECOND)) for n, r in enumerate(sheet)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/sheet_rows.parquet")
    specs = [(1, 1, "bar", "product", "sales", "mean"), (1, 2, "bar", "region", "", None), (1, 3, "line", "nope", "sales", None)]
    spark.createDataFrame([(*s, "t") for s in specs], "upload_id long, chart_no int, chart_type string, x string, y string, "
                          "aggregation string, title string").write.parquet(f"{folder}/chart_specs.parquet")
    none = (None, None, None, None)
    spark.createDataFrame([(1, 1, "drop_column", "sales", none, "e"), (1, 2, "remove_duplicates", "", none, "e")],
                          "upload_id long, step_no int, action string, column_name string, params struct<strategy: string, "
                          "drop: string, dtype: string, method: string>, explanation string") \
        .write.parquet(f"{folder}/plan_steps.parquet")
    return folder


def test_key_metrics(spark, tables):
    first, second = [r.asDict() for r in statistics.key_metrics(spark, tables).orderBy("upload_id").collect()]
    assert (first["total_rows"], first["total_columns"], first["total_missing"], first["missing_percentage"]) == (5, 11, 7, 12.73)
    assert (second["total_rows"], second["total_missing"], second["missing_percentage"]) == (2, 0, 0.0)
    for r in (first, second):
        assert (r["numeric_columns"], r["categorical_columns"], r["datetime_columns"]) == (6, 4, 1)
