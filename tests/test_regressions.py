"""Constant columns, wide integers, header-only files, converted text and resumed streams."""

import pytest
from pyspark.sql import functions as F

from tabscope.jobs import streams, uploads
from tabscope.operators.clean import normalize
from tabscope.operators.profile import correlation_cells


def test_constant_columns_have_no_correlation_or_z_score(spark):
    df = spark.range(1000).select(F.lit(1).alias("k"), F.lit(0.1).alias("x"), F.rand(1).alias("y")).repartition(7)
    rows = {(r.col_a, r.col_b): r["corr"] for r in correlation_cells(df, ["k"], ["x", "y"]).collect()}
    assert rows["x", "x"] is rows["x", "y"] is rows["y", "x"] is None and rows["y", "y"] == 1
    out = normalize(df, ["k"], "x", "zscore").select("x", "step_ok").distinct().collect()
    assert [tuple(r) for r in out] == [(0.1, False)]


@pytest.fixture()
def lines_dir(spark, scratch):
    lines = [(1, 0, "a,b"), (1, 1, "100000000000000000000,1"), (1, 2, "7,1.5"), (2, 0, "x,y,z")]
    spark.createDataFrame(lines, "upload_id long, line_no int, line string").repartition(2).write.parquet(
        f"{scratch}/upload_lines.parquet")
    return scratch


def test_wide_integers_and_files_without_data(spark, lines_dir):
    ints = {(r.line_no, r.col_pos): (r.int_value, r.step_ok) for r in uploads.to_int(spark, lines_dir).collect()}
    assert ints == {(1, 1): (None, True), (2, 1): (7, True), (1, 2): (None, False), (2, 2): (None, False)}
    types = {(r.upload_id, r.col_pos): (r.column_name, r.inferred_type, r.value_count)
             for r in uploads.infer_upload_types(spark, lines_dir).collect()}
    assert types == {(1, 1): ("a", "double", 2), (1, 2): ("b", "double", 2),
                     (2, 1): ("x", "double", 0), (2, 2): ("y", "double", 0), (2, 3): ("z", "double", 0)}


def test_stream_over_a_folder_resumes(spark, lines_dir):
    first = sorted(streams.stream_ingest_lines(spark, lines_dir).collect())
    assert len(first) == 4
    more = spark.createDataFrame([(2, 1, "1,2,3")], "upload_id long, line_no int, line string")
    more.write.mode("append").parquet(f"{lines_dir}/upload_lines.parquet")
    again = sorted(streams.stream_ingest_lines(spark, lines_dir).collect())
    assert len(again) == 7 and set(first) < set(again)
