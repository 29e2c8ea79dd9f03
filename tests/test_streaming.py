"""Streaming jobs resume from their checkpoint and write every result once."""

import pandas as pd
from tabscope.streaming import incremental as I
from tabscope.tables import SHEET_DATA_COLUMNS


def _write(spark, pdf, folder, name, schema):
    spark.createDataFrame(pdf, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{name}")
    import glob, shutil
    part = glob.glob(f"{folder}/_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}")


def test_missing_profile_stream_matches_batch(spark, scratch):
    import os
    cols = ["k", "a", "b"]
    schema = "k long, a double, b string"
    p1 = pd.DataFrame({"k": [1, 1, 2], "a": [1.0, None, float("nan")], "b": ["x", None, "y"]})
    p2 = pd.DataFrame({"k": [1, 2], "a": [2.0, 3.0], "b": [None, None]})
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    _write(spark, p1, src, "rows_1.parquet", schema)
    sch = spark.createDataFrame(p1, schema).schema
    I.run_until_caught_up(I.missing_profile_stream(I.read_stream(spark, src, "rows", sch), "k", ["a", "b"], out, ck))
    _write(spark, p2, src, "rows_2.parquet", schema)
    I.run_until_caught_up(I.missing_profile_stream(I.read_stream(spark, src, "rows", sch), "k", ["a", "b"], out, ck))
    got = {(r["k"], r["column_name"]): (r["rows"], r["missing_count"], r["missing_pct"])
           for r in I.read_latest(spark, out, ["k", "column_name"]).collect()}
    assert got == {(1, "a"): (3, 1, 33.33), (1, "b"): (3, 2, 66.67), (2, "a"): (2, 1, 50.0),
                   (2, "b"): (2, 1, 50.0)}
