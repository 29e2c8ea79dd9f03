"""Folders of CSV files: positions, types decided by whole files, and rejected lines."""

import os

from tabscope.jobs.uploads import load_csv_files
from tabscope.sources.csv_files import load_typed_cells, read_file_lines


def _write(folder, files):
    for key, text in files.items():
        os.makedirs(f"{folder}/upload_id={key}")
        with open(f"{folder}/upload_id={key}/file.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_lines_keep_their_position_in_files_of_many_blocks(spark, scratch):
    _write(scratch, {k: "".join(f"{k}:{n}\r\n" if n % 7 else "\n" for n in range(3000 * k)) for k in (1, 2)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_file_lines(spark, scratch, "upload_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.upload_id, r.line_no) for r in rows) == [(k, n) for k in (1, 2) for n in range(3000 * k)]
    assert all(r.line == (f"{r.upload_id}:{r.line_no}\r" if r.line_no % 7 else "") for r in rows)


def test_one_value_changes_the_type_of_its_column(spark, scratch):
    _write(scratch, {1: "﻿a,b,c,d\n 1 ,1.5,True,x\n\n2,NA,FALSE\n3,4,5,6,7\n9007199254740993,2,,\n", 2: "a,b\n1,True\nx, 2\n", 3: "only,header"})
    rows = {(r.upload_id, r.line_pos, r.col_pos): tuple(r)[3:] for r in load_csv_files(spark, scratch).collect()}
    none = (None, None, None, None)
    assert rows == {
        (1, 1, 1): ("a", "bigint", 1, None, None, None), (1, 1, 2): ("b", "double", None, 1.5, None, None),
        (1, 1, 3): ("c", "boolean", None, None, True, None), (1, 1, 4): ("d", "string", None, None, None, "x"),
        (1, 3, 1): ("a", "bigint", 2, None, None, None), (1, 3, 2): ("b", "double", *none),
        (1, 3, 3): ("c", "boolean", None, None, False, None), (1, 3, 4): ("d", "string", *none),
        (1, 5, 1): ("a", "bigint", 9007199254740993, None, None, None), (1, 5, 2): ("b", "double", None, 2.0, None, None),
        (1, 5, 3): ("c", "boolean", *none), (1, 5, 4): ("d", "string", *none),
        (2, 1, 1): ("a", "string", None, None, None, "1"), (2, 1, 2): ("b", "string", None, None, None, "True"),
        (2, 2, 1): ("a", "string", None, None, None, "x"), (2, 2, 2): ("b", "string", None, None, None, " 2")}
    found = load_typed_cells(spark, scratch, "upload_id")
    assert [(r.upload_id, r.line_no) for r in found["rejected"].collect()] == [(1, 4)]
    assert {(r.upload_id, r.column_name, r.inferred_type, r.data_rows) for r in found["columns"].where("upload_id > 1").collect()} == {
        (2, "a", "string", 2), (2, "b", "string", 2), (3, "only", "double", 0), (3, "header", "double", 0)}
