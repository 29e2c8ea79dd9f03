"""Read folders of CSV files into typed cells.

Files are read in parallel, large ones in several blocks. A line's position in its file is
its place within its block plus the lines of the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscope.sources.csv_lines import BOOLEAN_TOKENS, infer_types, na_to_null, number_value, parse_lines


def read_file_lines(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """(key, line_no from 0, line) of all text files in the ``<key>=<value>`` folders below ``folder``."""
    where = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    lines = (spark.read.text(folder, lineSep="\n").select(key, F.col("value").alias("line"), *where)
             .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    upto = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_block"))
    blocks = blocks.withColumn("_before", upto - F.col("_lines"))
    return lines.join(blocks, ["_file", "_block"]).select(
        key, (F.col("_id") - F.col("_first") + F.col("_before")).cast("int").alias("line_no"), "line")


def typed_value(value: Column, kind: Column) -> list[Column]:
    """The cell in the one of four columns that fits its column's type; all are null for a missing value."""
    v = na_to_null(value)
    return [F.when(kind == "bigint", F.trim(v).try_cast("bigint")).alias("int_value"),
            F.when(kind == "double", number_value(v)).alias("double_value"),
            F.when(kind == "boolean", v.isin(BOOLEAN_TOKENS[:3])).alias("bool_value"),
            F.when(kind == "string", v).alias("text_value")]


def load_typed_cells(spark: SparkSession, folder: str, key: str) -> dict[str, DataFrame]:
    """Read, parse and type every file below ``folder``.

    A column's type is decided by all its values in the file: one that does not fit changes the
    type of the whole column. Returns ``cells`` (key, line_pos, col_pos, column_name, column_type and
    one value column per type), ``rejected`` lines with more fields than the header, and ``columns``
    (per file and column: type, nulls, values, and the file's data rows), header-only files included.
    """
    parsed = parse_lines(read_file_lines(spark, folder, key), key, unique=True)
    types = infer_types(parsed["cells"], parsed["headers"], key, spaced_numbers=True).checkpoint()
    kinds = types.select(key, "col_pos", F.col("inferred_type").alias("column_type"))
    cells = parsed["cells"].join(kinds, [key, "col_pos"]).select(
        key, F.col("line_no").alias("line_pos"), "col_pos", "column_name", "column_type",
        *typed_value(F.col("value"), F.col("column_type")))
    columns = types.withColumn("data_rows", F.col("null_count") + F.col("value_count"))
    return {"cells": cells, "rejected": parsed["rejected"], "columns": columns}
