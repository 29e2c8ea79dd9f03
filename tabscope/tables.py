"""Where the uploaded-sheet tables live and which of their columns are data.

A ``base_dir`` holds one Parquet folder or file per table, named
``<table>.parquet``. Jobs read only the columns they use, so Parquet scans
prune everything else.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Data columns of a loaded sales sheet, in file order.
SHEET_DATA_COLUMNS = ["order_date", "product", "category", "region", "sales", "quantity",
                      "discount", "profit", "customer_age", "rating", "note"]
SHEET_NUMERIC_COLUMNS = ["sales", "quantity", "discount", "profit", "customer_age", "rating"]
SHEET_TEXT_COLUMNS = ["order_date", "product", "category", "region", "note"]
# Bookkeeping columns: the dataset key, the file-order key and the load time.
SHEET_KEY = "upload_id"
SHEET_ORDER = "row_no"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer
    partitions than cores (a file with one row group is read by one task), so
    CPU-heavy per-row expressions use every core. Large inputs already have
    many partitions and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_rows(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Round-robin the rows over tasks of at most about ``rows_per_task`` rows, and over every
    core, for per-row work so heavy that a task over a whole file block would take very long."""
    tasks = math.ceil(df.count() / rows_per_task)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism))


def sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_rows")
