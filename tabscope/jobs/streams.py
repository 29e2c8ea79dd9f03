"""Streaming jobs over the table folders, run until caught up.

Each job streams ``<table>.parquet`` files from ``base_dir``, keeps its
checkpoint and output below the shared folder, processes everything that
has arrived and returns the resulting table. The folder depends on the job and
``base_dir`` alone, so a later run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.session import source_work_path
from tabscope.sources import memory_store as M
from tabscope.streaming import incremental as I
from tabscope.tables import SHEET_DATA_COLUMNS, SHEET_KEY, read_table


def _source(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    known = read_table(spark, base_dir, table)
    if f"/{table}.parquet/" in (known.inputFiles() or [""])[0]:  # a folder of part files
        return spark.readStream.schema(known.schema).parquet(f"{base_dir}/{table}.parquet")
    return I.read_stream(spark, base_dir, table, known.schema)


def stream_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload null counts of every data column, maintained as sheet rows arrive."""
    work = source_work_path(spark, "stream_missing_profile", base_dir)
    rows = _source(spark, base_dir, "sheet_rows")
    I.run_until_caught_up(I.missing_profile_stream(rows, SHEET_KEY, SHEET_DATA_COLUMNS,
                                                   f"{work}/result", f"{work}/checkpoint"))
    return I.read_latest(spark, f"{work}/result", [SHEET_KEY, "column_name"]).select(
        SHEET_KEY, "column_name", "rows", "missing_count", "missing_pct")


def stream_reply_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly reply counts per agent by outcome, maintained as replies arrive."""
    work = source_work_path(spark, "stream_reply_health", base_dir)
    replies = _source(spark, base_dir, "llm_replies")
    I.run_until_caught_up(I.reply_health_stream(replies, f"{work}/result", f"{work}/checkpoint"))
    return I.read_latest(spark, f"{work}/result", ["agent", "hour"]).select(
        "agent", "hour", "replies", "timed_out", "unrecoverable", "usable")


def stream_memory_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory entries appended once each, as they arrive, to the store that the batch jobs use."""
    work = source_work_path(spark, "stream_memory_append", base_dir)
    store, job = M.store_path(spark, base_dir), "stream_memory_append"
    entries = _source(spark, base_dir, "memory_entries")
    I.run_until_caught_up(I.memory_append_stream(entries, store, f"{work}/checkpoint", job))
    return M.read_entries(spark, store, job).select(
        "entry_id", "session_id", "entry_type", "stored_at", "text_head", "embedding")


def stream_ingest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV upload lines parsed into cells as they arrive, exactly once."""
    work = source_work_path(spark, "stream_ingest_lines", base_dir)
    lines = _source(spark, base_dir, "upload_lines")
    I.run_until_caught_up(I.ingest_lines_stream(lines, SHEET_KEY, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.option("basePath", f"{work}/out/cells").parquet(
        f"{work}/out/cells/batch_id=*").drop("batch_id")
