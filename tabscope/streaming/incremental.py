"""Structured Streaming jobs that keep tabscope results up to date as rows arrive.

Sources are Parquet folders read as file streams; every job keeps a
checkpoint so that a stopped job resumes where it left off. Sinks are
written exactly once:

* memory entries go to the memory store, one run per micro-batch;
* keyed results maintained in ``update`` mode are written by ``foreachBatch``
  into a per-batch folder (``batch_id=<n>``), overwritten if the batch is
  replayed after a failure; readers take the newest row per key
  (:func:`read_latest`), so the table behaves as if updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabscope.functions.values import round_half_up
from tabscope.operators import replies as R
from tabscope.operators.profile import _is_missing
from tabscope.sources import csv_lines as CL
from tabscope.sources import memory_store as M


def read_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int = 1) -> DataFrame:
    """Files ``<table>*.parquet`` arriving in ``folder``, as a stream."""
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", f"{table}*.parquet")
            .option("maxFilesPerTrigger", max_files)
            .parquet(folder))


def _upsert_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a table kept by :func:`_upsert_batches`."""
    rows = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def missing_profile_stream(rows: DataFrame, key: str, columns: list[str], out: str,
                           checkpoint: str) -> StreamingQuery:
    """Per-dataset row and null counts of every column, updated per micro-batch."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               _is_missing(rows, c).cast("int").alias("missing"))
                      for c in columns])
    counts = (rows.select(key, F.inline(cells))
              .groupBy(key, "column_name")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("missing").cast("long").alias("missing_count")))
    result = counts.withColumn("missing_pct", round_half_up(
        F.col("missing_count") * 100.0 / F.col("rows"), 2))
    return (result.writeStream.outputMode("update").foreachBatch(_upsert_batches(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def reply_health_stream(replies: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Hourly reply counts per agent by outcome, late replies included."""
    rec = R.with_missing_keys(R.with_recovered(replies.select("agent", "requested_at", "text")))
    outcome = F.when(F.col("text").isNull(), "timed_out") \
        .when(F.col("json").isNull(), "unrecoverable").otherwise("usable")
    counts = (rec.withColumn("outcome", outcome)
              .groupBy("agent", F.date_trunc("hour", F.col("requested_at")).cast("timestamp_ntz").alias("hour"))
              .agg(F.count(F.lit(1)).alias("replies"),
                   *[F.count_if(F.col("outcome") == o).alias(o)
                     for o in ["timed_out", "unrecoverable", "usable"]]))
    return (counts.writeStream.outputMode("update").foreachBatch(_upsert_batches(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def memory_append_stream(entries: DataFrame, store: str, checkpoint: str, job: str) -> StreamingQuery:
    """Append arriving memory entries to the memory store once each.

    Each micro-batch is a run of its own in the store, named by ``job`` and the batch's
    number; a batch that is replayed after a failure replaces its earlier attempt.
    """
    rows = entries.withColumn("text_head", F.substring("text", 1, M.STORED_TEXT_CHARS))

    def append(batch: DataFrame, batch_id: int) -> None:
        M.append_entries(batch, store, f"{job}-{batch_id}")

    return (rows.writeStream.outputMode("append").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingest_lines_stream(lines: DataFrame, key: str, out: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving CSV lines into cells once the upload's header has arrived.

    Repeated copies of a line are dropped with streaming de-duplication;
    data lines meet their header through a stream-stream join, whose state
    holds lines that arrive before their header. Each micro-batch writes its
    cells and quarantined lines into its own batch folder, overwritten on
    replay, so every cell is written once.
    """
    unique = lines.dropDuplicates([key, "line_no"])
    text = CL.clean_line(F.col("line"), F.col("line_no"))
    parsed = unique.select(key, "line_no", CL.split_fields(text).alias("fields"), text.alias("_text"))
    headers = parsed.where(F.col("line_no") == 0).select(
        F.col(key).alias("_hkey"), F.col("fields").alias("header"))
    data = parsed.where((F.col("line_no") > 0) & (F.col("_text") != "")).drop("_text")
    joined = data.join(headers, F.col(key) == F.col("_hkey")).drop("_hkey")

    def write(batch: DataFrame, batch_id: int) -> None:
        too_long = F.size("fields") > F.size("header")
        cells = batch.where(~too_long).select(
            key, "line_no", "fields", F.posexplode("header").alias("_pos", "column_name")).select(
            key, "line_no", (F.col("_pos") + 1).cast("int").alias("col_pos"), "column_name",
            F.try_element_at(F.col("fields"), F.col("_pos") + 1).alias("value"))
        cells.write.mode("overwrite").parquet(f"{out}/cells/batch_id={batch_id}")
        (batch.where(too_long).select(key, "line_no", F.size("fields").alias("fields"),
                                      F.size("header").alias("header_fields"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))

    return (joined.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
