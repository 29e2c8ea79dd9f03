"""Operational reports across uploads, sessions and questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscope.functions.dates import seconds_between
from tabscope.tables import SHEET_KEY, read_table

# A row landing more than this many seconds after its upload counts as late.
LATE_AFTER_SECONDS = 3600
TOP_QUESTIONS = 3


def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: rows, lines, recipe steps, chart specs, replies, memories,
    questions and the latest activity time. Every table is aggregated by its
    own key before the joins, so only one row per key is joined."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)
    uploads = t("uploads").select(SHEET_KEY, "session_id", "uploaded_at")
    per_upload = [
        t("sheet_rows").groupBy(SHEET_KEY).agg(F.count(F.lit(1)).alias("sheet_rows")),
        t("upload_lines").groupBy(SHEET_KEY).agg(F.count_distinct("line_no").alias("lines")),
        t("plan_steps").groupBy(SHEET_KEY).agg(F.count_distinct("step_no").alias("steps")),
        t("chart_specs").groupBy(SHEET_KEY).agg(F.count(F.lit(1)).alias("charts")),
    ]
    per_session = [
        t("llm_replies").groupBy("session_id").agg(F.count(F.lit(1)).alias("replies"),
                                                   F.max("received_at").alias("_t1")),
        t("memory_entries").groupBy("session_id").agg(F.count(F.lit(1)).alias("memories"),
                                                      F.max("stored_at").alias("_t2")),
        t("user_questions").groupBy("session_id").agg(F.count(F.lit(1)).alias("questions"),
                                                      F.max("asked_at").alias("_t3")),
    ]
    out = uploads
    for agg in per_upload:
        out = out.join(agg, SHEET_KEY, "left")
    for agg in per_session:
        out = out.join(agg, "session_id", "left")
    counts = ["sheet_rows", "lines", "steps", "charts", "replies", "memories", "questions"]
    return out.select(SHEET_KEY, "session_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                      F.greatest("uploaded_at", "_t1", "_t2", "_t3").alias("last_activity"))


def upload_load_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after each upload its rows landed, and how many were over an hour late."""
    uploads = read_table(spark, base_dir, "uploads").select(SHEET_KEY, "uploaded_at")
    rows = read_table(spark, base_dir, "sheet_rows").select(SHEET_KEY, "loaded_at")
    lag = seconds_between(F.col("uploaded_at"), F.col("loaded_at"))
    return rows.join(uploads, SHEET_KEY).groupBy(SHEET_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"), F.max(lag).alias("max_lag"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late_rows"))


def normal_question(text):
    """Trimmed, inner white space runs made one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def weekly_top_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most asked questions per calendar week (Monday start)."""
    q = read_table(spark, base_dir, "user_questions").select(
        F.trunc(F.col("asked_at").cast("date"), "week").alias("week"),
        normal_question(F.col("question")).alias("question"))
    counts = q.groupBy("week", "question").agg(F.count(F.lit(1)).alias("asked"))
    w = Window.partitionBy("week").orderBy(F.desc("asked"), F.asc("question"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= TOP_QUESTIONS).select("week", "rank", "question", "asked"))


# Reference SQL (DuckDB dialect) stating what the reports above return.
UPLOAD_LOAD_LAG_SQL = """
SELECT s.upload_id, count(*)::BIGINT AS rows, min(s.loaded_at) AS first_loaded,
       max(s.loaded_at) AS last_loaded,
       max(epoch_us(s.loaded_at) - epoch_us(u.uploaded_at)) / 1e6 AS max_lag,
       count(*) FILTER (WHERE (epoch_us(s.loaded_at) - epoch_us(u.uploaded_at)) / 1e6 > 3600)::BIGINT
         AS late_rows
FROM sheet_rows s JOIN uploads u USING (upload_id)
GROUP BY s.upload_id
"""
