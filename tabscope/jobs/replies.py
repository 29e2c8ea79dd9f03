"""Jobs over the raw replies returned by the language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.dates import seconds_between
from tabscope.operators import replies as R
from tabscope.operators.ranking import exact_quantiles
from tabscope.tables import read_table, spread_rows

# Recovering the JSON of a reply takes milliseconds, so a task gets few of them.
REPLIES_PER_TASK = 2_000


def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_rows(read_table(spark, base_dir, "llm_replies"), REPLIES_PER_TASK)


def extract_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON object recovered from each reply and the rule that found it."""
    rec = R.with_recovered(_replies(spark, base_dir).select("reply_id", "agent", "text"))
    return rec.select("reply_id", "agent", "method", "json")


def validate_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required top-level keys missing from each reply's recovered object."""
    rec = R.with_missing_keys(R.with_recovered(
        _replies(spark, base_dir).select("reply_id", "agent", "text")))
    return rec.select("reply_id", "agent", "recovered", "missing_keys", "valid")


def _planner(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _replies(spark, base_dir).where(F.col("agent") == "planner")
    return R.with_recovered(rows.select("reply_id", "session_id", "text"))


def parse_planner_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaning steps of every planner reply as typed rows."""
    return R.planner_steps(_planner(spark, base_dir), ["reply_id", "session_id"])


def parse_chart_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested charts of every planner reply as typed rows."""
    return R.planner_charts(_planner(spark, base_dir), ["reply_id", "session_id"])


def reply_parse_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reply counts per agent by outcome: timed out, unrecoverable, incomplete, usable."""
    rec = R.with_missing_keys(R.with_recovered(
        _replies(spark, base_dir).select("agent", "requested_at", "text")))
    outcome = R.reply_outcome(rec)
    return (rec.withColumn("outcome", outcome)
            .groupBy("agent", F.col("requested_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("replies"),
                 *[F.count_if(F.col("outcome") == o).alias(o)
                   for o in ["timed_out", "unrecoverable", "incomplete", "usable"]]))


def reply_latency_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly latency per agent and attempt: count, median, max and replies over an hour."""
    rows = _replies(spark, base_dir).select(
        "agent", "attempt", F.trunc(F.col("requested_at").cast("date"), "month").alias("month"),
        seconds_between(F.col("requested_at"), F.col("received_at")).alias("latency"))
    keys = ["agent", "attempt", "month"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.col("latency").isNull()).alias("timed_out"),
        F.max("latency").alias("max_latency"), F.count_if(F.col("latency") > 3600).alias("slow"))
    med = exact_quantiles(rows, keys, "latency", [0.5]).select(*keys, F.col("q_0").alias("median_latency"))
    return counts.join(med, keys, "left").select(*keys, "replies", "timed_out", "median_latency",
                                                 "max_latency", "slow")
