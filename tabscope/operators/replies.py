"""Model replies as data: recover their JSON objects, check required keys and
turn planner step and chart lists into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.functions.jsontext import recover_json

# Top-level keys each agent's reply object must hold, in the order they are reported.
REQUIRED_KEYS = {
    "planner": ["cleaning_steps", "visualization_plan", "insight_focus", "explanations"],
    "insight": ["insights"],
    "critic": ["approved", "quality_score", "issues", "corrections", "summary"],
    "query": ["code"],
}


def with_recovered(replies: DataFrame, text: str = "text") -> DataFrame:
    """Add ``method`` and ``json`` (the recovered object text, or nulls)."""
    rec = recover_json(F.col(text))
    return replies.withColumn("_rec", rec).withColumn("method", F.col("_rec.method")) \
        .withColumn("json", F.col("_rec.json")).drop("_rec")


def required_keys(agent: Column) -> Column:
    out = F.array().cast("array<string>")
    for name, keys in reversed(list(REQUIRED_KEYS.items())):
        out = F.when(agent == name, F.array(*[F.lit(k) for k in keys])).otherwise(out)
    return out


def with_missing_keys(recovered: DataFrame, agent: str = "agent") -> DataFrame:
    """Add ``recovered``, ``missing_keys`` (required keys absent, in order; null
    when nothing was recovered) and ``valid``."""
    keys = F.json_object_keys(F.col("json"))
    missing = F.filter(required_keys(F.col(agent)), lambda k: ~F.array_contains(keys, k))
    return (recovered.withColumn("recovered", F.col("json").isNotNull())
            .withColumn("missing_keys", F.when(F.col("recovered"), missing))
            .withColumn("valid", F.col("recovered") & (F.size(F.col("missing_keys")) == 0)))


def _text_field(obj: Column, key: str) -> Column:
    return F.coalesce(F.try_variant_get(obj, f"$.{key}", "string"), F.lit(""))


def list_items(recovered: DataFrame, list_key: str, keep: list[str]) -> DataFrame:
    """One row per object element of the recovered object's ``list_key`` list:
    (keep..., item_pos 1-based, item variant)."""
    v = F.try_parse_json(F.col("json"))
    items = F.try_variant_get(v, f"$.{list_key}", "array<variant>")
    # Nothing recovered gives no items. A filter on it would recover the text where it is read, and then once more.
    return (recovered.select(*keep, F.posexplode(items).alias("_pos", "item"))
            .where(F.schema_of_variant(F.col("item")).startswith("OBJECT"))
            .withColumn("item_pos", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def planner_steps(recovered: DataFrame, keep: list[str]) -> DataFrame:
    """Cleaning steps of planner replies as typed rows with defaults."""
    items = list_items(recovered, "cleaning_steps", keep)
    params = F.try_variant_get(F.col("item"), "$.params", "variant")
    params_text = F.when(params.isNull() | F.is_variant_null(params), F.lit("{}")) \
        .otherwise(F.to_json(params))
    return items.select(*keep, F.col("item_pos").alias("step_pos"),
                        _text_field(F.col("item"), "action").alias("action"),
                        _text_field(F.col("item"), "column").alias("column_name"),
                        params_text.alias("params"),
                        _text_field(F.col("item"), "explanation").alias("explanation"))


def planner_charts(recovered: DataFrame, keep: list[str]) -> DataFrame:
    """Requested charts of planner replies as typed rows with defaults."""
    items = list_items(recovered, "visualization_plan", keep)
    return items.select(*keep, F.col("item_pos").alias("chart_pos"),
                        *[_text_field(F.col("item"), k).alias(k)
                          for k in ["chart_type", "x", "y", "title", "aggregation"]])


def reply_outcome(recovered: DataFrame) -> Column:
    """timed_out (no text), unrecoverable (no object), incomplete or usable."""
    return (F.when(F.col("text").isNull(), "timed_out")
            .when(F.col("json").isNull(), "unrecoverable")
            .when(~F.col("valid"), "incomplete").otherwise("usable"))
