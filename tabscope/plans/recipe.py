"""Cleaning recipes: ordered steps per dataset, as tables.

A recipe step is a row (dataset key, step_no, action, column_name, params
struct of strategy / drop / dtype / method). This module resolves action
aliases and defaults, and rewrites requested steps into safe ones from the
dataset's measured missing share and skewness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Action aliases and the canonical action they stand for (exact, case-sensitive names).
FILL_ALIASES = {"fillna_mean": "mean", "fillna_median": "median", "fillna_mode": "mode"}
DROP_ALIASES = {"drop_column": "column", "drop_na_rows": "rows"}
DEDUP_ALIASES = ["drop_duplicates"]
CANONICAL_ACTIONS = ["fill_missing", "drop_missing", "convert_type", "remove_duplicates", "normalize"]
# Advice thresholds, in percent of rows missing.
DROP_ABOVE_PCT = 40.0
KEEP_COLUMN_BELOW_PCT = 5.0
SKEWED_ABOVE = 1.0


def resolved_action(action: Column) -> Column:
    """The canonical action an action name stands for, or null when unknown."""
    return (F.when(action == "fill_missing", "fill_missing")
            .when(action.isin(list(FILL_ALIASES)), "fill_missing")
            .when(action == "drop_missing", "drop_missing")
            .when(action.isin(list(DROP_ALIASES)), "drop_missing")
            .when(action.isin(["remove_duplicates", *DEDUP_ALIASES]), "remove_duplicates")
            .when(action.isin(["convert_type", "normalize"]), action))


def resolve_steps(steps: DataFrame) -> DataFrame:
    """Add ``action_r`` (canonical action or the unknown name), ``column_r``
    (empty string for null) and ``param_r`` (the parameter the action uses,
    with defaults: fill strategy mean, drop rows)."""
    a = F.col("action")
    p = F.col("params")
    fill_alias = F.create_map(*[x for k, v in FILL_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    drop_alias = F.create_map(*[x for k, v in DROP_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    action_r = F.coalesce(resolved_action(a), a)
    param = (F.when(a.isin(list(FILL_ALIASES)), fill_alias[a])
             .when(a == "fill_missing", F.coalesce(p["strategy"], F.lit("mean")))
             .when(a.isin(list(DROP_ALIASES)), drop_alias[a])
             .when(a == "drop_missing", F.coalesce(p["drop"], F.lit("rows")))
             .when(a == "convert_type", p["dtype"])
             .when(a == "normalize", p["method"])
             .when(resolved_action(a).isNull(),
                   F.coalesce(p["strategy"], p["drop"], p["dtype"], p["method"])))
    return (steps.withColumn("action_r", action_r)
            .withColumn("column_r", F.coalesce(F.col("column_name"), F.lit("")))
            .withColumn("param_r", param))


def advise(steps: DataFrame, measures: DataFrame, keys: list[str], columns: list[str],
           numeric: list[str]) -> DataFrame:
    """Rewrite each requested step into its safe replacement.

    ``measures`` holds (keys, column_name, missing_pct, skewness) of the raw
    dataset. Rules, first match wins: a step naming an unknown column is
    removed; a fill on a column more than 40% empty becomes a column drop
    (once per column; later fills on it are removed); a column drop at
    0-5% missing becomes a fill (mode for text, median when |skew| > 1,
    else mean); a mean fill on a skewed column becomes a median fill.
    """
    r = resolve_steps(steps)
    m = measures.select(*keys, F.col("column_name").alias("column_r"), "missing_pct", "skewness")
    r = r.join(m, [*keys, "column_r"], "left")
    known = F.array(*[F.lit(c) for c in columns])
    is_fill = F.col("action_r") == "fill_missing"
    too_empty = is_fill & (F.col("missing_pct") > DROP_ABOVE_PCT)
    earlier = Window.partitionBy(*keys, "column_r").orderBy("step_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_dropped_before",
                     F.coalesce(F.max(too_empty.cast("int")).over(earlier), F.lit(0)) > 0)
    skewed = F.abs(F.col("skewness")) > SKEWED_ABOVE
    verdict = (F.when((F.col("column_r") != "") & ~F.array_contains(known, F.col("column_r")), "removed")
               .when(too_empty & F.col("_dropped_before"), "removed")
               .when(too_empty, "fill_to_drop")
               .when((F.col("action_r") == "drop_missing") & (F.col("param_r") == "column")
                     & (F.col("missing_pct") > 0) & (F.col("missing_pct") < KEEP_COLUMN_BELOW_PCT),
                     "drop_to_fill")
               .when(is_fill & (F.col("param_r") == "mean") & F.coalesce(skewed, F.lit(False)),
                     "mean_to_median")
               .otherwise("kept"))
    is_numeric = F.array_contains(F.array(*[F.lit(c) for c in numeric]), F.col("column_r"))
    fill_choice = (F.when(~is_numeric, "mode").when(F.coalesce(skewed, F.lit(False)), "median")
                   .otherwise("mean"))
    action = (F.when(verdict == "fill_to_drop", "drop_missing")
              .when(verdict == "drop_to_fill", "fill_missing").otherwise(F.col("action_r")))
    param = (F.when(verdict == "fill_to_drop", "column")
             .when(verdict == "drop_to_fill", fill_choice)
             .when(verdict == "mean_to_median", "median").otherwise(F.col("param_r")))
    return r.select(*keys, "step_no", verdict.alias("verdict"), action.alias("action"),
                    F.col("column_r").alias("column_name"), param.alias("param"))
