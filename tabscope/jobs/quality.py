"""Data-quality reports per uploaded sales sheet: approximate profiles, the
quality scorecard and the strongest findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscope.jobs import timeseries as TJ
from tabscope.operators import profile as P
from tabscope.operators import sketches as SK
from tabscope.operators import timeseries as TS
from tabscope.plans.recipe import DROP_ABOVE_PCT, SKEWED_ABOVE
from tabscope.functions.values import round_half_up
from tabscope.tables import (SHEET_DATA_COLUMNS, SHEET_KEY, SHEET_NUMERIC_COLUMNS,
                             SHEET_TEXT_COLUMNS, sheet_rows)

KEYS = [SHEET_KEY]


def _sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheet_rows(spark, base_dir).select(SHEET_KEY, *SHEET_DATA_COLUMNS)


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every data column per upload (HyperLogLog++)."""
    out = SK.approx_distinct_counts(_sheets(spark, base_dir), KEYS, SHEET_DATA_COLUMNS)
    return out.select(SHEET_KEY, "column_name", "unique_count_est")


def approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated quartiles and median of every numeric column per upload."""
    out = SK.approx_quantiles(_sheets(spark, base_dir), KEYS, SHEET_NUMERIC_COLUMNS)
    return out.select(SHEET_KEY, "column_name", "n", F.col("q_0").alias("q25"),
                      F.col("q_1").alias("median"), F.col("q_2").alias("q75"))


def upload_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quality line per upload: size, duplicates, empty cells, sparse
    columns, outliers and the emptiest column."""
    df = _sheets(spark, base_dir)
    miss = P.missing_profile(df, KEYS, SHEET_DATA_COLUMNS)
    per = miss.groupBy(SHEET_KEY).agg(
        F.first("rows").alias("rows"), F.sum("missing_count").alias("_cells_missing"),
        F.count_if(F.col("missing_count") * 100.0 > F.col("rows") * DROP_ABOVE_PCT)
        .cast("int").alias("sparse_columns"),
        F.min(F.when(F.col("missing_count") > 0,
                     F.struct((-F.col("missing_count")).alias("m"), F.col("col_pos").alias("p"),
                              F.col("column_name").alias("c"))))["c"].alias("emptiest_column"))
    outl = P.iqr_outliers(df, KEYS, SHEET_NUMERIC_COLUMNS).groupBy(SHEET_KEY).agg(
        F.sum("outlier_count").cast("long").alias("outliers"))
    dups = P.duplicate_count(df, KEYS, SHEET_DATA_COLUMNS).select(SHEET_KEY, "duplicate_rows")
    n = len(SHEET_DATA_COLUMNS)
    return per.join(dups, KEYS).join(outl, KEYS, "left").select(
        SHEET_KEY, "rows", "duplicate_rows",
        F.coalesce(round_half_up(F.try_divide(F.col("_cells_missing") * 100.0,
                                              F.col("rows") * n), 2), F.lit(0.0)).alias("missing_pct"),
        "sparse_columns", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
        "emptiest_column")


def findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest fact per upload in four categories: the largest trend
    change, the column with most outliers, the strongest correlation and the
    emptiest column with the fill or drop it calls for."""
    df = _sheets(spark, base_dir)
    res = TS.resample_mean(TJ._observations(spark, base_dir, TJ.TREND_COLUMNS), TJ.SERIES)
    tr = TS.trends(res, TJ.SERIES).where(F.col("change_pct").isNotNull())
    trend = tr.groupBy(SHEET_KEY).agg(F.min(F.struct(
        (-F.abs(F.col("change_pct"))).alias("k"), F.col("column_name").alias("c"),
        F.col("change_pct").alias("v"))).alias("best")).select(
        SHEET_KEY, F.lit("trend").alias("category"), F.col("best.c").alias("subject"),
        F.col("best.v").alias("metric_value"), F.lit(None).cast("string").alias("action"))
    outl = P.iqr_outliers(df, KEYS, SHEET_NUMERIC_COLUMNS).where(F.col("outlier_count") > 0)
    anomaly = outl.groupBy(SHEET_KEY).agg(F.min(F.struct(
        (-F.col("outlier_count")).alias("k"), F.col("col_pos").alias("p"),
        F.col("column_name").alias("c"), F.col("outlier_count").alias("v"))).alias("best")).select(
        SHEET_KEY, F.lit("anomaly").alias("category"), F.col("best.c").alias("subject"),
        F.col("best.v").cast("double").alias("metric_value"), F.lit(None).cast("string").alias("action"))
    corr = P.correlation_matrix(df, KEYS, SHEET_NUMERIC_COLUMNS).where(F.col("col_a") < F.col("col_b"))
    pattern = corr.groupBy(SHEET_KEY).agg(F.min(F.struct(
        (-F.abs(F.col("corr"))).alias("k"), F.col("col_a").alias("a"), F.col("col_b").alias("b"),
        F.col("corr").alias("v"))).alias("best")).select(
        SHEET_KEY, F.lit("pattern").alias("category"),
        F.concat_ws("~", "best.a", "best.b").alias("subject"),
        F.col("best.v").alias("metric_value"), F.lit(None).cast("string").alias("action"))
    miss = P.missing_profile(df, KEYS, SHEET_DATA_COLUMNS).where(F.col("missing_pct") > 0)
    skew = P.moments(df, KEYS, SHEET_NUMERIC_COLUMNS).select(
        SHEET_KEY, "column_name", round_half_up(F.col("skewness"), 4).alias("skewness"))
    best = miss.groupBy(SHEET_KEY).agg(F.min(F.struct(
        (-F.col("missing_pct")).alias("k"), F.col("col_pos").alias("p"),
        F.col("column_name").alias("c"), F.col("missing_pct").alias("v"))).alias("best")).select(
        SHEET_KEY, F.col("best.c").alias("column_name"), F.col("best.v").alias("metric_value"))
    best = best.join(skew, [SHEET_KEY, "column_name"], "left")
    action = (F.when(F.col("metric_value") > DROP_ABOVE_PCT, "drop_column")
              .when(F.col("column_name").isin(SHEET_TEXT_COLUMNS), "fill_mode")
              .when(F.abs(F.col("skewness")) > SKEWED_ABOVE, "fill_median").otherwise("fill_mean"))
    recommendation = best.select(SHEET_KEY, F.lit("recommendation").alias("category"),
                                 F.col("column_name").alias("subject"), "metric_value",
                                 action.alias("action"))
    facts = trend.unionByName(anomaly).unionByName(pattern).unionByName(recommendation)
    text = (F.when(F.col("category") == "trend",
                   F.format_string("%s changed %.2f%% from the first to the last period",
                                   F.col("subject"), F.col("metric_value")))
            .when(F.col("category") == "anomaly",
                  F.format_string("%s has %.0f values outside 1.5 IQR of its quartiles",
                                  F.col("subject"), F.col("metric_value")))
            .when(F.col("category") == "pattern",
                  F.format_string("%s are correlated with r = %.4f", F.col("subject"),
                                  F.col("metric_value")))
            .otherwise(F.format_string("%s is %.2f%% empty: %s", F.col("subject"),
                                       F.col("metric_value"), F.col("action"))))
    return facts.withColumn("text", text)
