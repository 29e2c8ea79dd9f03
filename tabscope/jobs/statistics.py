"""Summary statistics jobs over every uploaded sales sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.values import round_half_up
from tabscope.operators import profile as P
from tabscope.operators import stats as S
from tabscope.operators.columns import value_frequencies
from tabscope.tables import (SHEET_DATA_COLUMNS, SHEET_KEY, SHEET_NUMERIC_COLUMNS,
                             SHEET_TEXT_COLUMNS, sheet_rows)

KEYS = [SHEET_KEY]
NUMERIC = set(SHEET_NUMERIC_COLUMNS)


def _sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return sheet_rows(spark, base_dir).select(SHEET_KEY, *SHEET_DATA_COLUMNS)


def roles_of(df: DataFrame, categorical: frozenset = frozenset()) -> DataFrame:
    return S.column_roles(df, KEYS, SHEET_DATA_COLUMNS, NUMERIC, categorical)


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """numeric, categorical or datetime for every data column of every upload."""
    return roles_of(_sheets(spark, base_dir)).select(SHEET_KEY, "column_name", "role")


def to_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles after marking customer_age as a categorical column (values unchanged)."""
    return roles_of(_sheets(spark, base_dir), frozenset({"customer_age"})) \
        .select(SHEET_KEY, "column_name", "role")


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, std, extremes, quartiles, skewness, range and cv per numeric column."""
    out = S.numeric_summary(_sheets(spark, base_dir), KEYS, SHEET_NUMERIC_COLUMNS)
    return out.select(SHEET_KEY, "column_name", "mean", "median", "std", "min", "max", "q25",
                      "q75", "skewness", "range", "cv")


def _categorical_frequencies(df: DataFrame) -> DataFrame:
    roles = roles_of(df).where(F.col("role") == "categorical").select(SHEET_KEY, "column_name")
    freq = S.text_frequencies(df, KEYS, SHEET_TEXT_COLUMNS)
    return freq.join(roles, [SHEET_KEY, "column_name"], "left_semi")


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent values of each categorical column per upload."""
    out = S.top_categories(_categorical_frequencies(_sheets(spark, base_dir)), KEYS, 5)
    return out.select(SHEET_KEY, "column_name", "rank", "value", "count", "pct")


def categorical_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct count, most and least common value of each categorical column per upload."""
    df = _sheets(spark, base_dir)
    roles = roles_of(df).where(F.col("role") == "categorical").select(SHEET_KEY, "column_name")
    summary = S.categorical_summary(S.text_frequencies(df, KEYS, SHEET_TEXT_COLUMNS), KEYS)
    return roles.join(summary, [SHEET_KEY, "column_name"], "left").select(
        SHEET_KEY, "column_name", F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
        "most_common", "least_common")


def key_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, columns per role, null cells and their percent per upload."""
    df = _sheets(spark, base_dir)
    return S.key_metrics(df, KEYS, SHEET_DATA_COLUMNS, roles_of(df))


def profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per data column of every upload, with table-level shape and duplicates."""
    df = _sheets(spark, base_dir)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = P.missing_profile(df, KEYS, SHEET_DATA_COLUMNS)
    distinct = P.distinct_counts(df, KEYS, SHEET_DATA_COLUMNS, NUMERIC).drop("col_pos")
    mom = P.moments(df, KEYS, SHEET_NUMERIC_COLUMNS).select(
        SHEET_KEY, "column_name", round_half_up(F.col("skewness"), 4).alias("skewness"))
    outl = P.iqr_outliers(df, KEYS, SHEET_NUMERIC_COLUMNS).select(SHEET_KEY, "column_name",
                                                                 "outlier_count")
    dups = P.duplicate_count(df, KEYS, SHEET_DATA_COLUMNS).select(SHEET_KEY, "duplicate_rows")
    dtype = F.create_map(*[x for c in SHEET_DATA_COLUMNS for x in (F.lit(c), F.lit(types[c]))])
    return (missing.join(distinct, [SHEET_KEY, "column_name"], "left")
            .join(mom, [SHEET_KEY, "column_name"], "left")
            .join(outl, [SHEET_KEY, "column_name"], "left")
            .join(dups, [SHEET_KEY], "left")
            .select(SHEET_KEY, "column_name", dtype[F.col("column_name")].alias("dtype"),
                    "missing_count", "missing_pct", "unique_count", "skewness",
                    F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count"),
                    F.col("rows").alias("row_count"),
                    F.lit(len(SHEET_DATA_COLUMNS)).cast("int").alias("column_count"),
                    "duplicate_rows"))


def describe_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """describe(include='all') in long form: (upload, column, stat, num_value, text_value)."""
    df = _sheets(spark, base_dir)
    mom = P.moments(df, KEYS, SHEET_NUMERIC_COLUMNS)
    q = P.quartiles(df, KEYS, SHEET_NUMERIC_COLUMNS, (0.25, 0.5, 0.75)).drop("n")
    num = mom.join(q, [SHEET_KEY, "column_name"], "left")
    num_stats = [("count", F.col("n").cast("double")), ("mean", F.col("mean")),
                 ("std", F.col("std")), ("min", F.col("min")), ("25%", F.col("q_0")),
                 ("50%", F.col("q_1")), ("75%", F.col("q_2")), ("max", F.col("max"))]
    num_long = num.select(SHEET_KEY, "column_name", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), v.cast("double").alias("num_value"),
                 F.lit(None).cast("string").alias("text_value")) for s, v in num_stats])))
    freq = S.text_frequencies(df, KEYS, SHEET_TEXT_COLUMNS)
    order = F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))
    summ = freq.groupBy(SHEET_KEY, "column_name").agg(F.count(F.lit(1)).alias("unique_count"), F.min(order).alias("_top"))
    counts = P.missing_profile(df, KEYS, SHEET_TEXT_COLUMNS).select(
        SHEET_KEY, "column_name", (F.col("rows") - F.col("missing_count")).alias("nonnull"))
    text = counts.join(summ, [SHEET_KEY, "column_name"], "left")
    text_stats = [("count", F.col("nonnull").cast("double"), None),
                  ("unique", F.coalesce("unique_count", F.lit(0)).cast("double"), None),
                  ("top", None, F.col("_top.v")),
                  ("freq", (-F.col("_top.c")).cast("double"), None)]
    text_long = text.select(SHEET_KEY, "column_name", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"),
                 (v if v is not None else F.lit(None)).cast("double").alias("num_value"),
                 (t if t is not None else F.lit(None)).cast("string").alias("text_value"))
        for s, v, t in text_stats])))
    return num_long.unionByName(text_long)
