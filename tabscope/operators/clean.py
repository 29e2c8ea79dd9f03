"""Cleaning steps applied to every dataset of a table at once.

Each step computes the per-dataset statistic it needs in one aggregation,
attaches it to the rows with a join on the dataset key (adaptive execution
broadcasts the small statistics table or splits a skewed dataset), and
rewrites the column with a projection. A step that fails for a dataset
leaves that dataset's values unchanged; the ``step_ok`` column says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.dates import parse_datetime_text
from tabscope.functions.values import clean_number, is_numeric_type, qcol
from tabscope.operators.ranking import exact_quantiles

FILL_STRATEGIES = ["mean", "median", "mode"]
NORMALIZE_METHODS = ["minmax", "zscore"]


def _value(df: DataFrame, column: str) -> Column:
    """The column with NaN and infinities as null; integer and text types kept."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return clean_number(qcol(column))
    return qcol(column)


def fill_statistic(df: DataFrame, keys: list[str], column: str, strategy: str) -> DataFrame:
    """(keys, _fill, _nulls) per dataset: the fill value and the null count."""
    v = _value(df, column)
    numeric = is_numeric_type(df.schema[column].dataType)
    nulls = df.groupBy(*keys).agg(F.count_if(v.isNull()).alias("_nulls"))
    if strategy == "mean" and numeric:
        stat = df.groupBy(*keys).agg(F.avg(v).alias("_fill"))
    elif strategy == "median" and numeric:
        q = exact_quantiles(df.select(*keys, v.alias("_v")), keys, "_v", [0.5])
        stat = q.select(*keys, F.col("q_0").alias("_fill"))
    elif strategy == "mode":
        freq = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull()) \
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
        best = F.min(F.struct((-F.col("_c")).alias("c"), F.col("_v").alias("v")))
        stat = freq.groupBy(*keys).agg(best["v"].alias("_fill"))
    else:
        stat = df.select(*keys).distinct().withColumn("_fill", F.lit(None).cast(
            "double" if numeric else "string"))
    return nulls.join(stat, keys, "left")


def fill_missing(df: DataFrame, keys: list[str], column: str, strategy: str = "mean") -> DataFrame:
    """Fill nulls (and NaN) of ``column`` per dataset; adds ``filled`` and ``step_ok``.

    A dataset without nulls succeeds unchanged. Mean and median need a
    numeric column; an integer column is widened to double so a fractional
    mean is kept. A dataset whose column is all null fails and stays null.
    """
    stat = fill_statistic(df, keys, column, strategy)
    numeric = is_numeric_type(df.schema[column].dataType)
    v = _value(df, column)
    if numeric and strategy in ("mean", "median"):
        v = v.cast("double")
    out = df.join(stat, keys, "left")
    filled = v.isNull() & F.col("_fill").isNotNull()
    ok = (F.col("_nulls") == 0) | F.col("_fill").isNotNull()
    return (out.withColumn("filled", filled)
            .withColumn(column, F.coalesce(v, F.col("_fill")))
            .withColumn("step_ok", ok)
            .drop("_fill", "_nulls"))


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Remove rows whose value is null (or NaN)."""
    return df.where(_value(df, column).isNotNull())


def drop_column(df: DataFrame, column: str) -> DataFrame:
    return df.drop(column)


def to_datetime(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse text into timestamp_ntz; values that are no real date become null."""
    return df.withColumn(out or column, parse_datetime_text(qcol(column)))


def to_float(c: Column) -> Column:
    """Read text as a decimal or exponent number; junk, NaN and infinities become null."""
    s = F.trim(c.cast("string"))
    ok = s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(ok, clean_number(s.try_cast("double")))


def to_text(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Values as text; null (and NaN) stays null."""
    return df.withColumn(out or column, _value(df, column).cast("string"))


def cast_range_check(df: DataFrame, keys: list[str], column: str, lo: int, hi: int,
                     target: str, out: str | None = None) -> DataFrame:
    """Cast to a narrower integer type when every value of a dataset fits.

    One value outside [lo, hi] fails the step for its dataset, and the column
    becomes null there (the original is left unchanged in ``column``).
    """
    v = qcol(column)
    bad = df.groupBy(*keys).agg(F.count_if(v.isNotNull() & ((v < lo) | (v > hi))).alias("_bad"))
    res = df.join(bad, keys, "left").withColumn("step_ok", F.col("_bad") == 0)
    return res.withColumn(out or column, F.when(F.col("step_ok"), v.cast(target))).drop("_bad")


def normalize(df: DataFrame, keys: list[str], column: str, method: str = "minmax") -> DataFrame:
    """Min-max scaling to [0, 1] or z-scores (sample std), per dataset.

    Fails (values unchanged, ``step_ok`` false) on a zero range or zero std,
    fewer than two values for z-scores, or no values at all.
    """
    v = _value(df, column).cast("double")
    stats = df.groupBy(*keys).agg(F.min(v).alias("_min"), F.max(v).alias("_max"),
                                  F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_std"),
                                  F.count(v).alias("_n"))
    if method == "zscore":
        ok = (F.col("_max") > F.col("_min")) & (F.col("_std") > 0)
        scaled = (v - F.col("_mean")) / F.col("_std")
    else:
        ok = F.col("_max") > F.col("_min")
        scaled = (v - F.col("_min")) / (F.col("_max") - F.col("_min"))
    res = df.join(stats, keys, "left").withColumn("step_ok", F.coalesce(ok, F.lit(False)))
    return (res.withColumn(column, F.when(F.col("step_ok"), scaled).otherwise(v))
            .drop("_min", "_max", "_mean", "_std", "_n"))


def drop_duplicates(df: DataFrame, keys: list[str], columns: list[str], order_by: str) -> DataFrame:
    """Keep one row per group of equal rows (null equals null, NaN is null),
    carrying the group's smallest ``order_by`` value.

    The aggregation shuffles on the row content, so a dataset's copies meet
    in one place without the dataset itself landing in one task.
    """
    normal = [(_value(df, c)).alias(c) for c in columns]
    return (df.select(*keys, F.col(order_by), *normal)
            .groupBy(*keys, *[qcol(c) for c in columns])
            .agg(F.min(order_by).alias(order_by))
            .select(*keys, order_by, *[qcol(c) for c in columns]))
