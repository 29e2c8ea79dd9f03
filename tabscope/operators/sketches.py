"""Approximate per-column statistics with bounded memory per group.

HyperLogLog++ distinct counts and Greenwald-Khanna quantile summaries are
mergeable, so partial results combine before the shuffle and a dataset of any
size needs only a fixed-size buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.values import is_numeric_type
from tabscope.operators.columns import numeric_long, value_long

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Estimated distinct non-null values per dataset and column.

    One sketch per (dataset, column) row of the long view keeps each
    aggregation buffer small; numbers compare by value, text exactly.
    """
    numeric = {c for c in columns if is_numeric_type(df.schema[c].dataType)}
    long = value_long(df, keys, columns, numeric)
    v = F.coalesce(F.col("num_value").cast("string"), F.col("text_value"))
    return long.groupBy(*keys, "column_name", "col_pos").agg(
        F.approx_count_distinct(v, DISTINCT_RSD).alias("unique_count_est"))


def approx_quantiles(df: DataFrame, keys: list[str], numeric_cols: list[str],
                     probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Values whose rank is within n / accuracy of each target (exact lower
    order statistic at rank ceil(n p) for small n)."""
    long = numeric_long(df, keys, numeric_cols).where(F.col("v").isNotNull())
    est = F.percentile_approx("v", list(probs), QUANTILE_ACCURACY)
    out = long.groupBy(*keys, "column_name", "col_pos").agg(F.count(F.lit(1)).alias("n"),
                                                            est.alias("_q"))
    return out.select(*keys, "column_name", "col_pos", "n",
                      *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])
