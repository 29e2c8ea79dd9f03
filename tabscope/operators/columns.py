"""Long-form views of a wide table: one row per (dataset, column, value).

Per-column statistics that need a shuffle on the value itself (distinct
counts, frequencies, quantiles) run on these long views, so one scan and one
shuffle serve every column instead of one pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.values import clean_number, qcol


def numeric_long(df: DataFrame, keys: list[str], columns: list[str],
                 extra: list[str] | None = None) -> DataFrame:
    """(keys, [extra], column_name, col_pos, v) with NaN as null; nulls kept."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"),
                               clean_number(qcol(c)).alias("v"))
                      for i, c in enumerate(columns)])
    return df.select(*keys, *(extra or []), F.inline(cells))


def value_long(df: DataFrame, keys: list[str], columns: list[str], numeric: set[str],
               extra: list[str] | None = None) -> DataFrame:
    """(keys, [extra], column_name, col_pos, num_value, text_value).

    Numeric columns fill ``num_value`` (double, NaN as null) and text columns
    fill ``text_value``; the other stays null. A value is null when both are.
    """
    cells = []
    for i, c in enumerate(columns):
        if c in numeric:
            num, text = clean_number(qcol(c)), F.lit(None).cast("string")
        else:
            num, text = F.lit(None).cast("double"), qcol(c).cast("string")
        cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"),
                              num.alias("num_value"), text.alias("text_value")))
    return df.select(*keys, *(extra or []), F.inline(F.array(*cells)))


def value_frequencies(df: DataFrame, keys: list[str], columns: list[str],
                      numeric: set[str]) -> DataFrame:
    """Counts of each distinct non-null value: (keys, column_name, col_pos,
    num_value, text_value, count). Partial aggregation runs before the
    shuffle, and the shuffle is keyed by the value too, so a hot dataset
    spreads over many tasks."""
    long = value_long(df, keys, columns, numeric)
    return (long.where(F.col("num_value").isNotNull() | F.col("text_value").isNotNull())
            .groupBy(*keys, "column_name", "col_pos", "num_value", "text_value")
            .agg(F.count(F.lit(1)).alias("count")))


def unpivot_wide(wide: DataFrame, keys: list[str], columns: list[str],
                 fields: list[str]) -> DataFrame:
    """Turn per-column aggregate columns named ``<field>__<i>`` into rows."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"),
                               *[F.col(f"{f}__{i}").alias(f) for f in fields])
                      for i, c in enumerate(columns)])
    return wide.select(*keys, F.inline(cells))
