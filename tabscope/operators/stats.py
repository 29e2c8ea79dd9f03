"""Column roles and summary statistics per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.dates import parse_datetime_text
from tabscope.functions.values import qcol, round_half_up
from tabscope.operators.columns import unpivot_wide
from tabscope.operators.profile import moments, quartiles

# A text column is a datetime column when more than this share of all rows
# (nulls included) holds a parseable date.
DATETIME_SHARE = 0.6


def column_roles(df: DataFrame, keys: list[str], columns: list[str], numeric: set[str],
                 categorical: set[str] | frozenset = frozenset()) -> DataFrame:
    """'numeric', 'categorical' or 'datetime' per dataset and column.

    Columns listed in ``categorical`` are categorical whatever their type (a
    column marked as a category). Text columns are datetime when more than
    60% of all rows parse as a date, else categorical; one wide aggregate
    counts parses for every text column.
    """
    text = [c for c in columns if c not in numeric and c not in categorical]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(parse_datetime_text(qcol(c))).alias(f"_parsed__{i}") for i, c in enumerate(text)]
    wide = df.groupBy(*keys).agg(*aggs)
    cells = []
    for i, c in enumerate(columns):
        if c in categorical:
            role = F.lit("categorical")
        elif c in numeric:
            role = F.lit("numeric")
        else:
            j = text.index(c)
            role = F.when(F.col(f"_parsed__{j}") > F.col("_rows") * F.lit(DATETIME_SHARE),
                          "datetime").otherwise("categorical")
        cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"),
                              role.alias("role")))
    return wide.select(*keys, F.inline(F.array(*cells)))


def numeric_summary(df: DataFrame, keys: list[str], numeric_cols: list[str]) -> DataFrame:
    """mean, median, std, min, max, q25, q75, skewness, range and cv per numeric
    column; columns without values give no row. Unrounded."""
    m = moments(df, keys, numeric_cols)
    q = quartiles(df, keys, numeric_cols, (0.25, 0.5, 0.75))
    out = m.where(F.col("n") > 0).join(q.drop("n"), [*keys, "column_name"], "left")
    return out.select(
        *keys, "column_name", "col_pos", "n", "mean", F.col("q_1").alias("median"), "std",
        "min", "max", F.col("q_0").alias("q25"), F.col("q_2").alias("q75"), "skewness",
        (F.col("max") - F.col("min")).alias("range"),
        F.when(F.col("mean") != 0, F.try_divide(F.col("std"), F.col("mean"))).alias("cv"))


def ranked_frequencies(freq: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k most frequent values per dataset and column, by count descending
    then value ascending. Spark applies the rank limit per partition before
    the shuffle, so each group ships at most k rows per map task."""
    w = Window.partitionBy(*keys, "column_name").orderBy(F.desc("count"), F.asc("value"))
    return freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def text_frequencies(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """(keys, column_name, col_pos, value, count) for the non-null values of text columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"),
                               qcol(c).cast("string").alias("value"))
                      for i, c in enumerate(columns)])
    return (df.select(*keys, F.inline(cells)).where(F.col("value").isNotNull())
            .groupBy(*keys, "column_name", "col_pos", "value")
            .agg(F.count(F.lit(1)).alias("count")))


def top_categories(freq: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Top k values with count and percent of the column's non-null rows."""
    totals = freq.groupBy(*keys, "column_name").agg(F.sum("count").alias("_nonnull"))
    top = ranked_frequencies(freq, keys, k)
    return top.join(totals, [*keys, "column_name"]).select(
        *keys, "column_name", "col_pos", F.col("rank").cast("int").alias("rank"), "value",
        "count", round_half_up(F.col("count") * 100.0 / F.col("_nonnull"), 2).alias("pct"))


def categorical_summary(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct count, most common and least common value (count desc, value asc).

    ``min``/``max`` over (-count, value) structs are plain aggregates, so this
    is one partially-aggregated pass over the frequency table.
    """
    order = F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))
    return freq.groupBy(*keys, "column_name", "col_pos").agg(
        F.count(F.lit(1)).alias("unique_count"),
        F.min(order)["v"].alias("most_common"),
        F.max(order)["v"].alias("least_common"))


def key_metrics(df: DataFrame, keys: list[str], columns: list[str], roles: DataFrame) -> DataFrame:
    """Rows, columns, columns per role, null cells and their percent of all cells."""
    from tabscope.operators.profile import missing_counts_wide
    wide = missing_counts_wide(df, keys, columns)
    total_missing = sum((F.col(f"missing_count__{i}") for i in range(len(columns))), F.lit(0))
    counts = wide.select(*keys, F.col("rows").alias("total_rows"),
                         total_missing.cast("long").alias("total_missing"))
    per_role = roles.groupBy(*keys).agg(
        F.count_if(F.col("role") == "numeric").cast("int").alias("numeric_columns"),
        F.count_if(F.col("role") == "categorical").cast("int").alias("categorical_columns"),
        F.count_if(F.col("role") == "datetime").cast("int").alias("datetime_columns"))
    cells = F.col("total_rows") * F.lit(len(columns))
    return counts.join(per_role, keys, "left").select(
        *keys, "total_rows", F.lit(len(columns)).cast("int").alias("total_columns"),
        "numeric_columns", "categorical_columns", "datetime_columns", "total_missing",
        F.coalesce(round_half_up(F.try_divide(F.col("total_missing") * 100.0, cells), 2),
                   F.lit(0.0)).alias("missing_percentage"))
