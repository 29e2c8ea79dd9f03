"""Per-dataset column profiles: missing values, distinct counts, samples,
skewness, outliers, correlations, duplicates and describe-style summaries.

Every function takes a table holding many datasets side by side, the dataset
key columns and the data columns, and returns long-form results with one row
per dataset and column. Cheap per-column aggregates run as one wide
``groupBy(keys).agg`` (one scan, partial aggregation, no row explosion);
value-level work runs on the long views of :mod:`tabscope.operators.columns`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.values import clean_number, qcol, round_half_up, value_text
from tabscope.operators.columns import numeric_long, unpivot_wide, value_frequencies
from tabscope.operators.ranking import exact_quantiles


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return qcol(c).isNull() | F.isnan(qcol(c))
    return qcol(c).isNull()


def table_shape(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows and data columns of each dataset."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                 F.lit(len(columns)).cast("int").alias("column_count"))


def missing_counts_wide(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"missing_count__{i}")
             for i, c in enumerate(columns)]
    return df.groupBy(*keys).agg(*aggs)


def missing_profile(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Null (or NaN) count and percent of rows, 2 decimals, per dataset and column."""
    wide = missing_counts_wide(df, keys, columns)
    long = unpivot_wide(wide.withColumnRenamed("rows", "rows__k"), keys + ["rows__k"],
                        columns, ["missing_count"])
    return long.select(
        *keys, "column_name", "col_pos", F.col("rows__k").alias("rows"), "missing_count",
        F.coalesce(round_half_up(F.try_divide(F.col("missing_count") * 100.0, F.col("rows__k")), 2),
                   F.lit(0.0)).alias("missing_pct"))


def distinct_counts(df: DataFrame, keys: list[str], columns: list[str],
                    numeric: set[str], freq: DataFrame | None = None) -> DataFrame:
    """Exact distinct non-null values per dataset and column (two-stage count)."""
    freq = freq if freq is not None else value_frequencies(df, keys, columns, numeric)
    counted = freq.groupBy(*keys, "column_name").agg(F.count(F.lit(1)).alias("unique_count"))
    return _all_columns(df, keys, columns).join(counted, [*keys, "column_name"], "left") \
        .select(*keys, "column_name", "col_pos",
                F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"))


def _all_columns(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Every (dataset, column) pair, so columns without values still get a row."""
    names = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"))
                      for i, c in enumerate(columns)])
    return df.select(*keys).distinct().select(*keys, F.inline(names))


def sample_values(df: DataFrame, keys: list[str], columns: list[str], order_by: str,
                  k: int = 5) -> DataFrame:
    """The first k non-null values per dataset and column in ``order_by`` order.

    Rows that share an ``order_by`` value are copies and count once. The
    ranking keeps at most k order values per group before the shuffle
    (Spark's partial window group limit), so a hot dataset is cut down on the
    map side.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for i, c in enumerate(columns):
        present = ~_is_missing(df, c)
        cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_pos"),
                              F.when(present, qcol(c)).cast(
                                  "double" if isinstance(types[c], (T.FloatType, T.DoubleType))
                                  else "string").cast("string").alias("raw")))
    long = df.select(*keys, F.col(order_by).alias("_ord"), F.inline(F.array(*cells))) \
        .where(F.col("raw").isNotNull())
    w = Window.partitionBy(*keys, "column_name").orderBy("_ord")
    firsts = (long.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
              .select(*keys, "column_name", "_ord", "raw").distinct())
    float_cols = [c for c in columns if isinstance(types[c], (T.FloatType, T.DoubleType))]
    shown = F.when(F.col("column_name").isin(float_cols) if float_cols else F.lit(False),
                   value_text(F.col("raw").try_cast("double"), T.DoubleType())).otherwise(F.col("raw"))
    firsts = firsts.withColumn("shown", shown)
    lists = firsts.groupBy(*keys, "column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_ord", "shown"))),
                    lambda s: s["shown"]).alias("sample_values"))
    return _all_columns(df, keys, columns).join(lists, [*keys, "column_name"], "left").select(
        *keys, "column_name", "col_pos",
        F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"))


def moments(df: DataFrame, keys: list[str], numeric_cols: list[str]) -> DataFrame:
    """n, mean, sample std, min, max, sum and adjusted skewness per numeric column.

    One wide aggregate over the table. Skewness is the bias-adjusted sample
    skewness ``sqrt(n(n-1))/(n-2) * m3/m2^1.5``: null under 3 values, 0 for a
    constant column.
    """
    aggs = []
    for i, c in enumerate(numeric_cols):
        x = clean_number(qcol(c))
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"mean__{i}"),
                 F.stddev_samp(x).alias(f"std__{i}"), F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}"), F.skewness(x).alias(f"g1__{i}"),
                 F.sum(x).alias(f"sum__{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    long = unpivot_wide(wide, keys, numeric_cols, ["n", "mean", "std", "min", "max", "g1", "sum"])
    n = F.col("n").cast("double")
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("min") == F.col("max"), F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    return long.withColumn("skewness", skew).drop("g1")


def quartiles(df: DataFrame, keys: list[str], numeric_cols: list[str],
              probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Exact interpolated quantiles per dataset and numeric column:
    (keys, column_name, n, q_0, q_1, ...)."""
    long = numeric_long(df, keys, numeric_cols)
    return exact_quantiles(long, [*keys, "column_name"], "v", list(probs))


def iqr_outliers(df: DataFrame, keys: list[str], numeric_cols: list[str],
                 quarts: DataFrame | None = None) -> DataFrame:
    """Values strictly outside [q1 - 1.5 iqr, q3 + 1.5 iqr]; 0 when iqr is 0.

    The fences of all columns stand in one row per dataset, so each row of the table
    meets them once and no value is shuffled alone.
    """
    quarts = quarts if quarts is not None else quartiles(df, keys, numeric_cols, (0.25, 0.75))
    of = lambda c, q: F.max(F.when(F.col("column_name") == c, F.col(q)))
    fences = quarts.groupBy(*keys).agg(*(x for i, c in enumerate(numeric_cols) for x in (
        of(c, "q_0").alias(f"_q1__{i}"), of(c, quarts.columns[-1]).alias(f"_q3__{i}"))))
    aggs = []
    for i, c in enumerate(numeric_cols):
        v, q1, q3 = qcol(f"_v__{i}"), F.col(f"_q1__{i}"), F.col(f"_q3__{i}")
        outside = (v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))
        aggs += [F.max(q1).alias(f"q1__{i}"), F.max(q3).alias(f"q3__{i}"),
                 F.count_if((q3 > q1) & outside).alias(f"outlier_count__{i}")]
    values = df.select(*keys, *(clean_number(qcol(c)).alias(f"_v__{i}") for i, c in enumerate(numeric_cols)))
    wide = values.join(fences, keys, "left").groupBy(*keys).agg(*aggs)
    return unpivot_wide(wide, keys, numeric_cols, ["q1", "q3", "outlier_count"])


def _varies(x: Column, other: Column) -> Column:
    """Whether ``x`` has two different values where ``other`` is known. Summed
    squares can't tell: merging partial sums leaves a constant a tiny variance."""
    known = F.when(other.isNotNull(), x)
    return F.max(known) > F.min(known)


def correlation_cells(df: DataFrame, keys: list[str], numeric_cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) on pairwise-complete
    rows, unrounded; null when under two rows or a zero variance.

    One wide aggregate computes the co-moments of each unordered pair; the
    result is mirrored to ordered pairs.
    """
    xs = {c: clean_number(qcol(c)) for c in numeric_cols}
    pairs = [(a, b) for i, a in enumerate(numeric_cols) for b in numeric_cols[i:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        aggs += [F.regr_sxy(xs[a], xs[b]).alias(f"sxy__{j}"),
                 F.regr_sxx(xs[a], xs[b]).alias(f"sxx__{j}"),
                 F.regr_syy(xs[a], xs[b]).alias(f"syy__{j}"),
                 (_varies(xs[a], xs[b]) & _varies(xs[b], xs[a])).alias(f"vary__{j}")]
    wide = df.groupBy(*keys).agg(*aggs)
    cells = []
    for j, (a, b) in enumerate(pairs):
        sxx, syy, sxy = F.col(f"sxx__{j}"), F.col(f"syy__{j}"), F.col(f"sxy__{j}")
        defined = F.col(f"vary__{j}") & (sxx > 0) & (syy > 0)
        r = F.when(defined, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
        r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("corr")))
    return wide.select(*keys, F.inline(F.array(*cells)))


def correlation_matrix(df: DataFrame, keys: list[str], numeric_cols: list[str]) -> DataFrame:
    """Defined correlations only, rounded to 4 decimals."""
    cells = correlation_cells(df, keys, numeric_cols)
    return cells.where(F.col("corr").isNotNull()).withColumn("corr", round_half_up(F.col("corr"), 4))


def duplicate_count(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows minus distinct rows over the data columns (null equals null, NaN is null).

    Grouping by all data columns shuffles on the row's content, so copies
    meet without any dataset landing in one task.
    """
    normal = [clean_number(qcol(c)).alias(c) if isinstance(df.schema[c].dataType,
                                                          (T.FloatType, T.DoubleType))
              else qcol(c).alias(c) for c in columns]
    groups = df.select(*keys, *normal).groupBy(*keys, *[qcol(c) for c in columns]) \
        .agg(F.count(F.lit(1)).alias("_copies"))
    return groups.groupBy(*keys).agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows")).withColumn(
        "duplicate_rows", F.col("row_count") - F.col("distinct_rows"))
