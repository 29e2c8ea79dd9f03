"""Order statistics that never put one group into one task.

Ranking inside a group normally needs a window partitioned by the group, which
sends the whole group to one task. A dataset that holds a third of all rows
would then be processed by a single core. Here the rows are range-partitioned
on (group, order) instead, so Spark splits even a huge group over many
partitions by value. Each partition computes running totals for the slices of
groups it holds (a vectorised pass over its sorted rows), and a small table of
per-slice totals supplies each slice's offset within its group.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.values import qcol
from tabscope.session import shared_dir

#: The sketch of a group is off by at most this share of its values: 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
#: Groups of up to this many values are put in order whole.
WHOLE_GROUP = 100_000

_PID = "_slice_pid"
_W = "_slice_weight"
_LOCAL = "_slice_before"
_SLICE = "_slice_total"


def _local_running_totals(group_cols: list[str]):
    """Per partition, the weight of earlier rows of the same group.

    Rows arrive sorted by (group, order) within the partition; batches are
    processed one at a time, carrying the running sum of the last group seen
    into the next batch, so memory stays at one Arrow batch.
    """
    def run(batches):
        carry_key, carry_sum = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[_W].astype("int64")
            keys = list(zip(*[pdf[g] for g in group_cols]))
            grouped = w.groupby([pdf[g] for g in group_cols], sort=False, dropna=False)
            before = (grouped.cumsum() - w).astype("int64")
            if carry_key is not None:
                first_run = pd.Series([k == carry_key for k in keys], index=pdf.index)
                before = before + first_run.astype("int64") * carry_sum
            pdf[_LOCAL] = before
            last = keys[-1]
            last_rows = pd.Series([k == last for k in keys], index=pdf.index)
            in_batch = int(w[last_rows].sum())
            carry_sum = carry_sum + in_batch if last == carry_key else in_batch
            carry_key = last
            yield pdf
    return run


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                  weight: Column | None = None, num_partitions: int | None = None,
                  before_col: str = "cum_before", total_col: str = "group_total") -> DataFrame:
    """Add, per row, the summed weight of the rows before it in its group and
    the group's total weight.

    With weight 1 and a deterministic order, ``cum_before + 1`` is the row
    number of the row within its group. Rows with equal order values are
    ranked in an arbitrary but fixed way.

    The per-partition pass is checkpointed (to ``spark.checkpoint.dir``)
    before its slice totals are aggregated: range bounds come from sampling,
    so the pass must be computed exactly once for the slices and the rows to
    agree, and the checkpoint also lets the job survive lost executors.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    base = df.withColumn(_W, (weight if weight is not None else F.lit(1)).cast("long"))
    sort_keys = [F.col(g) for g in group_cols] + order_exprs
    ranged = (base.repartitionByRange(n, *sort_keys)
              .sortWithinPartitions(*sort_keys)
              .withColumn(_PID, F.spark_partition_id()))
    out_schema = T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType())])
    shared_dir(spark)  # fail early with a clear message when no shared folder is named
    local = ranged.mapInPandas(_local_running_totals(group_cols), out_schema).checkpoint(eager=True)
    slices = local.groupBy(_PID, *group_cols).agg(F.max(F.col(_LOCAL) + F.col(_W)).alias(_SLICE))
    by_group = Window.partitionBy(*group_cols)
    slices = (slices
              .withColumn("_slice_offset",
                          F.coalesce(F.sum(_SLICE).over(
                              by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
              .withColumn(total_col, F.sum(_SLICE).over(by_group))
              .drop(_SLICE))
    joined = local.join(slices, on=[_PID, *group_cols], how="inner")
    return (joined
            .withColumn(before_col, (F.col("_slice_offset") + F.col(_LOCAL)).cast("long"))
            .drop(_PID, _LOCAL, "_slice_offset", _W))


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation as NumPy computes it (exact at both ends)."""
    diff = hi - lo
    return F.when(lo == hi, lo).when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at (n-1)p.

    Null values are ignored, and so are groups with a null key. Returns one row per group
    with ``n`` and one column ``q_<i>`` per probability, in order.

    Groups of up to WHOLE_GROUP values are put in order whole, each as one array. Larger
    ones are spread over tasks, see _large_quantiles.
    """
    known = reduce(Column.__and__, (qcol(c).isNotNull() for c in [*group_cols, value_col]))
    vals = df.where(known).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    sizes = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    large = F.broadcast(sizes.where(F.col("n") > WHOLE_GROUP))  # few, as each has many values
    ordered = (vals.join(large, group_cols, "left_anti").groupBy(*group_cols)
               .agg(F.sort_array(F.collect_list("_v")).alias("_ordered"))
               .withColumn("n", F.size("_ordered").cast("long")))
    at = lambda rank: F.get("_ordered", rank.cast("int"))
    whole = ordered.select(*group_cols, "n", *(at(rank).alias(name) for name, rank in _ranks(probs)))
    found = whole.union(_large_quantiles(vals.join(large, group_cols), group_cols, probs))
    quantiles = []
    for i, p in enumerate(probs):
        place = (F.col("n") - 1) * F.lit(float(p))
        quantiles.append(_lerp(F.col(f"_lo{i}"), F.col(f"_hi{i}"), place - F.floor(place)).alias(f"q_{i}"))
    return found.select(*group_cols, "n", *quantiles)


def _ranks(probs: list[float]) -> list[tuple[str, Column]]:
    """For each quantile the ranks, from 0, of the two values around it among ``n``."""
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    return [x for i, place in enumerate(places) for x in ((f"_lo{i}", F.floor(place)), (f"_hi{i}", F.ceil(place)))]


def _large_quantiles(vals: DataFrame, group_cols: list[str], probs: list[float]) -> DataFrame:
    """The values around each quantile of ``vals(group_cols, _v, n)``.

    A sketch first narrows each quantile to a range that is sure to hold it: three times
    the sketch's largest error on either side. Then the values below the range are counted
    and only those inside it, under a thousandth of the group, are put in order.
    """
    margin = 3 / SKETCH_ACCURACY
    edges = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    ranges = F.broadcast(vals.groupBy(*group_cols).agg(F.percentile_approx("_v", edges, SKETCH_ACCURACY).alias("_edges")))
    inside = []
    for i in range(len(probs)):
        below, above = (F.col("_v") < F.col("_edges")[2 * i]), (F.col("_v") > F.col("_edges")[2 * i + 1])
        # values below the range keep only their number
        inside.append(F.when(~above, F.struct(F.lit(i).alias("i"), F.when(~below, F.col("_v")).alias("v"))))
    counted = (vals.join(ranges, group_cols).select(*group_cols, "n", F.explode(F.array(*inside)).alias("_at"))
               .where(F.col("_at").isNotNull())
               .groupBy(*group_cols, "n", F.col("_at.i").alias("_i"), F.col("_at.v").alias("_v")).agg(F.count(F.lit(1)).alias("_count")))
    upto = F.sum("_count").over(Window.partitionBy(*group_cols, "_i").orderBy(F.asc_nulls_first("_v")))
    picks = []
    for name, rank in _ranks(probs):
        hit = (F.col("_i") == int(name[3:])) & (F.col("_upto") - F.col("_count") <= rank) & (rank < F.col("_upto"))
        picks.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    return counted.withColumn("_upto", upto).groupBy(*group_cols, "n").agg(*picks)
