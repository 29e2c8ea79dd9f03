"""Connected components of very large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Each round every node moves to the neighbour (or itself) that ranks lowest
    in a fixed random order; links between moved nodes remain, loops vanish.
    The random order makes chains shrink geometrically, whatever their ids.
    Only minima are taken per node, so a node with millions of links is
    combined before the shuffle. Nulls and loops are ignored; the result has
    one row (node, component) per linked node, and none for empty links.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("r"), F.col(c).alias("n"))
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    moved = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.least(F.min(rank("b")), F.first(rank("a")))["n"].alias("to"))
        step = step.withColumnRenamed("a", "node").checkpoint()
        moved = (step if moved is None else
                 moved.join(step.toDF("to", "next"), "to", "left")
                 .select("node", F.coalesce("next", "to").alias("to")))
        links = (links.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
                 .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if moved is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = moved.groupBy("to").agg(F.min("node").alias("component"))
    return moved.join(least, "to").select("node", "component")
