"""Connected components of a large graph given as edges.

Alternates two steps that only need joins and grouped minima: every node sends
its larger neighbours, then its smaller ones, to the smallest node it knows.
The edges shrink to one per node, pointing at the smallest node of its
component, in a number of steps that grows with the logarithm of the
component's width. Each step is checkpointed, so a lost executor repeats one
step at most, and a node with very many edges is a skewed join, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge ``(a, b)`` between two nodes.

    ``component`` is the smallest node reachable. Repeated edges, both
    directions of one edge and edges from a node to itself may occur; a node
    that has only the last kind is left out, as are edges with a NULL end.
    """
    now = (edges.where(F.col("a") != F.col("b"))
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    before = None
    while (state := _state(now)) != before:
        before = state
        now = _to_smaller(_to_larger(now)).checkpoint()
    roots = now.select(F.col("b").alias("a"), "b").distinct()
    return now.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(lowest, "a").where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b")).distinct())
