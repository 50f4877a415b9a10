"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
    moved = both.join(least, "node").filter("parent > node")
    return moved.select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "node").filter("parent <> least")
    return moved.select(F.col("parent").alias("node"), F.col("least").alias("parent")).union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, parent): each node with the smallest node it is connected to.

    ``edges`` has non-null long columns node > parent. Nodes that are the
    smallest of their component have no row. Each step checkpoints its edges,
    whose number never exceeds that of the input, and the number of steps grows
    with the logarithm of the longest chain.
    """
    edges = checkpointed(edges.select("node", "parent").distinct())
    before = _state(edges)
    while before[0]:
        edges = checkpointed(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges
