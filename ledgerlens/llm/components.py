"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the least node among them and ``a``.

    A large star moves the neighbours above ``a``; a small star moves ``a`` and
    the neighbours below it.  Edges lead from the greater node to the smaller.
    """
    around = edges.union(edges.select("b", "a")) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = around.where(F.col("b") > F.col("a")) if large else around
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        linked = linked.union(least)
    return linked.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for all nodes of ``edges`` (a, b); the root is the component's least node.

    Each step keeps the number of edges at most linear and works on grouped
    minima, so a node with very many neighbours is reduced within each task
    first.  Steps repeat until nothing moves, about log(n) times.  Loops and
    repeated edges don't matter; an empty table has no nodes.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where(F.col("a") != F.col("b")).distinct())
    digest = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))]
    before = edges.agg(*digest).first()
    while True:
        edges = stage(_stars(_stars(edges, large=True), large=False))
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
