"""Connected components of a graph that lies in a table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among it and its neighbours: its larger neighbours in a
    large star, its smaller ones and itself in a small star. A node's edges are never gathered."""
    if larger_only:
        near = _both_ways(edges)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each node of the edges (a, b) reaches.

    Each round is written to the shared checkpoint folder; the number of rounds grows with the logarithm of the
    longest path. Nodes without edges and self-loops are not in the result.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "component-edges")
    state = None
    while True:
        # Both stars leave a forest as it is once every node hangs on its smallest one.
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = found
        edges = materialize(_to_smallest(_to_smallest(edges, True), False), "component-edges")
