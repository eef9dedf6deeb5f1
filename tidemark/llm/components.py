"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import corpus


def _star(arcs: DataFrame) -> DataFrame:
    """Every arc with the smallest of its start and the start's neighbours."""
    least = arcs.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return arcs.join(least, F.col("a") == F.col("node")).select("a", "b", "least")


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free hash of distinct edges, to tell whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with: columns ``node`` and ``root``.

    ``edges`` has ``a`` and ``b`` of one orderable type; their direction and
    repeats do not matter.  Nodes without an edge are not in the result.  A node
    with very many neighbours is reduced before it is shuffled, and the number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = corpus.kept(edges.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        # Larger neighbours move to the smallest one ...
        large = _star(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = corpus.kept(large.where(F.col("a") != F.col("b")).distinct())
        # ... and so do the node itself and its smaller neighbours.
        small = _star(large)
        small = small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))
        small = corpus.kept(small.where(F.col("a") != F.col("b")).distinct())
        before, edges = _digest(edges), small
        if _digest(edges) == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
