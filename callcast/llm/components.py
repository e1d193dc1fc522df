"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callcast.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component (its smallest node) of every node in ``edges`` (a, b: long) but the smallest ones.

    Alternates two steps until each node points straight at its component's smallest node:
    link all larger neighbours of a node to its smallest neighbour, then all smaller ones.
    Smallest neighbours are found by partial aggregates, so a node with very many edges
    doesn't gather them in one task. Returns columns a and b; self-loops are ignored.
    """
    edges = stored(_down(edges), "edges")
    while True:
        parents = edges.groupBy("a").agg(F.count("*").alias("n"))
        forked = parents.where("n > 1").limit(1).count()
        if not forked and edges.select("b").distinct().join(parents, F.col("b") == parents["a"], "left_semi").limit(1).count() == 0:
            return edges
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_down(smaller.unionByName(least.select("a", F.col("least").alias("b")))), "edges")


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
