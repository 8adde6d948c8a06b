"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.llm.rows import keep


def components(edges: DataFrame) -> DataFrame:
    """From edges (``a``, ``b``) the smallest reachable node: ``node``, ``component``.

    The smallest node of each component has no row of its own. Every step hooks neighbours
    to the smallest node around, in alternating large-star and small-star passes, until each
    node points straight to its component; the number of steps grows with the logarithm of
    the graph. Nodes with very many edges are only ever reduced by ``min`` or joined.
    """
    edges = keep(_down(edges))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        linked = larger.join(low, "a")
        edges = keep(_down(linked.select("a", F.col("low").alias("b")).unionByName(linked.select(F.col("b").alias("a"), F.col("low").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller one."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
