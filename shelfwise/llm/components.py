"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Two steps alternate until nothing changes: each node ties its larger neighbours to its smallest one, then
    its smaller neighbours. The links stay as many as the nodes at most, and minima are combined before each
    shuffle, so a node with very many neighbours needs no task of its own.
    """
    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        tied = both.join(smallest, "a")
        moved = (tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger
                 else tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b"))))
        return moved.where("a != b").distinct()

    def mark(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before, now = None, mark(edges)
    while before != now:
        edges = stored(tie(tie(edges, True), False), "links")
        before, now = now, mark(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
