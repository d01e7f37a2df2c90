"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subweek.sources.storage import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """Map every node of the undirected ``links`` (``a``, ``b``) to the least node it reaches.

    Alternates two steps until nothing changes: each node's larger neighbours
    are tied to its least neighbour, then its smaller ones are.  Paths shrink
    by half in each round and the number of links never grows, so long chains
    and hubs with many links both end in few rounds.  Returns ``node`` and
    ``root``; links from a node to itself give that node alone.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = checkpointed(small.where("a >= b").distinct())
    roots = edges.groupBy("a").agg(F.min("b").alias("root"))
    return roots.select(F.col("a").alias("node"), "root").union(roots.select("root", "root")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.where("a <> b").agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
