"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of the longest path. A node's smallest
    neighbour is found by a partial aggregate, so hubs need no single task.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has ``a`` > ``b``."""
        both = edges.unionAll(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = both.join(least, "a")
        hung = (joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger
                else joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.toDF("a", "b")))
        return hung.where("a > b").distinct()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        edges = stored(hang(hang(edges, True), False), "links")
        # no change: the same edges, told by their number and a sum over their hashes
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.toDF("node", "component").unionAll(edges.select("b", "b").distinct())
