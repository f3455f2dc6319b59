"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of the edges (a, b).

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
    knows, until only stars around the roots are left. The number of rounds grows with the logarithm
    of the longest path; rounds are checkpointed, and minima are combined before the shuffle.
    """
    checkpoint_root(edges.sparkSession)

    def settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = pairs.filter("a <> b").distinct().checkpoint()
        return pairs, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs, state = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        pairs = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs, now = settled(pairs.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .unionByName(low.select("a", F.col("low").alias("b"))))
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
