"""Connected components of a graph as a loop of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the
    edges ``a``, ``b``.

    Each round links the larger neighbours of every node to its smallest one,
    and then the smaller ones; the edges turn into stars in a number of rounds
    that grows with the logarithm of a path's length. Neighbours are never
    gathered, only their minimum."""
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct(), "large")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        if not after.exceptAll(edges).head(1) and after.count() == edges.count():
            stars = after.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = after
