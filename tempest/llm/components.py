"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (``a``, ``b``), named by its smallest node.

    Alternating star steps: every node passes the smallest node it knows to its
    larger, then to its smaller neighbours.  The number of steps grows with the
    logarithm of the longest chain, and no node's neighbours are gathered in
    one place.  Edges are written to the checkpoint folder after each round.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = large.union(least.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("m"))
        small = stars.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = small.union(lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        state = new
