"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.tables import look_up, stored


HUB = 10_000  # edges of one node that may meet in one task


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, root): the smallest node that each node of ``edges`` (a, b) can reach.

    Every round each node hands its neighbours the smallest node it knows, which
    turns the graph into stars around the smallest nodes in a few rounds (large
    and small star, Kiveris et al. 2014). Rounds end in stored tables. Nodes
    without an edge are not returned.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    seen = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        most = both.groupBy("a").count().agg(F.max("count")).first()[0] or 0
        large = (look_up(both, least, "a") if most > HUB else both.join(least, "a")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("a != m")).where("a != b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(down).distinct()
        current = stored(small, job)
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
