"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.work import discard, stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Each round links all of a node's larger neighbours to its smallest neighbour, then
    all smaller ones too, until every node hangs on its component's smallest node. The
    number of rounds grows with the logarithm of the component's size. Only minima are
    gathered per node, so a node with very many links burdens no task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        large_links = stored(large, "links")
        low = large_links.groupBy("a").agg(F.min("b").alias("low"))
        small = (large_links.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("low").alias("b")).distinct())
        after = stored(small, "links")
        discard(large_links)
        done = same(edges, after)
        discard(edges)
        if done:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select("b", "b").distinct())
        edges = after


def same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two link tables hold the same rows, told by their counts and hash sums."""
    marks = [df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for df in (before, after)]
    return marks[0] == marks[1]
