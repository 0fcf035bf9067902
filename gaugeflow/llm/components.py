"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.shared import written


def _with_least(links: DataFrame, both: bool) -> DataFrame:
    """Each link from a node to a neighbour, with the least of the node and all its neighbours."""
    ways = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else links
    least = ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return ways.join(least, F.col("a") == F.col("node")).select(
        "a", "b", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """For each node of links (a, b), the least node that it is connected with: node, root.

    Alternating star contraction: every node first hands its larger neighbours to its least one,
    then its smaller ones. The links turn into stars around the least nodes within a number of
    rounds that grows with the logarithm of the number of nodes. Only sums of links are collected.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.where("a != b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        large = _with_least(links, True).where("b > a").select(F.col("b").alias("a"),
                                                               F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        small = _with_least(large, False)
        # In links from large to small nodes, the least neighbour is also less than the node.
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = written(small.where("a != b").distinct(), "links")
