"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.llm.text import join_spread
from custometry.session import reliable_checkpoint


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): the smallest node it is connected to.

    In each step every node ties itself and its neighbours to the smallest of
    them, until each component is a star around its smallest node. The number of
    links never grows, and steps go with the logarithm of the longest path.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        return reliable_checkpoint(pairs.where("a != b").unionAll(
            pairs.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = both_ways(links.select("a", "b"))
    before, now = None, state(links)
    while now != before:
        lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        tied = join_spread(links, lowest, ["a"], "b").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = both_ways(tied.unionAll(lowest.select("a", F.col("low").alias("b"))))
        before, now = now, state(links)
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("root"))
