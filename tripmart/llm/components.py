"""Connected components of a large graph by repeated joins, with the edges kept on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import saved


def _checksum(links: DataFrame) -> tuple:
    """Tells whether two sets of links are the same."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``edges`` (a, b: long).

    Each round links every larger neighbour of a node to the node's least
    neighbour, then every smaller one likewise. The graph becomes a set of stars around
    the least nodes after a number of rounds that grows with the logarithm of
    the longest chain. A node without edges is not in the result.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _checksum(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = saved(large.where("a <> b"), "links")
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        again = large.join(small, "a")
        after = saved(again.select("a", F.col("m").alias("b")).unionByName(again.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        links, before, state = after, state, _checksum(after)
        if state == before:
            break
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
