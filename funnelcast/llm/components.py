"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (``a``, ``b``; any direction, repeats allowed).

    A component is named by its smallest node.  Each step points the larger neighbours of
    every node, then the smaller ones, at the smallest node known near it, until every node
    hangs directly on its component's smallest node.  Steps grow with the logarithm of the
    longest path; each one is written to the checkpoint folder.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = checkpointed(pairs.distinct())
    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = checkpointed(smaller.where("a <> b").distinct())
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
