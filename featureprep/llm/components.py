"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.session import checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` holds undirected links between values of any one orderable type.
    Returns ``node`` and ``root`` for every node with a link to another node;
    null ends and links of a node to itself are ignored, repeated links are
    harmless, and no links give an empty result.

    Every round ties each node to the smallest node it can see and then lets
    the larger neighbours point there, first over all neighbours and then over
    the smaller ones only.  Stars remain after a number of rounds that grows
    with the logarithm of the component size.  A node with very many links is
    reduced to a minimum before the shuffle and never gathered in one task.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where("a != b").distinct().checkpoint())
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        # Larger neighbours of every node join the smallest node around it.
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), "low").distinct()
        # Each node and its smaller neighbours join the smallest of them.
        lowest = large.groupBy("a").agg(F.min("low").alias("lowest"))
        small = (large.join(lowest, "a").select(F.col("low").alias("a"), F.col("lowest").alias("b"))
                 .union(lowest))
        edges = small.where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
