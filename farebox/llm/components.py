"""Connected components of a link table, by star contraction in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b, both long); component is its smallest reachable node.

    Each round links a node's larger neighbours, then its smaller ones, to the smallest node next to it, until
    nothing changes: about log2 of the longest chain rounds.  Rounds are written to the shared folder.  A hub's
    neighbours are reduced to their minimum before the shuffle, and its rows in the join can be split.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(ordered.distinct(), "components"), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").selectExpr("b as a", "m as b").where("a != b").union(low)
        edges = stored(smaller.distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            # Every node but the smallest of its component now has one link, to that smallest node.
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
        before = state
