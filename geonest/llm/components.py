"""Connected components of links, without collecting links or components.

Each round joins every node to the smallest node among its neighbours, first
over the larger and then over the smaller neighbours, until each component is
a star around its smallest node.  A node with very many neighbours costs no
more than its links, and each round is written to the shared run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geonest.operators.staging import stage


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``links(a, b)``; a component is named by its smallest node."""
    links = stage(_downwards(links), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _downwards(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stage(_downwards(small), "links")
        before, state = state, _state(links)
        if state == before:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
