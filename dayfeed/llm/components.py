"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``a``-``b`` between numbers, return ``node`` and ``root``, the smallest number it can reach.

    Nodes that are the root of their component are not listed.  Each step first
    ties every node's larger neighbours to its smallest one, then every node's
    smaller neighbours to the smallest of them; both keep components whole, and
    after a few steps each node is tied to its root alone.  A node of many links
    is handled by partial minima and joins, never gathered in one place.
    """
    tied = saved(_down(links.where("a <> b")), "links")
    while True:
        both = tied.union(tied.select("b", "a"))
        larger = _towards_least(both, keep="b > a")
        step = saved(_down(_towards_least(_down(larger), keep="b < a")), "links")
        loose = step.join(step.select(F.col("a").alias("b")), "b", "left_semi")
        repeated = step.groupBy("a").count().where("count > 1")
        tied = step
        if loose.isEmpty() and repeated.isEmpty():
            return tied.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _towards_least(links: DataFrame, keep: str) -> DataFrame:
    """Tie the neighbours of each node that ``keep`` names, and the node itself, to the least of node and neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    neighbours = links.where(keep).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.union(least.select("a", F.col("least").alias("b"))).where("a <> b")
