"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.session import stored


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``.  Each pass hangs every node's
    neighbours below the smallest node next to it, first the larger
    neighbours, then the smaller ones, until only stars are left; the number
    of passes grows with the logarithm of the longest chain.  Links to itself
    and links with a null end say nothing.  An empty table gives an empty one.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "links")
        least = _least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        links = stored(smaller.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _least(links: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours, written so that Spark can split a join with a hub."""
    return stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-nodes")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
