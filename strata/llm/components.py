"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    The component is named by its smallest node.  Each pass lets every node
    hang its larger neighbours, then its smaller ones, on the smallest node it
    knows; paths halve with each pass until only stars are left.  Links of a
    node to itself are ignored.
    """
    links = stored(_ordered(links.select("a", "b")), "links")
    state = _state(links)
    while True:
        links = stored(_hang_smaller(_hang_larger(links)), "links")
        now = _state(links)
        if now == state:
            break
        state = now
    leaves = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.union(links.select("a", "a").distinct()).toDF("node", "component")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("top"))
    return _ordered(both.where("b > a").join(smallest, "a").select(F.col("top").alias("a"), "b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("b").agg(F.min("a").alias("top"))
    hung = links.join(smallest, "b")
    return _ordered(hung.select(F.col("top").alias("a"), F.col("a").alias("b")).union(hung.select("top", "b")))
