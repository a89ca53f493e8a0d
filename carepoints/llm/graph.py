"""Connected components of a large graph, by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.session import stored


def _place(node: str, turn: int) -> Column:
    """A node's place in the order of this round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Each round puts the nodes in a fresh random order, points every node at the first among itself and its neighbours,
    and replaces both ends of all links by what they point at. Links inside a group vanish. On average less than half of the
    nodes stay, even along a chain, so the rounds grow with the logarithm of the longest
    chain. Then the steps are followed back from the smallest graph to the largest.
    """
    left = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    steps = []
    while not left.isEmpty():
        turn = len(steps)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(_place("b", turn)).alias("first"))
        steps.append(stored(nearest.select(F.col("a").alias("node"), F.least(_place("a", turn), "first")["node"].alias("next")), "contraction"))
        ends = left.join(steps[-1].toDF("a", "to_a"), "a").join(steps[-1].toDF("b", "to_b"), "b")
        left = stored(ends.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().toDF("node", "root")
    while steps:
        onward = found.toDF("next", "root")
        found = stored(steps.pop().join(onward, "next", "left").select("node", F.coalesce("root", "next").alias("root")), "roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
