"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """For ``links`` (a, b): one row (node, component) for each node with a link to another.

    Each round joins every node to the neighbour that is least in a fresh random
    order, itself included, and then looks at the links between what is left, so
    the number of rounds grows with the logarithm of the number of nodes.  Nodes
    with many links are summed up before they are shuffled.  ``component`` is any
    one node of the component, the same for all its nodes.
    """
    links = store(links.filter("a <> b").select("a", "b").distinct(), "links")
    members, turn = None, 0
    while not links.isEmpty():
        order = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("at"), c.alias("node"))
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min(order(F.col("b"))), order(F.col("a"))).alias("least"))
        joined = store(least.select(F.col("a").alias("node"), F.col("least.node").alias("joins")), "joined")
        if members is None:
            members = joined.select("node", F.col("joins").alias("component"))
        else:
            moved = joined.select(F.col("node").alias("component"), "joins")
            members = members.join(moved, "component", "left").select("node", F.coalesce("joins", "component").alias("component"))
        ends = links.join(joined.select(F.col("node").alias("a"), F.col("joins").alias("c")), "a")
        ends = ends.join(joined.select(F.col("node").alias("b"), F.col("joins").alias("d")), "b")
        links = store(ends.filter("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
        members = store(members, "members")
        turn += 1
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members
