"""Connected components of a link table, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.storage import stored


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them and the node itself.

    With ``both_ways`` the larger neighbours move, without it the smaller ones and the node.
    The smallest neighbours are a table of their own: it is broadcast while it is small, and beyond
    that adaptive execution can split the links of a hub, which it cannot below an aggregation.
    """
    if both_ways:
        sides = links.union(links.select("b", "a"))
        smallest = stored(sides.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest")
        return sides.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "smallest")
    moved = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two columns of ids, either order).

    The component is its smallest node. Each round hangs neighbours on smaller ones until every
    node hangs on its component; the number of rounds grows with the logarithm of the longest
    chain. NULL ids and links of a node with itself are ignored.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_star(_star(links, True), False).distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
