"""Connected components of a graph held as a table of links.

Each round every node joins the neighbour (or itself) of smallest hash, new each
round, and links are redrawn between the joined groups. A constant share of the
nodes goes in each round, whatever the graph's shape, so long chains take a
number of rounds that grows with the logarithm of their length. No step gathers
a group in one task: each is a join or an aggregation with map-side partial sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tessera.sources.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of equal integer type).

    ``component`` is the smallest node reachable. Repeated, reversed and
    self-links are allowed; links with a null end are dropped. No links give no rows.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = written(links.where("a is not null and b is not null"), "links")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        order = F.xxhash64("b", F.lit(len(joined)))
        own = F.xxhash64("a", F.lit(len(joined)))
        nearest = ends.groupBy("a").agg(F.min(F.struct(order.alias("h"), F.col("b").alias("to"))).alias("near"))
        chosen = F.least("near", F.struct(own.alias("h"), F.col("a").alias("to")))["to"]
        step = written(nearest.select(F.col("a").alias("node"), chosen.alias("to")), "groups")
        joined.append(step)
        left = step.select(F.col("node").alias("a"), F.col("to").alias("left"))
        right = step.select(F.col("node").alias("b"), F.col("to").alias("right"))
        redrawn = edges.join(left, "a").join(right, "b").where("left != right")
        edges = written(
            redrawn.select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct(), "links"
        )
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("to"), F.col("to").alias("root"))
        return earlier.join(onward, "to", "left").select("node", F.coalesce("root", "to").alias("to"))

    rooted = written(reduce(follow, reversed(joined)), "roots")
    smallest = rooted.groupBy("to").agg(F.min("node").alias("component"))
    return rooted.join(smallest, "to").select("node", "component")
