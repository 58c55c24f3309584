"""Connected components of large graphs by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.session import materialize


def smallest_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``u``, the smaller of itself and its smallest ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, from links ``a``, ``b``: returns node, component.

    Each step ties the larger neighbours of a node to its smallest one (large star), then each node and
    its smaller neighbours to the smallest of them (small star), until every component is one star
    (Kiveris and others, 2014). Neighbourhoods are never gathered: the least neighbour is a partial
    aggregate, and a hot node's links are rows of a join. Nodes without links are left out.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = smallest_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        edges = materialize(small.where("u <> v").distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        state = seen
