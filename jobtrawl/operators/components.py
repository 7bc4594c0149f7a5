"""Connected components of any graph, for tables of edges.

Star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): a
large-star step links the greater neighbours of a node to the smallest of its
neighbourhood, a small-star step the smaller ones. Components shrink to stars in a number of
rounds that hardly depends on how long their chains are. Each step is a partial ``min``
and a join, so no neighbourhood is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrawl.sources.store import store_step


def _link_to_smallest(arcs: DataFrame) -> DataFrame:
    """``(u, v, m)``: each arc with the smallest node around ``u``."""
    smallest = arcs.groupBy(F.col("u").alias("_u")).agg(F.min(F.least("u", "v")).alias("m"))
    return arcs.join(smallest, F.col("u") == F.col("_u")).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(u, v)``; the root is the
    smallest node of its component. Nodes may be of any type that has an order."""
    edges = store_step(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _link_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _link_to_smallest(large)
        small = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(near.select("u", F.col("m").alias("v")))
        edges = store_step(small.where("u <> v").distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.distinct().join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
