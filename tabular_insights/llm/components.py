"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.tables import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    near = _both_ways(edges)
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return near.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns ``u`` and ``v`` of one orderable type. Alternating
    large-star and small-star steps (Kiveris et al., 2014) turn each component into a
    star around its smallest node; the number of steps grows with the logarithm of the
    graph, not with the length of its paths. Each step is written to the shared folder,
    and only a count and a checksum of it reach the driver. Loops and repeated edges do
    not matter; an empty edge table gives an empty result.

    Returns ``node`` and ``component``.
    """
    state = F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))
    edges = saved(edges.where("u <> v").select("u", "v").distinct(), "component-edges")
    before = edges.agg(*state).first()
    while before[0]:
        edges = saved(_small_star(_large_star(edges)), "component-edges")
        now = edges.agg(*state).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
