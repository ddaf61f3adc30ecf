"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    Each pass hangs every node under the smallest node near it, first from
    the larger side of its links, then from the smaller (alternating large
    and small stars). The passes end when every component is a star around its
    smallest node; their number grows with the logarithm of a component's
    size, chains included. A node with many links is reduced by partial minima
    before any shuffle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        near = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = small.unionByName(near.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node hangs under one other at most, and only under nodes that hang under none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    found = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return found.where("up > 1 or up = 1 and least = 0").isEmpty()
