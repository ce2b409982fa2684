"""Merge overlapping star graphs (Kiveris et al., "Connected components in MapReduce", 2014).

Tasks emit their local components as stars centred on the smallest id. The large-star and small-star
steps leave disjoint stars unchanged, so such input converges in one or two iterations, and a long
chain in O(log n). A high-degree node costs only an aggregation and a splittable join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import checkpoint


def merge_stars(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each edge links a ``node`` to a smaller ``root``. A component's smallest node has no output row.
    """
    edges = checkpoint(edges.distinct())
    while _has_overlapping_stars(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges


def _has_overlapping_stars(edges: DataFrame) -> bool:
    """Return whether any node has a root and also appears in another edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    overlap_flags = endpoints.groupBy("end").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("several")
    )
    return overlap_flags.filter("several").count() > 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges, min_roots, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join(edges, min_roots, ["node"], "inner")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
