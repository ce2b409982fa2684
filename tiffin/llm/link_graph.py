"""Compute host trust and distrust scores with personalised PageRank over the link graph.

Trust propagates along links from trusted seeds (TrustRank; Gyongyi, Garcia-Molina and Pedersen
2004). Distrust propagates backwards from blocked seeds to the hosts that link to them
(Anti-TrustRank; Krishnan and Raj 2006). Both scores are computed in the same Spark jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import checkpoint


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for the seeds and all hosts reachable from them.

    ``edges`` has ``source`` and ``target``, and ``seeds`` has ``host`` and the boolean ``trusted``.
    Each seed starts with a mass of 1. In each iteration, a host scales the mass it received by
    ``damping`` and splits it evenly among its neighbours. This is personalised PageRank on a scale
    independent of graph size. Iteration stops once the residual mass cannot add more than
    ``tolerance`` to any score, even if all of it reached a single host.

    Rows containing nulls and self-loops are ignored; duplicate rows count once.
    """
    propagation_edges = _build_propagation_edges(edges)
    valid_seeds = seeds.select("host", "trusted").dropna().distinct()
    iterations = [checkpoint(valid_seeds.withColumn("mass", F.lit(1.0)))]
    # The total mass of all later iterations is at most damping / (1 - damping) times the current mass.
    while damping * (iterations[-1].agg(F.sum("mass")).first()[0] or 0) > tolerance * (
        1 - damping
    ):
        contributions = lookup_join(
            propagation_edges, iterations[-1], ["host", "trusted"], "inner"
        )
        by_neighbour = contributions.groupBy(
            F.col("neighbour").alias("host"), "trusted"
        )
        mass = F.sum(damping * F.col("mass") / F.col("degree"))
        iterations.append(checkpoint(by_neighbour.agg(mass.alias("mass"))))
    return (
        reduce(DataFrame.unionByName, iterations)
        .groupBy("host")
        .agg(
            F.sum(F.when(F.col("trusted"), F.col("mass")).otherwise(0.0)).alias(
                "trust"
            ),
            F.sum(F.when(F.col("trusted"), 0.0).otherwise(F.col("mass"))).alias(
                "distrust"
            ),
        )
    )


def _build_propagation_edges(edges: DataFrame) -> DataFrame:
    """Build forward edges for trust and reverse edges for distrust, with each host's out-degree."""
    links = edges.select("source", "target").filter("source != target").distinct()
    bidirectional_edges = checkpoint(
        links.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, neighbour)"
        )
    )
    degrees = bidirectional_edges.groupBy("host", "trusted").agg(
        F.count("*").alias("degree")
    )
    return checkpoint(
        lookup_join(bidirectional_edges, degrees, ["host", "trusted"], "inner")
    )
