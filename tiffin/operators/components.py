"""Connected components by randomised contraction.

Each iteration merges every node into the node with the lowest hash among itself and its neighbours,
so even a chain shrinks by a constant factor (Boegeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). A high-degree node costs only an aggregation.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in a two-column edge list.

    Each component is labelled with an arbitrary one of its nodes.
    """
    edges = _to_undirected(edges.toDF("a", "b"))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mappings.append(checkpoint(_select_merge_targets(edges, seed)))
        edges = _to_undirected(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint(canonical_edges.distinct())


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    rank_exprs = [
        f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS node)"
        for endpoint in ("a", "b")
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(rank_exprs)}) AS best"
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(rows, mapping.toDF(column, "_name"), [column])
    return joined.withColumn(column, F.coalesce("_name", column)).select(*rows.columns)
