"""Recommend restaurants that a user has not ordered from.

Users tend to order from a cluster of nearby restaurants. Label propagation on the user-restaurant
graph detects these communities (the ``circle`` column), and each user is recommended the most
popular restaurants in their community. There is no user-restaurant cross join or pairwise
restaurant comparison, so the cost scales with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.operators.running import SUM, with_preceding_aggregate
from tiffin.operators.versions import first_per_key, top_n_per_key
from tiffin.storage.scratch import checkpoint

# Each user has two rankings: one for their community and a platform-wide fallback.
_RANKING_KEY = ("platform_wide", "circle")
_RANKING_SCOPES_EXPR = "stack(2, false, circle, true, '') AS (platform_wide, circle)"


def recommend_restaurants(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return up to ``top_n`` top-ranked restaurants that each user has not ordered from."""
    interactions = checkpoint(orders.groupBy("user_key", "restaurant_key").count())
    communities = _detect_communities(interactions)
    scoped_interactions = lookup_join(
        interactions, communities, ["user_key"]
    ).selectExpr(*interactions.columns, _RANKING_SCOPES_EXPR)
    ranking = _rank_restaurants(scoped_interactions)
    used_ranks = lookup_join(
        scoped_interactions, ranking, [*_RANKING_KEY, "restaurant_key"]
    ).select("user_key", *_RANKING_KEY, "rank")
    sentinel_ranks = communities.selectExpr(
        "user_key", _RANKING_SCOPES_EXPR, "0L AS rank"
    )
    candidates = lookup_join(
        _find_lowest_unused_ranks(used_ranks.union(sentinel_ranks), top_n),
        ranking,
        [*_RANKING_KEY, "rank"],
        "inner",
    )
    sort_order = ["platform_wide", "rank"]
    deduplicated = first_per_key(candidates, ["user_key", "restaurant_key"], sort_order)
    recommendations = top_n_per_key(
        deduplicated, ["user_key"], sort_order, top_n, "place"
    )
    return recommendations.select("user_key", "place", "restaurant_key")


def _detect_communities(interactions: DataFrame) -> DataFrame:
    """Propagate labels until restaurant labels stop changing, and return each user's community.

    Every reassignment increases modularity, which guarantees convergence.
    """
    total_orders = interactions.agg(F.sum("count")).first()[0] or 1
    restaurant_labels = interactions.selectExpr(
        "restaurant_key", "restaurant_key AS circle"
    ).distinct()
    while True:
        user_labels = _assign_communities(
            lookup_join(interactions, restaurant_labels, ["restaurant_key"]),
            "user_key",
            total_orders,
        )
        updated_labels = _assign_communities(
            lookup_join(interactions, user_labels, ["user_key"]),
            "restaurant_key",
            total_orders,
        )
        if updated_labels.subtract(restaurant_labels).isEmpty():
            return user_labels
        restaurant_labels = updated_labels


def _assign_communities(
    interactions: DataFrame, node_col: str, total_orders: int
) -> DataFrame:
    """Assign each node to the community where its orders most exceed the count expected by chance.

    Without this correction, a universally popular chain would pull all nodes into one community.
    """
    edge_weights = interactions.groupBy(node_col, "circle").agg(
        F.sum("count").alias("orders")
    )
    community_totals = edge_weights.groupBy("circle").agg(
        F.sum("orders").alias("circle_orders")
    )
    node_totals = edge_weights.groupBy(node_col).agg(
        F.sum("orders").alias("member_orders")
    )
    candidates = lookup_join(
        lookup_join(edge_weights, community_totals, ["circle"]), node_totals, [node_col]
    )
    modularity_gain = F.expr(
        f"{_to_exact_numeric('orders')} * {total_orders} - {_to_exact_numeric('member_orders')} * circle_orders"
    )
    assignments = first_per_key(
        candidates, [node_col], [modularity_gain.desc(), "circle"]
    )
    return checkpoint(assignments.select(node_col, "circle"))


def _to_exact_numeric(count_col: str) -> str:
    """Cast to decimal, since rounding errors could make tied communities oscillate forever."""
    return f"cast({count_col} AS decimal(18))"


def _rank_restaurants(scoped_interactions: DataFrame) -> DataFrame:
    """Rank restaurants by popularity within each scope, with diminishing weight for repeat orders."""
    # Integer sums are order-independent, which keeps the ranking deterministic.
    popularity = F.sum(F.expr("floor(1000 * log2(1 + count))")).alias("appeal")
    scored = scoped_interactions.groupBy(*_RANKING_KEY, "restaurant_key").agg(
        popularity, F.lit(1).alias("one")
    )
    sort_order = [F.desc("appeal"), "restaurant_key"]
    ranked = with_preceding_aggregate(
        scored, "ahead", SUM, "one", sort_order, by=_RANKING_KEY
    )
    return ranked.selectExpr(
        *_RANKING_KEY, "restaurant_key", "coalesce(ahead, 0) + 1 AS rank"
    )


def _find_lowest_unused_ranks(used_ranks: DataFrame, n: int) -> DataFrame:
    """Return the lowest ``n`` unused ranks per user and scope; ``used_ranks`` must include rank 0.

    Each result is at most ``n`` above a used rank, so only those candidates need to be checked.
    """
    candidates = used_ranks.selectExpr("*", f"explode(sequence(0, {n})) AS distance")
    by_rank = candidates.groupBy(
        "user_key", *_RANKING_KEY, F.expr("rank + distance").alias("rank")
    )
    unused_ranks = (
        by_rank.agg(F.min("distance").alias("distance"))
        .filter("distance > 0")
        .drop("distance")
    )
    return top_n_per_key(
        unused_ranks, ["user_key", *_RANKING_KEY], ["rank"], n, "_gap"
    ).drop("_gap")
