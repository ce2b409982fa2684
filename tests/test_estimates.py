"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter
from math import ceil, floor

import pytest

from tests.support import create_feed_database, collect_sorted_rows
from tiffin.definitions import get_definition_sql
from tiffin.plans.records.orders import final_orders
from tiffin.plans.reports import estimates, queries
from tiffin.sources.feeds import ORDER_DOCS


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.1")


def test_active_user_estimates_are_within_five_percent(spark, source):
    estimated_df = queries.approx_active_users(spark, source)
    exact_rows = (
        create_feed_database(source)
        .execute(get_definition_sql("exact_active_users"))
        .fetchall()
    )
    pairs = list(
        zip(collect_sorted_rows(estimated_df), sorted(exact_rows), strict=True)
    )
    assert all(estimate[:3] == exact[:3] for estimate, exact in pairs)
    assert all(
        abs(estimate[3] - exact[3]) <= max(1, 0.05 * exact[3])
        for estimate, exact in pairs
    )


def test_active_users_uses_thirty_day_window_and_counts_empty_key(sample):
    for user, day in (("", "2024-01-01"), ("a", "2024-01-30"), ("b", "2024-01-31")):
        sample.order(day, user=user, placed=day)
    active_users_df = estimates.active_users(final_orders(sample[ORDER_DOCS]))
    assert [
        users
        for _, users in collect_sorted_rows(
            active_users_df, "order_day", "active_users"
        )
    ] == [1, 2, 2]


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    estimated_rows = collect_sorted_rows(
        queries.approx_delivery_quantiles(spark, source)
    )
    exact_durations = dict(
        create_feed_database(source)
        .execute(get_definition_sql("delivery_durations"))
        .fetchall()
    )
    assert {row[0]: row[1] for row in estimated_rows} == {
        key: len(durations) for key, durations in exact_durations.items()
    }
    for restaurant, count, *quantiles in estimated_rows:
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = ceil((probability + 0.005) * count)
            assert (
                exact_durations[restaurant][min_rank - 1]
                <= seconds
                <= exact_durations[restaurant][max_rank - 1]
            )


def assert_frequency_estimates(estimated_rows: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {row[0] for row in estimated_rows} >= {
        key for key in counts if counts[key] >= 0.002 * total
    }
    for product, estimate, total_lines in estimated_rows:
        assert total_lines == total and counts[product] >= 0.001 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_frequent_product_estimates_are_within_error_bounds(spark, source):
    cursor = create_feed_database(source).execute(
        f"SELECT product_id FROM ({get_definition_sql('payment_lines')})"
    )
    counts = Counter(product for (product,) in cursor.fetchall())
    assert_frequency_estimates(
        collect_sorted_rows(queries.approx_frequent_products(spark, source)), counts
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 = 1 THEN 'edge' ELSE string(id) END"
    )
    lines_df = spark.range(300_000).selectExpr(f"{product_expr} AS product_key")
    counts = Counter(row.product_key for row in lines_df.collect())
    estimated_rows = collect_sorted_rows(estimates.estimate_frequent_products(lines_df))
    assert len(estimated_rows) == 2
    assert_frequency_estimates(estimated_rows, counts)
