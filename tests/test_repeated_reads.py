"""Test that loads avoid redundant input scans. All test data is synthetic."""

from __future__ import annotations

import json

import pytest

from tests.support import at, create_df, collect_sorted_rows, values, with_read_counter
from tiffin.operators import joins
from tiffin.plans.model import jobs
from tiffin.plans.model.loader import load_batches
from tiffin.plans.model.views import StoredModel
from tiffin.plans.records.quarantine import quarantine_table_spec
from tiffin.sources.feeds import DELIVERY_FEED, RESTAURANT_DOCS


def test_is_large_avoids_full_scan(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ROWS", 10)
    df, read_counter = with_read_counter(spark.range(1000, numPartitions=10))
    assert joins.is_large(df) and read_counter.value <= 100


@pytest.mark.parametrize("size, bulky", [(0, False), (10, False), (11, True)])
def test_is_large_counts_null_and_duplicate_rows(spark, monkeypatch, size, bulky):
    monkeypatch.setattr(joins, "FEW_ROWS", 10)
    assert (
        joins.is_large(spark.range(size, numPartitions=7).selectExpr("NULL AS key"))
        is bulky
    )


@pytest.mark.parametrize("limit, passes", [(3, 1), (2, 2)])
@pytest.mark.parametrize(
    "how, expected",
    [
        ("left", [(None, None), (1, "a"), (1, "a"), (2, None), (2, None)]),
        ("left_anti", [(None,), (2,), (2,)]),
    ],
)
def test_sparse_join_scans_input_once_when_matches_fit_broadcast_limit(
    spark, bulky_batches, monkeypatch, limit, passes, how, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df, read_counter = with_read_counter(
        create_df(spark, "id bigint", [(None,), (1,), (1,), (2,), (2,)])
    )
    matches_df = create_df(
        spark, "id bigint, mark string", [(None, "n"), (1, "a"), (3, "c")]
    )
    joined_df = joins.sparse_join(df, matches_df, ["id"], how)
    reads_before = read_counter.value
    assert (
        collect_sorted_rows(joined_df) == expected
        and read_counter.value - reads_before == 5 * passes
    )


def test_load_scans_for_invalid_deliveries_once(sample, warehouse, bulky_batches):
    for key, ratings in {"mended": (9, 3), "spoilt": (4, 9), None: (5,)}.items():
        for rating in ratings:
            sample.delivery(key, rate=rating, address=f"{rating} Elm Street")
    sample.delivery("spoilt", pull="2024-01-12", address="Next pull")
    sample.rows[DELIVERY_FEED] *= 2
    deliveries_df, read_counter = with_read_counter(sample[DELIVERY_FEED])
    load_batches(
        sample.feeds().using({DELIVERY_FEED: deliveries_df}),
        warehouse,
        [jobs.DELIVERIES],
    )
    loaded_rows = collect_sorted_rows(
        StoredModel(warehouse).rows(jobs.DELIVERIES), "delivery_key", "address"
    )
    assert loaded_rows == [("mended", "3 Elm Street"), ("spoilt", "Next pull")]
    reasons = values(
        warehouse.table(quarantine_table_spec("deliveries")).read(), "reason"
    )
    assert reasons == ["delivery_id_null"] * 2 + ["rate_range"] * 4
    assert read_counter.value <= 4 * 12
