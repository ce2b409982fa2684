"""Test that loads avoid unnecessary shuffles and writes. All rows are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.sample_feeds import line
from tests.support import (
    create_df,
    get_physical_plan,
    settings,
    measure_shuffle,
    collect_sorted_rows,
    values,
)
from tiffin.operators import joins
from tiffin.operators.merge import filter_new_keys, upsert
from tiffin.operators.resolve import ParentTable
from tiffin.plans.model import jobs, published, writer
from tiffin.plans.model.loader import load_batches, load_model
from tiffin.plans.records.deliveries import accepted_deliveries
from tiffin.plans.records.payments import deduplicate_events
from tiffin.sources.feeds import BONUS_OUTBOX, COURIER_PAGES, DELIVERY_FEED, read_feed
from tiffin.sources.pages import select_accepted_pages
from tiffin.storage import sinks
from tiffin.storage.files import Location
from tiffin.storage.scratch import Scratch
from tiffin.storage.sinks import upsert_into
from tiffin.storage.tables import TableSpec


def test_resolved_backlog_is_loaded_without_merge(sample, warehouse, monkeypatch):
    for order in ("o1", "o1", "never"):
        sample.payment(order, [line(), line()])
    model = load_model(sample.feeds(), warehouse, [jobs.SALES_FACTS])
    assert values(model.waiting(jobs.SALES_FACTS), "missing") == ["order"] * 6
    sample.parents()
    sample.order()
    monkeypatch.setattr(
        writer, "upsert_into", Mock(side_effect=AssertionError("merged"))
    )
    load_model(sample.feeds(), warehouse, [jobs.SALES_FACTS])
    assert values(published.sales_facts(model), "order_key") == ["o1"] * 4
    assert values(model.waiting(jobs.SALES_FACTS), "order_key") == ["never"] * 2


def test_skips_remaining_joins_after_empty_parent_table(sample, warehouse):
    sample.delivery()
    load_model(sample.feeds(), warehouse, [jobs.DELIVERIES])
    candidates_df = jobs.DELIVERY_FACTS.intake.all_offers(sample.feeds())
    resolved_df = writer.resolve_keys(jobs.DELIVERY_FACTS, candidates_df, warehouse)
    assert "Join" not in get_physical_plan(resolved_df)
    assert collect_sorted_rows(resolved_df, "delivery_key", "missing") == [
        ("d1", "order")
    ]


@pytest.fixture
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("limit, moved", [(2, 2), (1, 101)])
def test_new_rows_are_not_shuffled_unless_matched_keys_exceed_broadcast_limit(
    spark, bulky_batches, no_automatic_broadcasts, monkeypatch, limit, moved
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    batch_df = create_df(
        spark, "id bigint, text string", [(n, f"row {n}") for n in (None, *range(100))]
    )
    existing_df = create_df(spark, "id int", [(None,), (0,), (1,), (1,), (500,)])
    new_df = filter_new_keys(batch_df, existing_df, ["id"], rereadable=True)
    assert (
        values(new_df, "id") == [None, *range(2, 100)]
        and measure_shuffle(new_df, "text") <= moved
    )


def test_large_batch_does_not_overwrite_pending_or_existing_rows(
    sample, warehouse, bulky_batches
):
    sample.parents()
    sample.order("loaded")
    sample.order("waiting", user="late")
    model = load_model(sample.feeds(), warehouse, [jobs.ORDERS])
    sample.take(jobs.ORDERS.intake.feed)
    for key in ("loaded", "waiting", "new"):
        sample.order(key, "CANCELLED", when="2024-02-01")
    load_batches(sample.feeds(), warehouse, [jobs.ORDERS])
    loaded = collect_sorted_rows(model.rows(jobs.ORDERS), "order_key", "order_status")
    assert loaded == [("loaded", "CLOSED"), ("new", "CANCELLED")]
    assert collect_sorted_rows(model.waiting(jobs.ORDERS), "order_key", "user_key") == [
        ("waiting", "late")
    ]


def test_only_duplicate_event_payloads_are_shuffled(sample, bulky_batches):
    ids = [sample.event(f"payload {n}") for n in range(50)]
    sample.event("payload 0", row_id=ids[0])
    events_df = deduplicate_events(sample[BONUS_OUTBOX])
    assert (
        values(events_df, "id") == ids
        and measure_shuffle(events_df, "event_value") <= 2
    )


def test_hex_keys_compress_to_about_half_their_length(spark, warehouse):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    table = warehouse.table(TableSpec("test", "keys", {"key": "string"}, ("key",)))
    table.append(keys_df)
    with Scratch(spark) as scratch:
        for stored_df in (table.read(), scratch.keep(keys_df)):
            assert (
                sum(Location(spark, file).size() for file in stored_df.inputFiles())
                < 20_000 * 20
            )


@pytest.mark.parametrize("size, files", [(60_000, 2), (60, 1)])
def test_new_rows_are_shuffled_only_to_avoid_small_files(spark, warehouse, size, files):
    spec = TableSpec(
        "test", "numbers", {"id": "bigint", "kind": "string"}, ("id",), "kind"
    )
    table = warehouse.table(spec)
    for start in (0, size, size):
        batch_df = spark.range(start, start + size, numPartitions=2).selectExpr(
            "id", "'a' AS kind"
        )
        upsert_into(table, batch_df, rereadable=True)
    assert (table.read().count(), len(table.read().inputFiles())) == (
        2 * size,
        2 * files,
    )


def test_lookup_join_shuffle_overhead_is_bounded(spark, no_automatic_broadcasts):
    child_df, parent_df = (
        spark.range(20_000).selectExpr(f"id * {step} AS key") for step in (2, 3)
    )
    baseline_bytes, lookup_bytes = (
        measure_shuffle(joined_df, "key", "shuffleBytesWritten")
        for joined_df in (
            child_df.join(parent_df, "key", "left"),
            joins.lookup_join(child_df, parent_df, ["key"]),
        )
    )
    assert lookup_bytes < 1.6 * baseline_bytes


def test_upsert_joins_only_updated_rows(spark, warehouse, bulky_batches, monkeypatch):
    table = warehouse.table(
        TableSpec("test", "sums", {"id": "bigint", "total": "int"}, ("id",))
    )
    table.append(spark.range(50, numPartitions=1).selectExpr("id", "0 AS total"))
    joined_ids = []

    def spy_upsert(target_df, batch_df, key, **options):
        joined_ids.extend(values(df, "id") for df in (target_df, batch_df))
        return upsert(target_df, batch_df, key, **options)

    monkeypatch.setattr(sinks, "upsert", spy_upsert)
    upsert_into(table, spark.range(49, 60).selectExpr("id", "1 AS total"))
    assert collect_sorted_rows(table.read()) == [(n, int(n >= 49)) for n in range(60)]
    assert joined_ids == [[49], [49]]


def test_full_payment_record_is_shuffled_only_once(
    spark, sample, bulky_batches, no_automatic_broadcasts
):
    for _ in range(20):
        sample.payment()
    sample.payment(lines=[line(), line("unknown")])
    sample.payment("unknown", [line("unknown")])
    orders_df = create_df(spark, "order_key string, order_id int", [("o1", 1)])
    products_df = create_df(spark, "product_key string, product_id int", [("p1", 1)])
    parents = [
        ParentTable("order", orders_df, "order_key"),
        ParentTable("product", products_df, "product_key"),
    ]
    resolved_df = jobs.SALES_FACTS.link(
        jobs.SALES_FACTS.intake.all_offers(sample.feeds()), parents
    )
    assert values(resolved_df, "missing") == [None] * 20 + [
        "order",
        "product",
        "product",
    ]
    assert measure_shuffle(resolved_df, "lines") <= 22 + 2


def test_overlapping_pulls_are_deduplicated_before_shuffle(
    spark, sample, bulky_batches, tmp_path
):
    for key, ratings in {
        "corrected": (1, 2),
        "mended": (9, 3),
        "spoilt": (4, 9),
    }.items():
        for rating in ratings:
            sample.delivery(key, rate=rating, pull="2024-01-11")
        for day in range(12, 30):
            sample.delivery(key, rate=5, pull=f"2024-01-{day}")
    accepted_df = accepted_deliveries(
        read_feed(spark, sample.write(tmp_path), DELIVERY_FEED)
    )
    actual = collect_sorted_rows(accepted_df, "delivery_key", "rate", "day(pulled_at)")
    assert actual == [("corrected", 2, 11), ("mended", 3, 11), ("spoilt", 5, 12)]
    assert measure_shuffle(accepted_df, "address") <= 6


def test_page_body_is_shuffled_once(sample, bulky_batches, no_automatic_broadcasts):
    ids = [sample.page([{"_id": f"c{n}", "name": "Kim"}], offset=n) for n in range(10)]
    sample.page("no array", pull="2024-01-02")
    accepted_df = select_accepted_pages(sample[COURIER_PAGES])
    assert (
        values(accepted_df, "page_id") == ids
        and measure_shuffle(accepted_df, "body") == 10
    )
