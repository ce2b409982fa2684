"""Tests for streaming jobs with late, duplicate or out-of-order input, and for failure recovery."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.sample_feeds import payload
from tests.support import at, collect_sorted_rows, values
from tiffin.plans.model.views import StoredModel
from tiffin.plans.records.quarantine import PAYMENT_QUARANTINE
from tiffin.sources.feeds import BONUS_OUTBOX, DELIVERY_FEED
from tiffin.streaming import ingest, modelling, monitors
from tiffin.streaming.inbox import Inbox
from tiffin.streaming.job import StreamJob


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture(params=["small", "large"])
def run(request, sample, inbox, warehouse):
    """Return a function that writes new sample rows to the inbox and runs a job to completion."""
    if request.param == "large":
        request.getfixturevalue("large_tables")

    def deliver_and_run(job: StreamJob) -> None:
        for feed in job.feeds:
            if sample.rows[feed]:
                inbox.deliver(feed, sample.take(feed))
        job.start(inbox, warehouse).awaitTermination()

    return deliver_and_run


def with_failure_after_write(job: StreamJob) -> StreamJob:
    def load_and_fail(batch, warehouse):
        job.load_batch(batch, warehouse)
        raise OSError("stopped before the progress was saved")

    return replace(job, load_batch=load_and_fail)


def test_order_upsert_ignores_stale_versions(sample, run, warehouse):
    sample.order("a", "CLOSED", when="2024-02-01")
    sample.order("b", "OPEN", when="2024-01-01")
    run(ingest.ORDER_UPSERT)
    sample.order("a", "OPEN", when="2024-01-01")
    sample.order("b", None, when="2024-02-01")
    run(ingest.ORDER_UPSERT)
    orders_df = warehouse.table(ingest.CURRENT_ORDERS).read()
    assert collect_sorted_rows(orders_df, "object_id", "final_status") == [
        ("a", "CLOSED"),
        ("b", None),
    ]


def test_deduplicates_delivery_resent_months_later(sample, run, warehouse):
    sample.delivery("again", rate=4)
    run(ingest.DELIVERY_DEDUP)
    sample.delivery("again", pull="2024-06-01", rate=1)
    sample.delivery("late", pull="2024-06-01", rate=2)
    run(ingest.DELIVERY_DEDUP)
    deliveries_df = warehouse.table(ingest.UNIQUE_DELIVERIES).read()
    assert collect_sorted_rows(deliveries_df, "delivery_id", "rate") == [
        ("again", 4),
        ("late", 2),
    ]


def test_backlog_loads_in_micro_batches_without_splitting_pulls(
    sample, inbox, warehouse
):
    batches = []

    def record_and_load_batch(batch, warehouse):
        batches.append(values(batch[DELIVERY_FEED], "day(pulled_at)"))
        ingest.DELIVERY_DEDUP.load_batch(batch, warehouse)

    for day in (1, 2, 3):
        for key, rate in (("shared", 0), (f"own{day}", 5), ("shared", day)):
            sample.delivery(key, pull=f"2024-02-0{day}", rate=rate)
        inbox.deliver(
            DELIVERY_FEED, sample.take(DELIVERY_FEED).repartitionByRange(3, "record_id")
        )
    job = replace(ingest.DELIVERY_DEDUP, load_batch=record_and_load_batch, max_files=2)
    job.start(inbox, warehouse).awaitTermination()
    assert batches == [[1] * 3, [2] * 3, [3] * 3]
    deliveries = collect_sorted_rows(
        warehouse.table(ingest.UNIQUE_DELIVERIES).read(), "delivery_id", "rate"
    )
    assert deliveries == [("own1", 5), ("own2", 5), ("own3", 5), ("shared", 1)]


def test_pending_order_loads_when_late_dimensions_arrive(sample, run, warehouse):
    def run_and_get_states() -> list[tuple]:
        run(modelling.LATE_PARENTS)
        return collect_sorted_rows(
            modelling.order_states(StoredModel(warehouse)), "state", "ready_ts"
        )

    sample.order()
    assert run_and_get_states() == [("pending", None)]
    sample.restaurant()
    sample.user(when="2024-04-01 00:00:00.5")
    assert run_and_get_states() == [("loaded", at("2024-04-01 00:00:00.5"))]


def test_hourly_totals_count_each_payment_exactly_once(sample, run, warehouse):
    sample.event(payload(), "2024-03-01 10:59:59", row_id=1)
    with pytest.raises(StreamingQueryException):
        run(with_failure_after_write(monitors.HOURLY_TAKINGS))
    sample.event(payload(), "2024-03-01 10:00", row_id=2)
    run(monitors.HOURLY_TAKINGS)
    warehouse.table(monitors.COUNTED_PAYMENTS).compact()
    sample.event(payload(), "2024-03-01 10:59:59", row_id=1)
    sample.event(payload(), "2024-01-01 09:30", row_id=3)
    run(monitors.HOURLY_TAKINGS)
    totals_df = warehouse.table(monitors.HOURLY_TOTALS).read()
    assert collect_sorted_rows(totals_df, "hour_start", "payments", "takings") == [
        (at("2024-01-01 09:00"), 1, 100),
        (at("2024-03-01 10:00"), 2, 200),
    ]


def test_late_arriving_delivery_clears_or_updates_finding(sample, run, warehouse):
    def run_and_get_findings() -> dict[str, str]:
        run(monitors.UNDELIVERED_ORDERS)
        findings_df = warehouse.table(monitors.DELIVERY_FINDINGS).read()
        return dict(collect_sorted_rows(findings_df, "order_key", "finding"))

    sample.order("punctual")
    sample.order("slow")
    sample.order("cancelled", "CANCELLED")
    sample.delivery("d1", "reported-first")
    assert run_and_get_findings() == {"punctual": "missing", "slow": "missing"}
    sample.order("reported-first", when="2024-02-01")
    sample.order("cancelled", "CLOSED", when="2024-02-01")
    sample.delivery(
        "d2", "punctual", pull="2024-03-01", delivered="2024-01-10 13:30:00"
    )
    sample.delivery(
        "d3", "slow", pull="2024-03-01", delivered="2024-01-10 13:30:00.000001"
    )
    assert run_and_get_findings() == {"slow": "slow"}


def test_pull_metrics_aggregate_across_restarts(sample, run, warehouse):
    sample.delivery()
    run(monitors.PULL_QUALITY)
    sample.delivery(rate=9, delivered="2023-01-01 00:00:00")
    with pytest.raises(StreamingQueryException):
        run(with_failure_after_write(monitors.PULL_QUALITY))
    run(monitors.PULL_QUALITY)
    assert collect_sorted_rows(warehouse.table(monitors.PULL_METRICS).read()) == [
        (at("2024-01-11"), 2, 1, 1)
    ]
