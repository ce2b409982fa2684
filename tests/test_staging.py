"""Tests for incremental staging loads."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tests.support import at, collect_sorted_rows, values
from tiffin.plans.model.jobs import COURIERS
from tiffin.plans.progress import arrivals, backlog
from tiffin.plans.staging import corrections, gate
from tiffin.plans.warehouse.drill import InjectedFailure, FaultInjectingWarehouse
from tiffin.sources.feeds import (
    BONUS_USERS,
    COURIER_PAGES,
    DELIVERY_FEED,
    ORDER_DOCS,
    USER_DOCS,
)


def test_replaying_corrections_is_idempotent(sample, warehouse):
    sample.delivery(rate=None, address="first")
    corrections.load_corrections(sample.feeds(), warehouse)
    sample.delivery(pull="2024-01-13", rate=3, address=None)
    with pytest.raises(InjectedFailure):
        failing_warehouse = FaultInjectingWarehouse(
            warehouse, [corrections.CORRECTED_DELIVERIES.name]
        )
        corrections.load_corrections(sample.feeds(), failing_warehouse)
    corrections.load_corrections(sample.feeds(), warehouse)
    stored_df = warehouse.table(corrections.CORRECTED_DELIVERIES).read()
    assert collect_sorted_rows(stored_df, "delivery_id", "rate", "address") == [
        ("d1", None, None)
    ]


def test_gate_rejects_pull_with_invalid_record_and_reports_violations(
    sample, warehouse
):
    sample.delivery("good", pull="2024-01-11")
    sample.delivery("bad", pull="2024-01-11", rate=6, tip=-1)
    gate.validate_and_load_pulls(sample[DELIVERY_FEED], warehouse)
    assert warehouse.table(gate.GATED_DELIVERIES).read().isEmpty()
    sample.delivery("good", pull="2024-01-13")
    gate.validate_and_load_pulls(sample[DELIVERY_FEED], warehouse)
    assert collect_sorted_rows(
        gate.build_gate_report(warehouse), "accepted", "inserted"
    ) == [(False, 0), (True, 1)]
    violations_df = warehouse.table(gate.PULL_VIOLATIONS).read()
    assert collect_sorted_rows(violations_df, "field", "test") == [
        ("rate", "range"),
        ("tip_sum", "range"),
    ]


def test_sequence_numbers_resume_from_saved_cursor(sample, warehouse):
    for expected in ([11, 12], [13, 14]):
        sample.order()
        sample.order()
        numbered_df = arrivals.assign_version_sequence(
            sample.take(ORDER_DOCS), warehouse.cursor("seq", 10)
        )
        assert values(numbered_df, "seq") == expected


def test_backlog_plan_matches_sequential_batching(sample):
    rng = random.Random(5)
    for second in [*rng.choices(range(900), k=700), *[400] * 350]:
        sample.user(when=str(at("2023-01-01") + timedelta(seconds=second)))
        sample.account(row_id=second)
    limits = dict.fromkeys(backlog.BATCH_LIMITS, 4)

    def simulate_batches(feed_name: str, remaining: list) -> list[tuple]:
        batches = []
        while remaining:
            upper_bound = remaining[:4][-1]
            batches.append(
                (
                    feed_name,
                    len(batches) + 1,
                    sum(value <= upper_bound for value in remaining),
                    upper_bound,
                )
            )
            remaining = [value for value in remaining if value > upper_bound]
        return batches

    planned_batches = collect_sorted_rows(
        backlog.plan_backlog_batches(sample.feeds(), limits)
    )
    assert [
        (*row[:3], row[3] if row[4] is None else row[4]) for row in planned_batches
    ] == [
        *simulate_batches(
            "bonus_users", sorted({row[0] for row in sample.rows[BONUS_USERS]})
        ),
        *simulate_batches(
            "user_docs", sorted(row[-1] for row in sample.rows[USER_DOCS])
        ),
    ]
