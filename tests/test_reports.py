"""Test reports and audits on small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.sample_feeds import line
from tests.support import at, collect_sorted_rows
from tiffin.plans.audits import feed_quality, model_quality, reconciliation
from tiffin.plans.model import jobs, published
from tiffin.plans.model.views import DerivedModel
from tiffin.plans.reports import baskets, courier_pay, finance, order_flow
from tiffin.sources.feeds import COURIER_PAGES, DELIVERY_FEED, ORDER_DOCS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def shop(sample):
    """Seed the sample with a user, restaurant, courier and one closed order dated 10 January."""
    sample.parents()
    sample.order()
    return sample


@pytest.fixture(scope="module")
def history(spark, data_dir) -> DerivedModel:
    model = DerivedModel.from_folder(spark, str(data_dir / "sf0.001"))
    return (
        model.pinned(jobs.ORDERS).pinned(jobs.SALES_FACTS).pinned(jobs.DELIVERY_FACTS)
    )


def test_rating_correction_impact_applies_higher_pay_tier_to_whole_month(shop):
    shop.delivery("d1", rate=0, amount=4000)
    shop.delivery("d2", rate=5, amount=1000)
    shop.delivery("d1", pull="2024-01-13", rate=5, tip=20, amount=4000)
    shop.delivery("d1", pull="2024-01-15", rate=9)
    impact_df = courier_pay.compute_correction_impact(
        DerivedModel(shop.feeds()), shop[DELIVERY_FEED]
    )
    # A mean rating of 2.5 pays 200 + 100; a mean of 5 pays 400 + 200, plus 19 from the tip.
    assert collect_sorted_rows(impact_df) == [("c1", JANUARY, 1, 300, 619, 319)]


def test_pending_amounts_are_counted_once_per_item_under_first_missing_parent(shop):
    shop.order("orphan", user="nobody", when="2024-02-03")
    shop.payment("orphan", [line(cost=30), line("unknown", 5)])
    shop.payment("o1", [line(cost=10), line("unknown", 1)])
    shop.delivery(courier="nobody", amount=70)
    assert collect_sorted_rows(
        published.pending_ageing(DerivedModel(shop.feeds()))
    ) == [
        ("delivery", "courier", JANUARY, 1, 70, at("2024-01-11")),
        ("order", "user", FEBRUARY, 1, None, at("2024-02-03")),
        ("payment", "order", JANUARY, 1, 35, at("2024-01-10 12:05")),
        ("payment", "product", JANUARY, 1, 11, at("2024-01-10 12:05")),
    ]


def test_pull_health_classifies_pulls_by_completion_status(sample):
    courier = {"_id": "c"}
    pages_by_pull = {
        "2024-01-01": [(0, None), (0, [courier] * 2), (50, [])],
        "2024-01-02": [(0, [courier]), (50, []), (100, [courier] * 3)],
        "2024-01-03": [(0, [courier] * 2), (50, {"error": "busy"})],
    }
    for pull_date, pages in pages_by_pull.items():
        for offset, body in pages:
            sample.page(body, pull_date, offset)
    assert collect_sorted_rows(
        feed_quality.summarize_pull_health(sample[COURIER_PAGES])
    ) == [
        (at("2024-01-01"), "ok", 2, 1, 2, 0),
        (at("2024-01-02"), "cut_short", 3, 0, 1, 3),
        (at("2024-01-03"), "failed", 2, 0, 0, 2),
    ]


def test_arrival_lag_counts_calendar_days_to_first_arrival(sample):
    for payment_ts in (
        "2024-01-10 12:05",
        "2024-01-10 23:59",
        "2024-01-11 00:00",
        "2024-01-20",
    ):
        sample.payment(when=payment_ts)
    sample.delivery(pull="2024-01-12")
    sample.delivery(pull="2024-01-14")
    assert collect_sorted_rows(reconciliation.profile_arrival_lags(sample.feeds())) == [
        ("delivery", 2, 1, 1000, 1.0),
        ("payment", 0, 2, 200, 0.5),
        ("payment", 1, 1, 100, 0.75),
        ("payment", 10, 1, 100, 1.0),
    ]


def test_rejected_record_is_counted_under_first_violation(sample):
    for fields in ({}, {"login": None}, {"name": None}, {"name": None, "login": None}):
        sample.user(**fields)
    sample.order("open", "OPEN", user=None)
    sample.delivery(rate=6)
    assert collect_sorted_rows(
        model_quality.compute_rejection_rates(sample.feeds())
    ) == [
        ("deliveries", "rate_range", 1, 1.0),
        ("users", "login_null", 1, 0.25),
        ("users", "name_null", 2, 0.5),
    ]


def test_margin_is_fees_plus_tip_commission_minus_courier_pay(shop):
    shop.payment(lines=[line(cost=600)])
    shop.delivery(rate=4, tip=30, amount=600)
    expected = ("r1", JANUARY, 150, Decimal("1.5"), 150, Decimal("1.5"))
    assert collect_sorted_rows(finance.margin(DerivedModel(shop.feeds()))) == [expected]


def test_exposure_includes_orders_cancelled_after_loading(shop):
    shop.order("o1", "CANCELLED", when="2024-02-01")
    for order, status in (
        ("at-once", "CANCELLED"),
        ("unpaid", "CANCELLED"),
        ("fine", "CLOSED"),
    ):
        shop.order(order, status)
    shop.payment("o1", [line(cost=200, bonus_payment=20)])
    shop.payment("fine")
    shop.delivery(order="at-once")
    assert collect_sorted_rows(
        finance.cancellation_exposure(DerivedModel(shop.feeds()), shop[ORDER_DOCS])
    ) == [
        ("at-once", "r1", False, 0, 0, 1),
        ("o1", "r1", True, 200, 130, 0),
    ]


def test_late_payments_are_booked_on_payment_date_and_rollup_counts_distinct_users(
    shop,
):
    shop.order("o2", placed="2024-02-01", when="2024-02-01")
    shop.payment("o1", when="2024-01-10 23:59:59")
    shop.payment(
        "o1", [line(cost=30), line(cost=10, bonus_payment=5)], when="2024-01-11"
    )
    shop.payment("o2", when="2024-02-01")
    model = DerivedModel(shop.feeds())
    adjustment = ("r1", date(2024, 1, 10), date(2024, 1, 11), 1, 40, 25)
    assert collect_sorted_rows(finance.late_payment_corrections(model)) == [adjustment]
    assert collect_sorted_rows(
        finance.build_sales_rollup(model).filter("restaurant_id = 'r1'")
    ) == [
        ("restaurant", "r1", "ALL", 2, 1, 240, 175),
        ("restaurant_month", "r1", "2024-01", 1, 1, 140, 100),
        ("restaurant_month", "r1", "2024-02", 1, 1, 100, 75),
    ]


def test_statements_flag_deliveries_where_minimum_pay_applied(shop):
    shop.delivery("large", rate=4, amount=3000)
    shop.delivery("small", rate=5, tip=10, amount=1000)
    assert collect_sorted_rows(
        courier_pay.build_statements(DerivedModel(shop.feeds())).drop("tier")
    ) == [
        ("large", "c1", JANUARY, 240, False, 0),
        ("small", "c1", JANUARY, 175, True, Decimal("9.5")),
    ]


def test_snapshot_diff_compares_against_previous_pull(sample):
    for key in ("changed", "gone", "same"):
        sample.delivery(key)
    for key, fields in (
        ("changed", {"rate": None, "tip": 5}),
        ("new", {}),
        ("same", {}),
    ):
        sample.delivery(key, pull="2024-01-13", **fields)
    changes = collect_sorted_rows(feed_quality.diff_snapshots(sample[DELIVERY_FEED]))
    assert [row[1:] for row in changes] == [
        *((key, "added", None) for key in ("changed", "gone", "same")),
        ("changed", "changed", "rate,tip_sum"),
        ("gone", "removed", None),
        ("new", "added", None),
    ]


def test_reconciliation_reports_first_mismatch_per_order(sample):
    cases = {
        "no_order": (None, [100], []),
        "cancelled": ("CANCELLED", [], []),
        "unpaid": ("CLOSED", [], [100]),
        "undelivered": ("CLOSED", [100, 100], []),
        "repeated": ("CLOSED", [100], [60, 40]),
        "amount_differs": ("CLOSED", [100], [99]),
        "ok": ("CLOSED", [100], [100]),
    }
    for order, (status, payment_amounts, delivery_amounts) in cases.items():
        sample.order(order, status)
        for amount in payment_amounts:
            sample.payment(order, [line(cost=amount)])
        for amount in delivery_amounts:
            sample.delivery(f"{order}{amount}", order, amount=amount)
    findings_df = reconciliation.reconcile_orders(sample.feeds())
    assert collect_sorted_rows(findings_df, "order_key", "finding") == [
        (name, name) for name in sorted(cases)
    ]


def test_reentered_status_starts_new_history_interval(sample):
    for status, seconds in (
        ("OPEN", "00"),
        ("OPEN", "05"),
        ("COOKING", "09.9"),
        ("OPEN", "09.9"),
    ):
        sample.order("stuck", status, when=f"2024-01-10 12:00:{seconds}")
    sample.order("stuck", "closed", when="2024-02-01")
    sample.order("ended", "CLOSED", when="2024-01-10 12:01:00")
    intervals_df = order_flow.build_status_history(sample[ORDER_DOCS]).drop(
        "entered_ts", "left_ts"
    )
    assert collect_sorted_rows(intervals_df) == [
        ("ended", 1, "CLOSED", None, None, False),
        ("stuck", 1, "OPEN", "COOKING", 9, False),
        ("stuck", 2, "COOKING", "OPEN", 0, False),
        ("stuck", 3, "OPEN", None, 50, True),
    ]


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(sample):
    sample.user()
    sample.restaurant(menu=[(product, "Dish", 1) for product in "abc"])
    for order_index, payments in enumerate(
        (["ab", "ab"], ["a", "bb"], ["abc"], ["a"], ["c"], ["c"])
    ):
        sample.order(f"o{order_index}")
        for products in payments:
            sample.payment(f"o{order_index}", list(map(line, products)))
    pairs_df = baskets.find_frequent_product_pairs(DerivedModel(sample.feeds()))
    assert collect_sorted_rows(pairs_df) == [("r1", "a", "b", 3, 4, 3, 6, 1.5)]
