"""Test payout rules against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.sample_feeds import line
from tests.support import collect_sorted_rows, values
from tiffin.plans.model.tables import DM_RESTAURANTS, FCT_PRODUCT_SALES
from tiffin.plans.reports import loyalty

# Inputs: ratings, order amounts, total tips. Expected: mean rating, fee, order pay, reward.
LEDGER_CASES = {
    "floor per delivery": ([3, 4], [1000, 3000], 100, "3.5 1000 250 345"),
    "exactly 4": ([4, 4], [1000, 3000], 100, "4 1000 360 455"),
    "exactly 4.5": ([4, 5], [1000, 3000], 100, "4.5 1000 415 510"),
    "exactly 4.9": ([4] + [5] * 9, [1000] + [3000] * 9, 100, "4.9 7000 2900 2995"),
    "unrated counts": ([0, 5], [1000, 3000], 0, "2.5 1000 250 250"),
    "exact sums": (
        [4, 5, 5],
        [2187.51] * 3,
        0.01,
        "4.66667 1640.6325 525.0024 525.0119",
    ),
}


def parse_decimals(text: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, text.split()))


def test_loyalty_ranks_match_above_and_below_inline_limit(sample, monkeypatch):
    silver_id = sample.rank("Silver", 3, 100)
    sample.rank("Also silver", 4, 100)
    gold_id = sample.rank("Gold", 5, "200.00001")
    for account_id, total_spend in enumerate((99.99, 100, 200, 200.01), start=100):
        sample.account(row_id=account_id)
        sample.payment(lines=[line(cost=total_spend)], user_id=account_id)
    for inline_limit in (100, 1):
        monkeypatch.setattr(loyalty, "MAX_INLINE_THRESHOLDS", inline_limit)
        assigned_ranks = collect_sorted_rows(
            loyalty.assign_loyalty_ranks(sample.feeds()), "account_id", "rank_id"
        )
        assert assigned_ranks == [
            (100, None),
            (101, silver_id),
            (102, silver_id),
            (103, gold_id),
        ]
