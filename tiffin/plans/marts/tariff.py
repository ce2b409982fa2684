"""Business rules for restaurant fees and courier pay."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Tier(NamedTuple):
    """Courier pay tier for a monthly mean rating of at least ``min_rating``.

    Each delivery pays ``share`` of the order amount or ``floor``, whichever is greater.
    """

    min_rating: Decimal
    share: Decimal
    floor: int


# The platform's share of an order, the courier's share of a tip, and the pay tiers 1 to 4.
PROCESSING_FEE = Decimal("0.25")
COURIER_TIP_SHARE = Decimal("0.95")
TIERS = (
    Tier(Decimal("0"), Decimal("0.05"), 100),
    Tier(Decimal("4"), Decimal("0.07"), 150),
    Tier(Decimal("4.5"), Decimal("0.08"), 175),
    Tier(Decimal("4.9"), Decimal("0.10"), 200),
)


def processing_fee(total: Column) -> Column:
    return total * PROCESSING_FEE


def restaurant_reward(total: Column, paid_with_bonuses: Column) -> Column:
    """Return sales net of bonus payments and the processing fee. Bonuses can make it negative."""
    return total - paid_with_bonuses - processing_fee(total)


def tip_pay(tips: Column) -> Column:
    return tips * COURIER_TIP_SHARE


def value_for_tier(tier_number: Column, get_value: Callable[[Tier], object]) -> Column:
    """Return ``get_value(tier)`` for the given 1-based tier number."""
    return F.element_at(
        F.array(*(F.lit(get_value(tier)) for tier in TIERS)), tier_number
    )


def earned_tier(rating: Column) -> Column:
    """Aggregate non-null ratings into the tier for their mean, defaulting to the lowest tier.

    The comparison avoids division, so rounding cannot push a courier over a threshold.
    """
    rating_sum = F.sum(rating)
    rating_count = F.count(rating)
    tier_expr = F.lit(1)
    for tier_number, tier in enumerate(TIERS[1:], start=2):
        tier_expr = F.when(
            rating_sum >= rating_count * tier.min_rating, tier_number
        ).otherwise(tier_expr)
    return tier_expr


def tiered_pay(rating: Column, amount: Column) -> Column:
    """Aggregate the pay for non-null order amounts at the tier determined by the ratings.

    Pay is summed for every tier and the applicable sum is selected afterwards. This avoids a second
    pass over the deliveries and allows partial aggregation of high-volume couriers in every task.
    """
    is_delivered = amount.isNotNull()
    return value_for_tier(
        earned_tier(rating),
        lambda tier: F.sum(
            F.when(is_delivered, F.greatest(amount * tier.share, F.lit(tier.floor)))
        ),
    )


def courier_reward(rating: Column, amount: Column, tip: Column) -> Column:
    """Aggregate the total payout: tiered pay plus the courier's share of the tips."""
    return tiered_pay(rating, amount) + tip_pay(F.sum(tip))
