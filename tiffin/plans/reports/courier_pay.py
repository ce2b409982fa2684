"""Courier ledger reports: pay statements, tier changes and payout impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.money import as_payout
from tiffin.functions.times import month_start
from tiffin.operators.joins import lookup_join
from tiffin.operators.versions import last_per_key
from tiffin.plans.marts import tariff
from tiffin.plans.marts.ledger import COURIER_MONTH
from tiffin.plans.model.jobs import COURIERS, DELIVERIES, DELIVERY_FACTS
from tiffin.plans.model.views import Model
from tiffin.plans.records.deliveries import (
    UNRATED,
    decode_deliveries,
    valid_snapshot_records,
)

_PAYEE_COLUMNS = ("courier_key AS courier_id", "order_month AS month_start")


def _join_couriers(model: Model, df: DataFrame, *columns: str) -> DataFrame:
    return model.attach(df, COURIERS, "courier_key").selectExpr(
        *_PAYEE_COLUMNS, *columns
    )


def _monthly_tiers(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*COURIER_MONTH).agg(
        tariff.earned_tier(F.col("rate")).alias("tier"),
        F.count("*").alias("deliveries"),
    )


def price_deliveries(model: Model) -> DataFrame:
    """Add the monthly ``tier``, ``order_pay`` and ``floor_applied`` to the delivery facts."""
    facts = model.rows(DELIVERY_FACTS)
    share_pay = F.col("total_sum") * tariff.value_for_tier(
        F.col("tier"), lambda tier: tier.share
    )
    min_pay = tariff.value_for_tier(F.col("tier"), lambda tier: tier.floor)
    return lookup_join(
        facts, _monthly_tiers(facts), COURIER_MONTH, "inner"
    ).withColumns(
        {
            "order_pay": as_payout(F.greatest(share_pay, min_pay)),
            "floor_applied": min_pay > share_pay,
        }
    )


def build_statements(model: Model) -> DataFrame:
    """Return one statement line per delivery; lines sum to the courier's monthly ledger reward."""
    lines = model.attach(price_deliveries(model), DELIVERIES, "delivery_key")
    lines = lines.withColumn("tip_pay", as_payout(tariff.tip_pay(F.col("tip_sum"))))
    return model.attach(lines, COURIERS, "courier_key").selectExpr(
        "delivery_key", *_PAYEE_COLUMNS, "tier", "order_pay", "floor_applied", "tip_pay"
    )


def find_tier_changes(model: Model) -> DataFrame:
    """Return the months in which a courier's tier changed from the previous calendar month."""
    courier_window = Window.partitionBy("courier_id").orderBy("order_month")
    monthly_tiers = _monthly_tiers(model.rows(DELIVERY_FACTS)).withColumns(
        {
            "previous_tier": F.lag("tier").over(courier_window),
            "previous_month": F.lag("order_month").over(courier_window),
        }
    )
    tier_changes = monthly_tiers.filter(
        "add_months(previous_month, 1) = order_month AND previous_tier != tier"
    )
    return _join_couriers(model, tier_changes, "previous_tier", "tier", "deliveries")


def compute_unrated_impact(model: Model) -> DataFrame:
    """Compute each courier's gain if unrated deliveries were excluded from the mean rating."""
    rating = F.col("rate")
    amount = F.col("total_sum")
    tip = F.col("tip_sum")
    reward = tariff.courier_reward(rating, amount, tip)
    adjusted_reward = tariff.courier_reward(
        F.when(rating != UNRATED, rating), amount, tip
    )
    courier_months = model.rows(DELIVERY_FACTS).groupBy(*COURIER_MONTH)
    comparison = courier_months.agg(
        F.count_if(rating == UNRATED).alias("unrated"),
        as_payout(reward).alias("reward"),
        as_payout(adjusted_reward).alias("reward_if_ignored"),
        as_payout(adjusted_reward - reward).alias("shortfall"),
    )
    affected = comparison.filter("unrated > 0")
    return _join_couriers(
        model, affected, "unrated", "reward", "reward_if_ignored", "shortfall"
    )


def compute_restatement(model: Model) -> DataFrame:
    """Compute monthly reward adjustments for deliveries reported after month-end close.

    Each reward uses its own mean rating, so a late-arriving record can also lower the pay.
    """
    is_late = month_start("pulled_at") > F.col("order_month")
    measures = [F.col(name) for name in ("rate", "total_sum", "tip_sum")]
    final_reward = as_payout(tariff.courier_reward(*measures))
    closed_reward = as_payout(
        tariff.courier_reward(*(F.when(~is_late, measure) for measure in measures))
    )
    courier_months = model.rows(DELIVERY_FACTS).groupBy(*COURIER_MONTH)
    comparison = courier_months.agg(
        F.count_if(is_late).alias("late_deliveries"),
        closed_reward.alias("closed_reward"),
        final_reward.alias("final_reward"),
        as_payout(final_reward - closed_reward).alias("adjustment"),
    )
    metric_cols = ("late_deliveries", "closed_reward", "final_reward", "adjustment")
    return _join_couriers(model, comparison.filter("late_deliveries > 0"), *metric_cols)


def compute_correction_impact(model: Model, records: DataFrame) -> DataFrame:
    """Compare monthly rewards using each delivery's latest valid record instead of its first.

    The model ignores corrections, so a rating or tip given after the first pull is never paid.
    """
    measure_fields = {"rate": "rate", "total_sum": "order_sum", "tip_sum": "tip_sum"}
    valid_records = valid_snapshot_records(decode_deliveries(records))
    latest = last_per_key(valid_records, ["delivery_key"], ["pulled_at"]).selectExpr(
        "delivery_key",
        *(f"{field} AS latest_{name}" for name, field in measure_fields.items()),
    )
    facts = model.attach(model.rows(DELIVERY_FACTS), DELIVERIES, "delivery_key")
    is_corrected = F.expr(
        " OR ".join(f"{name} != latest_{name}" for name in measure_fields)
    )
    paid_reward = tariff.courier_reward(*(F.col(name) for name in measure_fields))
    corrected_reward = tariff.courier_reward(
        *(F.col(f"latest_{name}") for name in measure_fields)
    )
    courier_months = facts.join(latest, "delivery_key").groupBy(*COURIER_MONTH)
    comparison = courier_months.agg(
        F.count_if(is_corrected).alias("corrected_deliveries"),
        as_payout(paid_reward).alias("reward"),
        as_payout(corrected_reward).alias("corrected_reward"),
        as_payout(corrected_reward - paid_reward).alias("difference"),
    )
    metric_cols = ("corrected_deliveries", "reward", "corrected_reward", "difference")
    return _join_couriers(
        model, comparison.filter("corrected_deliveries > 0"), *metric_cols
    )
