"""Loyalty programme reports: account ranks and bonus balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import as_total
from tiffin.operators.constraints import filter_valid, with_rejection_reason
from tiffin.operators.joins import lookup_join
from tiffin.operators.running import SUM, with_as_of_version, with_preceding_aggregate
from tiffin.operators.versions import first_per_key
from tiffin.plans.records.payments import sum_line_amounts, valid_payments
from tiffin.plans.staging.replicas import RANK_RULES
from tiffin.sources.feeds import BONUS_OUTBOX, BONUS_RANKS, BONUS_USERS, Feeds
from tiffin.storage.scratch import checkpoint

# Inline up to this many rank thresholds as plan literals; above it, use a sort-based as-of join.
MAX_INLINE_THRESHOLDS = 100


def assign_loyalty_ranks(feeds: Feeds) -> DataFrame:
    """Return every account with its total ``spent`` and the highest rank it qualifies for."""
    valid_ranks = filter_valid(with_rejection_reason(feeds[BONUS_RANKS], RANK_RULES))
    ranks = first_per_key(valid_ranks, ["min_payment_threshold"], ["id"]).selectExpr(
        "min_payment_threshold AS threshold",
        "id AS rank_id",
        "name AS rank_name",
        "bonus_percent",
    )
    total_spent = F.sum(sum_line_amounts("product_cost")).alias("spent")
    spending = (
        valid_payments(feeds[BONUS_OUTBOX]).groupBy("account_id").agg(total_spent)
    )
    accounts = (
        feeds[BONUS_USERS]
        .withColumnRenamed("id", "account_id")
        .join(spending, "account_id", "left")
        .withColumn("spent", as_total("spent"))
    )
    ranked = lookup_join(
        _with_highest_threshold_met(accounts, ranks.select("threshold")),
        ranks,
        ["threshold"],
    )
    return ranked.select(*accounts.columns, "rank_id", "rank_name", "bonus_percent")


def _with_highest_threshold_met(
    accounts: DataFrame, thresholds: DataFrame
) -> DataFrame:
    threshold_values = sorted(
        row.threshold for row in thresholds.take(MAX_INLINE_THRESHOLDS + 1)
    )
    if len(threshold_values) > MAX_INLINE_THRESHOLDS:
        return with_as_of_version(
            accounts, "spent", ["account_id"], thresholds, "threshold"
        )
    threshold_cases = [
        F.when(F.col("spent") >= threshold, threshold)
        for threshold in reversed(threshold_values)
    ]
    highest_threshold = F.coalesce(*threshold_cases, F.lit(None)).cast(
        thresholds.schema["threshold"].dataType
    )
    return accounts.withColumn("threshold", highest_threshold)


def compute_running_balances(events: DataFrame) -> DataFrame:
    """Compute each account's bonus ``balance`` after every payment, in event log order.

    A payment is ``overspent`` if it redeems bonuses in excess of the account's opening balance.
    """
    transactions = checkpoint(
        valid_payments(events).select(
            "event_id",
            "account_id",
            sum_line_amounts("bonus_grant").alias("granted"),
            sum_line_amounts("bonus_payment").alias("used"),
        )
    )
    net_changes = transactions.withColumn("net", F.expr("granted - used"))
    balances = with_preceding_aggregate(
        net_changes, "opening", SUM, "net", ["event_id"], by=["account_id"]
    )
    opening_balance = as_total("opening")
    bonus_used = F.col("used")
    return balances.select(
        *transactions.columns,
        as_total(opening_balance + F.col("net")).alias("balance"),
        ((bonus_used > 0) & (bonus_used > opening_balance)).alias("overspent"),
    )
