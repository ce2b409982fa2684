"""Compute payout anomaly scores so that outliers can be reviewed before payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import labelled_union
from tiffin.operators.versions import first_per_key
from tiffin.storage.scratch import checkpoint

# Payouts scoring at least this many standard deviations should be held for review.
REVIEW_THRESHOLD = 4
# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645
# Floor on the spread, so differences below about 5% are not flagged when payouts barely vary.
_MIN_SPREAD = 0.05

_PAYOUT_KEY = ("mart", "payee_id", "period_start")


def score_payouts(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the anomaly ``score`` and top ``signal`` for each restaurant-day and courier-month.

    The signals are order count, average order value, and bonuses or tips per order. Each is
    compared on a log scale with the period and payee baselines. The score is the largest
    deviation, in robust standard deviations of that signal.
    """
    signals_by_mart = {
        "settlement": _extract_signals(
            settlement,
            "restaurant",
            "settlement_date",
            "bonuses",
            "orders_bonus_granted_sum",
        ),
        "ledger": _extract_signals(
            ledger, "courier", "month_start", "tips", "courier_tips_sum"
        ),
    }
    signals = checkpoint(labelled_union("mart", signals_by_mart))
    period_key = ["mart", "signal", "period_start"]
    period_means = signals.groupBy(*period_key).agg(
        F.avg("value").alias("period_level")
    )
    centred = lookup_join(signals, period_means, period_key).withColumn(
        "excess", F.expr("value - period_level")
    )

    # Each window has one row per period. Short histories are unreliable, so shrink their baseline.
    payee_window = Window.partitionBy("mart", "signal", "payee_id")
    payee_baseline = F.median("excess").over(payee_window) * (
        1 - 1 / F.count("*").over(payee_window)
    )
    # Scale by order count, since averages over few orders have higher sampling variance.
    deviation = F.abs(F.col("excess") - payee_baseline) * F.pow("orders_count", 0.25)
    deviations = checkpoint(centred.withColumn("deviation", deviation))

    spread = F.greatest(
        F.percentile_approx("deviation", 0.9) / _Z_SCORE_90, F.lit(_MIN_SPREAD)
    )
    spreads = deviations.groupBy("mart", "signal").agg(spread.alias("spread"))
    scored = lookup_join(deviations, spreads, ["mart", "signal"]).withColumn(
        "score", F.expr("round(deviation / spread, 3)")
    )
    return first_per_key(scored, _PAYOUT_KEY, [F.desc("score"), "signal"]).selectExpr(
        *_PAYOUT_KEY,
        "reward_sum",
        "score",
        "signal",
        f"score >= {REVIEW_THRESHOLD} AS needs_review",
    )


def _extract_signals(
    mart: DataFrame, payee_type: str, period_col: str, extra_signal: str, extra_col: str
) -> DataFrame:
    log_per_order = "ln(1 + double({}) / orders_count)".format
    return mart.selectExpr(
        f"{payee_type}_id AS payee_id",
        f"{period_col} AS period_start",
        f"{payee_type}_reward_sum AS reward_sum",
        "orders_count",
        f"stack(3, 'orders', ln(orders_count), 'order_value', {log_per_order('orders_total_sum')}, "
        f"'{extra_signal}', {log_per_order(extra_col)}) AS (signal, value)",
    )
