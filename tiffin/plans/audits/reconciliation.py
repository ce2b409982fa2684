"""Reconcile monetary amounts across the three source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.money import as_total
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import labelled_union, union_all
from tiffin.plans.records.deliveries import accepted_deliveries
from tiffin.plans.records.orders import CANCELLED, final_orders
from tiffin.plans.records.payments import sum_line_amounts, valid_payments
from tiffin.sources.feeds import BONUS_OUTBOX, DELIVERY_FEED, ORDER_DOCS, Feeds
from tiffin.storage.scratch import checkpoint

_FINDING_EXPR = f"""
    CASE WHEN order_status IS NULL THEN 'no_order'
         WHEN order_status = '{CANCELLED}' THEN 'cancelled'
         WHEN payments = 0 THEN 'unpaid'
         WHEN deliveries = 0 THEN 'undelivered'
         WHEN payments > 1 OR deliveries > 1 THEN 'repeated'
         WHEN paid_sum != delivered_sum THEN 'amount_differs'
         ELSE 'ok' END"""


def reconcile_orders(feeds: Feeds) -> DataFrame:
    """Return every order in any source, with per-source values and the first matching ``finding``.

    A single aggregation over the union of the three sources avoids two outer joins.
    """
    paid_amount = sum_line_amounts("product_cost").alias("paid")
    source_records = union_all(
        [
            final_orders(feeds[ORDER_DOCS]).select("order_key", "order_status"),
            valid_payments(feeds[BONUS_OUTBOX]).select("order_key", paid_amount),
            accepted_deliveries(feeds[DELIVERY_FEED]).select("order_key", "order_sum"),
        ]
    )
    orders = source_records.groupBy("order_key").agg(
        F.max("order_status").alias("order_status"),
        F.count("paid").alias("payments"),
        as_total(F.sum("paid")).alias("paid_sum"),
        F.count("order_sum").alias("deliveries"),
        as_total(F.sum("order_sum")).alias("delivered_sum"),
    )
    return orders.withColumn("finding", F.expr(_FINDING_EXPR))


def find_duplicate_payments(events: DataFrame) -> DataFrame:
    """Return payments that duplicate an earlier event's order and lines and would settle twice."""
    basket_expr = "transform(lines, line -> struct(line.product_key, line.quantity, line.product_cost))"
    payments = checkpoint(
        valid_payments(events).select(
            "event_id",
            "order_key",
            F.sort_array(F.expr(basket_expr)).alias("basket"),
            sum_line_amounts("product_cost").alias("amount"),
        )
    )
    dedup_key = ["order_key", "basket"]
    duplicate_groups = (
        payments.groupBy(*dedup_key)
        .agg(F.min("event_id").alias("original_event_id"), F.count("*").alias("events"))
        .filter("events > 1")
    )
    duplicates = lookup_join(payments, duplicate_groups, dedup_key, "inner").filter(
        "event_id > original_event_id"
    )
    return duplicates.selectExpr(
        "event_id", "original_event_id", "order_key AS order_id", "amount"
    )


def profile_arrival_lags(feeds: Feeds) -> DataFrame:
    """Return the distribution of arrival lag, in calendar days, for payments and deliveries.

    ``known_share`` is the cumulative share received, which shows how long to wait before payout.
    """
    payments = valid_payments(feeds[BONUS_OUTBOX]).select(
        F.expr("datediff(to_date(event_ts), to_date(order_date)) AS lag_days"),
        sum_line_amounts("product_cost").alias("amount"),
    )
    deliveries = accepted_deliveries(feeds[DELIVERY_FEED]).selectExpr(
        "datediff(to_date(pulled_at), to_date(delivery_ts)) AS lag_days",
        "order_sum AS amount",
    )
    lags = (
        labelled_union("kind", {"payment": payments, "delivery": deliveries})
        .groupBy("kind", "lag_days")
        .agg(F.count("*").alias("items"), as_total(F.sum("amount")).alias("amount"))
    )
    window = Window.partitionBy("kind")
    cumulative_share = F.sum("items").over(window.orderBy("lag_days")) / F.sum(
        "items"
    ).over(window)
    return lags.withColumn("known_share", cumulative_share)
