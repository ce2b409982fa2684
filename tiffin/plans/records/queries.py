"""Queries that read and decode a directory of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.records import couriers, deliveries, orders, payments, quarantine
from tiffin.sources.feeds import (
    BONUS_OUTBOX,
    COURIER_PAGES,
    DELIVERY_FEED,
    ORDER_DOCS,
    read_feed,
)
from tiffin.sources.pages import pull_outcomes
from tiffin.storage.scratch import checkpoint
from tiffin.storage.warehouse import Warehouse


def final_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reduce the order change feed to one flattened row per finished order."""
    return orders.final_orders(read_feed(spark, source_dir, ORDER_DOCS))


def payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all line items of valid payments, including those with an unknown order or product."""
    valid_payments = payments.valid_payments(read_feed(spark, source_dir, BONUS_OUTBOX))
    return payments.explode_payment_lines(valid_payments).selectExpr(
        "event_id",
        "line_no",
        "event_ts",
        "account_id AS user_id",
        "order_key AS order_id",
        "order_date",
        "product_key AS product_id",
        "quantity",
        *payments.LINE_AMOUNTS,
    )


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid payment events and return the contents of the quarantine table."""
    warehouse = Warehouse.fresh(spark)
    events = BONUS_OUTBOX.readable(read_feed(spark, source_dir, BONUS_OUTBOX))
    quarantine.quarantine_payments(warehouse, payments.decode_payments(events))
    quarantined = warehouse.table(quarantine.PAYMENT_QUARANTINE).read()
    return quarantined.select("event_id", "event_ts", "reason", "event_value")


def courier_page_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all courier records from complete pulls, and record any failed pulls."""
    pages = read_feed(spark, source_dir, COURIER_PAGES)
    outcomes = checkpoint(pull_outcomes(pages))
    quarantine.record_failed_pulls(Warehouse.fresh(spark), outcomes)
    return couriers.decode_couriers(pages, outcomes).selectExpr(
        "pulled_at",
        "page_offset",
        "record_no",
        "courier_key AS courier_id",
        "courier_name",
    )


def trailing_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivery records within their pull's seven-day lookback window."""
    recent = deliveries.filter_within_lookback(
        read_feed(spark, source_dir, DELIVERY_FEED)
    )
    return recent.select("record_id", "pulled_at", "delivery_id", "delivery_ts")
