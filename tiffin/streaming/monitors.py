"""Streaming jobs that monitor revenue, late deliveries and the data quality of each pull."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.concurrency import run_concurrently
from tiffin.functions.money import TOTAL_TYPE
from tiffin.functions.times import hour_start, in_trailing_window, parse_time
from tiffin.operators.constraints import with_rejection_reason
from tiffin.plans.records.deliveries import DELIVERY_RULES, accepted_deliveries
from tiffin.plans.records.orders import CLOSED, final_orders
from tiffin.plans.records.payments import sum_line_amounts, valid_payments
from tiffin.sources.feeds import (
    BONUS_OUTBOX,
    DELIVERY_FEED,
    DELIVERY_LOOKBACK,
    ORDER_DOCS,
    Feeds,
)
from tiffin.storage.sinks import append_new, checked, upsert_into
from tiffin.storage.tables import LOAD_NO, TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.job import StreamJob

DELIVERY_SLA = timedelta(minutes=90)

# Maps each hourly measure to the payment line field that it sums.
_REVENUE_MEASURES = {
    "takings": "product_cost",
    "bonus_used": "bonus_payment",
    "bonus_granted": "bonus_grant",
}
_HOUR_COLUMNS = {"hour_start": "timestamp_ntz"}

COUNTED_PAYMENTS = TableSpec(
    "monitoring",
    "counted_payments",
    {
        "event_id": "bigint",
        **_HOUR_COLUMNS,
        **dict.fromkeys(_REVENUE_MEASURES, TOTAL_TYPE),
        **LOAD_NO,
    },
    key=("event_id",),
)
HOURLY_TOTALS = TableSpec(
    "monitoring",
    "hourly_takings",
    {
        **_HOUR_COLUMNS,
        "payments": "bigint",
        **dict.fromkeys(_REVENUE_MEASURES, TOTAL_TYPE),
    },
    key=("hour_start",),
)

_ORDER_COLUMNS = {
    "order_key": "string",
    "restaurant_key": "string",
    "order_ts": "timestamp_ntz",
}
WATCHED_ORDERS = TableSpec(
    "monitoring",
    "watched_orders",
    {**_ORDER_COLUMNS, "order_status": "string", **LOAD_NO},
    key=("order_key",),
)
WATCHED_DELIVERIES = TableSpec(
    "monitoring",
    "watched_deliveries",
    {
        "delivery_key": "string",
        "order_key": "string",
        "delivery_ts": "timestamp_ntz",
        **LOAD_NO,
    },
    key=("delivery_key",),
)
DELIVERY_FINDINGS = TableSpec(
    "monitoring",
    "undelivered_orders",
    {
        **_ORDER_COLUMNS,
        "first_delivery_ts": "timestamp_ntz",
        "finding": "string",
        "order_month": "date",
    },
    key=("order_key",),
    partition_by="order_month",
    month_of="order_ts",
)
PULL_METRICS = TableSpec(
    "monitoring",
    "pull_quality",
    {
        "pulled_at": "timestamp_ntz",
        **dict.fromkeys(("records", "bad_records", "outside_window"), "bigint"),
    },
    key=("pulled_at",),
)


def _update_hourly_revenue(batch: Feeds, warehouse: Warehouse) -> None:
    """Deduplicate payments and add the new ones to the hourly totals.

    The totals are committed with the number of the last load they include, which prevents double
    counting. The table has one row per hour, so it is small enough to overwrite in full.
    """
    payments_table = warehouse.table(COUNTED_PAYMENTS)
    totals_table = warehouse.table(HOURLY_TOTALS)
    measure_cols = {
        name: sum_line_amounts(amount_field)
        for name, amount_field in _REVENUE_MEASURES.items()
    }
    hour_cols = {"hour_start": hour_start("event_ts")}
    append_new(
        payments_table,
        valid_payments(batch[BONUS_OUTBOX]).withColumns(hour_cols | measure_cols),
    )

    last_included_load = totals_table.notes.get("includes_load", 0)
    new_payments_df = payments_table.read(after_load=last_included_load)
    combined_df = totals_table.spec.conform(
        new_payments_df.withColumn("payments", F.lit(1))
    ).union(totals_table.read())
    agg_exprs = (F.sum(name).alias(name) for name in ("payments", *_REVENUE_MEASURES))
    totals_table.replace(
        combined_df.groupBy("hour_start").agg(*agg_exprs),
        includes_load=payments_table.load_no,
    )


def _monitor_deliveries(batch: Feeds, warehouse: Warehouse) -> None:
    """Append new orders and deliveries, then recheck the delivery SLA for the affected orders."""
    orders_table = warehouse.table(WATCHED_ORDERS)
    deliveries_table = warehouse.table(WATCHED_DELIVERIES)
    run_concurrently(
        warehouse.spark,
        [
            lambda: append_new(orders_table, final_orders(batch[ORDER_DOCS])),
            lambda: append_new(
                deliveries_table, accepted_deliveries(batch[DELIVERY_FEED])
            ),
        ],
    )
    cursors = {
        table: warehouse.cursor(table.spec.name, 0)
        for table in (orders_table, deliveries_table)
    }
    new_orders_df, new_deliveries_df = (
        table.read(after_load=cursor.position).select("order_key")
        for table, cursor in cursors.items()
    )
    affected_keys_df = new_orders_df.union(new_deliveries_df).distinct()
    closed_orders_df = orders_table.read_for(affected_keys_df).filter(
        F.col("order_status") == CLOSED
    )
    deliveries_by_order = deliveries_table.read_for(affected_keys_df).groupBy(
        "order_key"
    )
    first_delivery_df = deliveries_by_order.agg(
        F.min("delivery_ts").alias("first_delivery_ts")
    )
    is_overdue = F.col("first_delivery_ts") > F.col("order_ts") + F.lit(DELIVERY_SLA)
    findings_df = (
        closed_orders_df.join(affected_keys_df, "order_key", "left_semi")
        .join(first_delivery_df, "order_key", "left")
        .withColumn(
            "finding", F.when(is_overdue, "slow").when(is_overdue.isNull(), "missing")
        )
    )
    upsert_into(
        warehouse.table(DELIVERY_FINDINGS), findings_df, keep_if="finding IS NOT NULL"
    )
    for table, cursor in cursors.items():
        cursor.advance(table.load_no)


def _aggregate_pull_metrics(records: DataFrame) -> DataFrame:
    """Count the total, invalid and out-of-window records in each pull.

    The counts are kept in streaming state, so a pull can span any number of micro-batches. With
    one row per pull, the state is small enough that no watermark is needed.
    """
    is_in_window = in_trailing_window(
        parse_time("delivery_ts"), F.col("pulled_at"), DELIVERY_LOOKBACK
    )
    records_by_pull = with_rejection_reason(records, DELIVERY_RULES).groupBy(
        "pulled_at"
    )
    return records_by_pull.agg(
        F.count("*").alias("records"),
        F.count("reason").alias("bad_records"),
        F.count_if(~is_in_window).alias("outside_window"),
    )


def _upsert_pull_metrics(changed: Feeds, warehouse: Warehouse) -> None:
    # A stateful micro-batch must be evaluated exactly once, but an upsert reads its input twice.
    with checked(PULL_METRICS, changed[DELIVERY_FEED]) as metrics_df:
        upsert_into(warehouse.table(PULL_METRICS), metrics_df)


PULL_QUALITY = StreamJob(
    "pull_quality",
    (DELIVERY_FEED,),
    _upsert_pull_metrics,
    aggregate=_aggregate_pull_metrics,
)
HOURLY_TAKINGS = StreamJob("hourly_takings", (BONUS_OUTBOX,), _update_hourly_revenue)
UNDELIVERED_ORDERS = StreamJob(
    "undelivered_orders",
    (ORDER_DOCS, DELIVERY_FEED),
    _monitor_deliveries,
    whole_drops=True,
)
