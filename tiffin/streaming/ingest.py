"""Streaming ingestion jobs that maintain the current state of each source."""

from __future__ import annotations

from tiffin.concurrency import run_concurrently
from tiffin.functions.money import AMOUNT_TYPE
from tiffin.operators.versions import last_per_key
from tiffin.plans.records.deliveries import decode_deliveries, first_valid_records
from tiffin.plans.records.quarantine import quarantine_records
from tiffin.plans.staging.replicas import EVENTS
from tiffin.sources.feeds import (
    BONUS_OUTBOX,
    DELIVERY_FEED,
    ORDER_DOCS,
    VERSION_ORDER,
    Feeds,
)
from tiffin.storage.sinks import append_new, upsert_into
from tiffin.storage.tables import TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.job import StreamJob

CURRENT_ORDERS = TableSpec(
    "staging",
    "current_orders",
    {
        "object_id": "string",
        "update_ts": "timestamp_ntz",
        "final_status": "string",
        "order_date": "timestamp_ntz",
        "restaurant_id": "string",
        "user_id": "string",
        "read_id": "bigint",
        "update_month": "date",
    },
    key=("object_id",),
    partition_by="update_month",
    month_of="update_ts",
    shards=4,
)
UNIQUE_DELIVERIES = TableSpec(
    "staging",
    "unique_deliveries",
    {
        "delivery_id": "string",
        "record_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "order_id": "string",
        "courier_id": "string",
        "rate": "int",
        "tip_sum": AMOUNT_TYPE,
        "order_sum": AMOUNT_TYPE,
    },
    key=("delivery_id",),
)


def _stage_events(batch: Feeds, warehouse: Warehouse) -> None:
    EVENTS.load_batch(warehouse, batch[BONUS_OUTBOX])


def _upsert_orders(batch: Feeds, warehouse: Warehouse) -> None:
    """Upsert orders by version, not batch order, so late data never overwrites a newer state."""
    latest_df = last_per_key(batch[ORDER_DOCS], ["_id"], VERSION_ORDER).selectExpr(
        "*",
        "_id AS object_id",
        "restaurant.id AS restaurant_id",
        "order_user.id AS user_id",
    )
    upsert_into(warehouse.table(CURRENT_ORDERS), latest_df, version=VERSION_ORDER)


def _append_new_deliveries(batch: Feeds, warehouse: Warehouse) -> None:
    decoded_df = decode_deliveries(batch[DELIVERY_FEED])
    column_mapping = {
        f"{name}_key": f"{name}_id" for name in ("delivery", "order", "courier")
    }
    deduplicated_df = first_valid_records(decoded_df).withColumnsRenamed(column_mapping)
    run_concurrently(
        warehouse.spark,
        [
            lambda: append_new(warehouse.table(UNIQUE_DELIVERIES), deduplicated_df),
            lambda: quarantine_records(
                warehouse, UNIQUE_DELIVERIES.name, decoded_df, "record_id"
            ),
        ],
    )


OUTBOX_INGEST = StreamJob("outbox_ingest", (BONUS_OUTBOX,), _stage_events)
ORDER_UPSERT = StreamJob("order_upsert", (ORDER_DOCS,), _upsert_orders)
DELIVERY_DEDUP = StreamJob(
    "delivery_dedup", (DELIVERY_FEED,), _append_new_deliveries, whole_drops=True
)
