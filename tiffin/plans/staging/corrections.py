"""A deliveries table that applies time and address corrections but keeps the original amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.money import AMOUNT_TYPE
from tiffin.functions.times import month_start
from tiffin.operators.merge import collapse_changes
from tiffin.plans.records.deliveries import ARRIVAL_ORDER
from tiffin.sources.feeds import DELIVERY_FEED, Feeds
from tiffin.storage.cursors import consume_batches
from tiffin.storage.sinks import upsert_into
from tiffin.storage.tables import Table, TableSpec
from tiffin.storage.warehouse import Warehouse

CORRECTED_DELIVERIES = TableSpec(
    "staging",
    "corrected_deliveries",
    {
        "delivery_id": "string",
        "delivery_ts": "string",
        "address": "string",
        "order_id": "string",
        "courier_id": "string",
        "rate": "int",
        "tip_sum": AMOUNT_TYPE,
        "first_pull_month": "date",
    },
    key=("delivery_id",),
    partition_by="first_pull_month",
)
UPDATABLE_COLUMNS = ("delivery_ts", "address")


def upsert_changes(
    table: Table,
    changes: DataFrame,
    order_by: Sequence[str],
    update_columns: Sequence[str],
) -> None:
    """Upsert changes as if applied sequentially, updating only ``update_columns`` on a key match.

    Rows with a null key are skipped.
    """
    key = table.spec.key
    required_columns = dict.fromkeys([*table.spec.columns, *order_by])
    valid_changes = changes.select(*required_columns).dropna(subset=list(key))
    upsert_into(
        table,
        collapse_changes(valid_changes, key, order_by, update_columns),
        update=update_columns,
    )


def load_corrections(
    feeds: Feeds,
    warehouse: Warehouse,
    update_columns: Sequence[str] = UPDATABLE_COLUMNS,
) -> None:
    """Upsert pulls after the saved cursor into the corrected deliveries table."""
    table = warehouse.table(CORRECTED_DELIVERIES)
    consume_batches(
        [warehouse.cursor(table.spec.name, DELIVERY_FEED.start)],
        feeds[DELIVERY_FEED].withColumn("first_pull_month", month_start("pulled_at")),
        DELIVERY_FEED.cursor_column,
        lambda batch: upsert_changes(table, batch, ARRIVAL_ORDER, update_columns),
    )
