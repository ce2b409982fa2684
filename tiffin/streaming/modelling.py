"""Streaming jobs that load the dimensional model and refresh the payout reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import union_all
from tiffin.plans.marts.refresh import catch_up_ledger, catch_up_settlement
from tiffin.plans.model import jobs
from tiffin.plans.model.loader import load_batches
from tiffin.plans.model.views import Model
from tiffin.sources.feeds import BONUS_OUTBOX, DELIVERY_FEED, DOCUMENT_FEEDS, Feeds
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.job import StreamJob


def _load_orders(batch: Feeds, warehouse: Warehouse) -> None:
    load_batches(batch, warehouse, [*jobs.ORDERS.parents, jobs.ORDERS])


def _load_sales(batch: Feeds, warehouse: Warehouse) -> None:
    load_batches(batch, warehouse, [jobs.SALES_FACTS])


def _refresh_settlement(batch: Feeds, warehouse: Warehouse) -> None:
    _load_sales(batch, warehouse)
    catch_up_settlement(warehouse)


def _refresh_ledger(batch: Feeds, warehouse: Warehouse) -> None:
    load_batches(batch, warehouse, [jobs.DELIVERIES, jobs.DELIVERY_FACTS])
    catch_up_ledger(warehouse)


LATE_PARENTS = StreamJob("late_parents", DOCUMENT_FEEDS, _load_orders, whole_drops=True)
SALES_FACTS = StreamJob("sales_facts", (BONUS_OUTBOX,), _load_sales)
SETTLEMENT_REFRESH = StreamJob(
    "settlement_refresh", (BONUS_OUTBOX,), _refresh_settlement
)
LEDGER_REFRESH = StreamJob(
    "ledger_refresh", (DELIVERY_FEED,), _refresh_ledger, whole_drops=True
)


def order_states(model: Model) -> DataFrame:
    """Return every finalized order with its load state, ``loaded`` or ``pending``.

    ``ready_ts`` is when a loaded order, its user and its restaurant all existed in the source.
    """
    loaded_df = model.rows(jobs.ORDERS)
    for parent in (jobs.USERS, jobs.RESTAURANTS):
        parent_df = model.rows(parent).selectExpr(
            parent.id_column, *parent.key, f"update_ts AS {parent.entity}_ts"
        )
        loaded_df = lookup_join(loaded_df, parent_df, [parent.id_column], "inner")
    keys = ("order_key", "user_key", "restaurant_key")
    ready_ts = "greatest(update_ts, user_ts, restaurant_ts) AS ready_ts"
    return union_all(
        [
            loaded_df.selectExpr(*keys, "'loaded' AS state", ready_ts),
            model.waiting(jobs.ORDERS).selectExpr(*keys, "'pending' AS state"),
        ]
    )
