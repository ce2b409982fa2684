"""Views of the model by natural key, and summaries of the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import AMOUNT_TYPE
from tiffin.functions.times import month_start
from tiffin.operators.resolve import ParentTable, resolve
from tiffin.operators.rows import labelled_union, union_all
from tiffin.plans.model import jobs
from tiffin.plans.model.jobs import ModelJob
from tiffin.plans.model.views import Model, StoredModel
from tiffin.storage.warehouse import Warehouse

_AMOUNT_COLUMNS = ("product_price", "total_sum")
_SALES_MEASURES = ("total_sum", "bonus_payment", "bonus_grant")
_DELIVERY_MEASURES = ("rate", "tip_sum", "total_sum")


def orders(model: Model) -> DataFrame:
    """Return the loaded orders with their user key, restaurant key and timestamp."""
    df = model.attach(model.rows(jobs.ORDERS), jobs.USERS, "user_key")
    df = model.attach(df, jobs.RESTAURANTS, "restaurant_key")
    return model.attach(df, jobs.TIMESTAMPS, "order_ts").selectExpr(
        "order_id AS id",
        "order_key",
        "order_status",
        "user_key",
        "restaurant_key",
        "order_ts",
    )


def sales_facts(model: Model) -> DataFrame:
    """Return the sales lines with the natural keys of their order and product."""
    df = model.attach(model.rows(jobs.SALES_FACTS), jobs.ORDERS, "order_key")
    return model.attach(df, jobs.PRODUCTS, "product_key").select(
        "event_id",
        "line_no",
        "order_key",
        "product_key",
        "count",
        "price",
        *_SALES_MEASURES,
    )


def delivery_facts(model: Model) -> DataFrame:
    """Return the delivery facts with the natural keys of their delivery, order and courier."""
    df = model.attach(model.rows(jobs.DELIVERY_FACTS), jobs.DELIVERIES, "delivery_key")
    df = model.attach(df, jobs.ORDERS, "order_key")
    return model.attach(df, jobs.COURIERS, "courier_key").select(
        "delivery_key", "order_key", "courier_key", *_DELIVERY_MEASURES
    )


def sales_star(model: Model) -> DataFrame:
    """Denormalize each sales line with its order, order date, product and the order's restaurant."""
    df = model.attach(
        model.rows(jobs.SALES_FACTS), jobs.ORDERS, "order_key", "order_status"
    )
    df = model.attach(df, jobs.RESTAURANTS, "restaurant_key", "restaurant_name")
    return model.attach(df, jobs.PRODUCTS, "product_name").selectExpr(
        "event_id",
        "line_no",
        "order_key",
        "order_status",
        "order_day",
        "restaurant_key AS restaurant_id",
        "restaurant_name",
        "product_name",
        *_SALES_MEASURES,
    )


def delivery_star(model: Model) -> DataFrame:
    """Denormalize each delivery with its courier and order timestamp, which determines its month."""
    df = model.attach(
        model.rows(jobs.DELIVERY_FACTS), jobs.ORDERS, "order_key", "timestamp_id"
    )
    df = model.attach(df, jobs.TIMESTAMPS, "order_ts")
    df = model.attach(df, jobs.DELIVERIES, "delivery_key", "delivery_ts")
    return model.attach(df, jobs.COURIERS, "courier_key", "courier_name").selectExpr(
        "delivery_key",
        "order_key",
        "courier_key AS courier_id",
        "courier_name",
        "order_ts",
        "delivery_ts",
        "year(order_ts) AS order_year",
        "month(order_ts) AS order_month",
        *_DELIVERY_MEASURES,
    )


def pending_items(model: Model) -> DataFrame:
    """Return pending orders, payments and deliveries with their missing parent and start time."""
    items = _union_pending_rows(model).filter("heads_item")
    return items.select("kind", "item_key", "missing", "waiting_since")


def pending_ageing(model: Model) -> DataFrame:
    """Aggregate pending ``items`` by kind, missing parent and the month they became pending.

    ``amount`` is the order value missing from the payout reports as a result; it is null for orders.
    """
    since_month = month_start("waiting_since").alias("since_month")
    groups = _union_pending_rows(model).groupBy("kind", "missing", since_month)
    return groups.agg(
        F.count_if("heads_item").alias("items"),
        F.sum("amount").alias("amount"),
        F.min("waiting_since").alias("oldest"),
    )


def _union_pending_rows(model: Model) -> DataFrame:
    """Union all pending rows. A payment has one row per line; ``heads_item`` flags the first."""

    def select_pending(
        job: ModelJob, key: str, since: str, amount: str, is_first_row: str = "true"
    ) -> DataFrame:
        return model.waiting(job).selectExpr(
            f"string({key}) AS item_key",
            "missing",
            f"{since} AS waiting_since",
            f"{amount} AS amount",
            f"{is_first_row} AS heads_item",
        )

    return labelled_union(
        "kind",
        {
            "order": select_pending(jobs.ORDERS, "order_key", "update_ts", "NULL"),
            "payment": select_pending(
                jobs.SALES_FACTS, "event_id", "event_ts", "total_sum", "line_no = 0"
            ),
            "delivery": select_pending(
                jobs.DELIVERY_FACTS, "delivery_key", "pulled_at", "total_sum"
            ),
        },
    )


def summarize_backlog(model: Model, model_jobs: Sequence[ModelJob]) -> DataFrame:
    """Count the loaded and pending rows of each table."""

    def count_rows(job: ModelJob) -> DataFrame:
        combined = union_all(
            [model.rows(job).select(), model.waiting(job).select("missing")]
        )
        return combined.selectExpr(
            "count_if(missing IS NULL) AS loaded_rows", "count(missing) AS waiting_rows"
        )

    return labelled_union(
        "table_name", {job.name: count_rows(job) for job in model_jobs}
    )


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct ids and rows with a dangling foreign key in each stored table."""

    def compute_metrics(job: ModelJob) -> DataFrame:
        parents = [
            ParentTable(
                column,
                warehouse.table(parent).read().selectExpr(f"id AS {column}"),
                column,
            )
            for column, parent in job.table.references.items()
        ]
        return resolve(warehouse.table(job.table).read(), parents).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count("missing").alias("broken_references"),
        )

    return labelled_union(
        "table_name", {job.name: compute_metrics(job) for job in jobs.ALL_JOBS}
    )


def union_model_rows(model: StoredModel) -> DataFrame:
    """Union all stored rows as a string key, load number and, where present, label and amount."""

    def to_common_schema(job: ModelJob) -> DataFrame:
        df = model.rows(job)
        if job is jobs.DELIVERY_FACTS:
            df = model.attach(df, jobs.DELIVERIES, "delivery_key")
        label, amount = (
            next((name for name in names if name in df.columns), "NULL")
            for names in (
                (f"{job.entity}_name", "order_status", "address"),
                _AMOUNT_COLUMNS,
            )
        )
        return df.selectExpr(
            f"concat_ws(':', {', '.join(f'string({part})' for part in job.key)}) AS row_key",
            "load_no",
            f"string({label}) AS label",
            f"cast({amount} AS {AMOUNT_TYPE}) AS amount",
        )

    return labelled_union(
        "table_name", {job.name: to_common_schema(job) for job in jobs.ALL_JOBS}
    )
