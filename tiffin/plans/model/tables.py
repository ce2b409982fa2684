"""Schemas and constraints of the model's tables.

A dimension has a surrogate key ``id`` and stores its natural key as, for example, ``user_id``; in
a referencing table, ``user_id`` is the surrogate key. Rows are immutable once loaded, so the facts
can denormalize their order's restaurant and date, which saves the payout reports a join with the
full orders table.
"""

from __future__ import annotations

from collections.abc import Mapping

from tiffin.functions.money import AMOUNT_TYPE
from tiffin.operators.constraints import Rule, not_negative, not_null, in_range
from tiffin.plans.records.deliveries import MAX_RATING, UNRATED
from tiffin.plans.records.orders import FIRST_YEAR, LAST_YEAR
from tiffin.storage.tables import LOAD_NO, TableSpec

_VALIDITY_COLUMNS = {"active_from": "timestamp_ntz", "active_to": "timestamp_ntz"}


def _model_table(
    name: str,
    columns: Mapping[str, str],
    key: tuple[str, ...],
    checks: tuple[Rule, ...] = (),
    references: Mapping[str, TableSpec] | None = None,
    by_month: bool = False,
) -> TableSpec:
    """Build a table spec with a surrogate ``id``, foreign key columns and not-null constraints.

    Foreign keys are only populated by a lookup in the stored parent, whose rows are never deleted,
    so a null check is enough to enforce referential integrity.
    """
    references = references or {}
    partition_columns = {"order_month": "date"} if by_month else {}
    foreign_key_rules = (
        Rule(column, "reference", f"{column} IS NULL") for column in references
    )
    rules = (*not_null("id", *columns, *partition_columns), *foreign_key_rules, *checks)
    columns = {
        "id": "bigint",
        **dict.fromkeys(references, "bigint"),
        **columns,
        **LOAD_NO,
        **partition_columns,
    }
    return TableSpec(
        "model",
        name,
        columns,
        key,
        next(iter(partition_columns), None),
        rules,
        references,
    )


DM_USERS = _model_table(
    "dm_users",
    {
        "user_id": "string",
        "user_name": "string",
        "user_login": "string",
        "update_ts": "timestamp_ntz",
    },
    key=("user_id",),
)
DM_RESTAURANTS = _model_table(
    "dm_restaurants",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        **_VALIDITY_COLUMNS,
        "update_ts": "timestamp_ntz",
    },
    key=("restaurant_id",),
)
DM_TIMESTAMPS = _model_table(
    "dm_timestamps",
    {
        "ts": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "day": "int",
        "time": "string",
        "date": "date",
    },
    key=("ts",),
    checks=(
        in_range("year", FIRST_YEAR, LAST_YEAR),
        in_range("month", 1, 12),
        in_range("day", 1, 31),
    ),
)
# Tracks which version of each order supplied its timestamp.
TIMED_ORDERS = TableSpec(
    "model",
    "timed_orders",
    {"order_key": "string", "read_id": "bigint"},
    key=("order_key",),
)
DM_PRODUCTS = _model_table(
    "dm_products",
    {
        "product_id": "string",
        "product_name": "string",
        "product_price": AMOUNT_TYPE,
        **_VALIDITY_COLUMNS,
    },
    key=("product_id",),
    checks=not_negative("product_price"),
    references={"restaurant_id": DM_RESTAURANTS},
)
DM_ORDERS = _model_table(
    "dm_orders",
    {
        "order_key": "string",
        "order_status": "string",
        "order_day": "date",
        "update_ts": "timestamp_ntz",
    },
    key=("order_key",),
    references={
        "user_id": DM_USERS,
        "restaurant_id": DM_RESTAURANTS,
        "timestamp_id": DM_TIMESTAMPS,
    },
    by_month=True,
)
DM_COURIERS = _model_table(
    "dm_couriers",
    {"courier_id": "string", "courier_name": "string"},
    key=("courier_id",),
)
DM_DELIVERIES = _model_table(
    "dm_deliveries",
    {"delivery_id": "string", "delivery_ts": "timestamp_ntz", "address": "string"},
    key=("delivery_id",),
)
FCT_PRODUCT_SALES = _model_table(
    "fct_product_sales",
    {
        "event_id": "bigint",
        "line_no": "int",
        "event_ts": "timestamp_ntz",
        "count": "int",
        "price": AMOUNT_TYPE,
        "total_sum": AMOUNT_TYPE,
        "bonus_payment": AMOUNT_TYPE,
        "bonus_grant": AMOUNT_TYPE,
        "restaurant_id": "bigint",
        "order_day": "date",
    },
    key=("event_id", "line_no"),
    checks=not_negative("count", "price", "total_sum", "bonus_payment", "bonus_grant"),
    references={"order_id": DM_ORDERS, "product_id": DM_PRODUCTS},
    by_month=True,
)
FCT_DELIVERIES = _model_table(
    "fct_deliveries",
    {
        "rate": "int",
        "tip_sum": AMOUNT_TYPE,
        "total_sum": AMOUNT_TYPE,
        "pulled_at": "timestamp_ntz",
        "restaurant_id": "bigint",
    },
    key=("delivery_id",),
    checks=(
        in_range("rate", UNRATED, MAX_RATING),
        *not_negative("tip_sum", "total_sum"),
    ),
    references={
        "order_id": DM_ORDERS,
        "delivery_id": DM_DELIVERIES,
        "courier_id": DM_COURIERS,
    },
    by_month=True,
)
