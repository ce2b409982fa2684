"""Menu price history and reconciliation of charged prices against menu prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import OPEN_END_TIMESTAMP, literal
from tiffin.operators.constraints import filter_valid
from tiffin.operators.joins import lookup_join
from tiffin.operators.running import MIN, with_as_of_version, with_preceding_aggregate
from tiffin.operators.versions import first_per_key, last_per_key
from tiffin.plans.records.orders import final_orders
from tiffin.plans.records.payments import explode_payment_lines, valid_payments
from tiffin.plans.records.restaurants import decode_menus
from tiffin.sources.feeds import BONUS_OUTBOX, ORDER_DOCS, RESTAURANT_DOCS, Feeds

_MENU_KEY = ("restaurant_key", "update_ts")
_MENU_ITEM_COLUMNS = ("restaurant_key", "product_key", "product_name", "product_price")


def _get_menu_timestamps(documents: DataFrame) -> DataFrame:
    """Return each restaurant's menu version timestamps, including those of empty menus."""
    return (
        RESTAURANT_DOCS.readable(documents)
        .select("_id", "update_ts")
        .toDF(*_MENU_KEY)
        .distinct()
    )


def _get_menu_items(documents: DataFrame) -> DataFrame:
    """Return the first valid entry per product from the latest read of each menu version."""
    menus = last_per_key(
        RESTAURANT_DOCS.readable(documents), ["_id", "update_ts"], ["read_id"]
    )
    return first_per_key(
        filter_valid(decode_menus(menus)), [*_MENU_KEY, "product_key"], ["position"]
    )


def build_price_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product names and prices for each restaurant.

    Each item emits +1 at its menu's timestamp and -1 at the next menu's. These cancel out when the
    item is unchanged, leaving only the start and end of each continuous interval to be paired.
    """
    menus = with_preceding_aggregate(
        _get_menu_timestamps(documents),
        "next_ts",
        MIN,
        "update_ts",
        [F.desc("update_ts")],
        _MENU_KEY[:1],
    )
    boundaries_expr = "inline(array(struct(update_ts AS at, 1 AS step), struct(next_ts AS at, -1 AS step)))"
    changes = (
        lookup_join(_get_menu_items(documents), menus, _MENU_KEY, "inner")
        .selectExpr(*_MENU_ITEM_COLUMNS, boundaries_expr)
        .filter("at IS NOT NULL")
        .groupBy(*_MENU_ITEM_COLUMNS, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    intervals = with_preceding_aggregate(
        changes, "until", MIN, "at", [F.desc("at")], _MENU_ITEM_COLUMNS
    ).filter("step > 0")
    return intervals.select(
        F.col("restaurant_key").alias("restaurant_id"),
        F.col("product_key").alias("product_id"),
        F.col("at").alias("active_from"),
        F.coalesce("until", literal(OPEN_END_TIMESTAMP)).alias("active_to"),
        "product_name",
        "product_price",
    )


def find_price_mismatches(feeds: Feeds) -> DataFrame:
    """Return payment lines that do not match the menu as of their order's timestamp."""
    documents = feeds[RESTAURANT_DOCS]
    orders = final_orders(feeds[ORDER_DOCS]).select(
        "order_key", "restaurant_key", "order_ts"
    )
    orders_with_menu = with_as_of_version(
        orders,
        "order_ts",
        ["order_key"],
        _get_menu_timestamps(documents),
        "update_ts",
        ["restaurant_key"],
    )
    payments = valid_payments(feeds[BONUS_OUTBOX])
    lines = lookup_join(
        explode_payment_lines(payments), orders_with_menu, ["order_key"], "inner"
    )
    prices = _get_menu_items(documents).select(
        *_MENU_KEY, "product_key", "product_price"
    )
    finding_expr = """
        CASE WHEN update_ts IS NULL THEN 'no_menu'
             WHEN product_price IS NULL THEN 'not_offered'
             WHEN product_price != price THEN 'price_differs' END"""
    comparison = lookup_join(lines, prices, [*_MENU_KEY, "product_key"]).selectExpr(
        "event_id",
        "line_no",
        "product_key AS product_id",
        "price AS charged_price",
        "product_price AS menu_price",
        f"{finding_expr} AS finding",
    )
    return comparison.filter("finding IS NOT NULL")
