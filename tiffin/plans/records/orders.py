"""Decode the order change feed, which has one version per status change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import truncate_to_seconds
from tiffin.operators.constraints import (
    Rule,
    not_null,
    filter_valid,
    with_rejection_reason,
)
from tiffin.operators.versions import first_per_key
from tiffin.sources.feeds import ORDER_DOCS, VERSION_ORDER

# Terminal order statuses and the year range covered by the calendar.
CLOSED = "CLOSED"
CANCELLED = "CANCELLED"
FIRST_YEAR = 2022
LAST_YEAR = 2499

ORDER_RULES = (
    *not_null("order_date", "final_status"),
    Rule("restaurant", "null", "restaurant.id IS NULL"),
    Rule("order_user", "null", "order_user.id IS NULL"),
    Rule(
        "order_date",
        "range",
        f"year(order_date) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
    ),
)


def decode_orders(documents: DataFrame) -> DataFrame:
    """Decode and validate versions with a terminal status. Others are skipped, not rejected."""
    terminal_versions = documents.filter(F.col("final_status").isin(CLOSED, CANCELLED))
    validated = with_rejection_reason(terminal_versions, ORDER_RULES).withColumn(
        "order_ts", truncate_to_seconds("order_date")
    )
    return validated.selectExpr(
        "_id AS order_key",
        "final_status AS order_status",
        "order_user.id AS user_key",
        "restaurant.id AS restaurant_key",
        "order_ts",
        *VERSION_ORDER,
        "reason",
    )


def final_orders(documents: DataFrame) -> DataFrame:
    """Return each order's first valid version with a terminal status, ignoring later versions."""
    versions = filter_valid(decode_orders(ORDER_DOCS.readable(documents)))
    return first_per_key(versions, ["order_key"], VERSION_ORDER)
