"""Decode restaurant documents. Each version contains a full snapshot of the menu."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.operators.constraints import not_negative, not_null, with_rejection_reason
from tiffin.operators.rows import explode_items
from tiffin.sources.feeds import VERSION_ORDER

RESTAURANT_RULES = not_null("name")
MENU_RULES = (*not_null("_id", "name", "price"), *not_negative("price"))


def decode_restaurants(documents: DataFrame) -> DataFrame:
    """Decode and validate every restaurant version, excluding its menu."""
    return with_rejection_reason(documents, RESTAURANT_RULES).selectExpr(
        "_id AS restaurant_key", "name AS restaurant_name", *VERSION_ORDER, "reason"
    )


def menu_entries(documents: DataFrame) -> DataFrame:
    """Explode each version's menu into raw entries with their ``position``."""
    menus = documents.selectExpr("_id AS restaurant_key", *VERSION_ORDER, "menu")
    return explode_items(menus, "menu", "position")


def decode_menus(documents: DataFrame) -> DataFrame:
    """Decode and validate the menu entries of every restaurant version."""
    return with_rejection_reason(
        menu_entries(documents), MENU_RULES
    ).withColumnsRenamed(
        {"_id": "product_key", "name": "product_name", "price": "product_price"}
    )
