"""Decode user documents from the order system."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.operators.constraints import not_null, with_rejection_reason
from tiffin.sources.feeds import VERSION_ORDER

USER_RULES = not_null("name", "login")


def decode_users(documents: DataFrame) -> DataFrame:
    """Decode and validate every user version. Empty strings are valid values."""
    return with_rejection_reason(documents, USER_RULES).selectExpr(
        "_id AS user_key",
        "name AS user_name",
        "login AS user_login",
        *VERSION_ORDER,
        "reason",
    )
