"""Monetary types and casts. Amounts are parsed as exact decimals and never converted to floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for prices and line amounts, their totals, and payout report values.
AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"
PAYOUT_TYPE = "decimal(19,5)"


def as_total(value: Column | str) -> Column:
    """Cast a sum of amounts to ``TOTAL_TYPE``, treating null (an empty sum) as 0."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL_TYPE)


def as_payout(value: Column | str) -> Column:
    """Round to five decimal places, half away from zero, treating null (an empty sum) as 0."""
    return F.coalesce(value, F.lit(0)).cast(PAYOUT_TYPE)
