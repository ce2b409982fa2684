"""Decode the bonus system's JSON payment events, which have one line item per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_text import (
    is_json_object,
    variant_to_decimal,
    parse_json_strict,
    string_value,
)
from tiffin.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tiffin.functions.times import parse_time_sql
from tiffin.operators.constraints import filter_valid
from tiffin.operators.rows import compute_once, explode_items
from tiffin.operators.versions import deduplicate_sparse
from tiffin.sources.feeds import BONUS_OUTBOX

PAYMENT_EVENT = "bonus_transaction"
LINE_AMOUNTS = ("price", "product_cost", "bonus_payment", "bonus_grant")

# Read strings and amounts as variants to preserve their JSON type and full precision.
_PAYLOAD_SCHEMA = f"""struct<
    user_id: bigint,
    order_id: variant,
    order_date: string,
    product_payments: array<struct<
        product_id: variant,
        product_name: variant,
        quantity: int,
        {", ".join(f"{amount}: variant" for amount in LINE_AMOUNTS)}
    >>
>"""

# The product name is required but then dropped: the warehouse takes names from the menus.
_TYPED_LINE_LAMBDA = f"""line -> struct(
    if(schema_of_variant(line.product_name) = 'STRING', {string_value("line.product_id")}, NULL)
        AS product_key,
    line.quantity AS quantity,
    {", ".join(f"{variant_to_decimal(f'line.{name}', AMOUNT_TYPE)} AS {name}" for name in LINE_AMOUNTS)})"""
_TYPED_PAYMENT_LAMBDA = f"""payload -> struct(
    payload.user_id AS account_id,
    {string_value("payload.order_id")} AS order_key,
    {parse_time_sql("payload.order_date", fraction=False)} AS order_date,
    transform(payload.product_payments, {_TYPED_LINE_LAMBDA}) AS lines)"""
_PAYMENT_EXPR = f"transform(array({parse_json_strict('event_value', _PAYLOAD_SCHEMA)}), {_TYPED_PAYMENT_LAMBDA})[0]"

_NUMERIC_FIELDS = ("quantity", *LINE_AMOUNTS)
_REJECTION_REASON_EXPR = f"""CASE
    WHEN payment.account_id IS NULL OR payment.order_key IS NULL OR payment.order_date IS NULL
        OR payment.lines IS NULL
        OR exists(payment.lines, line -> line.product_key IS NULL
            OR {" OR ".join(f"line.{name} IS NULL" for name in _NUMERIC_FIELDS)})
    THEN if({is_json_object("event_value")}, 'malformed', 'not_object')
    WHEN {" OR ".join(f"array_min(payment.lines.{name}) < 0" for name in _NUMERIC_FIELDS)}
    THEN 'negative' END"""


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ID. Overlapping log extracts produce exact duplicates."""
    return deduplicate_sparse(events, ["id"], ["event_ts"])


def decode_payments(events: DataFrame) -> DataFrame:
    """Return one row per payment event with typed ``lines``, parsing each payload only once.

    ``reason`` is ``not_object``, ``malformed`` (a field is missing, null, mistyped or too large)
    or ``negative``. One invalid line rejects the whole event. ``event_value`` is retained only
    for rejected events.
    """
    payments = deduplicate_events(events.filter(F.col("event_type") == PAYMENT_EVENT))
    validated = compute_once(payments, "payment", _PAYMENT_EXPR).withColumn(
        "reason", F.expr(_REJECTION_REASON_EXPR)
    )
    return validated.selectExpr(
        "id AS event_id",
        "event_ts",
        "payment.*",
        "reason",
        "if(reason IS NULL, NULL, event_value) AS event_value",
    )


def valid_payments(events: DataFrame) -> DataFrame:
    """Return the valid payments that have at least one line item."""
    return filter_valid(decode_payments(BONUS_OUTBOX.readable(events))).filter(
        "size(lines) > 0"
    )


def explode_payment_lines(payments: DataFrame) -> DataFrame:
    """Explode to one row per line item with a zero-based ``line_no``. No values are recomputed."""
    return explode_items(payments, "lines", "line_no")


def sum_line_amounts(amount_field: str) -> Column:
    """Sum ``amount_field`` over a payment's line items without a shuffle."""
    merge_lambda = f"(total, line) -> cast(total + line.{amount_field} AS {TOTAL_TYPE})"
    return F.expr(f"aggregate(lines, cast(0 AS {TOTAL_TYPE}), {merge_lambda})")
