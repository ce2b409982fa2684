"""Decode and deduplicate deliveries, which repeat across overlapping delivery service pulls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import AMOUNT_TYPE
from tiffin.functions.times import in_trailing_window, parse_time
from tiffin.operators.constraints import (
    filter_invalid,
    not_negative,
    not_null,
    valid_time_format,
    filter_valid,
    with_rejection_reason,
    in_range,
)
from tiffin.operators.joins import lookup_join, split_by_keys
from tiffin.operators.versions import first_per_key, last_per_key
from tiffin.plans.records.orders import final_orders
from tiffin.sources.feeds import DELIVERY_FEED, DELIVERY_LOOKBACK, ORDER_DOCS, Feeds

# Delivery record schema and rating bounds. Customers rate from 1 to 5; 0 means unrated.
DELIVERY_FIELDS = {
    "delivery_id": "string",
    "order_id": "string",
    "courier_id": "string",
    "address": "string",
    "delivery_ts": "string",
    "rate": "int",
    "tip_sum": AMOUNT_TYPE,
    "order_sum": AMOUNT_TYPE,
}
UNRATED = 0
MAX_RATING = 5

DELIVERY_RULES = (
    *not_null(*DELIVERY_FIELDS),
    valid_time_format("delivery_ts"),
    in_range("rate", UNRATED, MAX_RATING),
    *not_negative("tip_sum", "order_sum"),
)
ARRIVAL_ORDER = ("pulled_at", "record_id")


def pull_snapshots(records: DataFrame) -> DataFrame:
    """Return the latest record for each delivery in each pull, dropping null keys."""
    keyed_records = records.filter("delivery_id IS NOT NULL")
    return last_per_key(keyed_records, ["delivery_id", "pulled_at"], ["record_id"])


def decode_deliveries(records: DataFrame) -> DataFrame:
    """Decode and validate all delivery records, leaving ``delivery_ts`` as a string."""
    return with_rejection_reason(records, DELIVERY_RULES).selectExpr(
        "delivery_id AS delivery_key",
        "order_id AS order_key",
        "courier_id AS courier_key",
        "address",
        "delivery_ts",
        "rate",
        "tip_sum",
        "order_sum",
        *ARRIVAL_ORDER,
        "reason",
    )


def valid_snapshot_records(decoded: DataFrame) -> DataFrame:
    """Select the latest record for each delivery in each pull, then drop invalid records."""
    keyed_records = decoded.filter("delivery_key IS NOT NULL")
    return filter_valid(
        last_per_key(keyed_records, ["delivery_key", "pulled_at"], ["record_id"])
    )


def first_valid_records(
    decoded: DataFrame, invalid: DataFrame | None = None
) -> DataFrame:
    """Return each delivery from the earliest pull in which its latest record is valid.

    Deduplicating within a pull needs a separate shuffle only for (delivery, pull) groups with an
    invalid record. For all other records, each task emits just one row per delivery. Pass the
    invalid records as ``invalid`` if they are already known, to save a scan.
    """
    keyed_records = decoded.filter("delivery_key IS NOT NULL")
    invalid = (filter_invalid(decoded) if invalid is None else invalid).filter(
        "delivery_key IS NOT NULL"
    )
    groups_with_errors, valid_groups = split_by_keys(
        keyed_records, invalid.select("delivery_key", "pulled_at")
    )
    candidates = valid_snapshot_records(groups_with_errors).unionByName(
        valid_groups.drop("reason")
    )
    earliest = first_per_key(
        candidates, ["delivery_key"], ["pulled_at", F.desc("record_id")]
    )
    return earliest.withColumn(
        "delivery_ts", F.expr("try_cast(delivery_ts AS timestamp_ntz)")
    )


def accepted_deliveries(records: DataFrame) -> DataFrame:
    """Return the one record per delivery that the warehouse stores, ignoring corrections."""
    return first_valid_records(decode_deliveries(records))


def delivered_orders(feeds: Feeds) -> DataFrame:
    """Inner join accepted deliveries to their finished orders."""
    deliveries = accepted_deliveries(feeds[DELIVERY_FEED])
    return lookup_join(
        deliveries, final_orders(feeds[ORDER_DOCS]), ["order_key"], "inner"
    )


def filter_within_lookback(
    records: DataFrame, lookback: timedelta = DELIVERY_LOOKBACK
) -> DataFrame:
    """Filter records to their pull's lookback window, which the service does not enforce."""
    parsed = records.withColumn("delivery_ts", parse_time("delivery_ts"))
    return parsed.filter(
        in_trailing_window(F.col("delivery_ts"), F.col("pulled_at"), lookback)
    )
