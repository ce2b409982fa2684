"""Define how each feed produces candidate records (``offers``): valid rows to load into the model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.functions.money import AMOUNT_TYPE
from tiffin.operators.constraints import filter_valid
from tiffin.operators.versions import first_per_key
from tiffin.plans.records import (
    couriers,
    deliveries,
    orders,
    payments,
    restaurants,
    users,
)
from tiffin.plans.records.quarantine import quarantine_payments, quarantine_records
from tiffin.sources import feeds as sources
from tiffin.sources.feeds import VERSION_ORDER, Feed, Feeds
from tiffin.storage.warehouse import Warehouse

# Payment line fields in struct order, using the sales fact table's column names.
SALES_LINE_FIELDS = {
    "product_key": "string",
    "count": "int",
    **dict.fromkeys(
        ("price", "total_sum", "bonus_payment", "bonus_grant"), AMOUNT_TYPE
    ),
}
_SALES_LINES_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in SALES_LINE_FIELDS.items())}>>"


@dataclass(frozen=True)
class Intake:
    """Ingestion spec for a feed. Tables that share an intake also share the read."""

    name: str
    feed: Feed
    # Parses a batch into typed records, setting ``reason`` on invalid ones.
    decode: Callable[[DataFrame], DataFrame]
    # Deduplication key. The earliest candidate to arrive is kept for each key.
    subject: tuple[str, ...]
    # Columns that define arrival order, starting with the feed's cursor value.
    arrival: tuple[str, ...] = VERSION_ORDER
    # Lineage columns: the source row and, for multi-record rows, the position within it.
    origin: tuple[str, ...] = ("read_id",)
    # Custom candidate selection. Defaults to the earliest valid record per key.
    pick: Callable[..., DataFrame] | None = None
    # Whether ``pick`` also takes the invalid records, sharing their detection with quarantining.
    consults_faults: bool = False
    # Custom writer for invalid records that have a dedicated quarantine table.
    quarantine: Callable[[Warehouse, DataFrame], None] | None = None
    # Parsed JSON is checkpointed to a scratch table, so candidates and rejects share one parse.
    parses_json: bool = False
    # Candidates that are only a filter on that scratch table need no separate checkpoint.
    picks_by_filter: bool = False

    def earliest(self, candidates: DataFrame) -> DataFrame:
        return first_per_key(candidates, self.subject, self.arrival)

    def offers(self, decoded: DataFrame, faulty: DataFrame | None = None) -> DataFrame:
        """Return one candidate per ``subject`` key; ``faulty`` may supply known invalid records."""
        if self.consults_faults:
            return self.pick(decoded, faulty)
        return self.pick(decoded) if self.pick else self.earliest(filter_valid(decoded))

    def store_rejects(self, warehouse: Warehouse, decoded: DataFrame) -> None:
        if self.quarantine:
            self.quarantine(warehouse, decoded)
        else:
            quarantine_records(warehouse, self.name, decoded, *self.origin)

    def all_records(self, feeds: Feeds) -> DataFrame:
        return self.decode(self.feed.readable(feeds[self.feed]))

    def all_offers(self, feeds: Feeds) -> DataFrame:
        """Return the candidates from the entire feed, whether or not their parent rows exist."""
        return self.offers(self.all_records(feeds))


def _first_valid_couriers(decoded: DataFrame) -> DataFrame:
    return COURIERS.earliest(filter_valid(couriers.latest_listings_per_pull(decoded)))


def _payments_with_lines(decoded: DataFrame) -> DataFrame:
    non_empty = filter_valid(decoded).filter("size(lines) > 0")
    return non_empty.selectExpr(
        "event_id",
        "event_ts",
        "order_key",
        f"cast(lines AS {_SALES_LINES_SCHEMA}) AS lines",
    )


def _first_valid_deliveries(decoded: DataFrame, faulty: DataFrame | None) -> DataFrame:
    earliest = deliveries.first_valid_records(decoded, faulty)
    return earliest.withColumnRenamed("order_sum", "total_sum")


USERS = Intake("users", sources.USER_DOCS, users.decode_users, ("user_key",))
RESTAURANTS = Intake(
    "restaurants",
    sources.RESTAURANT_DOCS,
    restaurants.decode_restaurants,
    ("restaurant_key",),
)
MENU_ENTRIES = Intake(
    "menu_entries",
    sources.RESTAURANT_DOCS,
    restaurants.decode_menus,
    subject=("product_key", "restaurant_key"),
    arrival=(*VERSION_ORDER, "position"),
    origin=("read_id", "position"),
)
ORDERS = Intake("orders", sources.ORDER_DOCS, orders.decode_orders, ("order_key",))
COURIERS = Intake(
    "couriers",
    sources.COURIER_PAGES,
    couriers.decode_couriers,
    subject=("courier_key",),
    arrival=("pulled_at",),
    origin=("page_id", "record_no"),
    pick=_first_valid_couriers,
    parses_json=True,
)
DELIVERIES = Intake(
    "deliveries",
    sources.DELIVERY_FEED,
    deliveries.decode_deliveries,
    subject=("delivery_key",),
    arrival=deliveries.ARRIVAL_ORDER,
    origin=("record_id",),
    pick=_first_valid_deliveries,
    consults_faults=True,
)
PAYMENTS = Intake(
    "payments",
    sources.BONUS_OUTBOX,
    payments.decode_payments,
    subject=("event_id",),
    arrival=("event_id",),
    origin=("event_id", "line_no"),
    pick=_payments_with_lines,
    quarantine=quarantine_payments,
    parses_json=True,
    picks_by_filter=True,
)
