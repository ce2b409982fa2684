"""The raw feeds of the three source systems, with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.batches import Position, filter_after_cursor

# Initial positions for jobs without a saved cursor: ids start at 0, and documents in 2022.
INITIAL_ID_CURSOR = -1
INITIAL_DOCUMENT_CURSOR = datetime(2022, 1, 1)

# Lookback window for each pull from the delivery service.
DELIVERY_LOOKBACK = timedelta(days=7)


@dataclass(frozen=True)
class Feed:
    """A source table with its cursor column and initial position for incremental reads."""

    name: str
    schema: str
    cursor_column: str
    start: Position

    @property
    def columns(self) -> dict[str, str]:
        """Map column names to types. Struct fields use ``name:type``, so they are not split."""
        return dict(
            column.split(" ", 1) for column in re.split(r", (?=\w+ )", self.schema)
        )

    def readable(self, df: DataFrame) -> DataFrame:
        """Return the rows after the feed's initial cursor position."""
        return filter_after_cursor(df, self.cursor_column, self.start)


BONUS_RANKS = Feed(
    "bonus_ranks",
    "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    "id",
    INITIAL_ID_CURSOR,
)
BONUS_USERS = Feed(
    "bonus_users", "id bigint, order_user_id string", "id", INITIAL_ID_CURSOR
)
BONUS_OUTBOX = Feed(
    "bonus_outbox",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "id",
    INITIAL_ID_CURSOR,
)
USER_DOCS = Feed(
    "user_docs",
    "read_id bigint, _id string, name string, login string, update_ts timestamp_ntz",
    "update_ts",
    INITIAL_DOCUMENT_CURSOR,
)
RESTAURANT_DOCS = Feed(
    "restaurant_docs",
    "read_id bigint, _id string, name string, update_ts timestamp_ntz, "
    "menu array<struct<_id:string, name:string, price:decimal(14,2)>>",
    "update_ts",
    INITIAL_DOCUMENT_CURSOR,
)
ORDER_DOCS = Feed(
    "order_docs",
    "read_id bigint, _id string, order_date timestamp_ntz, final_status string, "
    "restaurant struct<id:string>, order_user struct<id:string>, update_ts timestamp_ntz",
    "update_ts",
    INITIAL_DOCUMENT_CURSOR,
)
COURIER_PAGES = Feed(
    "courier_pages",
    "page_id bigint, pulled_at timestamp_ntz, page_offset bigint, body string",
    "pulled_at",
    datetime.min,
)
DELIVERY_FEED = Feed(
    "delivery_feed",
    "record_id bigint, pulled_at timestamp_ntz, delivery_id string, order_id string, "
    "courier_id string, address string, delivery_ts string, rate int, tip_sum decimal(14,2), "
    "order_sum decimal(14,2)",
    "pulled_at",
    datetime.min,
)

RELATIONAL_FEEDS = (BONUS_RANKS, BONUS_USERS, BONUS_OUTBOX)
DOCUMENT_FEEDS = (RESTAURANT_DOCS, USER_DOCS, ORDER_DOCS)
PULLED_FEEDS = (COURIER_PAGES, DELIVERY_FEED)
ALL_FEEDS = (*RELATIONAL_FEEDS, *DOCUMENT_FEEDS, *PULLED_FEEDS)

# Sort columns that order a document's versions from oldest to newest.
VERSION_ORDER = ("update_ts", "read_id")


def read_feed(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Read ``<source_dir>/<feed name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(feed.schema).parquet(f"{source_dir}/{feed.name}.parquet")


class Feeds:
    """Provides each feed as a DataFrame, regardless of the underlying source."""

    def __init__(self, reader: Callable[[Feed], DataFrame]) -> None:
        self._read = reader
        self._opened: dict[Feed, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Feeds:
        return cls(lambda feed: read_feed(spark, source_dir, feed))

    def __getitem__(self, feed: Feed) -> DataFrame:
        if feed not in self._opened:
            self._opened[feed] = self._read(feed)
        return self._opened[feed]

    def using(self, overrides: Mapping[Feed, DataFrame]) -> Feeds:
        """Return the feeds with some overridden, for example by a database read or an export."""
        return Feeds(lambda feed: overrides[feed] if feed in overrides else self[feed])

    def only(self, *included: Feed) -> Feeds:
        """Return the given feeds with all others empty, as during a source system outage."""
        return Feeds(
            lambda feed: self[feed] if feed in included else self[feed].filter("false")
        )

    def as_of(self, cutoff: datetime) -> Feeds:
        """Return a point-in-time view of the feeds just before ``cutoff``."""

        def read(feed: Feed) -> DataFrame:
            if feed is BONUS_OUTBOX:
                return _filter_events_before(self[feed], cutoff)
            if feed in RELATIONAL_FEEDS:
                return self[feed]
            return self[feed].filter(F.col(feed.cursor_column) < literal(cutoff))

        return Feeds(read)


def _filter_events_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Apply the cutoff by id: timestamps are out of order, and an id cursor must not skip rows."""
    cutoff_id = (
        events.filter(F.col("event_ts") >= literal(cutoff)).agg(F.min("id")).first()[0]
    )
    return events if cutoff_id is None else events.filter(F.col("id") < cutoff_id)
