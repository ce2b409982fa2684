"""Build raw test feeds row by row. All people, places and payments are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, at, create_df
from tiffin.sources import feeds as sources
from tiffin.sources.feeds import ALL_FEEDS, Feed, Feeds

_CURSOR_SCHEMA = "workflow_key string, workflow_settings string"


def to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def line(product: str = "p1", cost: float = 100, **fields: object) -> dict[str, object]:
    """Build a payment line item; ``fields`` override or extend the defaults."""
    defaults = {
        "product_id": product,
        "product_name": "Soup",
        "quantity": 1,
        "price": cost,
        "product_cost": cost,
        "bonus_payment": 0,
        "bonus_grant": 0,
    }
    return defaults | fields


def payload(order: object = "o1", lines: object = (line(),), **fields: object) -> str:
    defaults = {
        "user_id": 1,
        "order_id": order,
        "order_date": "2024-01-10 12:00:00",
        "product_payments": lines,
    }
    return json.dumps(defaults | fields)


class SampleFeeds:
    """Feed builder whose row methods append one row with an auto-increment ID and valid defaults."""

    def __init__(self, spark: SparkSession, first_id: int = 1) -> None:
        self._spark = spark
        self._ids = count(first_id)
        self.rows: dict[Feed, list[tuple]] = {feed: [] for feed in ALL_FEEDS}
        self.cursors: dict[str, str] = {}

    def add(self, feed: Feed, *fields: object, row_id: int | None = None) -> int:
        row_id = next(self._ids) if row_id is None else row_id
        self.rows[feed].append((row_id, *fields))
        return row_id

    def parents(self) -> None:
        """Add the user, restaurant (with its product) and courier that the defaults reference."""
        self.user()
        self.restaurant()
        self.page([{"_id": "c1", "name": "Kim"}])

    def rank(self, name: str | None, percent: object, threshold: object) -> int:
        return self.add(
            sources.BONUS_RANKS, name, to_decimal(percent), to_decimal(threshold)
        )

    def account(self, user_key: str | None = "u1", row_id: int | None = None) -> int:
        return self.add(sources.BONUS_USERS, user_key, row_id=row_id)

    def event(
        self,
        event_value,
        when="2024-01-10 12:05",
        kind="bonus_transaction",
        row_id=None,
    ) -> int:
        return self.add(
            sources.BONUS_OUTBOX, at(when), kind, event_value, row_id=row_id
        )

    def payment(
        self, order="o1", lines=(line(),), when="2024-01-10 12:05", **fields
    ) -> int:
        return self.event(payload(order, lines, **fields), when)

    def user(self, key="u1", name="Ann", login="ann", when="2023-01-01") -> int:
        return self.add(sources.USER_DOCS, key, name, login, at(when))

    def restaurant(
        self, key="r1", name="Cafe", menu=(("p1", "Soup", 100),), when="2023-01-01"
    ):
        entries = menu and [
            entry and {"_id": entry[0], "name": entry[1], "price": to_decimal(entry[2])}
            for entry in menu
        ]
        return self.add(sources.RESTAURANT_DOCS, key, name, at(when), entries)

    def order(
        self,
        key="o1",
        status="CLOSED",
        placed="2024-01-10 12:00",
        when="2024-01-10 13:00",
        user="u1",
        restaurant="r1",
    ) -> int:
        parent_refs = ({"id": restaurant}, {"id": user})
        return self.add(
            sources.ORDER_DOCS, key, at(placed), status, *parent_refs, at(when)
        )

    def page(self, body, pull="2024-01-01", offset=0) -> int:
        text = json.dumps(body) if isinstance(body, list | dict) else body
        return self.add(sources.COURIER_PAGES, at(pull), offset, text)

    def delivery(
        self,
        key="d1",
        order="o1",
        courier="c1",
        pull="2024-01-11",
        rate=5,
        tip=0,
        amount=1000,
        delivered="2024-01-10 12:45:00",
        address="1 Elm Street",
    ) -> int:
        fields = (
            key,
            order,
            courier,
            address,
            delivered,
            rate,
            to_decimal(tip),
            to_decimal(amount),
        )
        return self.add(sources.DELIVERY_FEED, at(pull), *fields)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return create_df(self._spark, feed.schema, self.rows[feed])

    def feeds(self) -> Feeds:
        """Return a snapshot of the feeds; rows added later are not included."""
        return Feeds({feed: self[feed] for feed in ALL_FEEDS}.__getitem__)

    def take(self, feed: Feed) -> DataFrame:
        """Return the feed's buffered rows as a DataFrame and clear the buffer."""
        df, self.rows[feed] = self[feed], []
        return df

    def write(self, output_dir: Path, on_top_of: Path | None = None) -> str:
        """Write the raw feeds as Parquet, including the rows in ``on_top_of`` if given."""
        output_dir.mkdir(exist_ok=True)
        for feed, rows in self.rows.items():
            table = create_arrow_table(feed.schema, rows)
            filename = f"{feed.name}.parquet"
            if on_top_of:
                base_table = pq.read_table(on_top_of / filename).cast(table.schema)
                table = pa.concat_tables([table, base_table])
            pq.write_table(table, output_dir / filename)
        cursors = create_arrow_table(_CURSOR_SCHEMA, self.cursors.items())
        pq.write_table(cursors, output_dir / "load_cursors.parquet")
        return str(output_dir)
