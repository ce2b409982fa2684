"""Run a batch load on every micro-batch of one or more feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.rows import union_all
from tiffin.sources.feeds import Feed, Feeds
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.inbox import Inbox


@dataclass(frozen=True)
class StreamJob:
    """A streaming load with up to ``max_files`` files per feed per trigger, regardless of backlog.

    ``load_batch`` must be idempotent. Jobs that keep the first version of a record should set
    ``whole_drops``: batches are then processed in drop order, and a batch that would end partway
    through a drop is extended to include all of it. If ``aggregate`` is set, it runs as a streaming
    aggregation on the feed and each batch contains the updated groups.
    """

    name: str
    feeds: tuple[Feed, ...]
    load_batch: Callable[[Feeds, Warehouse], None]
    whole_drops: bool = False
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    max_files: int = 1_000

    def start(
        self, inbox: Inbox, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the warehouse.

        The query polls for drops every ``interval``, such as ``"15 minutes"``. If it is omitted,
        the query processes the available data and stops. All feeds share one query, so each table
        has a single writer and one checkpoint covers every feed.
        """

        def read_tagged_stream(feed: Feed) -> DataFrame:
            if self.whole_drops:
                return inbox.arrivals(feed, self.max_files).toDF(feed.name)
            df = feed.readable(inbox.stream(feed, self.max_files))
            df = self.aggregate(df) if self.aggregate else df
            return df.select(F.struct("*").alias(feed.name))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            def extract_feed(feed: Feed) -> DataFrame:
                return batch_df.filter(f"{feed.name} IS NOT NULL").select(
                    f"{feed.name}.*"
                )

            if self.whole_drops:
                self._load_drops(batch_df, inbox, warehouse)
            else:
                self.load_batch(Feeds(extract_feed), warehouse)

        checkpoint_dir = warehouse.location / "streams" / self.name
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = union_all(map(read_tagged_stream, self.feeds)).writeStream.outputMode(
            "update"
        )
        return (
            writer.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir.path)
        )

    def _load_drops(
        self, arrivals_df: DataFrame, inbox: Inbox, warehouse: Warehouse
    ) -> None:
        """Load each feed's unprocessed drops up to its highest drop number in ``arrivals_df``."""
        cursors = {
            feed: warehouse.cursor(f"{self.name}.{feed.name}", 0) for feed in self.feeds
        }
        max_drops_row = arrivals_df.agg(
            *(F.zeroifnull(F.max(feed.name)) for feed in self.feeds)
        ).first()
        end_positions = dict(zip(self.feeds, max_drops_row))

        def read_new_drops(feed: Feed) -> DataFrame:
            return feed.readable(
                inbox.read_drops(feed, cursors[feed].position, end_positions[feed])
            )

        if any(
            end_positions[feed] > cursor.position for feed, cursor in cursors.items()
        ):
            self.load_batch(Feeds(read_new_drops), warehouse)
        for feed, cursor in cursors.items():
            cursor.advance(end_positions[feed])
