"""Sequence document versions and detect late arrivals that a timestamp cursor would skip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.rows import labelled_union
from tiffin.operators.running import (
    MAX,
    with_preceding_aggregate,
    assign_sequence_numbers,
)
from tiffin.sources.feeds import DOCUMENT_FEEDS, Feed, Feeds
from tiffin.storage.cursors import Cursor
from tiffin.storage.scratch import checkpoint


def assign_version_sequence(documents: DataFrame, counter: Cursor) -> DataFrame:
    """Assign consecutive ``seq`` numbers, oldest first, and advance the counter to the highest."""
    versions = documents.selectExpr("read_id", "_id AS object_id", "update_ts")
    oldest_first = [F.asc_nulls_last("update_ts"), F.col("read_id")]
    previous_seq = counter.position
    numbered, max_seq = assign_sequence_numbers(
        versions, "seq", oldest_first, after=previous_seq
    )
    counter.advance(max_seq, max_seq - previous_seq)
    return numbered.drop("update_ts")


def find_missed_versions(feeds: Feeds) -> DataFrame:
    """Return the versions that first arrived after ``cursor_ts`` had passed their ``update_ts``.

    An incremental poll that only requests changes after its cursor never receives them.
    """
    versions = _union_timestamped_reads(feeds).groupBy(
        "source", "object_id", "update_ts"
    )
    first_reads = versions.agg(F.min("read_id").alias("read_id"))
    missed = _with_cursor_ts(first_reads).filter("update_ts < cursor_ts")
    return missed.select("source", "read_id", "object_id", "update_ts", "cursor_ts")


def filter_late_arrivals(feeds: Feeds) -> Feeds:
    """Filter the document feeds to the late-arriving versions that a run may have missed.

    This includes ties with the cursor, since a run reads only rows strictly after it.
    """
    late_reads = _with_cursor_ts(_union_timestamped_reads(feeds)).filter(
        "update_ts <= cursor_ts"
    )

    def filter_feed(feed: Feed) -> DataFrame:
        read_ids = late_reads.filter(F.col("source") == feed.name).select("read_id")
        return checkpoint(
            feed.readable(feeds[feed]).join(read_ids, "read_id", "left_semi")
        )

    return feeds.using({feed: filter_feed(feed) for feed in DOCUMENT_FEEDS})


def _union_timestamped_reads(feeds: Feeds) -> DataFrame:
    columns = ("read_id", "_id AS object_id", "update_ts")
    reads = {feed.name: feeds[feed].selectExpr(*columns) for feed in DOCUMENT_FEEDS}
    return labelled_union("source", reads).filter("update_ts IS NOT NULL")


def _with_cursor_ts(reads: DataFrame) -> DataFrame:
    """Add ``cursor_ts``, the maximum ``update_ts`` among the source's earlier reads."""
    return with_preceding_aggregate(
        reads, "cursor_ts", MAX, "update_ts", ["read_id"], by=["source"]
    )
