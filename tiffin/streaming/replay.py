"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.concurrency import run_concurrently
from tiffin.functions.times import literal
from tiffin.sources.feeds import Feed, Feeds
from tiffin.storage.files import COMPRESSION, Location
from tiffin.storage.scratch import new_shared_location
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.inbox import Inbox
from tiffin.streaming.job import StreamJob


def replay(
    job: StreamJob,
    feeds: Feeds,
    warehouse: Warehouse,
    inbox: Inbox | None = None,
    num_drops: int = 3,
) -> None:
    """Replay each of the job's feeds as ``num_drops`` drops of roughly equal size, oldest first.

    The job runs to completion after each round of drops, resuming from its checkpoint each time.
    """
    spark = warehouse.spark
    replay_dir = new_shared_location(spark, "replay")
    inbox = inbox or Inbox(spark, (replay_dir / "inbox").path)
    tasks = [
        partial(
            _split_by_cursor_range, feed, feeds[feed], num_drops, replay_dir / feed.name
        )
        for feed in job.feeds
    ]
    splits_by_feed = dict(zip(job.feeds, run_concurrently(spark, tasks)))
    while any(splits_by_feed.values()):
        for feed, pending_splits in splits_by_feed.items():
            if pending_splits:
                inbox.accept(feed, pending_splits.pop(0))
        job.start(inbox, warehouse).awaitTermination()


def _split_by_cursor_range(
    feed: Feed, rows: DataFrame, parts: int, folder: Location
) -> list[Location]:
    """Write rows partitioned by cursor range, keeping each pull and any tied rows together."""
    cursor_col = F.col(feed.cursor_column)
    quantiles = F.percentile_approx(cursor_col, [i / parts for i in range(parts)], 100)
    bounds = (rows.agg(quantiles).first()[0] or [])[1:]
    range_index = sum(
        (F.when(cursor_col > literal(bound), 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )
    writer = rows.withColumn("part", range_index).write.partitionBy("part")
    writer.parquet(folder.path, compression=COMPRESSION)
    partition_dirs = folder.names()
    return [
        folder / name for i in range(parts) if (name := f"part={i}") in partition_dirs
    ]
