"""Expose the staging tables as feeds, so that jobs can run without the source systems.

Staging holds only the latest version of each document and the latest pull. A model loaded from it
after every staging run therefore sees the version of each key that was current at that run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tiffin.concurrency import run_concurrently
from tiffin.operators.batches import filter_after_cursor
from tiffin.plans.model.jobs import ALL_JOBS
from tiffin.plans.model.loader import load_model
from tiffin.plans.model.views import StoredModel
from tiffin.plans.staging.documents import ALL_COLLECTIONS
from tiffin.plans.staging.replicas import ALL_REPLICAS
from tiffin.plans.staging.snapshots import STG_COURIERS, STG_DELIVERIES
from tiffin.sources.feeds import (
    COURIER_PAGES,
    DELIVERY_FEED,
    RELATIONAL_FEEDS,
    Feed,
    Feeds,
)
from tiffin.sources.landing import with_fields
from tiffin.storage.scratch import Scratch
from tiffin.storage.warehouse import Warehouse

_TABLES_BY_FEED = {
    **{job.feed: job.table for job in (*ALL_REPLICAS, *ALL_COLLECTIONS)},
    COURIER_PAGES: STG_COURIERS,
    DELIVERY_FEED: STG_DELIVERIES,
}
# Feeds whose staged JSON is reparsed on every scan.
_JSON_FEEDS = (*(job.feed for job in ALL_COLLECTIONS), DELIVERY_FEED)


def read_staged_feeds(warehouse: Warehouse) -> Feeds:
    """Return the staging tables as feeds, each with the schema of its source feed."""

    def read(feed: Feed) -> DataFrame:
        staged = warehouse.table(_TABLES_BY_FEED[feed]).read()
        if feed in RELATIONAL_FEEDS:
            return staged.select(*feed.columns)
        envelopes = staged.withColumnRenamed("update_ts", feed.cursor_column)
        if feed is COURIER_PAGES:
            single_record_body = "concat('[', object_value, ']') AS body"
            return envelopes.selectExpr(
                "id AS page_id", "pulled_at", "id AS page_offset", single_record_body
            )
        # Prefer envelope columns to payload fields, as envelope timestamps are not truncated.
        payload_fields = [
            name for name in feed.columns if name not in envelopes.columns
        ]
        return with_fields(envelopes, "object_value", feed, payload_fields).select(
            *feed.columns
        )

    return Feeds(read)


def load_model_from_staging(
    warehouse: Warehouse, batch_size: int | None = None
) -> StoredModel:
    """Incrementally load the dimensions and facts using only the staging tables.

    Staged JSON that any table has yet to process is parsed once and shared by all load steps.
    """
    feeds = read_staged_feeds(warehouse)
    with Scratch(warehouse.spark) as scratch:
        tasks = [
            partial(scratch.keep, _get_unprocessed_rows(feeds, feed, warehouse))
            for feed in _JSON_FEEDS
        ]
        parsed = dict(
            zip(_JSON_FEEDS, run_concurrently(warehouse.spark, tasks), strict=True)
        )
        return load_model(feeds.using(parsed), warehouse, batch_size=batch_size)


def _get_unprocessed_rows(feeds: Feeds, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Return the rows after the earliest cursor of the jobs that consume the feed."""
    consumers = (job for job in ALL_JOBS if job.intake.feed is feed)
    min_position = min(
        warehouse.cursor(job.name, feed.start).position for job in consumers
    )
    return filter_after_cursor(feeds[feed], feed.cursor_column, min_position)
