"""Extraction plans and audits as queries over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.progress import arrivals, backlog
from tiffin.sources.feeds import ORDER_DOCS, Feeds, read_feed
from tiffin.storage.warehouse import Warehouse


def backlog_drain(spark: SparkSession, source: str) -> DataFrame:
    """Return all the bounded batches needed to read every source from the start."""
    return backlog.plan_backlog_batches(Feeds.from_folder(spark, source))


def assign_sequence(
    spark: SparkSession, source: str, previous_seq: int = 3_000_000_000
) -> DataFrame:
    """Assign consecutive sequence numbers to all order versions, starting after ``previous_seq``."""
    counter = Warehouse.fresh(spark).cursor("order_sequence", previous_seq)
    return arrivals.assign_version_sequence(
        read_feed(spark, source, ORDER_DOCS), counter
    )


def cursor_miss_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the document versions that a timestamp cursor skipped and that need a backfill."""
    return arrivals.find_missed_versions(Feeds.from_folder(spark, source))
