"""Queries that stage a directory of raw feeds in a new warehouse and return the stored data."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.rows import labelled_union
from tiffin.plans.staging import corrections, gate
from tiffin.sources.feeds import DELIVERY_FEED, Feeds, read_feed
from tiffin.storage.scratch import checkpoint
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default cutoff for queries that split the feeds across two consecutive runs.
FIRST_RUN_CUTOFF = datetime(2024, 3, 1)


def upsert_columns(
    spark: SparkSession, source: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Run two upserts; return deliveries with the latest time and address and original amounts."""
    feeds = Feeds.from_folder(spark, source)
    warehouse = Warehouse.fresh(spark)
    corrections.load_corrections(feeds.as_of(cutoff), warehouse)
    corrections.load_corrections(feeds, warehouse)
    return (
        warehouse.table(corrections.CORRECTED_DELIVERIES)
        .read()
        .drop("first_pull_month")
    )


def strict_batch_gate(spark: SparkSession, source: str) -> DataFrame:
    """Accept or reject each delivery pull as a whole and return the validation results."""
    warehouse = Warehouse.fresh(spark)
    gate.validate_and_load_pulls(read_feed(spark, source, DELIVERY_FEED), warehouse)
    return gate.build_gate_report(warehouse)
