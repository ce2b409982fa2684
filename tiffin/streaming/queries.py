"""Replay a directory of raw feeds through a streaming job and return its stored output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from tiffin.plans.model import jobs, published
from tiffin.plans.model.jobs import ModelJob
from tiffin.plans.model.loader import load_model
from tiffin.plans.model.views import StoredModel
from tiffin.sources.feeds import Feeds
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import ingest, modelling, monitors
from tiffin.streaming.job import StreamJob
from tiffin.streaming.replay import replay


def _replay_into_warehouse(
    spark: SparkSession,
    source: str,
    job: StreamJob,
    dimensions: Sequence[ModelJob] = (),
) -> Warehouse:
    feeds = Feeds.from_folder(spark, source)
    warehouse = Warehouse.fresh(spark)
    load_model(feeds, warehouse, dimensions)
    replay(job, feeds, warehouse)
    return warehouse


def stream_order_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert a stream of order versions and return the current state of each order."""
    warehouse = _replay_into_warehouse(spark, source, ingest.ORDER_UPSERT)
    return warehouse.table(ingest.CURRENT_ORDERS).read().drop("read_id", "update_month")


def stream_delivery_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated deliveries from a stream of overlapping pulls."""
    return (
        _replay_into_warehouse(spark, source, ingest.DELIVERY_DEDUP)
        .table(ingest.UNIQUE_DELIVERIES)
        .read()
    )


def stream_late_parents(spark: SparkSession, source: str) -> DataFrame:
    """Return each streamed order's load state, pending until its user and restaurant arrive."""
    return modelling.order_states(
        StoredModel(_replay_into_warehouse(spark, source, modelling.LATE_PARENTS))
    )


def stream_sales_facts(spark: SparkSession, source: str) -> DataFrame:
    """Return sales facts built from streamed payments and preloaded dimensions."""
    warehouse = _replay_into_warehouse(
        spark, source, modelling.SALES_FACTS, jobs.SALES_FACTS.parents
    )
    return published.sales_facts(StoredModel(warehouse))


def stream_hourly_takings(spark: SparkSession, source: str) -> DataFrame:
    """Return payment counts, revenue and bonuses per event-time hour, including late events."""
    return (
        _replay_into_warehouse(spark, source, monitors.HOURLY_TAKINGS)
        .table(monitors.HOURLY_TOTALS)
        .read()
    )


def stream_undelivered_orders(spark: SparkSession, source: str) -> DataFrame:
    """Join streamed orders and deliveries to find closed orders with a late or missing delivery."""
    warehouse = _replay_into_warehouse(spark, source, monitors.UNDELIVERED_ORDERS)
    return warehouse.table(monitors.DELIVERY_FINDINGS).read().drop("order_month")


def stream_pull_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return record counts per delivery pull: total, invalid and outside the seven-day lookback."""
    return (
        _replay_into_warehouse(spark, source, monitors.PULL_QUALITY)
        .table(monitors.PULL_METRICS)
        .read()
    )
