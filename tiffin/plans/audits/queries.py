"""Audit queries that run against a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.audits import feed_quality, model_quality, reconciliation
from tiffin.plans.model.views import DerivedModel
from tiffin.sources.feeds import (
    BONUS_OUTBOX,
    COURIER_PAGES,
    DELIVERY_FEED,
    Feeds,
    read_feed,
)


def check_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw rows that violate each null, range and format rule."""
    return feed_quality.count_rule_violations(Feeds.from_folder(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in each feed, whether the rows are identical or conflicting."""
    return feed_quality.key_repeats(Feeds.from_folder(spark, source))


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """Find references to missing users, restaurants, orders, products and couriers."""
    feeds = Feeds.from_folder(spark, source)
    return model_quality.find_missing_parents(feeds, DerivedModel(feeds))


def dimension_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find dimension rows whose name has changed in the source."""
    feeds = Feeds.from_folder(spark, source)
    return model_quality.detect_name_drift(feeds, DerivedModel(feeds))


def payload_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and types in event payloads to detect upstream schema drift."""
    return feed_quality.profile_payload_fields(read_feed(spark, source, BONUS_OUTBOX))


def snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Derive a change feed from consecutive delivery snapshots."""
    return feed_quality.diff_snapshots(read_feed(spark, source, DELIVERY_FEED))


def courier_pull_health(spark: SparkSession, source: str) -> DataFrame:
    """Report which courier pulls failed or were truncated, and how many records they missed."""
    return feed_quality.summarize_pull_health(read_feed(spark, source, COURIER_PAGES))


def order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile orders with their payments and deliveries, labelling each mismatch."""
    return reconciliation.reconcile_orders(Feeds.from_folder(spark, source))


def duplicate_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find payments that were resent with a new event id."""
    return reconciliation.find_duplicate_payments(
        read_feed(spark, source, BONUS_OUTBOX)
    )


def arrival_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the arrival lag of payments and deliveries, in days."""
    return reconciliation.profile_arrival_lags(Feeds.from_folder(spark, source))


def rejection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the records that a model load would reject, by input and reason."""
    return model_quality.compute_rejection_rates(Feeds.from_folder(spark, source))
