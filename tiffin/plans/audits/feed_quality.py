"""Data-quality checks and change detection for individual raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_text import get_object_fields
from tiffin.operators.constraints import count_violations, find_duplicate_keys
from tiffin.operators.joins import broadcast_if_few_rows, lookup_join
from tiffin.operators.rows import compute_once, labelled_union
from tiffin.operators.running import MIN, with_preceding_aggregate
from tiffin.plans.records.deliveries import (
    DELIVERY_FIELDS,
    DELIVERY_RULES,
    pull_snapshots,
)
from tiffin.plans.records.orders import ORDER_RULES
from tiffin.plans.records.payments import deduplicate_events
from tiffin.plans.records.restaurants import MENU_RULES, RESTAURANT_RULES, menu_entries
from tiffin.plans.records.users import USER_RULES
from tiffin.plans.staging.replicas import RANK_RULES
from tiffin.sources import feeds as sources
from tiffin.sources.feeds import Feed, Feeds
from tiffin.sources.pages import outcomes_from_page_sizes, page_sizes
from tiffin.storage.scratch import checkpoint


def count_rule_violations(feeds: Feeds) -> DataFrame:
    """Count the raw rows that violate each load validation rule, in one pass per source."""
    restaurants = feeds[sources.RESTAURANT_DOCS]
    checks = {
        "bonus_ranks": (feeds[sources.BONUS_RANKS], RANK_RULES),
        "user_docs": (feeds[sources.USER_DOCS], USER_RULES),
        "restaurant_docs": (restaurants, RESTAURANT_RULES),
        "menu": (menu_entries(restaurants), MENU_RULES),
        "order_docs": (feeds[sources.ORDER_DOCS], ORDER_RULES),
        "delivery_feed": (feeds[sources.DELIVERY_FEED], DELIVERY_RULES),
    }
    counts = {
        name: count_violations(rows, rules) for name, (rows, rules) in checks.items()
    }
    return labelled_union("source", counts)


def key_repeats(feeds: Feeds) -> DataFrame:
    """Return the duplicate keys in each feed; ``variants = 1`` means harmless exact duplicates."""

    def find_feed_duplicates(feed: Feed, key_col: str, timestamp_col: str) -> DataFrame:
        content = feeds[feed].drop("read_id", "record_id")
        return find_duplicate_keys(content, [key_col, timestamp_col]).selectExpr(
            f"string({key_col}) AS key_value",
            f"{timestamp_col} AS key_ts",
            "copies",
            "variants",
        )

    feed_keys = {
        sources.BONUS_OUTBOX: ("id", "event_ts"),
        **dict.fromkeys(sources.DOCUMENT_FEEDS, ("_id", "update_ts")),
        sources.DELIVERY_FEED: ("delivery_id", "pulled_at"),
    }
    return labelled_union(
        "source",
        {
            feed.name: find_feed_duplicates(feed, *key)
            for feed, key in feed_keys.items()
        },
    )


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Profile top-level payload fields: JSON type, event count, and first and last seen times."""
    parsed = compute_once(
        deduplicate_events(events), "fields", get_object_fields("event_value")
    )
    with_reversed_names = compute_once(parsed, "backwards", "reverse(fields.name)")
    is_last_occurrence = (
        "(field, at) -> at + array_position(backwards, field.name) = size(fields)"
    )
    fields = with_reversed_names.selectExpr(
        "event_type", "event_ts", f"inline(filter(fields, {is_last_occurrence}))"
    )
    return fields.groupBy("event_type", F.col("name").alias("field"), "json_type").agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the deliveries ``added``, ``changed`` or ``removed`` between consecutive pulls.

    Each snapshot is re-keyed to the next pull, so a single join compares all consecutive pairs.
    """
    compare_cols = sorted(field for field in DELIVERY_FIELDS if field != "delivery_id")
    pulls = records.select("pulled_at").distinct()
    next_pulls = with_preceding_aggregate(
        pulls, "next_pull", MIN, "pulled_at", [F.desc("pulled_at")]
    )
    next_pulls = broadcast_if_few_rows(next_pulls, next_pulls.count())
    snapshots = pull_snapshots(records).select(
        "pulled_at", "delivery_id", F.struct(*compare_cols).alias("new")
    )
    with_next_pull = lookup_join(
        snapshots, next_pulls.filter("next_pull IS NOT NULL"), ["pulled_at"], "inner"
    )
    previous = with_next_pull.selectExpr(
        "next_pull AS pulled_at", "delivery_id", "new AS old"
    )
    changed_fields_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    pairs = snapshots.join(previous, ["pulled_at", "delivery_id"], "full")
    return pairs.filter("NOT old <=> new").selectExpr(
        "pulled_at",
        "delivery_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END "
        "AS change",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_fields_sql})) AS fields",
    )


def summarize_pull_health(pages: DataFrame) -> DataFrame:
    """Return the ``status``, retry count, and records read and missed for each paginated pull.

    A ``cut_short`` pull hit an empty page even though later pages had records. It is treated as
    complete and replaces the snapshot, so only this audit reveals the data loss.
    """
    page_stats = checkpoint(page_sizes(pages))
    is_consumed = "NOT failed AND (end_offset IS NULL OR page_offset < end_offset)"
    pulls = lookup_join(
        page_stats, outcomes_from_page_sizes(page_stats), ["pulled_at"]
    ).groupBy("pulled_at", "failed")
    totals = pulls.agg(
        F.count("*").alias("pages"),
        F.sum("retries").alias("retries"),
        F.expr(f"sum(if({is_consumed}, records, 0)) AS records_read"),
        F.expr(f"sum(if({is_consumed}, 0, coalesce(records, 0))) AS records_missed"),
    )
    status = "CASE WHEN failed THEN 'failed' WHEN records_missed > 0 THEN 'cut_short' ELSE 'ok' END"
    return totals.selectExpr("pulled_at", f"{status} AS status", *totals.columns[2:])
