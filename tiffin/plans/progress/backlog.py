"""Split each source's backlog into bounded extraction batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.concurrency import run_concurrently
from tiffin.operators.batches import Position, get_next_batch, get_next_distinct_values
from tiffin.operators.chains import traverse_chain
from tiffin.operators.rows import labelled_union, union_all
from tiffin.operators.running import SUM, with_preceding_aggregate
from tiffin.sources import feeds as sources
from tiffin.sources.feeds import DOCUMENT_FEEDS, RELATIONAL_FEEDS, Feed, Feeds

# Maximum number of rows that one extract may request from each source system.
BATCH_LIMITS = {
    sources.BONUS_RANKS: 1,
    sources.BONUS_USERS: 100,
    sources.BONUS_OUTBOX: 20_000,
    sources.RESTAURANT_DOCS: 10_000,
    sources.USER_DOCS: 1_000,
    sources.ORDER_DOCS: 10_000,
}


def get_next_id_batch(
    feeds: Feeds,
    after: Mapping[Feed, Position],
    limits: Mapping[Feed, int] = BATCH_LIMITS,
) -> DataFrame:
    """Return the ids in the next batch of each relational source. Duplicate rows count once."""

    def get_batch(feed: Feed) -> DataFrame:
        return get_next_distinct_values(feeds[feed], "id", after[feed], limits[feed])

    return _union_feed_batches(feeds, RELATIONAL_FEEDS, get_batch)


def get_next_version_batch(
    feeds: Feeds,
    after: Mapping[Feed, Position],
    limits: Mapping[Feed, int] = BATCH_LIMITS,
) -> DataFrame:
    """Return the versions in the next batch of each document feed, including ties at the boundary."""

    def get_batch(feed: Feed) -> DataFrame:
        versions = get_next_batch(feeds[feed], "update_ts", after[feed], limits[feed])
        return versions.selectExpr("read_id", "_id AS object_id", "update_ts")

    return _union_feed_batches(feeds, DOCUMENT_FEEDS, get_batch)


def _union_feed_batches(
    feeds: Feeds,
    selected_feeds: tuple[Feed, ...],
    get_batch: Callable[[Feed], DataFrame],
) -> DataFrame:
    batches = run_concurrently(
        feeds[selected_feeds[0]].sparkSession,
        [partial(get_batch, feed) for feed in selected_feeds],
    )
    return labelled_union(
        "workflow_key", {feed.name: df for feed, df in zip(selected_feeds, batches)}
    )


def plan_backlog_batches(
    feeds: Feeds, limits: Mapping[Feed, int] = BATCH_LIMITS
) -> DataFrame:
    """Return the size and end position of every batch needed to read the sources from the start.

    All batches are computed together, so the number of passes barely grows with the batch count.
    """
    spark = feeds[sources.BONUS_OUTBOX].sparkSession
    tasks = [
        partial(planner, feeds, limits)
        for planner in (_plan_id_batches, _plan_time_batches)
    ]
    return union_all(run_concurrently(spark, tasks))


def _cursor_values(
    feeds: Feeds, limits: Mapping[Feed, int], selected_feeds: tuple[Feed, ...]
) -> DataFrame:
    def select_values(feed: Feed) -> DataFrame:
        readable = feed.readable(feeds[feed])
        return readable.selectExpr(
            f"{feed.cursor_column} AS value", f"{limits[feed]}L AS size"
        )

    return labelled_union(
        "workflow_key", {feed.name: select_values(feed) for feed in selected_feeds}
    )


def _with_preceding_row_count(values: DataFrame) -> DataFrame:
    counted = with_preceding_aggregate(
        values, "before", SUM, "count", ["value"], by=["workflow_key"]
    )
    return counted.fillna(0, ["before"])


def _plan_id_batches(feeds: Feeds, limits: Mapping[Feed, int]) -> DataFrame:
    """Plan batches for id cursors. Distinct ids never tie, so an id's rank determines its batch."""
    ids = (
        _cursor_values(feeds, limits, RELATIONAL_FEEDS)
        .distinct()
        .withColumn("count", F.lit(1))
    )
    run_no = F.expr("before DIV size + 1").alias("run_no")
    batches = _with_preceding_row_count(ids).groupBy("workflow_key", run_no)
    return batches.agg(
        F.count("*").alias("rows_read"), F.max("value").alias("last_loaded_id")
    )


def _plan_time_batches(feeds: Feeds, limits: Mapping[Feed, int]) -> DataFrame:
    """Plan batches for timestamp cursors.

    A batch includes all ties at its boundary, so each boundary depends on all earlier ones. Treat
    each row offset as a graph node with an edge to the end of the batch that would start there.
    The actual batches are the edges on the path from node 0.
    """
    timestamp_groups = _cursor_values(feeds, limits, DOCUMENT_FEEDS).groupBy(
        "workflow_key", "value", "size"
    )
    boundaries = _with_preceding_row_count(timestamp_groups.count()).withColumn(
        "next", F.expr("before + count")
    )
    totals = boundaries.groupBy("workflow_key", "size").agg(
        F.max("value").alias("value"), F.max("next").alias("next")
    )

    def build_edges(targets: DataFrame, first_start: str, last_start: str) -> DataFrame:
        lower_bound = f"greatest({first_start}, 0)"
        start_nodes = f"explode(sequence({lower_bound}, {last_start})) AS node"
        reachable = targets.filter(f"{lower_bound} <= {last_start}")
        return reachable.selectExpr("workflow_key", start_nodes, "next", "value")

    full_batch_edges = build_edges(
        boundaries, "before + 1 - size", "least(before, next - size)"
    )
    partial_batch_edges = build_edges(totals, "next + 1 - size", "next - 1")
    edges = full_batch_edges.union(partial_batch_edges)
    last_node = boundaries.agg(F.max("next")).first()[0] or 0
    max_entries = max(limits[feed] for feed in DOCUMENT_FEEDS) + 1
    chain = traverse_chain(edges, ["workflow_key"], last_node, max_entries)
    return edges.join(chain, ["workflow_key", "node"]).selectExpr(
        "workflow_key",
        "step + 1 AS run_no",
        "next - node AS rows_read",
        "value AS last_loaded_ts",
    )
