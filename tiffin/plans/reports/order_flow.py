"""Track order status transitions and identify unfinished orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal, seconds_between
from tiffin.operators.running import MAX, SUM, with_preceding_aggregate
from tiffin.plans.records.orders import CANCELLED, CLOSED
from tiffin.sources.feeds import ORDER_DOCS, VERSION_ORDER

IN_PROGRESS_STATUSES = ("OPEN", "COOKING", "DELIVERING")


def build_status_history(documents: DataFrame) -> DataFrame:
    """Collapse consecutive order versions with the same known status into one row per interval.

    ``seconds`` is the time until the next interval. An order's last interval is ``unfinished``
    unless it is closed or cancelled. Unfinished intervals are measured up to the latest version
    across all orders. An order may have any number of versions.
    """
    has_known_status = F.col("final_status").isin(
        *IN_PROGRESS_STATUSES, CLOSED, CANCELLED
    )
    versions = ORDER_DOCS.readable(documents).filter(has_known_status)
    max_update_ts = versions.agg(F.max("update_ts")).first()[0]
    version = F.struct(*VERSION_ORDER, "final_status").alias("version")
    with_previous = with_preceding_aggregate(
        versions.select("_id", version),
        "previous",
        MAX,
        "version",
        ["version"],
        by=["_id"],
    )
    transitions = with_previous.filter(
        "NOT (previous.final_status <=> version.final_status)"
    ).selectExpr("_id AS order_key", "version.*", "1 AS one")
    intervals = with_preceding_aggregate(
        transitions, "before", SUM, "one", VERSION_ORDER, by=["order_key"]
    ).selectExpr(
        "order_key",
        "int(coalesce(before, 0) + 1) AS step_no",
        "final_status AS status",
        "update_ts AS entered_ts",
    )
    next_intervals = intervals.selectExpr(
        "order_key",
        "step_no - 1 AS step_no",
        "entered_ts AS left_ts",
        "status AS next_status",
    )
    is_unfinished = F.isnull("left_ts") & F.col("status").isin(*IN_PROGRESS_STATUSES)
    return (
        intervals.join(next_intervals, ["order_key", "step_no"], "left")
        .withColumn(
            "until",
            F.when(is_unfinished, literal(max_update_ts)).otherwise(F.col("left_ts")),
        )
        .withColumn(
            "seconds", F.floor(seconds_between("entered_ts", "until")).cast("bigint")
        )
        .withColumn("unfinished", is_unfinished)
        .drop("until")
    )
