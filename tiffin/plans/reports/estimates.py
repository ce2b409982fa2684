"""Approximate dashboard metrics from fixed-size sketches, built per task and then merged."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import seconds_between

# 2^13 registers give a standard error of about 1.1%.
_HLL_BITS = 13
# The rank error of a quantile is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
# Maximum number of intermediate frequent-item sketches before the final single-task merge.
_MERGE_GROUPS = 256


def active_users(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct users in the trailing ``window_days`` days per restaurant and order date.

    Orders are aggregated into daily HyperLogLog sketches, so the window merges sketches instead
    of rescanning orders.
    """
    # Hash the key because the sketch ignores empty strings.
    daily_sketches = orders.groupBy(
        "restaurant_key", F.to_date("order_ts").alias("order_day")
    ).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(F.xxhash64("user_key"), _HLL_BITS).alias("users"),
    )
    restaurant_window = Window.partitionBy("restaurant_key").orderBy(
        F.unix_date("order_day")
    )
    trailing_sketch = F.hll_union_agg("users").over(
        restaurant_window.rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumn(
        "active_users", F.hll_sketch_estimate(trailing_sketch)
    ).drop("users")


def estimate_delivery_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery time in seconds for each restaurant."""
    seconds = F.floor(seconds_between("order_ts", "delivery_ts")).cast("bigint")
    durations = deliveries.withColumn("seconds", seconds).filter("seconds >= 0")
    summary = durations.groupBy("restaurant_key").agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return summary.selectExpr(
        "restaurant_key",
        "deliveries",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )


def estimate_frequent_products(
    lines: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all products that appear in at least a ``min_support`` fraction of sales lines.

    Products below half that fraction are never returned. A sketch with ``m`` counters has an error
    of at most 3.5 / ``m`` of the line count. It is sized to keep that under a quarter of
    ``min_support``, and the reporting threshold is three quarters of ``min_support``.
    """
    num_counters = ceil(16 / min_support)
    num_candidates = ceil(2 / min_support)
    partial_sketches = lines.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(product_key, {num_counters})").alias("sketch"),
        F.count("*").alias("lines"),
    )
    # Group by a constant to handle empty input: Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (product_id, lines_estimate)",
        "total_lines",
    )
    return estimates.filter(
        F.col("lines_estimate") >= 0.75 * min_support * F.col("total_lines")
    )
