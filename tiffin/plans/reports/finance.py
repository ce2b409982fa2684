"""Restaurant finance reports: sales totals, corrections, margin and cancellation exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.money import as_payout, as_total
from tiffin.operators.rows import union_all
from tiffin.operators.versions import last_per_key, top_n_per_key
from tiffin.plans.marts import tariff
from tiffin.plans.model.jobs import (
    DELIVERY_FACTS,
    ORDERS,
    PRODUCTS,
    RESTAURANTS,
    SALES_FACTS,
)
from tiffin.plans.model.views import Model
from tiffin.plans.records.orders import CANCELLED, CLOSED
from tiffin.plans.reports.courier_pay import price_deliveries
from tiffin.sources.feeds import VERSION_ORDER

_RESTAURANT_MONTH = ("restaurant_id", "order_month")


def _reward() -> Column:
    return as_payout(
        tariff.restaurant_reward(F.sum("total_sum"), F.sum("bonus_payment"))
    )


def _join_restaurants(model: Model, df: DataFrame, *columns: str) -> DataFrame:
    joined = model.attach(df, RESTAURANTS, "restaurant_key")
    return joined.selectExpr("restaurant_key AS restaurant_id", *columns)


def late_payment_corrections(model: Model) -> DataFrame:
    """Aggregate payments made after the order date into corrections booked on the payment date."""
    sales = model.rows(SALES_FACTS).withColumn("booked_date", F.to_date("event_ts"))
    corrections = (
        sales.filter("booked_date > order_day")
        .groupBy(
            "restaurant_id", F.col("order_day").alias("settlement_date"), "booked_date"
        )
        .agg(
            # Payments load atomically, so counting first lines counts each payment exactly once.
            F.count_if(F.col("line_no") == 0).alias("payments"),
            as_payout(F.sum("total_sum")).alias("total_change"),
            _reward().alias("reward_change"),
        )
    )
    return _join_restaurants(model, corrections, *corrections.columns[1:])


def compute_daily_transfers(settlement: DataFrame) -> DataFrame:
    """Compute each restaurant's daily transfer amount, which cannot be negative.

    A negative reward is carried forward as ``debt`` and deducted from later rewards. Cumulative
    transfers therefore equal the high-water mark of the running reward total.
    """
    # A restaurant has at most one row per calendar day, regardless of order volume.
    restaurant_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    running_totals = settlement.withColumn(
        "earned", F.sum("restaurant_reward_sum").over(restaurant_window)
    )
    high_water_mark = F.max("earned").over(
        restaurant_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    amount_due = F.col("earned") - F.greatest(high_water_mark, F.lit(0))
    return running_totals.select(
        "restaurant_id",
        "settlement_date",
        F.col("restaurant_reward_sum").alias("reward"),
        as_payout(F.greatest(amount_due, F.lit(0))).alias("transfer"),
        as_payout(F.greatest(-amount_due, F.lit(0))).alias("debt"),
    )


def build_sales_rollup(model: Model) -> DataFrame:
    """Aggregate sales and exact user counts by restaurant-month, restaurant, month and overall.

    An order has one restaurant, month and user, so lines are pre-aggregated to that grain before
    the cube expands them into four grouping sets.
    """
    sales = model.attach(model.rows(SALES_FACTS), ORDERS, "user_id")
    user_totals = sales.groupBy(*_RESTAURANT_MONTH, "user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_sum").alias("total_sum"),
        F.sum("bonus_payment").alias("bonus_payment"),
    )
    month_expr = "left(string(order_month), 7) AS month"
    input_cols = ("user_id", "orders", "total_sum", "bonus_payment")
    sales_cube = _join_restaurants(model, user_totals, month_expr, *input_cols).cube(
        "restaurant_id", "month"
    )
    totals = sales_cube.agg(
        F.grouping_id().alias("spanned"),
        F.sum("orders").alias("orders_count"),
        F.count_distinct("user_id").alias("users_count"),
        as_payout(F.sum("total_sum")).alias("total_sum"),
        _reward().alias("reward_sum"),
    )
    return totals.selectExpr(
        "array('restaurant_month', 'restaurant', 'month', 'total')[spanned] AS level",
        "coalesce(restaurant_id, 'ALL') AS restaurant_id",
        "coalesce(month, 'ALL') AS month",
        "orders_count",
        "users_count",
        "total_sum",
        "reward_sum",
    )


def rank_best_sellers(model: Model, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue per restaurant and month, breaking ties by product key."""
    by_product = model.rows(SALES_FACTS).groupBy(*_RESTAURANT_MONTH, "product_id")
    totals = by_product.agg(
        F.sum("count").alias("units"), as_total(F.sum("total_sum")).alias("revenue")
    )
    keyed_totals = model.attach(totals, PRODUCTS, "product_key")
    sort_order = [F.desc("revenue"), "product_key"]
    top_products = top_n_per_key(
        keyed_totals, _RESTAURANT_MONTH, sort_order, top_n, "place"
    )
    return _join_restaurants(
        model,
        model.attach(top_products, PRODUCTS, "product_name"),
        "order_month AS month_start",
        "place",
        "product_key AS product_id",
        "product_name",
        "units",
        "revenue",
    )


def margin(model: Model) -> DataFrame:
    """Compute margin per restaurant and month: fees plus tip commission, minus courier pay."""
    entries = union_all(
        [
            model.rows(SALES_FACTS).select(*_RESTAURANT_MONTH, "total_sum"),
            price_deliveries(model).select(*_RESTAURANT_MONTH, "tip_sum", "order_pay"),
        ]
    )
    fees = as_payout(tariff.processing_fee(F.sum("total_sum")))
    commission = as_payout(F.sum("tip_sum") - tariff.tip_pay(F.sum("tip_sum")))
    cost = as_payout(F.sum("order_pay"))
    monthly_margins = entries.groupBy(
        "restaurant_id", F.col("order_month").alias("month_start")
    ).agg(
        fees.alias("fee_income"),
        commission.alias("tip_income"),
        cost.alias("courier_cost"),
        as_payout(fees + commission - cost).alias("margin"),
    )
    return _join_restaurants(model, monthly_margins, *monthly_margins.columns[1:])


def cancellation_exposure(model: Model, order_versions: DataFrame) -> DataFrame:
    """Return cancelled orders that are still included in reported payouts.

    The model keeps an order's first terminal status, so the feed's ``order_versions`` are needed
    to detect later cancellations.
    """
    latest = last_per_key(
        order_versions.filter("update_ts IS NOT NULL"), ["_id"], VERSION_ORDER
    )
    currently_cancelled = latest.filter(F.col("final_status") == CANCELLED).selectExpr(
        "_id AS order_key", "true AS cancelled_now"
    )
    cancelled = (
        model.rows(ORDERS)
        .join(currently_cancelled, "order_key", "left")
        .filter(f"cancelled_now OR order_status = '{CANCELLED}'")
    )
    facts = union_all(
        [
            model.rows(SALES_FACTS).select("order_id", "total_sum", "bonus_payment"),
            model.rows(DELIVERY_FACTS).selectExpr("order_id", "1 AS delivery"),
        ]
    )
    order_payouts = facts.groupBy("order_id").agg(
        as_payout(F.sum("total_sum")).alias("sales_sum"),
        _reward().alias("restaurant_reward"),
        F.count("delivery").alias("deliveries"),
    )
    exposure = model.attach(
        order_payouts.join(cancelled, "order_id"), RESTAURANTS, "restaurant_key"
    )
    return exposure.selectExpr(
        "order_key",
        "restaurant_key",
        f"order_status = '{CLOSED}' AS cancelled_later",
        "sales_sum",
        "restaurant_reward",
        "deliveries",
    )
