"""Report queries over a directory of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tiffin.plans.model.jobs import DELIVERY_FACTS, ORDERS
from tiffin.plans.model.views import DerivedModel
from tiffin.plans.records.deliveries import delivered_orders
from tiffin.plans.records.orders import final_orders
from tiffin.plans.records.payments import explode_payment_lines, valid_payments
from tiffin.plans.reports import (
    baskets,
    courier_pay,
    customers,
    estimates,
    finance,
    loyalty,
    menus,
    order_flow,
)
from tiffin.sources.feeds import (
    BONUS_OUTBOX,
    DELIVERY_FEED,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    Feeds,
    read_feed,
)


def courier_statements(spark: SparkSession, source: str) -> DataFrame:
    """Return each courier's monthly payout, itemised by delivery."""
    return courier_pay.build_statements(
        DerivedModel.from_folder(spark, source).pinned(DELIVERY_FACTS)
    )


def courier_tier_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return couriers whose pay tier changed from one month to the next."""
    return courier_pay.find_tier_changes(DerivedModel.from_folder(spark, source))


def unrated_delivery_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compute the pay couriers lose because unrated deliveries count as a rating of zero."""
    return courier_pay.compute_unrated_impact(DerivedModel.from_folder(spark, source))


def ledger_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Compute courier payout adjustments for deliveries reported after their month closed."""
    return courier_pay.compute_restatement(DerivedModel.from_folder(spark, source))


def delivery_correction_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compute the pay couriers gain or lose because later delivery corrections are ignored."""
    feeds = Feeds.from_folder(spark, source)
    return courier_pay.compute_correction_impact(
        DerivedModel(feeds), feeds[DELIVERY_FEED]
    )


def settlement_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Return dated restaurant settlement adjustments for late-arriving payments."""
    return finance.late_payment_corrections(DerivedModel.from_folder(spark, source))


def settlement_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return settlement totals by restaurant, by month and overall."""
    return finance.build_sales_rollup(DerivedModel.from_folder(spark, source))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return each restaurant's three best-selling products per month."""
    return finance.rank_best_sellers(DerivedModel.from_folder(spark, source))


def platform_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compute the platform margin per restaurant and month, net of courier payouts."""
    model = DerivedModel.from_folder(spark, source)
    return finance.margin(model.pinned(ORDERS).pinned(DELIVERY_FACTS))


def cancelled_order_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compute the reported payouts attributable to cancelled orders."""
    feeds = Feeds.from_folder(spark, source)
    return finance.cancellation_exposure(
        DerivedModel(feeds).pinned(ORDERS), feeds[ORDER_DOCS]
    )


def product_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's name and price history, with validity dates."""
    return menus.build_price_history(read_feed(spark, source, RESTAURANT_DOCS))


def menu_price_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return sales lines whose charge does not match the menu in effect at the time."""
    return menus.find_price_mismatches(Feeds.from_folder(spark, source))


def products_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs frequently ordered together at each restaurant, with their lift."""
    return baskets.find_frequent_product_pairs(
        DerivedModel.from_folder(spark, source), min_orders
    )


def order_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's status history, with the time spent in each status."""
    return order_flow.build_status_history(read_feed(spark, source, ORDER_DOCS))


def loyalty_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Assign each loyalty account a rank based on its spending."""
    return loyalty.assign_loyalty_ranks(Feeds.from_folder(spark, source))


def bonus_balances(spark: SparkSession, source: str) -> DataFrame:
    """Compute each account's running bonus balance and flag overspending."""
    return loyalty.compute_running_balances(read_feed(spark, source, BONUS_OUTBOX))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly user retention by first-order cohort."""
    return customers.retention(final_orders(read_feed(spark, source, ORDER_DOCS)))


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group users by shared delivery addresses to detect households and bonus abuse."""
    return customers.find_households(delivered_orders(Feeds.from_folder(spark, source)))


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each restaurant's distinct customers over the trailing 30 days."""
    return estimates.active_users(final_orders(read_feed(spark, source, ORDER_DOCS)))


def approx_delivery_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each restaurant's median and tail delivery times."""
    return estimates.estimate_delivery_quantiles(
        delivered_orders(Feeds.from_folder(spark, source))
    )


def approx_frequent_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent products in the sales lines, with estimated counts."""
    payments = valid_payments(read_feed(spark, source, BONUS_OUTBOX))
    return estimates.estimate_frequent_products(explode_payment_lines(payments))
