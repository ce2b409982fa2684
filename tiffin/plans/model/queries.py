"""Load parts of the model from a folder of raw feeds into a new warehouse and return the result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.rows import labelled_union
from tiffin.plans.model import jobs, published
from tiffin.plans.model.jobs import ModelJob
from tiffin.plans.model.loader import load_model, load_until_first_orphan
from tiffin.plans.model.views import DerivedModel, StoredModel
from tiffin.plans.staging.queries import FIRST_RUN_CUTOFF
from tiffin.plans.staging.readback import load_model_from_staging
from tiffin.sources import feeds
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import checkpoint
from tiffin.storage.warehouse import Warehouse


def _load_warehouse(
    spark: SparkSession, source: str, *model_jobs: ModelJob
) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    load_model(Feeds.from_folder(spark, source), warehouse, model_jobs)
    return warehouse


def _load_dimension(spark: SparkSession, source: str, job: ModelJob) -> DataFrame:
    return (
        _load_warehouse(spark, source, job)
        .table(job.table)
        .read()
        .drop("update_ts", "load_no")
    )


def dm_users(spark: SparkSession, source: str) -> DataFrame:
    """Load the user dimension from each user's first version with a name and a login."""
    return _load_dimension(spark, source, jobs.USERS)


def dm_restaurants(spark: SparkSession, source: str) -> DataFrame:
    """Load the restaurant dimension: each restaurant's first named version, valid from then on."""
    return _load_dimension(spark, source, jobs.RESTAURANTS)


def dm_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Load the time dimension: one row per second in which a finished order was placed."""
    return _load_dimension(spark, source, jobs.TIMESTAMPS)


def dm_couriers(spark: SparkSession, source: str) -> DataFrame:
    """Load the courier dimension: every courier in any complete pull, with their earliest name."""
    return _load_dimension(spark, source, jobs.COURIERS)


def dm_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Load the delivery dimension: the time and address of each delivery's first valid record."""
    return _load_dimension(spark, source, jobs.DELIVERIES)


def dm_products(spark: SparkSession, source: str) -> DataFrame:
    """Load the product dimension: each product's first valid menu entry, with its restaurant."""
    model = StoredModel(_load_warehouse(spark, source, jobs.PRODUCTS))
    return model.attach(
        model.rows(jobs.PRODUCTS), jobs.RESTAURANTS, "restaurant_key"
    ).selectExpr(
        "product_id AS id",
        "product_key AS product_id",
        "product_name",
        "product_price",
        "restaurant_key",
        "active_from",
        "active_to",
    )


def dm_orders(spark: SparkSession, source: str) -> DataFrame:
    """Load the order dimension from finished orders with a known user and restaurant."""
    return published.orders(StoredModel(_load_warehouse(spark, source, jobs.ORDERS)))


def fct_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Load the sales facts: every line of the payments whose order and products are all known."""
    return published.sales_facts(
        StoredModel(_load_warehouse(spark, source, jobs.SALES_FACTS))
    )


def fct_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Load the delivery facts: rating, tip and amount per delivery with a known order and courier."""
    return published.delivery_facts(
        StoredModel(_load_warehouse(spark, source, jobs.DELIVERY_FACTS))
    )


def load_model_layer(spark: SparkSession, source: str) -> DataFrame:
    """Load all nine tables and report row counts, id uniqueness and referential integrity."""
    return published.check_integrity(_load_warehouse(spark, source, *jobs.ALL_JOBS))


def orders_until_first_miss(spark: SparkSession, source: str) -> DataFrame:
    """Load orders in strict arrival order and report which are blocked by the first orphan."""
    warehouse = _load_warehouse(spark, source, *jobs.ORDERS.parents)
    states = load_until_first_orphan(
        jobs.ORDERS, Feeds.from_folder(spark, source), warehouse
    )
    return states.selectExpr("order_key", "state", "missing IS NULL AS parents_known")


def model_until_first_miss(spark: SparkSession, source: str) -> DataFrame:
    """Load menus and delivery facts in strict arrival order and report what an orphan blocks."""
    strict_jobs = (jobs.PRODUCTS, jobs.DELIVERY_FACTS)
    warehouse = _load_warehouse(
        spark, source, *(parent for job in strict_jobs for parent in job.parents)
    )

    def load(job: ModelJob) -> DataFrame:
        items = load_until_first_orphan(
            job, Feeds.from_folder(spark, source), warehouse
        )
        item_id = f"{job.intake.origin[0]} AS item_id"
        return items.selectExpr(item_id, "state", "missing", "rows_added")

    return labelled_union("job", {job.name: load(job) for job in strict_jobs})


def pending_retry(spark: SparkSession, source: str) -> DataFrame:
    """Load child feeds before their parents in three runs, counting loaded and pending rows per run."""
    feeds_per_run = (
        (feeds.BONUS_OUTBOX, feeds.DELIVERY_FEED, feeds.ORDER_DOCS),
        (feeds.USER_DOCS, feeds.RESTAURANT_DOCS),
        (feeds.COURIER_PAGES,),
    )
    child_jobs = (jobs.ORDERS, jobs.SALES_FACTS, jobs.DELIVERY_FACTS)
    all_feeds = Feeds.from_folder(spark, source)
    warehouse = Warehouse.fresh(spark)
    summaries = {}
    for run_no, run_feeds in enumerate(feeds_per_run, start=1):
        model = load_model(all_feeds.only(*run_feeds), warehouse)
        summaries[run_no] = checkpoint(published.summarize_backlog(model, child_jobs))
    return labelled_union("run_no", summaries)


def pending_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the valid orders, payments and deliveries still missing a parent after a full load."""
    return published.pending_items(
        DerivedModel.from_folder(spark, source).pinned(jobs.ORDERS)
    )


def pending_ageing(spark: SparkSession, source: str) -> DataFrame:
    """Return pending item counts and amounts by missing parent and the month they became pending."""
    return published.pending_ageing(
        DerivedModel.from_folder(spark, source).pinned(jobs.ORDERS)
    )


def sales_star(spark: SparkSession, source: str) -> DataFrame:
    """Return sales lines joined to their dimensions, for reporting tools."""
    return published.sales_star(DerivedModel.from_folder(spark, source))


def delivery_star(spark: SparkSession, source: str) -> DataFrame:
    """Return deliveries joined to their dimensions, for reporting tools."""
    return published.delivery_star(DerivedModel.from_folder(spark, source))
