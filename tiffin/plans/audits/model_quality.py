"""Consistency checks between the dimensional model and its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.constraints import find_orphan_keys, filter_invalid
from tiffin.operators.rows import labelled_union, union_all
from tiffin.operators.versions import last_per_key
from tiffin.plans.model import jobs
from tiffin.plans.model.jobs import ModelJob
from tiffin.plans.model.views import Model
from tiffin.plans.records.couriers import decode_couriers, latest_listings_per_pull
from tiffin.sources.feeds import COURIER_PAGES, VERSION_ORDER, Feeds
from tiffin.sources.pages import pull_outcomes

# Maps each foreign-key relation to its (child, parent) jobs.
RELATIONS = {
    "order_user": (jobs.ORDERS, jobs.USERS),
    "order_restaurant": (jobs.ORDERS, jobs.RESTAURANTS),
    "sale_order": (jobs.SALES_FACTS, jobs.ORDERS),
    "sale_product": (jobs.SALES_FACTS, jobs.PRODUCTS),
    "delivery_order": (jobs.DELIVERY_FACTS, jobs.ORDERS),
    "delivery_courier": (jobs.DELIVERY_FACTS, jobs.COURIERS),
}


def find_missing_parents(feeds: Feeds, model: Model) -> DataFrame:
    """Return the foreign keys of valid incoming rows that have no dimension row, per relation.

    Keys are tagged with their relation so that each table is read once for all its relations.
    """

    def tag_keys(rows: DataFrame, job: ModelJob, side: int) -> DataFrame:
        tag_exprs = [
            f"struct('{name}' AS relation, {job_pair[1].key[0]} AS missing_key)"
            for name, job_pair in RELATIONS.items()
            if job_pair[side] is job
        ]
        return rows.selectExpr(f"explode(array({', '.join(tag_exprs)}))")

    def get_incoming_rows(job: ModelJob) -> DataFrame:
        return job.itemised(job.intake.all_offers(feeds))

    child_jobs, parent_jobs = (dict.fromkeys(side) for side in zip(*RELATIONS.values()))
    child_keys = union_all(
        tag_keys(get_incoming_rows(job), job, 0) for job in child_jobs
    )
    parent_keys = union_all(tag_keys(model.rows(job), job, 1) for job in parent_jobs)
    return find_orphan_keys(child_keys, parent_keys).select(
        "missing_key.*", "child_rows"
    )


def detect_name_drift(feeds: Feeds, model: Model) -> DataFrame:
    """Find renamed users, restaurants and couriers; the model keeps the name it first loaded."""

    def get_latest_versions(job: ModelJob) -> DataFrame:
        return last_per_key(job.intake.all_records(feeds), job.key, VERSION_ORDER)

    pages = feeds[COURIER_PAGES]
    latest_pull = (
        pull_outcomes(pages).filter("NOT failed").orderBy(F.desc("pulled_at")).limit(1)
    )
    current = {
        jobs.USERS: get_latest_versions(jobs.USERS),
        jobs.RESTAURANTS: get_latest_versions(jobs.RESTAURANTS),
        jobs.COURIERS: latest_listings_per_pull(decode_couriers(pages, latest_pull)),
    }

    def find_name_changes(job: ModelJob) -> DataFrame:
        key_expr = f"{job.key[0]} AS natural_key"
        name_col = f"{job.entity}_name"
        loaded = model.rows(job).selectExpr(key_expr, f"{name_col} AS loaded_name")
        joined = loaded.join(
            current[job].selectExpr(key_expr, f"{name_col} AS current_name"),
            "natural_key",
        )
        return joined.filter("NOT loaded_name <=> current_name")

    return labelled_union(
        "entity", {job.entity: find_name_changes(job) for job in current}
    )


def compute_rejection_rates(feeds: Feeds) -> DataFrame:
    """Return the count and share of each input's ``records`` that the model rejects, by reason."""
    inputs = dict.fromkeys(job.intake for job in jobs.ALL_JOBS)
    reasons = {
        job_input.name: job_input.all_records(feeds).select("reason")
        for job_input in inputs
    }
    counts = labelled_union("input", reasons).groupBy("input", "reason").count()
    share_expr = "count / sum(count) OVER (PARTITION BY input) AS share"
    return filter_invalid(
        counts.selectExpr("input", "reason", "count AS records", share_expr)
    )
