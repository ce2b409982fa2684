"""All-or-nothing ingestion of deliveries, for consumers that must never see a partial pull."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.concurrency import run_concurrently
from tiffin.operators.constraints import count_violations, with_rejection_reason
from tiffin.operators.joins import lookup_join
from tiffin.operators.versions import first_per_key
from tiffin.plans.records.deliveries import DELIVERY_FIELDS, DELIVERY_RULES
from tiffin.storage.scratch import Scratch
from tiffin.storage.sinks import append_new
from tiffin.storage.tables import TableSpec
from tiffin.storage.warehouse import Warehouse

GATED_DELIVERIES = TableSpec(
    "staging",
    "gated_deliveries",
    {**DELIVERY_FIELDS, "pulled_at": "timestamp_ntz"},
    key=("delivery_id",),
)
PULL_VERDICTS = TableSpec(
    "staging",
    "pull_verdicts",
    {
        "pulled_at": "timestamp_ntz",
        "records": "bigint",
        "bad_records": "bigint",
        "accepted": "boolean",
    },
    key=("pulled_at",),
)
PULL_VIOLATIONS = TableSpec(
    "rejected",
    "delivery_pulls",
    {
        "pulled_at": "timestamp_ntz",
        "field": "string",
        "test": "string",
        "violations": "bigint",
    },
    key=("pulled_at", "field", "test"),
)


def validate_and_load_pulls(records: DataFrame, warehouse: Warehouse) -> None:
    """Append new deliveries from fully valid pulls and record why the other pulls were rejected.

    Each pull is validated independently, so any number can be checked in one pass. The result is
    the same as processing them sequentially.
    """
    invalid_count = F.count("reason")
    pull_summary = (
        with_rejection_reason(records, DELIVERY_RULES)
        .groupBy("pulled_at")
        .agg(
            F.count("*").alias("records"),
            invalid_count.alias("bad_records"),
            (invalid_count == 0).alias("accepted"),
        )
    )
    with Scratch(warehouse.spark) as scratch:
        validation_results = scratch.keep(pull_summary)
        flagged = lookup_join(records, validation_results, ["pulled_at"], "inner")
        dedup_order = ["pulled_at", F.desc("record_id")]
        accepted = first_per_key(
            flagged.filter("accepted"), ["delivery_id"], dedup_order
        )
        counts = count_violations(
            flagged.filter("NOT accepted"), DELIVERY_RULES, by=["pulled_at"]
        )
        violations = counts.filter("violations > 0")
        run_concurrently(
            warehouse.spark,
            [
                lambda: append_new(warehouse.table(GATED_DELIVERIES), accepted),
                lambda: append_new(warehouse.table(PULL_VIOLATIONS), violations),
                lambda: append_new(warehouse.table(PULL_VERDICTS), validation_results),
            ],
        )


def build_gate_report(warehouse: Warehouse) -> DataFrame:
    """Return each pull's validation result and the number of deliveries it ``inserted``."""
    insert_counts = (
        warehouse.table(GATED_DELIVERIES).read().groupBy("pulled_at").count()
    )
    validation_results = warehouse.table(PULL_VERDICTS).read()
    return validation_results.join(insert_counts, "pulled_at", "left").selectExpr(
        *PULL_VERDICTS.columns, "coalesce(count, 0) AS inserted"
    )
