"""Quarantine tables for rejected input, so that an invalid record never fails a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.constraints import filter_invalid
from tiffin.storage.sinks import append_new
from tiffin.storage.tables import TableSpec
from tiffin.storage.warehouse import Warehouse

PAYMENT_QUARANTINE = TableSpec(
    "rejected",
    "payments",
    {
        "event_id": "bigint",
        "event_ts": "timestamp_ntz",
        "event_value": "string",
        "reason": "string",
    },
    key=("event_id",),
    partition_by="reason",
)
FAILED_PULLS = TableSpec(
    "rejected",
    "courier_pulls",
    {"pulled_at": "timestamp_ntz", "page_offset": "bigint", "reason": "string"},
    key=("pulled_at",),
    partition_by="reason",
)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quarantine_table_spec(job_name: str) -> TableSpec:
    """Return a job's quarantine table spec, keyed by source row and position within that row."""
    columns = {
        "source_id": "bigint",
        "position": "int",
        "record": "string",
        "reason": "string",
    }
    return TableSpec(
        "rejected",
        job_name,
        columns,
        key=("source_id", "position"),
        partition_by="reason",
    )


def quarantine_records(
    warehouse: Warehouse,
    job_name: str,
    decoded: DataFrame,
    source_id_col: str,
    position_col: str | None = None,
) -> None:
    """Quarantine records that have a rejection ``reason`` as JSON. The write is idempotent."""
    rejected = filter_invalid(decoded).select(
        F.col(source_id_col).alias("source_id"),
        (F.col(position_col) if position_col else F.lit(0)).alias("position"),
        F.to_json(F.expr("struct(* EXCEPT (reason))"), _LOSSLESS_JSON_OPTIONS).alias(
            "record"
        ),
        "reason",
    )
    append_new(warehouse.table(quarantine_table_spec(job_name)), rejected)


def quarantine_payments(warehouse: Warehouse, decoded: DataFrame) -> None:
    """Quarantine invalid payment events with their raw payloads. The write is idempotent."""
    append_new(warehouse.table(PAYMENT_QUARANTINE), filter_invalid(decoded))


def record_failed_pulls(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Store each failed pull with the offset of the page that could not be read."""
    failed = outcomes.filter("failed").selectExpr(
        "pulled_at", "end_offset AS page_offset", "'unreadable_page' AS reason"
    )
    append_new(warehouse.table(FAILED_PULLS), failed)
