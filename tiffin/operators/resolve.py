"""Resolve foreign keys against parent tables and handle missing parents.

Resolved rows have a ``missing`` column with the name of the first parent that was not found, or
null if all parents were found.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.operators.joins import lookup_join, sparse_join


class ParentTable(NamedTuple):
    """A parent table with one row per ``key``; its other columns are joined onto the child rows."""

    name: str
    rows: DataFrame
    key: str


def resolve(rows: DataFrame, parents: Sequence[ParentTable]) -> DataFrame:
    """Add each parent's columns and ``missing``, without dropping or duplicating rows."""
    flag_cols = {parent.name: f"_has_{parent.name}" for parent in parents}
    for name, parent_rows, key in parents:
        rows = lookup_join(
            rows, parent_rows.selectExpr("*", f"true AS {flag_cols[name]}"), [key]
        )
    parent_checks = [
        f"if({flag_col}, NULL, '{name}')" for name, flag_col in flag_cols.items()
    ]
    missing_expr = f"coalesce({', '.join([*parent_checks, 'string(NULL)'])}) AS missing"
    return rows.selectExpr("*", missing_expr).drop(*flag_cols.values())


def require_all_item_parents(
    rows: DataFrame, key: str, items_col: str, parent: ParentTable
) -> DataFrame:
    """Set ``missing`` on resolved rows where any item references a key that is not in ``parent``.

    Only the item keys are shuffled to find these rows, which are usually few. ``rows`` is read
    multiple times, so run expensive lookups after this step.
    """
    item_keys = rows.select(
        key, F.explode(F.array_distinct(f"{items_col}.{parent.key}")).alias(parent.key)
    )
    orphans = lookup_join(
        item_keys, parent.rows.select(parent.key), [parent.key], "left_anti"
    )
    affected_keys = (
        orphans.select(key).distinct().withColumn("_lacks", F.lit(parent.name))
    )
    flagged = sparse_join(rows, affected_keys, [key], "left")
    return flagged.withColumn("missing", F.coalesce("missing", "_lacks")).drop("_lacks")


def ready(rows: DataFrame) -> DataFrame:
    """Return the resolved rows whose parents were all found."""
    return rows.filter("missing IS NULL").drop("missing")


def waiting(rows: DataFrame) -> DataFrame:
    """Return the resolved rows with a missing parent."""
    return rows.filter("missing IS NOT NULL")


def find_first_unmatched(rows: DataFrame, order_by: Sequence[str]) -> Row | None:
    """Return the ``order_by`` values of the first resolved row with a missing parent, if any."""
    return waiting(rows).agg(F.min(F.struct(*order_by))).first()[0]


def with_load_state(rows: DataFrame, blocker: Row | None) -> DataFrame:
    """Add ``state``: 'blocker' for the first unmatched row, 'loaded' before it and 'held' after."""
    if blocker is None:
        return rows.withColumn("state", F.lit("loaded"))
    blocker_values = blocker.asDict()
    sort_key = F.struct(*blocker_values)
    blocker_key = F.struct(
        *(literal(value).alias(name) for name, value in blocker_values.items())
    )
    state = (
        F.when(sort_key < blocker_key, "loaded")
        .when(sort_key == blocker_key, "blocker")
        .otherwise("held")
    )
    return rows.withColumn("state", state)
