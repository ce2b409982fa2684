"""Merge an incoming batch with the existing rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import sparse_join


def filter_new_keys(
    batch: DataFrame, target: DataFrame, key: Sequence[str], rereadable: bool = False
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``.

    Set ``rereadable`` if the batch is cheap to re-read, to compare keys without moving full rows.
    """
    existing_keys = target.select(*key)
    if rereadable:
        return sparse_join(
            batch, existing_keys.join(batch, list(key), "left_semi"), key, "left_anti"
        )
    return batch.join(existing_keys, list(key), "left_anti")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys from ``batch`` and update existing ones. Both sides must have unique keys.

    A match overwrites the ``update`` columns (all by default), even with nulls. With ``version``,
    the update only applies if the incoming row is newer, so batches may arrive out of order.
    """
    insert_condition = "old IS NULL"
    upsert_condition = _upsert_condition_sql(
        update or [name for name in target.columns if name not in key], version
    )

    def build_merge_expr(column: str) -> str:
        use_new = (
            upsert_condition if update is None or column in update else insert_condition
        )
        return f"if({use_new}, new.`{column}`, old.`{column}`) AS `{column}`"

    columns = [
        f"`{column}`" if column in key else build_merge_expr(column)
        for column in target.columns
    ]
    return _join_old_and_new(target, batch, key, "full").selectExpr(*columns)


def get_effective_changes(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that an upsert would insert or update, as ``old`` and ``new`` structs."""
    return _join_old_and_new(target, batch, key, "right").filter(
        _upsert_condition_sql(update, version)
    )


def _join_old_and_new(
    target: DataFrame, batch: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    old = target.select(*key, F.struct("*").alias("old"))
    return old.join(batch.select(*key, F.struct("*").alias("new")), list(key), how)


def _upsert_condition_sql(update: Sequence[str], version: Sequence[str]) -> str:
    def compare(columns: Sequence[str], operator: str) -> str:
        new, old = (
            ", ".join(f"{side}.`{name}`" for name in columns) for side in ("new", "old")
        )
        return f"struct({new}) {operator} struct({old})"

    update_condition = (
        compare(version, ">") if version else compare(update, "IS DISTINCT FROM")
    )
    return f"(old IS NULL OR (new IS NOT NULL AND {update_condition}))"


def collapse_changes(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Collapse changes to one row per key, as if they were upserted in ``order_by`` order.

    The ``update`` columns come from the key's last row and all other columns from its first.
    """
    insert_only_cols = [
        column for column in rows.columns if column not in (*key, *update)
    ]
    sort_key = F.struct(*order_by)
    first_and_last = rows.groupBy(*key).agg(
        F.min_by(F.struct(*insert_only_cols), sort_key).alias("_first"),
        F.max_by(F.struct(*update), sort_key).alias("_last"),
    )
    return first_and_last.select(*key, "_first.*", "_last.*").select(*rows.columns)
