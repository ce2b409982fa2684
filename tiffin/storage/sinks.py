"""Idempotent batch writes to stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.constraints import enforce_constraints
from tiffin.operators.joins import is_large, split_by_keys
from tiffin.operators.merge import get_effective_changes, filter_new_keys, upsert
from tiffin.storage.scratch import Scratch
from tiffin.storage.tables import FILE_COLUMN, LOAD_NO, Table, TableSpec


@contextmanager
def checked(spec: TableSpec, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows``, enforce the table's constraints and yield the result."""
    with Scratch(rows.sparkSession) as scratch:
        materialized = scratch.keep(spec.conform(rows))
        enforce_constraints(spec.name, materialized, spec.rules, spec.key)
        yield materialized


def append_new(table: Table, batch: DataFrame) -> None:
    """Append only rows whose key is not yet in the table. ``batch`` must have one row per key."""
    key = table.spec.key
    with _materialize_if_needed(table, batch) as incoming:
        if table.has_files():
            incoming = filter_new_keys(
                incoming, table.read_for(incoming.select(key[0])), key
            )
        table.append(incoming)


def upsert_into(
    table: Table,
    batch: DataFrame,
    *,
    update: Sequence[str] | None = None,
    version: Sequence[str] = (),
    keep_if: str = "true",
    rereadable: bool = False,
) -> None:
    """Upsert ``batch``, which must have one row per key, into the table.

    No-op rows are dropped first, so a replay writes no data. Only files containing a changed row
    are rewritten, and a batch of new keys is a plain append. See
    :func:`~tiffin.operators.merge.upsert` for ``update`` and ``version``. Incoming rows that fail
    the SQL predicate ``keep_if`` delete their key from the table. Set ``rereadable`` if the batch
    is cheap to rescan; a key-only lookup then checks first whether it can simply be appended.
    """
    if not table.has_files() or (rereadable and _has_only_new_keys(table, batch)):
        table.append(table.conform(batch).filter(keep_if), rereadable=rereadable)
        return
    key = table.spec.key
    update = update or [name for name in table.spec.columns if name not in key]
    with _materialize_if_needed(table, batch) as incoming, Scratch(
        table.spark
    ) as scratch:
        existing = table.read_for(incoming.select(key[0]), with_file=True)
        compare_columns = [name for name in update if name not in LOAD_NO]
        required_columns = dict.fromkeys(
            [*key, *(version or compare_columns), FILE_COLUMN]
        )
        pairs = get_effective_changes(
            existing.select(*required_columns), incoming, key, compare_columns, version
        )
        pending_changes = pairs.select("new.*", f"old.{FILE_COLUMN}").filter(
            f"({keep_if}) OR {FILE_COLUMN} IS NOT NULL"
        )
        changes = scratch.keep(pending_changes)
        change_count, affected_files = changes.agg(
            F.count("*"), F.collect_set(FILE_COLUMN)
        ).first()
        if affected_files:
            is_new = F.col(FILE_COLUMN).isNull()
            updates = changes.filter(~is_new).withColumn(
                FILE_COLUMN, F.lit(None).cast("string")
            )
            matched, unmatched = split_by_keys(
                table.read_files(affected_files), updates.select(*key)
            )
            merged = upsert(
                matched, updates, key, update=[*update, FILE_COLUMN]
            ).unionByName(unmatched)
            output = merged.filter(keep_if).unionByName(changes.filter(is_new))
            table.replace_files(affected_files, output, rereadable=is_large(unmatched))
        elif change_count:
            table.append(changes, rereadable=True)


def _has_only_new_keys(table: Table, batch: DataFrame) -> bool:
    key = list(table.spec.key)
    batch_keys = table.conform(batch).select(*key)
    return (
        table.read_for(batch_keys.select(key[0]))
        .join(batch_keys, key, "left_semi")
        .isEmpty()
    )


@contextmanager
def _materialize_if_needed(table: Table, batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize the batch if the table is large, as pruning the table rescans the batch."""
    conformed = table.conform(batch)
    with Scratch(table.spark) as scratch:
        yield scratch.keep(conformed) if table.is_large() else conformed
