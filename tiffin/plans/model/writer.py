"""Write a batch of candidate rows (``offers``) to one table of the model.

New rows are written before pending rows, and both before the caller commits a cursor. Each step is
idempotent, so a run that was interrupted at any point can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.constraints import ConstraintError, enforce_constraints
from tiffin.operators.joins import lookup_join, split_by_keys
from tiffin.operators.keys import arrival_id, find_id_collisions, rehash_ids
from tiffin.operators.merge import filter_new_keys
from tiffin.operators.resolve import ParentTable, ready, resolve, waiting
from tiffin.operators.rows import union_all
from tiffin.operators.versions import last_per_key
from tiffin.plans.model.jobs import ModelJob
from tiffin.plans.model.views import StoredModel
from tiffin.storage.scratch import Scratch
from tiffin.storage.sinks import append_new, upsert_into
from tiffin.storage.warehouse import Warehouse


def add_offers(job: ModelJob, offers: DataFrame | None, warehouse: Warehouse) -> None:
    """Load any new candidates and retry pending rows. Rows with a missing parent stay pending."""
    if not job.parents:
        if offers is not None:
            validate_and_append(job, resolve_keys(job, offers, warehouse), warehouse)
        return
    pending = warehouse.table(job.pending)
    parents = {parent.entity: warehouse.table(parent.table) for parent in job.parents}
    parent_loads = {entity: table.load_no for entity, table in parents.items()}
    previous_loads = pending.notes.get("parent_loads", {})
    if offers is None and (previous_loads == parent_loads or not pending.has_files()):
        return
    retryable = (
        _find_retryable_rows(job, previous_loads, warehouse)
        if pending.has_files()
        else []
    )
    rebuild_pending = not pending.has_files() or _should_retry_all(
        job, retryable, warehouse
    )
    with Scratch(warehouse.spark) as scratch:
        retried = pending.read().drop("missing")
        if not rebuild_pending:
            retry_triggers = retryable if offers is None else [offers, *retryable]
            retried = scratch.keep(
                _filter_by_subject(retried, retry_triggers, job.intake.subject)
            )
        if pending.has_files():
            offers = _merge_retry_candidates(job, retried, offers, scratch)
        resolved = resolve_keys(job, offers, warehouse, scratch)
        validate_and_append(job, ready(resolved), warehouse, rereadable=True)
        still_pending = waiting(resolved).select(*job.pending.columns)
        if rebuild_pending:
            pending.replace(still_pending, rereadable=True)
        else:
            # Delete retried rows from the pending table unless they are still missing a parent.
            latest = last_per_key(
                union_all([retried, still_pending]), job.pending.key, ["missing"]
            )
            upsert_into(pending, latest, keep_if="missing IS NOT NULL")
    if previous_loads != parent_loads:
        pending.note(parent_loads=parent_loads)


def _find_retryable_rows(
    job: ModelJob, previous_loads: Mapping[str, int], warehouse: Warehouse
) -> list[DataFrame]:
    """For each parent table with new loads, return the pending rows whose parent has arrived.

    After a parent's initial load, all rows pending on it can be retried without a semi join.
    """
    pending_rows = warehouse.table(job.pending).read()
    retryable = []
    for parent in job.parents:
        table = warehouse.table(parent.table)
        if table.load_no != (previous_load := previous_loads.get(parent.entity)):
            new_keys = (
                table.read(after_load=previous_load or 0)
                .select(*parent.table.key)
                .toDF(*parent.key)
            )
            orphans = pending_rows.filter(F.col("missing") == parent.entity)
            previous_rows = table.read().filter(
                F.col("load_no") <= (previous_load or 0)
            )
            if job.has_rival_offers or not previous_rows.isEmpty():
                orphans = lookup_join(orphans, new_keys, parent.key, "left_semi")
            retryable.append(orphans)
    return retryable


def _should_retry_all(
    job: ModelJob, retryable: list[DataFrame], warehouse: Warehouse
) -> bool:
    """Return whether retrying all pending rows is cheaper than selecting and upserting a subset."""
    if not retryable or job.has_rival_offers:
        return False
    return (
        2 * union_all(retryable).count() > warehouse.table(job.pending).read().count()
    )


def _filter_by_subject(
    rows: DataFrame, key_sources: list[DataFrame], subject: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``subject`` key appears in any of ``key_sources``."""
    keys = union_all(df.select(*subject) for df in key_sources)
    return rows.join(keys, list(subject), "left_semi")


def _merge_retry_candidates(
    job: ModelJob, retried: DataFrame, offers: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Merge the retried rows with any new candidates, keeping the earliest per ``subject`` key."""
    retry_candidates = job.reoffer(retried)
    if offers is None:
        return scratch.keep(retry_candidates) if job.item else retry_candidates
    retry_keys = retried.select(*job.intake.subject)
    matched, unmatched = split_by_keys(
        offers.select(*retry_candidates.columns), retry_keys
    )
    return scratch.keep(
        job.intake.earliest(retry_candidates.unionByName(matched))
    ).unionByName(unmatched)


def resolve_keys(
    job: ModelJob,
    offers: DataFrame,
    warehouse: Warehouse,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return candidates with new keys, adding a surrogate id and parent ids or the missing parent.

    With ``scratch``, the parent lookups are materialized eagerly, so the result is cheap to reuse.
    """
    offers = _drop_superseded(job, offers, warehouse)
    children = job.itemised(offers)
    parents = _get_parents_to_join(job, children, warehouse)
    all_pending = job.parents and not warehouse.table(job.parents[0].table).has_files()
    rows = job.finish(
        resolve(children, parents) if all_pending else job.link(offers, parents)
    )
    with_ids = rows.withColumn(job.id_column, arrival_id(*job.intake.origin))
    resolved = with_ids.selectExpr(*job.routed_columns)
    table = warehouse.table(job.table)
    resolved = scratch.keep(resolved) if scratch and not all_pending else resolved
    if not table.has_files():
        return resolved
    key = job.view_names(job.table.key)
    # The key is either the candidate's natural key or the surrogate key of one of its parents.
    inputs = (resolved,) if scratch else (offers, *(parent.rows for parent in parents))
    key_source = next(df for df in inputs if key[0] in df.columns)
    stored = table.read_for(key_source.select(key[0]).toDF(job.table.key[0]))
    return filter_new_keys(
        resolved, stored.select(*job.table.key).toDF(*key), key, bool(scratch)
    )


def _get_parents_to_join(
    job: ModelJob, children: DataFrame, warehouse: Warehouse
) -> list[ParentTable]:
    """Return the parent lookups, emptying those after an empty parent, which no row can match."""
    parents, is_reachable = [], True
    for parent in job.parents:
        lookup = StoredModel(warehouse).parent(
            parent, children.filter(F.lit(is_reachable))
        )
        parents.append(lookup._replace(rows=lookup.rows.filter(F.lit(is_reachable))))
        is_reachable = is_reachable and warehouse.table(parent.table).has_files()
    return parents


def validate_and_append(
    job: ModelJob, resolved: DataFrame, warehouse: Warehouse, rereadable: bool = False
) -> None:
    """Append the rows, or raise if any violates a check, unique or foreign key constraint."""
    spec = job.table
    table = warehouse.table(job.table)
    rows = resolved.selectExpr(*job.view_names(job.content)).toDF(*job.content)

    def validate(df: DataFrame) -> None:
        enforce_constraints(
            spec.name, df, spec.rules, spec.key, {"id": table.read_for(df.select("id"))}
        )

    try:
        table.append(rows, validate, rereadable)
    except ConstraintError as error:
        if set(error.violations) != {"id_unique"}:
            raise
        table.append(
            rehash_ids(rows, find_id_collisions(rows, table.read()), spec.key), validate
        )


def note_used_offers(job: ModelJob, offers: DataFrame, warehouse: Warehouse) -> None:
    """Record the first candidate per ``subject`` key, for a job whose table has a different key.

    The time dimension needs this: a later version of an order must not add another timestamp.
    """
    append_new(warehouse.table(job.used_offers), offers)


def _drop_superseded(
    job: ModelJob, offers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Drop candidates whose ``subject`` key was used by another record; keep that record's replays."""
    if (
        job.used_offers is None
        or not (tracking_table := warehouse.table(job.used_offers)).has_files()
    ):
        return offers
    (subject,), (origin_column,) = job.intake.subject, job.intake.origin
    used_origins = tracking_table.read_for(offers.select(subject)).selectExpr(
        subject, f"{origin_column} AS used"
    )
    return offers.join(used_origins, subject, "left").filter(
        f"used IS NULL OR used = {origin_column}"
    )
