"""Load the model's tables incrementally.

All feeds are read and decoded concurrently. A job blocks on its parents only when it needs to look
up their surrogate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.concurrency import run_concurrently
from tiffin.functions.times import literal
from tiffin.operators.batches import BoundaryFinder, between, high_water_mark
from tiffin.operators.constraints import filter_invalid
from tiffin.operators.resolve import find_first_unmatched, resolve, with_load_state
from tiffin.plans.model import writer
from tiffin.plans.model.jobs import ALL_JOBS, ModelJob
from tiffin.plans.model.views import StoredModel
from tiffin.sources.feeds import Feeds
from tiffin.storage.cursors import Cursor, consume_batches
from tiffin.storage.scratch import Scratch, checkpoint
from tiffin.storage.warehouse import Warehouse


def load_model(
    feeds: Feeds,
    warehouse: Warehouse,
    jobs: Sequence[ModelJob] = ALL_JOBS,
    batch_size: int | None = None,
    find_boundary: BoundaryFinder = high_water_mark,
) -> StoredModel:
    """Incrementally load the given tables and all their ancestors from the feeds.

    Each job reads the rows after its cursor. Pending rows are retried even if there is no new data.
    """
    run = _LoadRun(warehouse, _with_ancestors(jobs))

    def load_group(group: Sequence[ModelJob]) -> None:
        feed = group[0].intake.feed
        cursors = [_get_cursor(job, warehouse) for job in group]
        load = partial(run.load_batch, group)
        if not consume_batches(
            cursors, feeds[feed], feed.cursor_column, load, batch_size, find_boundary
        ):
            run.add_offers(group, None)

    run.in_groups(
        lambda job: (job.intake, _get_cursor(job, warehouse).position), load_group
    )
    return StoredModel(warehouse)


def load_batches(
    batches: Feeds, warehouse: Warehouse, jobs: Sequence[ModelJob]
) -> None:
    """Load one batch per job. Parents must be listed first, and the caller tracks progress."""
    run = _LoadRun(warehouse, jobs)
    run.in_groups(
        lambda job: job.intake,
        lambda group: run.load_batch(group, batches[group[0].intake.feed]),
    )


def load_until_first_orphan(
    job: ModelJob, feeds: Feeds, warehouse: Warehouse
) -> DataFrame:
    """Load in strict arrival order, stopping at the first item with a missing parent.

    An item is a candidate row or, for products, a whole menu. Nothing is written to the pending
    table; the cursor stops before the orphan, so the next run retries it. Returns the items with
    their load ``state``, ``missing`` parent and ``rows_added`` count.
    """
    intake = job.intake
    cursor = _get_cursor(job, warehouse)
    source = feeds[intake.feed]
    cursor_column = intake.feed.cursor_column
    after = cursor.position
    watermark = high_water_mark(source, cursor_column, after)
    batch = between(
        source, cursor_column, after, watermark.position if watermark else None
    )
    decoded = intake.decode(batch)
    origin_column = intake.origin[0]
    items = resolved = checkpoint(
        writer.resolve_keys(job, intake.offers(decoded), warehouse)
    )
    if job.in_sequence:
        items = job.in_sequence(batch)
        parents = [
            StoredModel(warehouse).parent(parent, items) for parent in job.parents
        ]
        items = checkpoint(resolve(items, parents))
    first_orphan = find_first_unmatched(items, [cursor_column, origin_column])
    loaded = with_load_state(resolved, first_orphan).filter("state = 'loaded'")
    run_concurrently(
        warehouse.spark,
        [
            lambda: writer.validate_and_append(job, loaded, warehouse),
            lambda: intake.store_rejects(warehouse, decoded),
        ],
    )
    if first_orphan:
        watermark = high_water_mark(
            batch.filter(F.col(cursor_column) < literal(first_orphan[0])),
            cursor_column,
            after,
        )
    if watermark:
        cursor.advance(*watermark)
    added_counts = loaded.groupBy(origin_column).agg(F.count("*").alias("rows_added"))
    return (
        with_load_state(items, first_orphan)
        .join(added_counts, origin_column, "left")
        .fillna({"rows_added": 0})
    )


def _get_cursor(job: ModelJob, warehouse: Warehouse) -> Cursor:
    return warehouse.cursor(job.name, job.intake.feed.start)


def _needs_multiple_passes(job: ModelJob, warehouse: Warehouse) -> bool:
    """Return whether the batch is rescanned to prune a large table or to match pending rows."""
    is_large = any(
        warehouse.table(related_job.table).is_large()
        for related_job in (job, *job.parents)
    )
    return is_large or (bool(job.parents) and warehouse.table(job.pending).has_files())


def _with_ancestors(jobs: Iterable[ModelJob]) -> list[ModelJob]:
    lineage = (
        related_job
        for job in jobs
        for related_job in (*_with_ancestors(job.parents), job)
    )
    return list(dict.fromkeys(lineage))


class _LoadRun:
    """A single run of a set of jobs, grouped by shared input."""

    def __init__(self, warehouse: Warehouse, jobs: Sequence[ModelJob]) -> None:
        self._warehouse = warehouse
        self._finished: dict[ModelJob, Future[None]] = {job: Future() for job in jobs}

    def in_groups(
        self,
        group_key: Callable[[ModelJob], Hashable],
        process_group: Callable[[Sequence[ModelJob]], None],
    ) -> None:
        """Process all groups concurrently. A failure propagates to the jobs that depend on it."""
        groups: dict[Hashable, list[ModelJob]] = {}
        for job in self._finished:
            groups.setdefault(group_key(job), []).append(job)

        def process_and_notify(group: Sequence[ModelJob]) -> None:
            try:
                process_group(group)
            except BaseException as error:
                for job in group:
                    self._finished[job].set_exception(error)
                raise
            for job in group:
                self._finished[job].set_result(None)

        run_concurrently(
            self._warehouse.spark,
            [partial(process_and_notify, g) for g in groups.values()],
        )

    def load_batch(self, group: Sequence[ModelJob], batch: DataFrame) -> None:
        """Load a batch of the group's feed, splitting it into new, pending and rejected rows."""
        intake = group[0].intake
        warehouse = self._warehouse
        with Scratch(warehouse.spark) as scratch:
            decoded = intake.decode(batch)
            if intake.parses_json:
                decoded = scratch.keep(decoded)
            invalid = (
                scratch.keep(filter_invalid(decoded))
                if intake.consults_faults
                else filter_invalid(decoded)
            )

            def load_candidates() -> None:
                candidates = intake.offers(decoded, invalid)
                tracking_jobs = [job for job in group if job.used_offers]
                is_reused = (
                    len(group) > 1
                    or tracking_jobs
                    or _needs_multiple_passes(group[0], warehouse)
                )
                if is_reused and not intake.picks_by_filter:
                    candidates = scratch.keep(candidates)
                tracking_tasks = [
                    partial(writer.note_used_offers, job, candidates, warehouse)
                    for job in tracking_jobs
                ]
                run_concurrently(
                    warehouse.spark,
                    [partial(self.add_offers, group, candidates), *tracking_tasks],
                )

            write_rejects = partial(intake.store_rejects, warehouse, invalid)
            run_concurrently(warehouse.spark, [load_candidates, write_rejects])

    def add_offers(
        self, group: Sequence[ModelJob], candidates: DataFrame | None
    ) -> None:
        for job in group:
            for parent in job.parents:
                if parent in self._finished and parent not in group:
                    self._finished[parent].result()
            writer.add_offers(job, candidates, self._warehouse)
