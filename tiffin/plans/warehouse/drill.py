"""Fault injection: fail a run between its data and cursor writes to show that a rerun recovers."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress

from tiffin.operators.batches import Position
from tiffin.plans.warehouse.load import load_warehouse
from tiffin.sources.feeds import Feeds
from tiffin.storage.cursors import Cursor
from tiffin.storage.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a crash during a run."""


class _FaultInjectingCursor(Cursor):
    def advance(self, position: Position, rows: int = 0) -> None:
        raise InjectedFailure(self.job)


class FaultInjectingWarehouse(Warehouse):
    """A view of a warehouse in which the given jobs fail just before saving their cursors."""

    def __init__(self, warehouse: Warehouse, failing_jobs: Collection[str]) -> None:
        super().__init__(warehouse.spark, warehouse.location.path)
        self._jobs = failing_jobs

    def cursor(self, job: str, start: Position) -> Cursor:
        if job in self._jobs:
            return _FaultInjectingCursor(self.location, job, start)
        return super().cursor(job, start)


def load_with_injected_failure(
    feeds: Feeds, warehouse: Warehouse, failing_jobs: Collection[str]
) -> None:
    """Run a load that aborts once ``failing_jobs`` have written data but not saved cursors."""
    with suppress(InjectedFailure):
        load_warehouse(feeds, FaultInjectingWarehouse(warehouse, failing_jobs))
