"""Persistent cursors that track the progress of incremental jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.operators.batches import BoundaryFinder, Position, between, high_water_mark
from tiffin.storage.files import Location, StateFile

log = logging.getLogger(__name__)


class Cursor:
    """Tracks a job's last loaded id or timestamp and its cumulative row count."""

    def __init__(self, warehouse: Location, job: str, start: Position) -> None:
        self.job = job
        self._state = StateFile(warehouse / "cursors" / job)
        self._start = start

    @property
    def position(self) -> Position:
        state = self._state.read()[1]
        if "last_loaded_ts" in state:
            return datetime.fromisoformat(state["last_loaded_ts"])
        return state.get("last_loaded_id", self._start)

    @property
    def rows_read(self) -> int:
        return self._state.read()[1].get("rows_read", 0)

    def advance(self, position: Position, rows: int = 0) -> None:
        """Save a new position; call after its data is written. A cursor never moves backwards."""
        revision, state = self._state.read()
        if position <= self.position:
            return
        if isinstance(position, datetime):
            watermark = {"last_loaded_ts": position.isoformat(sep=" ")}
        else:
            watermark = {"last_loaded_id": position}
        self._state.write(
            revision + 1, {**watermark, "rows_read": state.get("rows_read", 0) + rows}
        )


def consume_batches(
    cursors: Sequence[Cursor],
    source: DataFrame,
    cursor_column: str,
    load_batch: Callable[[DataFrame], object],
    batch_size: int | None = None,
    find_boundary: BoundaryFinder = high_water_mark,
) -> int:
    """Pass all rows after the earliest cursor to ``load_batch`` and return the row count.

    Each batch has a fixed upper bound, so rows that arrive during a load go into the next batch.
    The cursors advance together after each batch. A failure before they are saved replays the
    batch, so ``load_batch`` must be idempotent. Without ``batch_size`` the whole backlog is one
    batch.
    """
    lower_bound = min(cursor.position for cursor in cursors)
    total_rows = 0
    while boundary := find_boundary(source, cursor_column, lower_bound, batch_size):
        load_batch(between(source, cursor_column, lower_bound, boundary.position))
        for cursor in cursors:
            cursor.advance(boundary.position, boundary.rows)
            log.info(
                "%s read %d rows, up to %s",
                cursor.job,
                boundary.rows,
                boundary.position,
            )
        lower_bound = boundary.position
        total_rows = total_rows + boundary.rows
        if batch_size is None:
            break
    return total_rows
