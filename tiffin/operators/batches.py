"""Read a source incrementally in batches, using an id or timestamp cursor."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal

Position = int | datetime

# Maximum number of cursor values to sort in one task; larger inputs are first narrowed by histogram.
MAX_SORTED_VALUES = 200_000
_HISTOGRAM_BINS = 4096


class BatchBoundary(NamedTuple):
    """The end position and row count of a batch."""

    position: Position
    rows: int


# Same contract as ``high_water_mark``. Jobs that read the same source concurrently can share one.
BoundaryFinder = Callable[[DataFrame, str, Position, int | None], BatchBoundary | None]


def filter_after_cursor(rows: DataFrame, column: str, after: Position) -> DataFrame:
    """Return the rows strictly after the cursor. The predicate is pushed down to the source."""
    return rows.filter(F.col(column) > literal(after))


def between(
    rows: DataFrame, column: str, after: Position, up_to: Position | None
) -> DataFrame:
    """Return the rows in the range ``(after, up_to]``, or no rows if ``up_to`` is ``None``."""
    return filter_after_cursor(rows, column, after).filter(
        F.col(column) <= literal(up_to)
    )


def get_next_batch(
    rows: DataFrame, column: str, after: Position, limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows after the cursor, including ties with the last row.

    Splitting tied rows would lose data, because the next batch starts strictly after this one.
    Only the cursor column is read to find the boundary.
    """
    backlog = filter_after_cursor(rows, column, after)
    if limit is None:
        return backlog
    if limit < 1:
        raise ValueError(f"A batch must hold at least one row, not {limit}")
    return between(
        rows, column, after, _nth_smallest(backlog.select(column).toDF("value"), limit)
    )


def get_next_distinct_values(
    rows: DataFrame, column: str, after: Position, limit: int
) -> DataFrame:
    """Return the ``limit`` smallest distinct values after the cursor.

    Deduplicates only as much of the backlog as is needed to find them.
    """
    batch_size = limit
    while True:
        batch_size *= 4
        values = get_next_batch(rows, column, after, batch_size).select(column)
        row_count, distinct_count = values.agg(
            F.count("*"), F.count_distinct(column)
        ).first()
        if distinct_count >= limit or row_count < batch_size:
            return values.distinct().orderBy(column).limit(limit)


def high_water_mark(
    rows: DataFrame, column: str, after: Position, limit: int | None = None
) -> BatchBoundary | None:
    """Return the next batch's end position and row count, or ``None`` if there are no new rows."""
    boundary = BatchBoundary(
        *get_next_batch(rows, column, after, limit)
        .agg(F.max(column), F.count("*"))
        .first()
    )
    return boundary if boundary.rows else None


def _nth_smallest(values: DataFrame, n: int) -> Position | None:
    """Return the ``n``-th smallest ``value``, or the maximum if there are fewer than ``n`` rows.

    A plain top-``n`` would send ``n`` values from every task to a single task. Instead, each pass
    finds the histogram bin that contains the result, and the next pass scans only that range.
    """
    value = F.col("value")
    stats = (F.min("value"), F.max("value"), F.count("*"))
    low, high, count = values.agg(*stats).first()
    while n < count and low != high:
        values = values.filter(value.between(literal(low), literal(high)))
        if count <= MAX_SORTED_VALUES:
            return values.orderBy(value).limit(n).agg(F.max(value)).first()[0]
        offset = (value - literal(low)).cast("decimal(25,6)")
        width = (literal(high) - literal(low)).cast("decimal(25,6)")
        bins = values.groupBy(F.floor(offset / width * _HISTOGRAM_BINS)).agg(*stats)
        for _, low, high, count in sorted(bins.collect()):
            if n <= count:
                break
            n -= count
    return high
