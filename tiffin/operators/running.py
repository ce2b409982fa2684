"""Running aggregates, gapless sequence numbers and as-of joins over groups of any size.

A plain window sorts each group in a single task. Here, rows are range-partitioned into blocks of
roughly equal size, so a large group spans many blocks. Each block is scanned independently and
then combined with the carry-over from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tiffin.operators.rows import union_all
from tiffin.storage.scratch import checkpoint


class RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = RunningAggregate(F.max, F.greatest)
MIN = RunningAggregate(F.min, F.least)


def _preceding_rows_window(
    by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    agg: RunningAggregate,
    value_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the aggregate of ``value_col`` over the group's preceding rows.

    The result is null for each group's first row. ``order_by`` must be unique within a group, and
    the ``by`` columns must not be null.
    """
    range_partitioned = rows.repartitionByRange(*by, *order_by)
    blocks = checkpoint(range_partitioned.withColumn("_block", F.spark_partition_id()))
    block_key = [*by, "_block"]
    totals = blocks.groupBy(*block_key).agg(agg.aggregate(value_col).alias("_total"))
    # This window processes one row per group and block, regardless of group size.
    carry_expr = (
        agg.aggregate("_total")
        .over(_preceding_rows_window(by, ["_block"]))
        .alias("_carried")
    )
    # Only a block's first group can start in an earlier block, so each block has at most one carry.
    carries = F.broadcast(
        totals.select(*block_key, carry_expr).filter("_carried IS NOT NULL")
    )
    # Hash partitioning would assign several blocks to some tasks and none to others.
    repartitioned = blocks.repartitionById(
        max(blocks.rdd.getNumPartitions(), 1), "_block"
    )
    partials = repartitioned.withColumn(
        output_col,
        agg.aggregate(value_col).over(_preceding_rows_window(block_key, order_by)),
    )
    combined = agg.combine(F.col("_carried"), F.col(output_col)).alias(output_col)
    return partials.join(carries, block_key, "left").select(*rows.columns, combined)


def assign_sequence_numbers(
    rows: DataFrame, output_col: str, order_by: Sequence[Column | str], after: int = 0
) -> tuple[DataFrame, int]:
    """Number the rows from ``after + 1`` without gaps; also return the last number assigned.

    ``order_by`` must be unique across all rows. Requires one shuffle and one count per block.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_block": F.spark_partition_id(),
        "_stamp": F.monotonically_increasing_id(),
    }
    blocks = checkpoint(sorted_rows.withColumns(id_cols))
    block_stats = blocks.groupBy("_block").agg(F.min("_stamp"), F.count("*")).collect()
    offsets = [0] * (max((block for block, _, _ in block_stats), default=0) + 1)
    for block, first_id, row_count in sorted(block_stats):
        offsets[block] = after + 1 - first_id
        after += row_count
    sequence_number = F.expr(
        f"_stamp + array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    )
    return blocks.select(*rows.columns, sequence_number.alias(output_col)), after


def with_as_of_version(
    rows: DataFrame,
    as_of_col: str,
    unique_key: Sequence[str],
    versions: DataFrame,
    valid_from_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the group's latest ``valid_from_col`` at or before ``as_of_col`` (an as-of join).

    Versions and rows are unioned into one timeline, so no row is compared with more than one
    version. The ``unique_key`` columns must uniquely identify each row.
    """
    timeline = union_all(
        [
            rows.selectExpr("*", f"{as_of_col} AS _at", "true AS _is_row"),
            versions.selectExpr(
                *by, valid_from_col, f"{valid_from_col} AS _at", "false AS _is_row"
            ),
        ]
    )
    matched = with_preceding_aggregate(
        timeline, "_since", MAX, valid_from_col, ["_at", "_is_row", *unique_key], by
    )
    return matched.filter("_is_row").select(
        *rows.columns, F.col("_since").alias(valid_from_col)
    )
