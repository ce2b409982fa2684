"""Top-N selection and deduplication per key, using an explicit sort order.

Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, so each task
sends only its top rows, even for a key with a billion rows. Unlike ``max_by`` over a struct, this
also allows unused columns to be pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import split_by_keys


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row for each key. Rows tied on ``order_by`` must be interchangeable."""
    return top_n_per_key(rows, key, order_by, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Rows tied on ``order_by`` must be interchangeable."""
    return first_per_key(rows, key, [F.desc(column) for column in order_by])


def deduplicate_sparse(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`first_per_key` to wide rows with few duplicates, shuffling only duplicates."""
    duplicate_keys = (
        rows.groupBy(*key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    candidates, unique_rows = split_by_keys(rows, duplicate_keys.select(*key))
    return first_per_key(candidates, key, order_by).unionByName(unique_rows)
