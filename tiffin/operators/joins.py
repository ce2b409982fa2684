"""Joins optimised for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import literal
from tiffin.storage.scratch import checkpoint

# Maximum number of keys to push down as an IN list, which lets the scan skip files and pages.
MAX_LISTED_KEYS = 5_000
# Maximum number of keys to broadcast as 8-byte hashes (about 64 MB as a hash table).
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of narrow rows (a key and a few numeric columns) to broadcast in full.
MAX_BROADCAST_ROWS = 200_000
# Up to this row count, a full shuffle is faster than identifying which rows need shuffling.
FEW_ROWS = 50_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, allowing skewed keys to be split.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. It only splits when both sides come directly from a shuffle and
    no later step relies on the join's partitioning, so aggregating on the same key before or after
    the join would prevent it. Adding one bit of the key's hash to the join key gives the join its
    own partitioning; the full hash would add 8 incompressible bytes to every row.
    """
    key_hash = f"xxhash64({', '.join(key)}) & 1 AS _hash"
    left = rows.selectExpr("*", key_hash)
    right = lookup.selectExpr("*", key_hash)
    return left.join(right, [*key, "_hash"], how).drop("_hash")


def broadcast_if_few_rows(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row ``count`` is within the threshold.

    AQE would make the same choice, but only after shuffling the other side.
    """
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows of ``target`` that cannot match the single-column ``keys``, without a shuffle.

    A small key set is pushed down as an IN list. For larger sets, the min/max range is pushed down
    and the key hashes are broadcast as an additional filter if they fit. False positives may
    remain, so the caller must still perform the actual join.
    """
    (column,) = keys.columns
    keys = keys.dropna()
    # The count only selects the filter strategy, so an exact count is not worth a shuffle.
    stats = F.approx_count_distinct(column), F.min(column), F.max(column)
    count, low, high = keys.agg(*stats).first()
    in_range = target.filter(F.col(column).between(literal(low), literal(high)))
    if count > MAX_BROADCAST_KEYS:
        return in_range
    if count <= MAX_LISTED_KEYS:
        key_literals = [literal(key) for (key,) in keys.distinct().collect()]
        return target.filter(F.col(column).isin(key_literals))
    hashes = F.broadcast(keys.select(F.xxhash64(column).alias("_wanted")).distinct())
    return in_range.join(hashes, F.xxhash64(column) == F.col("_wanted"), "left_semi")


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` is large enough to justify extra passes that avoid a shuffle.

    ``rows`` must be cheap to re-read. ``take`` stops as soon as it finds a row, whereas ``count``
    and ``isEmpty`` read every partition.
    """
    return bool(rows.select().offset(FEW_ROWS).take(1))


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``keys`` and those that cannot, without a shuffle.

    Rows with equal keys, including nulls, stay together. If ``rows`` is small or there are too many
    key hashes to broadcast, all rows are in the first DataFrame. ``rows`` is read multiple times.
    """
    return _split_by_key_hashes(rows, keys) if is_large(rows) else (rows, rows.limit(0))


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join where few rows match, shuffling only those rows.

    ``lookup`` must be narrow. If it can be broadcast in full, one pass over ``rows`` is enough.
    """
    if not is_large(rows):
        return rows.join(lookup, list(key), how)
    lookup = checkpoint(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(key), how)
    candidates, unmatched = _split_by_key_hashes(rows, lookup.select(*key))
    return candidates.join(lookup, list(key), how).unionByName(
        unmatched, allowMissingColumns=True
    )


def _split_by_key_hashes(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    hashes = checkpoint(keys.select(key_hash.alias("_wanted")).distinct())
    if hashes.count() > MAX_BROADCAST_KEYS:
        return rows, rows.limit(0)
    hashes = F.broadcast(hashes)
    join_condition = key_hash == F.col("_wanted")
    return rows.join(hashes, join_condition, "left_semi"), rows.join(
        hashes, join_condition, "left_anti"
    )
