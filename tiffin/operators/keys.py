"""Generate surrogate keys without a counter or a shuffle.

A row's id is the arrival sequence number of the source row that introduced it. Ids therefore do not
depend on how the input is split into runs, and they increase over time, so id ranges can prune
scans. A 64-bit hash of the natural key would allow no pruning and collide across billions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.constraints import find_duplicate_keys

_POSITION_BITS = 16


def arrival_id(source_id_col: str, position_col: str | None = None) -> Column:
    """Return the surrogate key for a source row, or for one of its nested items.

    Item ids can only collide if a row has more than 65,536 items or sequence numbers exceed 48
    bits; :func:`rehash_ids` resolves such collisions.
    """
    if position_col is None:
        return F.col(source_id_col)
    return F.shiftleft(source_id_col, _POSITION_BITS).bitwiseXOR(F.col(position_col))


def find_id_collisions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``id`` values that incoming rows share with each other or with existing rows."""
    ids = incoming.select("id")
    overlapping_ids = existing.select("id").join(ids, "id", "left_semi")
    return find_duplicate_keys(ids.union(overlapping_ids), ["id"]).select("id")


def rehash_ids(
    incoming: DataFrame, collisions: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Replace each colliding id with a hash of the row's natural key."""
    flagged = incoming.join(collisions.withColumn("_clash", F.lit(True)), "id", "left")
    resolved_id = F.when(F.col("_clash"), F.xxhash64(*natural_key)).otherwise(
        F.col("id")
    )
    return flagged.withColumn("id", resolved_id).drop("_clash")
