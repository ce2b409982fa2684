"""DataFrame helpers that join narrow results to wide rows, shuffling text only when unavoidable."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast size limit. Larger DataFrames fall back to a shuffle join.
MAX_BROADCAST_BYTES = 16 << 20
# Estimated size of a hash table row holding a key and a few numeric values.
_ROW_BYTES = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def broadcast_if_small(
    checkpointed_df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its estimated size is within the limit."""
    estimated_bytes = checkpointed_df.agg(
        F.sum(F.lit(_ROW_BYTES).cast("long") + payload_bytes)
    ).first()[0]
    return (
        F.broadcast(checkpointed_df)
        if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
        else checkpointed_df
    )


def exclude_documents(docs_df: DataFrame, checkpointed_ids_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``checkpointed_ids_df``, preserving all columns."""
    excluded_df = broadcast_if_small(
        checkpointed_ids_df.select(F.col("doc_id").alias("unwanted"))
    )
    return docs_df.join(
        excluded_df, docs_df["doc_id"] == excluded_df["unwanted"], "left_anti"
    )


def with_lookup_columns(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace columns on ``rows`` using a left join to ``lookup_df``.

    ``columns`` receives the matching lookup row as a struct (null if unmatched) and returns the
    columns to set. ``join_keys`` maps the unique key columns of ``lookup_df`` to expressions over
    ``rows``. Packing the lookup columns into a struct prevents name collisions with ``rows``.
    """
    struct_name = "match"
    while struct_name in map(str.lower, rows.columns):
        struct_name += "_"
    match = F.col(struct_name)
    packed_df = lookup_df.select(F.struct("*").alias(struct_name))
    joined_df = rows.join(
        packed_df, [match[key] == value for key, value in join_keys.items()], "left"
    )
    return joined_df.withColumns(dict(columns(match))).drop(struct_name)
