"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Spread even small inputs across multiple partitions and Arrow batches.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}
# Column names the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "digest entity found high key kind label match mention node position root score statistics "
    "text_hash unwanted"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words; different seeds produce non-overlapping word sequences."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(n_words))


def mutate_text(text: str, fraction: float, seed: int) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with random tokens."""
    rng = random.Random(seed)
    words = (
        f"x{rng.random()}" if rng.random() < fraction else word for word in text.split()
    )
    return " ".join(words)
