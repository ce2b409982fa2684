"""Corpus preprocessing pipeline: language ID, line dedup, near dedup, decontamination and BPE.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. Results
are written to shared storage as Parquet, so losing an executor does not recompute earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import bpe, decontamination, language_id, line_dedup
from tiffin.llm.frames import read_table
from tiffin.llm.near_dedup import NearDuplicateDetector
from tiffin.llm.queries import vocabulary
from tiffin.storage.scratch import new_shared_location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts that are null, empty or contain no letters are dropped. Documents without a ``lang`` are
    classified as usual, but if no document is labelled there are no profiles and all are dropped.
    """
    return language_id.keep_identified(docs, language_id.fit_profiles(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and recompute ``n_chars``.

    Documents whose resulting text is null or blank are dropped.
    """
    deduped_df = line_dedup.dedup_lines(docs)
    n_chars = F.length("text").cast("long")
    return deduped_df.filter(F.col("text").rlike(r"\S")).withColumn("n_chars", n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles have at least 80% Jaccard similarity.
    Null and empty texts are not clustered and are always kept.
    """
    return NearDuplicateDetector().keep_first(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; keep null and empty texts."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return decontamination.decontaminate(docs, items)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and decoded-text SHA-256. Null texts yield no tokens."""
    decoded = bpe.round_trip(docs, vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select("doc_id", n_tokens, "token_ids", digest)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    In every stage, texts are processed without truncation, duplicate rows are kept or dropped
    together, extra columns pass through (until the last stage), and empty input gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_shared_location(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = (staging_dir / name).path
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
