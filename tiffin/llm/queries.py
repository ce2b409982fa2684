"""Queries that run each corpus operator with production settings on a full source table."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    pii,
    pivot_search,
    quality,
    url_filter,
    warc,
)
from tiffin.llm.frames import read_table
from tiffin.llm.near_dedup import NearDuplicateDetector
from tiffin.llm.text_statistics import compute_text_statistics
from tiffin.storage.scratch import checkpoint, new_shared_location

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Spark config key for the surrogate secret. The default is public: use it for trial runs only.
SECRET_SETTING = "spark.tiffin.surrogates.secret"
TRIAL_SECRET = "trial"
# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines shared by too many documents; return line counts and a digest per document."""
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, source, "documents"), counts=True
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives in shared storage and return the records read back."""
    folder = new_shared_location(spark, "archives").path
    warc.write_archives(read_table(spark, source, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False).stored().records
    return warc.resolve_revisits(records).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, source, "embeddings")
    finite = embeddings.filter(pivot_search.all_finite(F.col("embedding")))
    quantised = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = finite.select("vec_id", quantised.alias("vector"))
    return pivot_search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5).drop(
        "n_scored"
    )


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the PII types found."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, spark.conf.get(SECRET_SETTING, TRIAL_SECRET))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking at 80% word-bigram similarity."""
    return NearDuplicateDetector(shingle_words=2).components(
        read_table(spark, source, "documents")
    )


@cache
def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, source, "documents"), vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr("sha2(array_join(cast(token_ids AS array<string>), ','), 256)").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the crawl policy, falling back to the link graph."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, source, "pages"), rules)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the data from profile fitting."""
    docs = read_table(spark, source, "documents")
    held_out = _fold_id(4) == 2
    predictions = language_id.identify_languages(
        docs, language_id.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best-matching item."""
    items = decontamination.split_items(read_table(spark, source, "benchmark"))
    return decontamination.flag_documents(read_table(spark, source, "documents"), items)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    held_out = _fold_id(5) == 0
    statistics = checkpoint(
        compute_text_statistics(read_table(spark, source, "documents"))
    )
    labels = read_table(spark, source, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = quality.score(
        statistics, quality.fit(statistics, labels.filter(~held_out)), 0.3
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
