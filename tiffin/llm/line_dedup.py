"""Remove lines duplicated across many documents, sorting only line hashes and never the text.

Line hashes are range-partitioned with a secondary sort by document and position. Each task streams
through its partition, keeps the first occurrence of a line and emits the duplicates, which are
aggregated into a run-length encoded keep bitmap per document.

The partition key includes both hash *and* document to avoid skew: a line found in a third of the
corpus is spread over a third of the tasks. When a run of equal hashes touches a partition boundary,
only its first few documents cannot be resolved locally; a small second pass handles those with the
same logic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import run_start_mask, iter_chunks
from tiffin.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    with_lookup_columns,
)
from tiffin.storage.scratch import checkpoint

_LINE_SCHEMA = "high long, low long, doc_id long, text_hash long, position int"
_CANDIDATE_SCHEMA = f"{_LINE_SCHEMA}, settled boolean"


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at
    least ``min_length`` code points that appears in at least ``min_documents`` documents is kept
    only in the one with the largest id, or the smallest if ``newest_first`` is false. Unless
    ``keep_repeats`` is set, only its first occurrence in that document is kept.
    """

    min_length: int = 40
    min_documents: int = 5
    newest_first: bool = True
    keep_repeats: bool = True


def dedup_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), counts: bool = False
) -> DataFrame:
    """Remove duplicate lines from ``docs``; see ``build_keep_bitmaps`` and ``apply_bitmaps``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule), counts)


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_runs`` for each document with lines to drop.

    ``keep_runs`` holds the lengths of alternating runs of kept and dropped lines, kept first; lines
    beyond the last run are kept. ``text_hash`` identifies the text the bitmap was built from.

    Texts of any length are split on line feeds; null or empty text counts as one empty line. Rows
    with the same id count as one document, and rows with a null id are ignored. Empty input
    produces an empty result.
    """
    valid_docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    texts = valid_docs.withColumn("text_hash", F.xxhash64("text"))
    # Range partitioning samples its input in an extra pass; checkpoint to avoid rereading the text.
    lines = checkpoint(
        texts.mapInArrow(partial(_hash_lines, rule.min_length), _LINE_SCHEMA)
    )
    sort_keys = [
        "high",
        "low",
        F.desc("doc_id") if rule.newest_first else F.asc("doc_id"),
    ]

    def scan_partitions(partitioned: DataFrame, whole_runs: bool) -> DataFrame:
        sorted_lines = partitioned.sortWithinPartitions(*sort_keys, "position")
        return sorted_lines.mapInArrow(
            partial(_find_duplicate_candidates, rule, whole_runs), _CANDIDATE_SCHEMA
        )

    candidates = checkpoint(
        scan_partitions(lines.repartitionByRange(*sort_keys), whole_runs=False)
    )
    boundary_lines = (
        candidates.filter("NOT settled").drop("settled").repartition("high", "low")
    )
    duplicates = candidates.filter("settled").unionByName(
        scan_partitions(boundary_lines, whole_runs=True)
    )
    positions_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("position").alias("at")
    )
    keep_runs = _run_lengths(F.col("at")).alias("keep_runs")
    return checkpoint(positions_by_doc.select("doc_id", "text_hash", keep_runs))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Remove dropped lines from ``text``, preserving all rows of ``docs``; null text stays null.

    If ``counts`` is set, add or overwrite ``n_lines`` (the original line count) and ``n_dropped``.
    """

    def build_columns(bitmap: Column) -> dict[str, Column]:
        text = F.col("text")
        lines = F.split(F.coalesce(text, F.lit("")), "\n")
        runs = F.transform(
            bitmap["keep_runs"], lambda length, i: F.array_repeat(i % 2 == 0, length)
        )
        keep_mask = F.flatten(runs)
        masked_lines = F.zip_with(
            lines, keep_mask, lambda line, keep: F.when(keep.isNull() | keep, line)
        )
        needs_rewrite = bitmap.isNotNull() & text.isNotNull()
        result = {
            "text": F.when(needs_rewrite, F.concat_ws("\n", masked_lines)).otherwise(
                text
            )
        }
        if counts:
            n_dropped = F.coalesce(
                F.array_size(F.array_remove(keep_mask, True)), F.lit(0)
            )
            result |= {
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": n_dropped.cast("long"),
            }
        return result

    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    bitmaps = broadcast_if_small(bitmaps, 4 * F.size("keep_runs"))
    return with_lookup_columns(docs, bitmaps, join_keys, build_columns)


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 128-bit hash, document and position of each line whose key meets ``min_length``."""
    for chunk in iter_chunks(batches):
        digests, row_indices, positions = [], [], []
        for row_index, text in enumerate(
            chunk["text"].cast(pa.large_binary()).to_pylist()
        ):
            # On bytes, lower() and strip() only affect ASCII characters.
            for position, line in enumerate((text or b"").lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= min_length
                    and len(key.decode(errors="replace")) >= min_length
                ):
                    digests.append(xxhash.xxh3_128_digest(key))
                    row_indices.append(row_index)
                    positions.append(position)
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        doc_keys = chunk.select(["doc_id", "text_hash"]).take(
            pa.array(row_indices, pa.int32())
        )
        columns = [high, low, *doc_keys.columns, pa.array(positions, pa.int32())]
        yield pa.record_batch(
            columns, ["high", "low", "doc_id", "text_hash", "position"]
        )


def _find_duplicate_candidates(
    rule: LineDedupRule, whole_runs: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines, yielding confirmed duplicates (``settled``) and unresolved boundary lines.

    Only the head of the current run, its first ``min_documents`` documents, is buffered in memory.
    """
    buffered = None
    at_partition_start = not whole_runs
    for batch in filter(len, batches):
        lines = batch if buffered is None else pa.concat_batches([buffered, batch])
        run_ids, in_head, is_duplicate = _flag_duplicates(rule, lines)
        is_deferred = in_head & (run_ids == run_ids[-1])
        is_unresolved = in_head & ~is_deferred & (run_ids == 0) & at_partition_start
        yield lines.append_column("settled", pa.array(~is_unresolved)).filter(
            is_unresolved | (is_duplicate & ~is_deferred)
        )
        buffered = lines.filter(is_deferred)
        at_partition_start = at_partition_start and run_ids[-1] == 0
    if buffered is not None:
        final_batch = (
            buffered.filter(_flag_duplicates(rule, buffered)[2])
            if whole_runs
            else buffered
        )
        yield final_batch.append_column(
            "settled", pa.repeat(whole_runs, len(final_batch))
        )


def _flag_duplicates(
    rule: LineDedupRule, lines: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run ids, a head-of-run mask and a duplicate mask for sorted lines."""
    high, low, doc_id, _, position = (column.to_numpy() for column in lines.columns)
    is_new_run = run_start_mask(high, low)
    is_new_doc = run_start_mask(high, low, doc_id)
    run_ids = np.cumsum(is_new_run) - 1
    run_starts = np.flatnonzero(is_new_run)

    def rank_in_run(is_new: np.ndarray) -> np.ndarray:
        running_count = np.cumsum(is_new)
        return running_count - running_count[run_starts][run_ids]

    doc_rank = rank_in_run(is_new_doc)
    occurrence_rank = (
        doc_rank
        if rule.keep_repeats
        else rank_in_run(is_new_doc | run_start_mask(position))
    )
    meets_threshold = (
        np.maximum.reduceat(doc_rank, run_starts)[run_ids] + 1 >= rule.min_documents
    )
    return (
        run_ids,
        doc_rank < max(rule.min_documents, 1),
        meets_threshold & (occurrence_rank > 0),
    )


def _run_lengths(dropped: Column) -> Column:
    """Encode a set of dropped positions as alternating lengths of kept and dropped runs."""
    shifted = F.transform(dropped, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(F.array_except(dropped, shifted), F.array_except(shifted, dropped))
    )
    return F.array_compact(
        F.zip_with(
            boundaries, F.array_prepend(boundaries, 0), lambda end, start: end - start
        )
    )
