"""Find training documents that contain benchmark items.

Items are split into overlapping segments, including across the question/answer boundary, and stored
in a BM25 index of word n-grams. Each document is run as a query. The threshold is a lower bound on
the score of any true match, so retrieval has no false negatives. Candidates are then verified by
their question and answer overlap with the document. The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import TokenizedTexts, iter_chunks, hash_ngrams, flatten_texts
from tiffin.llm.bm25 import Bm25Index
from tiffin.llm.frames import select_id_and_text, exclude_documents
from tiffin.storage.scratch import checkpoint

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
# Question/answer splits in priority order: at a marker, after the last "?", at the last sentence.
_ITEM_PATTERNS = (
    r"(?s)^(.+)\s(?:Answer|A):(.*)$",
    r"(?s)^(.+\?)\s+(\S.*)$",
    r"(?s)^(.+[.!])\s+(\S.*)$",
)
# Separators allowed between the question and answer in a verbatim copy.
_ANSWER_MARKERS = ("", "Answer:", "A:")
# Characters from scripts without spaces between words; the last two are kana prolonged sound marks.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}\x{30FC}\x{FF70}]"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching an item to a document, using words from ``tokenize_for_search``.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``gram_words`` that also occur in the document. The parts that reach ``min_overlap`` must match
    at least ``min_words`` in total, because shorter phrases such as a bare answer occur by chance.

    Regardless of overlap, ``run_words`` consecutive words from an item also count as a match, even
    if they span the question/answer boundary.

    An item shorter than ``min_words`` must appear in full: the question, then the answer, with a
    gap no longer than the question. An item with only one part, shorter than ``gram_words``, is
    treated as a common phrase and matches only if it is the entire document.

    Segments of up to ``segment_words`` n-grams are retrieved when their normalised score reaches
    ``min_bm25``, which is lowered if a true match could score less. Neither setting changes what
    counts as contamination.
    """

    min_bm25: float = 0.6
    min_overlap: float = 0.5
    min_words: int = 8
    gram_words: int = 5
    segment_words: int = 32
    run_words: int = 13


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer follows "Answer:" or "A:", or else the last question mark. Failing both, the item is
    treated as a completion task whose answer is the last sentence. A single sentence has no answer.
    """
    text = F.col("text")

    def extract_group(group: int) -> Column:
        candidates = (
            F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))
            for pattern in _ITEM_PATTERNS
        )
        return F.coalesce(*candidates)

    question = F.coalesce(extract_group(1), text).alias("question")
    return benchmark_df.select("item_id", question, extract_group(2).alias("answer"))


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``bm25`` and both overlaps for each document/item match.

    ``items_df`` must have ``item_id``, ``question`` and ``answer`` columns. Each index covers about
    ``index_bytes`` of items. Larger benchmarks are sharded, at the cost of one corpus scan per shard.

    Null and empty texts never match, and long texts are not truncated. A null question or answer
    has a null overlap. The overlap threshold is inclusive. Null IDs pass through. Duplicate
    documents are reported separately, while items are deduplicated. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    items_df = items_df.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "question", "answer"))
    num_shards = ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 1) / index_bytes)
    match_dfs = []
    for shard in range(num_shards):
        shard_df = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_shards)) == shard
        )
        scan = _BenchmarkIndex(shard_df.orderBy(*items_df.columns).toArrow(), rule).scan
        match_dfs.append(
            checkpoint(
                select_id_and_text(docs_df).mapInArrow(
                    scan, from_arrow_schema(_MATCH_SCHEMA)
                )
            )
        )
    return reduce(DataFrame.union, match_dfs)


def flag_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and best match, if any."""
    match = F.struct("question_overlap", "answer_overlap", "bm25", "item_id")
    matches_by_doc = find_contamination(docs_df, items_df, rule).groupBy("doc_id")
    best_matches_df = matches_by_doc.agg(
        F.count_distinct("item_id").alias("n_items"), F.max(match).alias("best")
    )
    return (
        docs_df.select("doc_id")
        .join(best_matches_df, "doc_id", "left")
        .withColumns(
            {"contaminated": F.isnotnull("best"), "n_items": F.zeroifnull("n_items")}
        )
        .select("doc_id", "contaminated", "n_items", "best.*")
    )


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents containing a benchmark item, preserving all columns and rows with null IDs."""
    return exclude_documents(docs_df, find_contamination(docs_df, items_df, rule))


def tokenize_for_search(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, or single characters in unspaced scripts."""
    spaced_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    data, offsets = flatten_texts(spaced_texts)
    in_word = (data - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    in_word[non_ascii] = np.strings.isalnum(characters)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return TokenizedTexts.find(data, offsets, in_word)


class _BenchmarkIndex:
    """A shard of benchmark items and its BM25 index, serialised to each task."""

    def __init__(self, items: pa.Table, rule: ContaminationRule) -> None:
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        self.parts = [
            tokenize_for_search(items[name].combine_chunks())
            for name in ("question", "answer")
        ]
        self.markers = [
            tokenize_for_search(pa.array([marker])).hashes for marker in _ANSWER_MARKERS
        ]
        self.width = min(rule.gram_words, rule.run_words)
        self.item_of, self.widths, entries = [], set(), []
        for item_index in range(len(items)):
            for words in self._stretches(*(part.of(item_index) for part in self.parts)):
                if width := min(self.width, len(words)):
                    ngrams = hash_ngrams(words, width)
                    segments = np.array_split(
                        ngrams, ceil(len(ngrams) / rule.segment_words)
                    )
                    self.widths.add(width)
                    self.item_of += [item_index] * len(segments)
                    entries += segments
        # Every true match contains at least one of these fractions of some segment's n-grams:
        # an n-gram covers at most self.width words, and a run either contains a whole segment
        # or has at least half of its n-grams in one.
        overlap_fraction = rule.min_overlap / self.width
        run_fraction = (rule.run_words - self.width + 1) / 2 / rule.segment_words
        min_fraction = min(overlap_fraction, run_fraction, 1.0)
        self.index = (
            Bm25Index(entries, rule.min_bm25, sure_share=min_fraction)
            if entries
            else None
        )

    def _stretches(
        self, question: np.ndarray, answer: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the question, answer and boundary spans that cover all n-grams of a verbatim copy."""
        # A part too short to form an n-gram or match on its own only counts alongside the longer part.
        min_length = min(
            self.width, self.rule.min_words, max(len(question), len(answer))
        )
        yield from (words for words in (question, answer) if len(words) >= min_length)
        context_size = self.width - 1
        question_suffix = question[max(len(question) - context_size, 0) :]
        answer_prefix = answer[:context_size]
        yield from (
            span
            for span in self._copies(question_suffix, answer_prefix)
            if len(span) >= self.width
        )

    def _copies(self, question: np.ndarray, answer: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the question and answer joined by each separator allowed in a verbatim copy."""
        return (np.concatenate([question, marker, answer]) for marker in self.markers)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches) if self.index else ():
            words, doc_ids = (
                tokenize_for_search(chunk["text"]),
                chunk["doc_id"].to_pylist(),
            )
            matches = [
                dict(zip(_MATCH_SCHEMA.names, (doc_ids[row], *match)))
                for row, scores in self._retrieve(words).items()
                for match in self._verify(words.of(row), scores)
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    def _retrieve(self, words: TokenizedTexts) -> dict[int, dict[int, float]]:
        """Return each document's candidate items, with the best segment score for each item."""
        pairs = []
        for width in self.widths:
            term_ids = self.index.terms_of(hash_ngrams(words.hashes, width))
            match_positions = np.flatnonzero(term_ids >= 0)
            doc_index = words.offsets.searchsorted(match_positions, "right") - 1
            pairs.append(
                (doc_index << 32 | term_ids[match_positions])[
                    match_positions + width <= words.offsets[doc_index + 1]
                ]
            )
        pairs = np.unique(np.concatenate(pairs))
        scores = defaultdict(dict)
        for doc_index, entry_id, score in self.index.search(
            pairs >> 32, pairs & 0xFFFFFFFF
        ):
            best_scores = scores[doc_index]
            item_index = self.item_of[entry_id]
            best_scores[item_index] = max(score, best_scores.get(item_index, 0))
        return scores

    def _verify(
        self, doc_words: np.ndarray, scores: dict[int, float]
    ) -> Iterator[tuple]:
        """Yield the item ID, score and both overlaps for each candidate that satisfies the rule."""
        get_doc_ngrams = cache(lambda width: np.sort(hash_ngrams(doc_words, width)))

        def match_ngrams(words: np.ndarray, width: int) -> np.ndarray:
            item_ngrams = hash_ngrams(words, width)
            doc_ngrams = get_doc_ngrams(width)
            return doc_ngrams.searchsorted(
                item_ngrams, "right"
            ) > doc_ngrams.searchsorted(item_ngrams)

        def count_matched_words(words: np.ndarray) -> int:
            if not (width := min(self.rule.gram_words, len(words))):
                return 0
            return np.count_nonzero(
                np.convolve(match_ngrams(words, width), np.ones(width))
            )

        def has_matching_run(question: np.ndarray, answer: np.ndarray) -> bool:
            variants = self._copies(question, answer)
            return any(
                match_ngrams(words, self.rule.run_words).any() for words in variants
            )

        def find_positions(words: np.ndarray) -> np.ndarray:
            width = len(words)
            return np.flatnonzero(
                hash_ngrams(doc_words, width) == hash_ngrams(words, width)
            )

        def has_short_item(question: np.ndarray, answer: np.ndarray) -> bool:
            words = np.concatenate([question, answer])
            if len(words) >= self.rule.min_words:
                return False
            if len(question) and len(answer):
                question_ends = find_positions(question) + len(question)
                answer_starts = find_positions(answer)
                window_ends = answer_starts.searchsorted(
                    question_ends + len(question), "right"
                )
                return (window_ends > answer_starts.searchsorted(question_ends)).any()
            if len(words) < self.rule.gram_words:
                return np.array_equal(words, doc_words)
            return len(find_positions(words)) > 0

        for item_index, score in scores.items():
            parts = [part.of(item_index) for part in self.parts]
            counts = list(map(count_matched_words, parts))
            overlaps = [
                n / len(words) if len(words) else None
                for n, words in zip(counts, parts)
            ]
            qualifying_counts = [
                n
                for n, overlap in zip(counts, overlaps)
                if n and overlap >= self.rule.min_overlap
            ]
            if (
                sum(qualifying_counts) >= self.rule.min_words
                or has_matching_run(*parts)
                or has_short_item(*parts)
            ):
                yield self.ids[item_index], score, *overlaps
