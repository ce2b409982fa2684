"""Document-level text quality features, transformed to be approximately normally distributed."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    is_space,
    matrix_to_list_array,
    offsets_to_group_ids,
    run_starts,
    flatten_texts,
)
from tiffin.llm.frames import select_id_and_text

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}
# Sizes get a log transform, and ratios an arcsine square root transform.
_SIZE_STATISTICS = ("words", "word_length", "words_per_line")
_RATIO_STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_pairs",
    "top_pair",
    "repeated_lines",
    "unfinished_lines",
)
STATISTICS = (*_SIZE_STATISTICS, *_RATIO_STATISTICS)

_SHORT_WORD_BYTES = 3
_HASH_BITS = np.uint64(40)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` in ``STATISTICS`` order; null text gives all zeros."""
    return select_id_and_text(docs).mapInArrow(
        _compute_batch_statistics, "doc_id long, statistics array<double>"
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        statistics = matrix_to_list_array(_measure(chunk["text"]))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "statistics": statistics})


def _measure(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_texts(texts)
    in_line = data != ord("\n")
    words = TokenizedTexts.find(data, offsets, ~is_space(data))
    lines = TokenizedTexts.find(data, offsets, in_line)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_text_ids = offsets_to_group_ids(words.offsets)
    word_bytes = np.bincount(word_text_ids, words.lengths, len(texts))

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(offsets))

    statistics = {
        name: _ratio(count_bytes(_is_any_of(data, characters)), word_bytes)
        for name, characters in _BYTE_CLASSES.items()
    }
    n_short_words = np.bincount(
        word_text_ids, words.lengths <= _SHORT_WORD_BYTES, len(texts)
    )
    n_unfinished_lines = count_bytes(~in_line[1:] & ~_is_any_of(data[:-1], '.?!"\r\n'))
    statistics |= {
        "words": n_words,
        "word_length": _ratio(word_bytes, n_words),
        "words_per_line": _ratio(n_words, n_lines),
        "short_words": _ratio(n_short_words, n_words),
        "unfinished_lines": _ratio(n_unfinished_lines, n_lines),
    }
    same_text = word_text_ids[1:] == word_text_ids[:-1]
    bigram_hashes = (words.hashes[:-1] * np.uint64(31) + words.hashes[1:])[same_text]
    bigram_text_ids = word_text_ids[1:][same_text]
    statistics["repeated_words"], statistics["top_word"] = _repetition_ratios(
        words.hashes, word_text_ids, len(texts)
    )
    statistics["repeated_pairs"], statistics["top_pair"] = _repetition_ratios(
        bigram_hashes, bigram_text_ids, len(texts)
    )
    statistics["repeated_lines"], _ = _repetition_ratios(
        lines.hashes, offsets_to_group_ids(lines.offsets), len(texts)
    )
    log_sizes = [np.log1p(statistics[name]) for name in _SIZE_STATISTICS]
    return np.column_stack(
        log_sizes + [np.arcsin(np.sqrt(statistics[name])) for name in _RATIO_STATISTICS]
    )


def _is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    keys = np.sort(
        text_ids.astype(np.uint64) << _HASH_BITS | hashes >> np.uint64(64) - _HASH_BITS
    )
    starts = run_starts(keys)
    run_text_ids = text_ids[starts]
    n_items = np.bincount(text_ids, minlength=n_texts)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, np.diff(starts, append=len(keys)))
    n_distinct = np.bincount(run_text_ids, minlength=n_texts)
    return _ratio(n_items - n_distinct, n_items), _ratio(max_counts, n_items)
