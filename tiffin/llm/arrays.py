"""NumPy and Arrow utilities for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the text; small chunks keep them cache-friendly.
CHUNK_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_size: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``chunk_size`` bytes or elements of ``column``."""
    for batch in batches:
        size_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = size_fn(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(np.cumsum(sizes, dtype=np.int64) // chunk_size)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return run_start_mask(*columns).nonzero()[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_strings``, but treat nulls as empty and append a newline to each text."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return flatten_strings(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, newline)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * _GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, block_counts)
    offsets = 8 * concat_ranges(1, block_counts)
    tail = (
        u64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail ^ mix64(offsets)), counts_to_offsets(block_counts)[:-1]
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_ngrams]
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes and lengths for a batch; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> TokenizedTexts:
        """Tokenise ``flatten_texts`` output, treating each True run in ``word_mask`` as a word."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        offsets = starts.searchsorted(text_offsets)
        return cls(hash_spans(data, starts, ends), ends - starts, offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with at least ``min_width`` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
