"""Shingling, MinHash half-keys, and exact Jaccard comparison for a bounded number of sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.arrays import (
    TokenizedTexts,
    run_start_mask,
    hash_ngrams,
    is_space,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    flatten_texts,
)

# Small enough that intersection counts from a float32 matrix product are exact.
_CHUNK_COLUMNS = 2048


@dataclass(frozen=True)
class TensoredBanding:
    """LSH tables keyed by pairs of half-keys (Andoni and Indyk 2006; Christiani 2019).

    A set gets one half-key from each of ``collections`` collections of ``rows`` minhashes, and
    each pair of collections forms a table. By default, 128 minhashes yield 496 tables of 8 rows.
    """

    collections: int = 32
    rows: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no table key; about 1e-6 at similarity 0.8."""
        p_match = similarity**self.rows
        n_others = self.collections - 1
        return (1 - p_match) ** n_others * (1 + n_others * p_match)

    def half_keys(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of half-keys per set; the values for an empty set are meaningless."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = counts_to_offsets(sizes[sizes > 0])[:-1]
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = (
            mix64(np.arange(self.rows * self.collections)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
        for row, multiplier in zip(minhashes, multipliers):
            row[sizes > 0] = np.minimum.reduceat(values * multiplier, starts)
        keys = mix64(np.arange(self.collections))[:, None]
        for row in minhashes.reshape(self.rows, self.collections, len(shingle_sets)):
            keys = mix64(keys + row)
        return keys.T.astype(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with at least one word but
    fewer than ``width`` produces a single shingle.
    """
    data, offsets = flatten_texts(pc.ascii_lower(texts))
    words = TokenizedTexts.find(data, offsets, ~is_space(data))
    shingles = mix64(hash_ngrams(words.hashes, width))
    shingle_sets = []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start >= width:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
        else:
            shingle_sets.append(
                mix64(hash_ngrams(words.hashes[start:stop], max(stop - start, 1)))
            )
    return shingle_sets


def build_adjacency_matrix(
    shingle_sets: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of pairs whose exact Jaccard similarity meets ``threshold_pct``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk in _iter_incidence_chunks(shingle_sets, sizes):
        intersection_sizes += (chunk @ chunk.T).astype(np.int32)
    return (100 + threshold_pct) * intersection_sizes >= threshold_pct * np.add.outer(
        sizes, sizes
    )


def _iter_incidence_chunks(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-shingle incidence matrix, for shingles in multiple sets."""
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort(kind="stable")
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_group_ids(counts_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    for first_column in range(0, columns.max(initial=-1) + 1, _CHUNK_COLUMNS):
        start, stop = columns.searchsorted(
            [first_column, first_column + _CHUNK_COLUMNS]
        )
        chunk = np.zeros(
            (len(shingle_sets), columns[stop - 1] - first_column + 1), np.float32
        )
        chunk[rows[start:stop], columns[start:stop] - first_column] = 1
        yield chunk


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
