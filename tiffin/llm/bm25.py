"""BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Blocks are entry ID ranges shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel 2013).
This allows block-max pruning to be vectorised across thousands of queries. The WAND cursors
(Broder et al. 2003; Ding and Suel 2011) then visit only the remaining candidate blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd

from tiffin.llm.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    run_starts,
)

K1, B = 1.2, 0.75

# Impacts are quantised to integers that sum to roughly this value for each entry.
_FULL_SCORE = 1 << 16
_IMPACT_BITS = 17
# Limits the number of (query, block) upper bounds summed per batch.
_BOUNDS_BATCH_SIZE = 1 << 20


class Bm25Index:
    """Inverted index over sequences of word hashes, queried with sets of terms.

    Each BM25 score is normalised by the entry's score against its own words, so one ``threshold``
    works for both long and short entries. The threshold is lowered as needed to guarantee that a
    query containing ``sure_share`` of an entry's words retrieves it, however common those words are.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        threshold: float,
        block_size: int = 4,
        sure_share: float = 1.0,
    ) -> None:
        lengths = np.array([len(words) for words in entries])
        vocabulary, term_ids = np.unique(np.concatenate(entries), return_inverse=True)
        postings, term_freq = np.unique_counts(
            term_ids * len(entries) + offsets_to_group_ids(counts_to_offsets(lengths))
        )
        term_ids, entry_ids = np.divmod(postings, len(entries))
        doc_freq = np.bincount(term_ids)
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[term_ids] * term_freq * (K1 + 1) / (term_freq + saturation[entry_ids])
        )
        impacts = np.ceil(
            _FULL_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids]
        ).astype(np.int64)

        self.vocabulary = pd.Index(vocabulary)
        self.block_size = block_size
        guaranteed_score = _score_lower_bound(
            np.repeat(entry_ids, term_freq),
            np.repeat(impacts // term_freq, term_freq),
            sure_share,
        )
        self.threshold = max(min(round(threshold * _FULL_SCORE), guaranteed_score), 1)
        self.offsets = counts_to_offsets(doc_freq)
        self.entry = entry_ids
        self.impact = impacts
        starts = run_starts(term_ids, entry_ids // block_size)
        sizes = np.diff(starts, append=len(term_ids))
        self.block_max = np.repeat(np.maximum.reduceat(impacts, starts), sizes)
        block_ids = entry_ids[starts] // block_size
        self.block_terms = term_ids[starts][np.argsort(block_ids)]
        self.block_offsets = counts_to_offsets(np.bincount(block_ids))
        self._summarise_blocks(term_ids, doc_freq, len(entries))

    def _summarise_blocks(
        self, term_ids: np.ndarray, doc_freq: np.ndarray, num_entries: int
    ) -> None:
        """Precompute the upper bounds used for block-max pruning.

        The most frequent terms occur in nearly every query and block. To avoid looking them up,
        each entry is credited with their impact in advance, up to a third of the threshold.
        """
        order = np.lexsort((-doc_freq[term_ids], self.entry))
        cumulative_impact = np.cumsum(self.impact[order])
        entry_starts = run_starts(self.entry[order])
        cumulative_impact -= (cumulative_impact - self.impact[order])[entry_starts][
            self.entry[order]
        ]
        is_credited = np.zeros(len(term_ids), bool)
        is_credited[order] = (cumulative_impact <= self.threshold // 3) & (
            doc_freq[term_ids[order]] > num_entries // 16
        )
        credit = np.bincount(self.entry, self.impact * is_credited).astype(np.int64)
        self.credit = np.maximum.reduceat(
            credit, np.arange(0, num_entries, self.block_size)
        )

        term_ids = term_ids[~is_credited]
        block_ids = self.entry[~is_credited] // self.block_size
        starts = run_starts(term_ids, block_ids)
        maxima = np.maximum.reduceat(self.impact[~is_credited], starts)
        self.bounds = block_ids[starts] << _IMPACT_BITS | maxima
        self.bound_offsets = counts_to_offsets(
            np.bincount(term_ids[starts], minlength=len(doc_freq))
        )

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is not in the vocabulary."""
        return self.vocabulary.get_indexer(word_hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query ID, entry ID, score) for every hit.

        The input (query ID, term ID) pairs must be distinct and sorted by query ID.
        """
        if not len(term_ids):
            return
        sizes = self.bound_offsets[term_ids + 1] - self.bound_offsets[term_ids]
        query_starts = run_starts(query_ids)
        batch_starts = query_starts[
            run_starts(np.cumsum(sizes)[query_starts] // _BOUNDS_BATCH_SIZE)
        ]
        for batch in (
            slice(*span) for span in pairwise([*batch_starts, len(term_ids)])
        ):
            candidate_queries, candidate_blocks = self._live_blocks(
                query_ids[batch], term_ids[batch], sizes[batch]
            )
            for query_id, candidates in groupby(
                zip(candidate_queries.tolist(), candidate_blocks.tolist()),
                itemgetter(0),
            ):
                query_terms = set(
                    term_ids[
                        slice(*query_ids.searchsorted([query_id, query_id + 1]))
                    ].tolist()
                )
                for _, block_id in candidates:
                    # Intersect with the block's terms so the cost per block is independent of query length.
                    block_terms = self.block_terms[
                        slice(*self.block_offsets[block_id : block_id + 2])
                    ]
                    for entry_id, score in self._wand(
                        query_terms.intersection(block_terms.tolist()), block_id
                    ):
                        yield query_id, entry_id, min(score / _FULL_SCORE, 1.0)

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and block IDs whose summed block maxima meet the threshold."""
        bounds = self.bounds[concat_ranges(self.bound_offsets[term_ids], sizes)]
        bounds += np.repeat(query_ids * len(self.credit) << _IMPACT_BITS, sizes)
        bounds.sort()
        starts = run_starts(bounds >> _IMPACT_BITS)
        queries, blocks = np.divmod(bounds[starts] >> _IMPACT_BITS, len(self.credit))
        upper_bounds = (
            np.add.reduceat(bounds & (1 << _IMPACT_BITS) - 1, starts)
            + self.credit[blocks]
        )
        return (
            queries[upper_bounds >= self.threshold],
            blocks[upper_bounds >= self.threshold],
        )

    def _wand(
        self, term_ids: Iterable[int], block_id: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (entry ID, score) for each hit of a single query within a block.

        With cursors sorted by entry ID, the pivot is the first whose cumulative block maxima meet
        the threshold. No earlier entry can qualify, so the preceding cursors skip to the pivot.
        """
        offsets, entry_ids, impacts, block_max = map(
            memoryview, (self.offsets, self.entry, self.impact, self.block_max)
        )
        block_end = (block_id + 1) * self.block_size

        def advance_cursors(
            cursors: list[tuple[int, int, int]], target: int
        ) -> list[tuple[int, int, int]]:
            advanced = [
                (bisect_left(entry_ids, target, pos, end), end)
                for _, pos, end in cursors
            ]
            in_block = (
                (pos, end)
                for pos, end in advanced
                if pos < end and entry_ids[pos] < block_end
            )
            return sorted((entry_ids[pos], pos, end) for pos, end in in_block)

        cursors = advance_cursors(
            [(0, offsets[t], offsets[t + 1]) for t in term_ids],
            block_id * self.block_size,
        )
        while True:
            upper_bounds = list(accumulate(block_max[pos] for _, pos, _ in cursors))
            if (pivot_index := bisect_left(upper_bounds, self.threshold)) == len(
                cursors
            ):
                return
            pivot = cursors[pivot_index][0]
            if cursors[0][0] == pivot:
                score = sum(
                    impacts[pos] for entry_id, pos, _ in cursors if entry_id == pivot
                )
                if score >= self.threshold:
                    yield pivot, score
                pivot += 1
            cursors = advance_cursors(cursors, pivot)


def _score_lower_bound(
    entry_ids: np.ndarray, impacts: np.ndarray, fraction: float
) -> int:
    """Return the lowest possible score for matching ``fraction`` of any entry's words.

    ``entry_ids`` and ``impacts`` hold one element per word occurrence.
    """
    lengths = np.bincount(entry_ids)
    # Subtract an epsilon so that floating-point error cannot require an extra word.
    required_words = np.maximum(np.ceil(fraction * lengths - 1e-9), 1).astype(np.int64)
    cumulative_impact = counts_to_offsets(impacts[np.lexsort((impacts, entry_ids))])
    entry_starts = counts_to_offsets(lengths)[:-1]
    return int(
        (
            cumulative_impact[entry_starts + required_words]
            - cumulative_impact[entry_starts]
        ).min()
    )
