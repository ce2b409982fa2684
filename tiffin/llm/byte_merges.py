"""Apply BPE merges to pre-tokens, lowest rank first, using a heap over a linked list of tokens.

Most pre-tokens are words that need only a few merges, so heap operations are vectorised across
thousands of them. Each long pre-token uses a separate heap and takes ``O(n log n)`` at any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from tiffin.llm.arrays import flatten_strings

_NO_PART, _NO_RANK = -1, 1 << 31


@dataclass(frozen=True)
class PairTable:
    """Lookup tables for single-byte token IDs and the merge ranks of adjacent token pairs."""

    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> PairTable:
        ranks_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Unknown pairs resolve to index -1, which selects the trailing sentinel.
        pair_ranks = np.array([*ranks_by_pair.values(), _NO_RANK])
        return cls(byte_ids, pd.Index(list(ranks_by_pair), np.int64), pair_ranks)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pairs.get_indexer(left << 32 | right)]


def merge_batch(
    pre_tokens: pa.Array, pair_table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode similar-length pre-tokens, returning flattened token IDs and the count per pre-token.

    Each iteration merges the lowest-ranked pair in every non-empty heap. Each pre-token occupies
    one row of cells, and the last cell is always padding so that no pair spans two rows.
    """
    data, offsets = flatten_strings(pre_tokens)
    lengths = np.diff(offsets)
    depth = int(lengths.max(initial=1)).bit_length()
    width = 1 << depth
    byte_positions = np.flatnonzero(np.arange(width) < lengths[:, None])
    ids, ranks = (
        np.full(len(pre_tokens) * width, sentinel) for sentinel in (_NO_PART, _NO_RANK)
    )
    ids[byte_positions] = pair_table.byte_ids[data]
    ranks[byte_positions] = pair_table.rank_of(
        ids[byte_positions], ids[byte_positions + 1]
    )
    next_pos = np.arange(1, len(ids) + 1)
    prev_pos = np.arange(-1, len(ids) - 1)
    heaps = _TournamentHeaps(ranks, depth)
    while True:
        rank, start = heaps.best()
        if not len(start):
            has_token = ids != _NO_PART
            return ids[has_token], has_token.reshape(-1, width).sum(axis=1)
        middle = next_pos[start]
        end = next_pos[middle]
        ids[start], ids[middle], next_pos[start], prev_pos[end] = (
            rank,
            _NO_PART,
            end,
            start,
        )
        prev_start = prev_pos[start[start & (width - 1) > 0]]
        heaps.update(middle, _NO_RANK)
        heaps.update(start, pair_table.rank_of(rank, ids[end]))
        heaps.update(
            prev_start, pair_table.rank_of(ids[prev_start], ids[next_pos[prev_start]])
        )


class _TournamentHeaps:
    """One tournament heap per row of ``2**depth`` cells; each node is the minimum of its children.

    Each leaf packs the rank of the pair starting at its cell (high bits) with the cell's column
    index (low bits).
    """

    def __init__(self, ranks: np.ndarray, depth: int) -> None:
        self.depth, self.width = depth, 1 << depth
        level = ranks.reshape(-1, self.width) << depth | np.arange(self.width)
        nodes = np.empty((len(level), 2 * self.width), np.int64)
        nodes[:, self.width :] = level
        while (size := level.shape[1] // 2) > 0:
            nodes[:, size : 2 * size] = level = np.minimum(
                level[:, ::2], level[:, 1::2]
            )
        self.nodes, self.open_rows = nodes.ravel(), np.arange(0, len(ranks), self.width)

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest rank and its leftmost cell for each row with a mergeable pair."""
        roots = self.nodes[2 * self.open_rows + 1]
        can_merge = roots < _NO_RANK << self.depth
        roots, self.open_rows = roots[can_merge], self.open_rows[can_merge]
        return roots >> self.depth, self.open_rows + (roots & (self.width - 1))

    def update(self, cells: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update the ranks of ``cells``, each of which must be in a different row."""
        column = cells & (self.width - 1)
        heap_offset = 2 * (cells - column)
        node = self.width + column
        min_key = ranks << self.depth | column
        for _ in range(self.depth):
            pos = heap_offset + node
            self.nodes[pos] = min_key
            min_key = np.minimum(min_key, self.nodes[pos ^ 1])
            node >>= 1
        self.nodes[heap_offset + 1] = min_key


def merge_bytes(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair until no pair forms a token.

    Tokens are identified by the offset of their first byte. The heap uses lazy deletion: entries
    made stale by a merge are skipped when their end offset no longer matches.
    """
    size, get_rank = len(pre_token), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pairs = (
        (get_rank(pre_token[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle is None or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
        if start and (rank := get_rank(pre_token[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_pos[end]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_pos[start]]])
        start = next_pos[start]
    return ids
