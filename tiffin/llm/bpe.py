"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary token. The rest are merged
pair by pair using a heap of ranks over a linked list of their bytes, so even a multi-megabyte
pre-token takes ``O(n log n)``. Encoding and decoding are narrow transformations with no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import iter_chunks, counts_to_offsets, concat_ranges
from tiffin.llm.byte_merges import PairTable, merge_bytes, merge_batch
from tiffin.llm.frames import select_id_and_text
from tiffin.llm.perfect_hash import PerfectHash

# The pre-tokenization pattern used to build the published byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Length bucket boundaries for batched merging. Longer pre-tokens are merged individually.
_LENGTH_CLASSES = (0, 8, 16, 32, 64)
_CHUNK_BYTES = 1 << 20
_ID_BYTES = 4
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by ID (null if unused), a token-to-ID perfect hash and the merge table."""

    tokens: pa.Array
    perfect_hash: PerfectHash
    id_in_slot: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary that uses each token's rank as its ID. Lower ranks merge first."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        keys = pa.array(list(ranks), pa.binary())
        perfect_hash = PerfectHash.build(keys)
        id_in_slot = np.empty(len(ranks), np.int32)
        id_in_slot[perfect_hash.slots(keys)] = list(ranks.values())
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        return cls(
            tokens, perfect_hash, id_in_slot, PairTable.from_ranks(ranks), pattern
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    def whole_ids(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token ID of each pre-token, or -1 if it has no exact vocabulary match."""
        ids = self.id_in_slot[self.perfect_hash.slots(pre_tokens)]
        is_token = pc.equal(self.tokens.take(ids), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_token, ids, np.int32(-1))

    def encode_pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and the count per pre-token, encoding duplicates only once."""
        dict_encoded = pre_tokens.dictionary_encode()
        indices, ids, token_counts = map(
            np.concatenate, zip(*self._by_tier(dict_encoded.dictionary))
        )
        result_indices = np.argsort(indices)[dict_encoded.indices.to_numpy()]
        return (
            ids.astype(np.int32)[
                concat_ranges(
                    counts_to_offsets(token_counts)[result_indices],
                    token_counts[result_indices],
                )
            ],
            token_counts[result_indices],
        )

    def _by_tier(self, pre_tokens: pa.Array) -> Iterator[tuple]:
        """Encode pre-tokens in groups, yielding (input indices, flattened IDs, token counts)."""
        ids = self.whole_ids(pre_tokens)
        lengths = pc.binary_length(pre_tokens).to_numpy()
        matched_indices = np.flatnonzero(ids >= 0)
        needs_merge = ids < 0
        yield matched_indices, ids[matched_indices], np.ones_like(matched_indices)
        for lower, upper in pairwise(_LENGTH_CLASSES):
            bucket_indices = np.flatnonzero(
                needs_merge & (lengths >= lower) & (lengths < upper)
            )
            yield bucket_indices, *merge_batch(
                pre_tokens.take(bucket_indices), self.pairs
            )
        for index in np.flatnonzero(needs_merge & (lengths >= _LENGTH_CLASSES[-1])):
            merged_ids = merge_bytes(pre_tokens[index].as_py(), self._ranks)
            yield [index], merged_ids, [len(merged_ids)]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            token: rank for rank, token in enumerate(self.tokens.to_pylist()) if token
        }


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, without special tokens.

    Texts are never truncated, and null or empty texts produce no tokens. On rank ties, the leftmost
    pair merges first. Null IDs and duplicate rows pass through, other columns are ignored, and
    empty input produces empty output.
    """
    return select_id_and_text(docs_df).mapInArrow(
        partial(_encode_batches, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` bytes for every row.

    ``decoded`` is binary because a slice of tokens may end mid-character. It is null if
    ``token_ids`` is null or contains a null or unknown ID. Other columns are ignored.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, vocabulary.tokens), _DECODED_SCHEMA
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs_df))`` using one Python worker per task instead of two."""

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(vocabulary.tokens, _encode_batches(vocabulary, batches))

    return select_id_and_text(docs_df).mapInArrow(encode_and_decode, _DECODED_SCHEMA)


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter = regex.compile(vocabulary.pattern)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        pre_tokens, pre_token_counts = [], []
        for text in chunk["text"].to_pylist():
            pre_tokens += (matches := splitter.findall(text or "", concurrent=False))
            pre_token_counts.append(len(matches))
        ids, token_counts = vocabulary.encode_pieces(
            pa.array(pre_tokens, pa.string()).cast(pa.binary())
        )
        offsets = counts_to_offsets(token_counts)[
            counts_to_offsets(pre_token_counts)
        ].astype(np.int32)
        token_ids = pa.ListArray.from_arrays(offsets, ids)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": token_ids})


def _decode_batches(
    tokens: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES // _ID_BYTES, "token_ids"):
        id_lists = chunk["token_ids"]
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        tokens_by_row = pa.ListArray.from_arrays(
            offsets, token_bytes, mask=id_lists.is_null()
        )
        yield chunk.append_column("decoded", pc.binary_join(tokens_by_row, b""))
