"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import flatten_strings, mix64, counts_to_offsets, hash_spans

_SALT_BATCH_SIZE = 64


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` known byte strings to distinct slots from ``0`` to ``n - 1``.

    A key's hash selects a bucket. The bucket's displacement is either a salt that maps all its keys
    to free slots or, if negative, the bitwise complement of its only key's slot. Unknown keys map
    to an arbitrary slot in the same range.
    """

    displacements: np.ndarray

    @classmethod
    def build(cls, keys: pa.Array) -> PerfectHash:
        hashes, size = _hash_keys(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        buckets = _compute_slots(hashes, 0, size)
        bucket_sizes = np.bincount(buckets, minlength=size)
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = counts_to_offsets(bucket_sizes)
        displacements = np.zeros(size, np.int32)
        is_free = np.ones(size, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            bucket_hashes = hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            displacements[bucket], assigned_slots = _place(bucket_hashes, is_free)
            is_free[assigned_slots] = False
        displacements[bucket_sizes == 1] = ~np.flatnonzero(is_free)
        return cls(displacements)

    def slots(self, keys: pa.Array) -> np.ndarray:
        hashes = _hash_keys(keys)
        size = len(self.displacements)
        displacement = self.displacements[_compute_slots(hashes, 0, size)]
        return np.where(
            displacement < 0, ~displacement, _compute_slots(hashes, displacement, size)
        )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(keys)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _compute_slots(
    hashes: np.ndarray, salts: np.ndarray | int, size: int
) -> np.ndarray:
    return (
        mix64(hashes + np.asarray(salts).astype(np.uint64)) % np.uint64(size)
    ).astype(np.int64)


def _place(hashes: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the first salt that maps the keys to distinct free slots, along with those slots."""
    for first_salt in count(1, _SALT_BATCH_SIZE):
        salts = np.arange(first_salt, first_salt + _SALT_BATCH_SIZE)
        slots = np.sort(_compute_slots(hashes, salts[:, None], len(is_free)))
        collision_free = is_free[slots].all(axis=1) & (
            slots[:, 1:] != slots[:, :-1]
        ).all(axis=1)
        if collision_free.any():
            return salts[collision_free.argmax()], slots[collision_free.argmax()]
