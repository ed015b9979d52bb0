"""A cuckoo filter: a compact set of 64-bit hashes that also forgets members.

Each member leaves a 16-bit fingerprint in one of two buckets.  ``contains``
never misses a member and is wrong about few others.  Only hashes that were
added may be removed; an exact table beside the filter has to tell.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np

BUCKETS = 1 << 15
PER_BUCKET = 4
# Members up to which nearly all find a place; the others go to the overflow list.
CAPACITY = 100_000
_KICKS = 200


def _place(hashes):
    """The fingerprint and the first bucket of each hash."""
    mark = hashes & 0xFFFF
    return mark + (mark == 0), hashes >> 16 & BUCKETS - 1


def _other(bucket, mark):
    """The second bucket of a fingerprint, given either of its buckets."""
    return bucket ^ mark * 0x5BD1E995 >> 7 & BUCKETS - 1


class CuckooFilter:
    """``slots`` holds the buckets one after the other; a free slot is 0.

    ``overflow`` counts fingerprints that found no slot, by bucket and value.
    """

    def __init__(self, slots: bytes | None = None, overflow: Iterable[int] = ()):
        self._slots = (np.frombuffer(slots, np.uint16).tolist() if slots
                       else [0] * (BUCKETS * PER_BUCKET))
        self.overflow = list(overflow)
        self._random = random.Random(len(self.overflow))

    @property
    def slots(self) -> bytes:
        return np.array(self._slots, np.uint16).tobytes()

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        """Replace one fingerprint ``old`` of the bucket, if it holds one."""
        start = bucket * PER_BUCKET
        for at in range(start, start + PER_BUCKET):
            if self._slots[at] == old:
                self._slots[at] = new
                return True
        return False

    def add(self, value: int) -> None:
        mark, bucket = _place(value)
        if self._swap(bucket, 0, mark):
            return
        for _ in range(_KICKS):
            bucket = _other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return
            at = bucket * PER_BUCKET + self._random.randrange(PER_BUCKET)
            mark, self._slots[at] = self._slots[at], mark
        self.overflow.append(_pair(bucket, mark))

    def remove(self, value: int) -> None:
        mark, bucket = _place(value)
        if _pair(bucket, mark) in self.overflow:
            self.overflow.remove(_pair(bucket, mark))
        elif not self._swap(bucket, mark, 0):
            self._swap(_other(bucket, mark), mark, 0)


def _pair(bucket, mark):
    """One number for a fingerprint in either of its two buckets."""
    return min(bucket, _other(bucket, mark)) << 16 | mark


class FilterShards:
    """Several filters of one set, asked about many hashes at a time."""

    def __init__(self, shards: int, parts: Iterable[tuple[int, bytes, list[int]]]):
        self._slots = np.zeros((shards * BUCKETS, PER_BUCKET), np.uint16)
        overflow = []
        for shard, slots, rest in parts:
            self._slots[shard * BUCKETS:(shard + 1) * BUCKETS] = np.frombuffer(
                slots, np.uint16).reshape(BUCKETS, PER_BUCKET)
            overflow += [shard << 32 | pair for pair in rest]
        self._overflow = np.array(overflow, np.int64)

    def contains(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be a member of its shard."""
        mark, first = _place(hashes.astype(np.uint64))
        mark, first = mark.astype(np.int64), first.astype(np.int64)
        second, shards = _other(first, mark), shards.astype(np.int64)
        found = np.zeros(len(hashes), bool)
        for bucket in (first, second):
            found |= (self._slots[shards * BUCKETS + bucket] == mark[:, None]).any(axis=1)
        if len(self._overflow):
            found |= np.isin(shards << 32 | np.minimum(first, second) << 16 | mark, self._overflow)
        return found
