"""Compression of token ids by context mixing and range coding.

The id that last followed the two ids before, and the one that last followed the
id before, are predicted with a confidence that grows with every hit. The two
predictions and the frequencies of single ids share one probability range, and
a range coder writes which part of it an id falls into.

Ids are cut into blocks that start without any memory and carry a checksum, so
each can be read alone.  All blocks of a group advance together, one id at a
time, as NumPy vectors.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
GROUP_BLOCKS = 4096
_SLOTS = 512                       # remembered contexts per block and order
_TOTAL_BITS, _SINGLE_BITS = 24, 20
_TOTAL = 1 << _TOTAL_BITS
# Share of the range by confidence, for the longer and the shorter context.
_LONG = np.array([1 / 16, 1 / 4, 3 / 8, 1 / 2]) * _TOTAL
_SHORT = np.array([1 / 32, 1 / 16, 1 / 8, 1 / 4]) * _TOTAL
_LONG, _SHORT = _LONG.astype(np.uint64), _SHORT.astype(np.uint64)
_HEAD = struct.Struct("<4sIII")    # mark, ids, blocks, bytes of the frequency table
_U = np.uint64
_WORD = _U(32)


class DamagedBlock(ValueError):
    """A block's ids do not match its checksum."""


def _frequencies(ids) -> np.ndarray:
    """Frequencies of single ids, at least 1 for each that occurs, of a fixed sum."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    scaled = np.zeros(len(counts), np.int64)
    if len(counts) > 1 << 29:
        raise ValueError("ids must be below 2 ** 29")
    room = (1 << _SINGLE_BITS) - len(used)
    if room < 0:
        raise ValueError(f"more than {1 << _SINGLE_BITS} different ids in one group")
    scaled[used] = 1 + counts[used] * room // len(ids)
    scaled[counts.argmax()] += (1 << _SINGLE_BITS) - scaled.sum()
    return scaled


class _Contexts:
    """The predictions of all blocks: an id times four plus its confidence."""

    def __init__(self, blocks: int):
        self.long = np.zeros(blocks * _SLOTS, np.int32)
        self.short = np.zeros(blocks * _SLOTS, np.int32)
        self.base = np.arange(blocks) * _SLOTS
        self.one = np.zeros(blocks, np.int64)
        self.two = np.zeros(blocks, np.int64)

    def predict(self, n: int):
        one, two, base = self.one[:n], self.two[:n], self.base[:n]
        self.at_long = base + ((one * 0x9E3779B1 + two * 0x85EBCA6B >> 15) & _SLOTS - 1)
        self.at_short = base + ((one * 0x9E3779B1 >> 15) & _SLOTS - 1)
        self.from_long, self.from_short = self.long.take(self.at_long), self.short.take(self.at_short)
        return self.from_long, self.from_short

    def learn(self, ids):
        n = len(ids)
        fresh = (ids << 2).astype(np.int32)
        for table, at, entry in ((self.long, self.at_long, self.from_long),
                                 (self.short, self.at_short, self.from_short)):
            hit, sure = entry & ~3 == fresh, entry & 3
            # A miss costs confidence first, and then the place.
            table[at] = np.where(hit, entry + (sure < 3), np.where(sure > 0, entry - 1, fresh))
        self.two[:n], self.one[:n] = self.one[:n], ids


def encode_group(ids) -> bytes:
    """Encode up to ``GROUP_BLOCKS`` blocks of ids."""
    ids = np.asarray(ids, np.int64)
    blocks = -(-len(ids) // BLOCK_IDS)
    freq = _frequencies(ids)
    ends = np.cumsum(freq).astype(_U)
    starts = ends - freq.astype(_U)
    grid = np.zeros((blocks, BLOCK_IDS), np.int64)
    grid.ravel()[:len(ids)] = ids
    columns = np.ascontiguousarray(grid.T)
    tail = len(ids) - (blocks - 1) * BLOCK_IDS

    words = np.zeros((blocks, BLOCK_IDS + 3), np.uint32)
    flat, row = words.ravel(), np.arange(blocks) * words.shape[1]
    put = row.copy()
    low, span = np.zeros(blocks, _U), np.full(blocks, ~_U(0))
    contexts = _Contexts(blocks)
    for step in range(min(BLOCK_IDS, len(ids))):
        n = blocks if step < tail else blocks - 1  # only the last block can be shorter
        now = columns[step, :n]
        by_long, by_short = contexts.predict(n)
        long, short = _LONG.take(by_long & 3), _SHORT.take(by_short & 3)
        single = _U(_TOTAL) - long - short
        begin = single * starts.take(now) >> _U(_SINGLE_BITS)
        size = (single * ends.take(now) >> _U(_SINGLE_BITS)) - begin
        hit = by_short >> 2 == now
        begin, size = np.where(hit, single, begin), np.where(hit, short, size)
        hit = by_long >> 2 == now
        begin, size = np.where(hit, single + short, begin), np.where(hit, long, size)
        unit = span[:n] >> _U(_TOTAL_BITS)
        moved = low[:n] + unit * begin
        carried = np.flatnonzero(moved < low[:n])
        if len(carried):
            back = put[carried] - 1
            while len(back):
                flat[back] += np.uint32(1)
                back = back[flat[back] == 0] - 1
        low[:n], span[:n] = moved, unit * size
        full = np.flatnonzero(span[:n] >> _WORD == 0)
        flat[put[full]] = low[full] >> _WORD
        put[full] += 1
        low[full] <<= _WORD
        span[full] <<= _WORD
        contexts.learn(now)
    flat[put] = low >> _WORD
    flat[put + 1] = low & _U(0xFFFFFFFF)
    sizes = put + 2 - row
    table = zlib.compress(freq.astype("<u4").tobytes(), 1)
    sums = [zlib.crc32(ids[at:at + BLOCK_IDS].astype("<u4").tobytes())
            for at in range(0, len(ids), BLOCK_IDS)]
    return b"".join([_HEAD.pack(b"IDS1", len(ids), blocks, len(table)), table,
                     sizes.astype("<u4").tobytes(), np.array(sums, "<u4").tobytes(),
                     *(words[i, :k].astype("<u4").tobytes() for i, k in enumerate(sizes))])


def decode_group(read) -> np.ndarray:
    """Decode one group; ``read(n)`` returns the next ``n`` bytes."""
    mark, count, blocks, table = _HEAD.unpack(read(_HEAD.size))
    if mark != b"IDS1":
        raise ValueError("not a group of token ids")
    freq = np.frombuffer(zlib.decompress(read(table)), "<u4").astype(np.int64)
    sizes = np.frombuffer(read(4 * blocks), "<u4").astype(np.int64)
    sums = np.frombuffer(read(4 * blocks), "<u4")
    ends = np.cumsum(freq).astype(_U)
    starts = ends - freq.astype(_U)
    id_at = np.repeat(np.arange(len(freq)), freq)
    flat = np.append(np.frombuffer(read(4 * int(sizes.sum())), "<u4"), [0, 0]).astype(_U)
    get = np.cumsum(sizes) - sizes
    code = flat[get] << _WORD | flat[get + 1]
    get += 2
    span = np.full(blocks, ~_U(0))
    columns = np.zeros((BLOCK_IDS, blocks), np.int64)
    tail = count - (blocks - 1) * BLOCK_IDS
    contexts = _Contexts(blocks)
    for step in range(min(BLOCK_IDS, count)):
        n = blocks if step < tail else blocks - 1
        by_long, by_short = contexts.predict(n)
        long, short = _LONG.take(by_long & 3), _SHORT.take(by_short & 3)
        single = _U(_TOTAL) - long - short
        unit = span[:n] >> _U(_TOTAL_BITS)
        at = np.minimum(code[:n] // unit, _U(_TOTAL - 1))
        plain = ((np.minimum(at, single - _U(1)) + _U(1) << _U(_SINGLE_BITS)) - _U(1)) // single
        now = id_at.take(plain.astype(np.int64))
        begin = single * starts.take(now) >> _U(_SINGLE_BITS)
        size = (single * ends.take(now) >> _U(_SINGLE_BITS)) - begin
        hit = at >= single
        now = np.where(hit, by_short >> 2, now)
        begin, size = np.where(hit, single, begin), np.where(hit, short, size)
        hit = at >= single + short
        now = np.where(hit, by_long >> 2, now)
        begin, size = np.where(hit, single + short, begin), np.where(hit, long, size)
        code[:n] -= unit * begin
        span[:n] = unit * size
        empty = np.flatnonzero(span[:n] >> _WORD == 0)
        code[empty] = code[empty] << _WORD | flat[np.minimum(get[empty], len(flat) - 1)]
        get[empty] += 1
        span[empty] <<= _WORD
        columns[step, :n] = now
        contexts.learn(now)
    ids = np.ascontiguousarray(columns.T).ravel()[:count].astype("<u4")
    for i, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].tobytes()) != expected:
            raise DamagedBlock(f"block {i} is damaged")
    return ids
