"""CRC-32C (Castagnoli) checksums as used by the TFRecord framing.

Spark's ``crc32`` is the IEEE polynomial, so record checksums are computed
here.  :func:`crc32c_many` checksums many byte strings at once with NumPy:
the strings of a length class are right-aligned in a byte matrix and the
table-driven update runs one column at a time over all rows.  A register at
zero stays zero over leading zero bytes, so each row's register is seeded
with ``0xFFFFFFFF`` exactly where its own bytes begin.
"""

from __future__ import annotations

import numpy as np

POLY = 0x82F63B78  # reflected Castagnoli polynomial
MASK_DELTA = 0xA282EAD8  # added after rotating, by the record framing


def _table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ POLY if c & 1 else c >> 1
        table[i] = c
    return table


TABLE = _table()
_TABLE_PY = [int(x) for x in TABLE]


def crc32c(data: bytes) -> int:
    """CRC-32C of one (short) byte string."""
    c = 0xFFFFFFFF
    for b in data:
        c = _TABLE_PY[(c ^ b) & 0xFF] ^ (c >> 8)
    return c ^ 0xFFFFFFFF


def mask(crc: int) -> int:
    """Masked checksum stored in record files: rotate right 15, add a constant."""
    crc &= 0xFFFFFFFF
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def mask_array(crc: np.ndarray) -> np.ndarray:
    c = crc.astype(np.uint64) & 0xFFFFFFFF
    rot = ((c >> np.uint64(15)) | (c << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rot + np.uint64(MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _slice_tables() -> np.ndarray:
    tables = np.zeros((8, 256), dtype=np.uint32)
    tables[0] = TABLE
    for k in range(1, 8):
        prev = tables[k - 1]
        tables[k] = (prev >> np.uint32(8)) ^ TABLE[prev & np.uint32(0xFF)]
    return tables


SLICES = _slice_tables()

# _SEED_EFFECT[n]: the register after n zero bytes starting from 0xFFFFFFFF.
# The update is linear, so crc(m) = raw(m) ^ _SEED_EFFECT[len(m)] ^ 0xFFFFFFFF,
# where raw(m) starts from a zero register (unchanged by leading zero bytes).
_SEED_EFFECT = [0xFFFFFFFF]


def _seed_effect(max_len: int) -> np.ndarray:
    while len(_SEED_EFFECT) <= max_len:
        c = _SEED_EFFECT[-1]
        _SEED_EFFECT.append(_TABLE_PY[c & 0xFF] ^ (c >> 8))
    return np.asarray(_SEED_EFFECT[: max_len + 1], dtype=np.uint32)


# Rows x columns of one checksum matrix.
_MATRIX_BYTES = 1 << 20


def _crc_block(data: memoryview, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    n = len(lengths)
    longest = int(lengths.max()) if n else 0
    if longest == 0:
        return np.zeros(n, dtype=np.uint32)
    width = (longest + 7) // 8 * 8
    rows = b"".join([bytes(data[at:at + size]).rjust(width, b"\0")
                     for at, size in zip(starts.tolist(), lengths.tolist())])
    # Slicing-by-8: eight bytes per step, as two little-endian 32-bit words.
    words = np.ascontiguousarray(np.frombuffer(rows, "<u4").reshape(n, -1).T)
    t0, t1, t2, t3, t4, t5, t6, t7 = SLICES
    ff = np.uint32(0xFF)
    s8, s16, s24 = np.uint32(8), np.uint32(16), np.uint32(24)
    reg = np.zeros(n, dtype=np.uint32)
    for j in range(0, width // 4, 2):
        lo = reg ^ words[j]
        hi = words[j + 1]
        reg = (t7[lo & ff] ^ t6[(lo >> s8) & ff] ^ t5[(lo >> s16) & ff] ^ t4[lo >> s24]
               ^ t3[hi & ff] ^ t2[(hi >> s8) & ff] ^ t1[(hi >> s16) & ff] ^ t0[hi >> s24])
    effect = _seed_effect(longest)[lengths]
    return reg ^ effect ^ np.uint32(0xFFFFFFFF)


def crc32c_many(buf: bytes | np.ndarray, starts, lengths) -> np.ndarray:
    """CRC-32C of ``buf[starts[i] : starts[i] + lengths[i]]`` for every ``i``.

    Strings are grouped into power-of-two length classes so padding at most
    doubles the work, and each class is cut into blocks of bounded memory.
    """
    data = memoryview(buf)
    starts = np.asarray(starts, dtype=np.int64)
    lengths = np.asarray(lengths, dtype=np.int64)
    out = np.zeros(len(lengths), dtype=np.uint32)
    if len(lengths) == 0:
        return out
    klass = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for k in np.unique(klass).tolist():
        idx = np.nonzero(klass == k)[0]
        width = max(1, 1 << k)
        per_block = max(1, _MATRIX_BYTES // width)
        for lo in range(0, len(idx), per_block):
            part = idx[lo:lo + per_block]
            out[part] = _crc_block(data, starts[part], lengths[part])
    return out
