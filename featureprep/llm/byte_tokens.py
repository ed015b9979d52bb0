"""Encoding texts to byte-level token ids, and decoding them back.

Pieces are encoded through the prefix table of :mod:`featureprep.llm.byte_pair`.
:class:`GrowingEncoding` keeps that table, so text can be appended, or changed
near its end, without encoding the part before again.
"""

from __future__ import annotations

import array
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.llm.byte_pair import BytePairs, PieceCache, rank_table, read_rank_file
from featureprep.llm.texts import SLICE_ROWS, held_in_process, map_texts
from featureprep.session import ensure_package
from featureprep.sources import files


class GrowingEncoding:
    """The encoding of one piece that is edited at its end.

    The last token of every prefix is stored, so cutting the piece back to any
    length is immediate and appending costs only the new bytes.
    """

    def __init__(self, pairs: BytePairs, piece: bytes = b""):
        self.pairs, self.data = pairs, b""
        self._last: list[int] = []
        self._counts: list[int] = []
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.data += more
        self.pairs.extend(self.data, self._last, self._counts)

    def replace_from(self, start: int, tail: bytes) -> None:
        """Replace everything from byte ``start`` on by ``tail``."""
        self.data = self.data[:start]
        del self._last[start:], self._counts[start:]
        self.append(tail)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self._last[end - 1])
            end -= len(self.pairs.token_bytes[out[-1]])
        return out[::-1]


def _little_endian(ids) -> bytes:
    packed = array.array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _encoder(ranks: bytes) -> tuple[BytePairs, PieceCache]:
    pairs = read_rank_file(ranks)
    return pairs, PieceCache(lambda piece: _little_endian(pairs.encode_piece(piece)), b"".join)


def encode_texts(docs: DataFrame, rank_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode whole texts; special strings are ordinary text.

    Returns one row per input row: ``id_col``, ``n_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit integers in one binary value.
    Null and empty texts have no ids; repeated rows are encoded each; an empty
    table gives an empty result.
    """
    ranks = files.read_bytes(rank_path)
    id_type = docs.schema[id_col].dataType.simpleString()

    def make_kernel():
        _, cache = held_in_process(_encoder, ranks)

        def kernel(ids, texts):
            encoded = [b"".join(cache.values(t)) if t else b"" for t in texts]
            return {"id": ids, "n_tokens": [len(e) // 4 for e in encoded], "ids": encoded}

        return kernel

    return map_texts(docs, id_col, text_col, make_kernel,
                     f"`{id_col}` {id_type}, n_tokens bigint, ids binary")


def _decoded(values, token_bytes: dict[int, bytes]):
    """The decoded bytes of an Arrow array of packed ids.

    A batch can hold very many ids, so only a slice's results are Python objects at a time.
    """
    import numpy as np
    import pyarrow as pa

    def one(ids):
        if not ids.is_valid:
            return None
        return b"".join(map(token_bytes.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))

    return pa.concat_arrays([pa.array([], pa.binary()), *(
        pa.array([one(ids) for ids in values.slice(start, SLICE_ROWS)], pa.binary())
        for start in range(0, len(values), SLICE_ROWS))])


def decode_ids(encoded: DataFrame, rank_path: str, *, ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the token ids of ``ids_col`` stand for.

    Null ids give null; an id outside the vocabulary fails the job.  A column
    already named ``bytes_col`` is replaced.
    """
    ensure_package(encoded.sparkSession)
    ranks = files.read_bytes(rank_path)

    @F.arrow_udf("binary")
    def decode(values):
        return _decoded(values, held_in_process(rank_table, ranks))

    return encoded.withColumn(bytes_col, decode(F.col(ids_col)))
