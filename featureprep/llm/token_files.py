"""Compressed files of token ids, in document order.

A file holds groups of coded ids (see :mod:`featureprep.llm.id_coder`), then an
index with the id and the number of tokens of each document, then the index's
size.  Files follow each other in the order of the documents.
"""

from __future__ import annotations

import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.llm.id_coder import BLOCK_IDS, GROUP_BLOCKS, decode_group, encode_group
from featureprep.llm.part_files import read_parts, write_parts
from featureprep.llm.texts import SLICE_ROWS
from featureprep.llm.word_tokens import word_encoder
from featureprep.sources import files

_GROUP_BYTES = 4 * BLOCK_IDS * GROUP_BLOCKS
_TAIL = "<QII"  # index bytes, documents, checksum


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, *,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their ids, each followed by ``end_id``.

    Documents are ordered by ``id_col`` (an integer).  A null or empty text is
    its end token alone; rows that repeat an id are written one after another;
    an empty table gives files without documents.
    """
    tokenizer = files.read_bytes(tokenizer_path)

    def write(batches, stream):
        import numpy as np

        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        held, doc_ids, sizes = bytearray(), [], []
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                doc_ids.extend(part.column(0).to_pylist())
                for ids in encoder.encode(part.column(1).to_pylist()):
                    held += ids + end
                    sizes.append(len(ids) // 4 + 1)
                while len(held) >= _GROUP_BYTES:
                    stream.write(encode_group(np.frombuffer(bytes(held[:_GROUP_BYTES]), "<u4")))
                    del held[:_GROUP_BYTES]
        if held:
            stream.write(encode_group(np.frombuffer(bytes(held), "<u4")))
        index = zlib.compress(np.array([doc_ids, sizes], "<i8").tobytes())
        stream.write(index + struct.pack(_TAIL, len(index), len(sizes), zlib.crc32(index)))
        return sum(sizes)

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    write_parts(ordered, path, ".ids", write)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (the ids of all
    documents before it) and ``ids``, little-endian unsigned 32-bit integers.

    A damaged block or index fails the read.
    """

    def read(number, name, before, stream):
        import numpy as np
        import pyarrow as pa

        tail = struct.calcsize(_TAIL)
        stream.seek(stream.size() - tail)
        size, documents, checksum = struct.unpack(_TAIL, stream.read(tail))
        stream.seek(stream.size() - tail - size)
        index = stream.read(size)
        if zlib.crc32(index) != checksum:
            raise ValueError(f"{name}: the index is damaged")
        doc_ids, sizes = np.frombuffer(zlib.decompress(index), "<i8").reshape(2, documents)
        ends = np.cumsum(sizes)
        stream.seek(0)
        held, done, at = b"", 0, 0
        while at < documents:
            held += decode_group(stream.read).tobytes()
            upto = int(np.searchsorted(ends, done + len(held) // 4, "right"))
            if upto > at:
                cuts = np.append(0, (ends[at:upto] - done) * 4)
                texts = [held[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[at:upto]), pa.array(before + ends[at:upto] - sizes[at:upto]),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])
                held, done, at = held[int(cuts[-1]):], int(ends[upto - 1]), upto

    return read_parts(spark, path, read, "doc_id bigint, start bigint, ids binary")
