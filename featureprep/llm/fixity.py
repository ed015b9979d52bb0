"""WARC archives and the audit of their replicas with Merkle trees.

Each record is hashed with its place in the file.  Neighbouring hashes are hashed
together, level by level, until a file has a single root; a node thus stands for
an unbroken range of offsets.  Two replicas are compared from the roots down, and
only children of nodes that differ are looked at, so a sound archive costs one
comparison per file and a damaged record is found in a few steps.

An index beside each file tells where every record was stored, so damage to one
does not hide the others.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureprep.llm.part_files import read_parts, write_parts
from featureprep.session import checkpoint_dir
from featureprep.sources import files

FANOUT = 16
INDEX = ".index"
_END = b"\r\n\r\n"
_MEMBER = b"\x1f\x8b\x08" + bytes(5)  # how every stored member starts
_BLOCK = 1 << 16


def record_bytes(record_id: str, uri: str, content: bytes) -> bytes:
    """One WARC resource record."""
    uri = uri.replace("\r", "%0D").replace("\n", "%0A")
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:{record_id}>\r\n"
            f"WARC-Target-URI: {uri}\r\nContent-Type: text/html\r\n"
            f"Content-Length: {len(content)}")
    return head.encode() + _END + content + _END


def write_archive(pages: DataFrame, path: str, *, id_col: str = "page_id", uri_col: str = "url",
                  content_col: str = "html") -> None:
    """Write pages as compressed WARC files, one per partition, a member per record.

    Null addresses and contents are written as empty ones.
    """

    def write(batches, stream):
        import gzip

        import numpy as np

        index = []
        for batch in batches:
            for row in zip(*batch.columns):
                i, uri, content = (v.as_py() for v in row)
                data = record_bytes(str(i), uri or "", (content or "").encode())
                packed = gzip.compress(data, 1, mtime=0)
                stream.write(packed)
                index.append((len(packed), len(data), _tail(packed)))
        packed = np.array(index, "<i8").tobytes()
        return len(index), packed + zlib.crc32(packed).to_bytes(4, "little")

    write_parts(pages.select(id_col, uri_col, content_col), path, ".warc.gz", write, INDEX)


def _tail(packed: bytes) -> int:
    """The checksum and size that end a stored member."""
    return int.from_bytes(packed[-8:], "little", signed=True)


def _read_index(path: str) -> list[list[int]] | None:
    """Stored size, unpacked size and tail of each member; None if damaged."""
    import numpy as np

    try:
        data = files.read_bytes(path)
    except FileNotFoundError:
        return None
    if zlib.crc32(data[:-4]).to_bytes(4, "little") != data[-4:]:
        return None
    return np.frombuffer(data[:-4], "<i8").reshape(-1, 3).tolist()


def _unpack(packed: bytes) -> bytes | None:
    unpacker = zlib.decompressobj(31)
    try:
        data = unpacker.decompress(packed)
    except zlib.error:
        return None
    return data if unpacker.eof and not unpacker.unused_data else None


def find_members(stream):
    """Yield ``(offset, tail, unpacked bytes)`` of all sound members, wherever they start."""
    at = 0
    while True:
        stream.seek(at)
        block = stream.read(_BLOCK)
        start = block.find(_MEMBER)
        if start < 0:
            if len(block) < _BLOCK:
                return
            at += len(block) - len(_MEMBER) + 1
            continue
        at += start
        unpacker, block, data, last = zlib.decompressobj(31), block[start:], [], b""
        size = 0
        try:
            while block and not unpacker.eof:
                data.append(unpacker.decompress(block))
                used = len(block) - len(unpacker.unused_data)
                size += used
                last = (last + block[:used])[-8:]
                block = b"" if unpacker.eof else stream.read(_BLOCK)
        except zlib.error:
            pass
        if unpacker.eof:
            yield at, _tail(last), b"".join(data)
            at += size
        else:
            at += 1


def read_members(stream, index: list[list[int]] | None):
    """Yield ``(number, begin, record bytes)`` of all members that can be read.

    A member that is not at its place in the index is looked for in the whole
    file, as bytes before it may have been lost or added.  Without an index, the
    members found are numbered in their order.
    """
    at = begin = 0
    if index is None:
        for number, (_, _, data) in enumerate(find_members(stream)):
            yield number, begin, data
            begin += len(data)
        return
    end, strays = stream.size(), None
    for number, (size, length, tail) in enumerate(index):
        data = None
        if at + size <= end:
            stream.seek(at)
            packed = stream.read(size)
            data = _unpack(packed) if _tail(packed) == tail else None
        if data is None:
            if strays is None:
                places, place = {}, 0
                for stored, _, own in index:
                    places[place] = own
                    place += stored
                strays = {}
                for place, own, _ in find_members(stream):
                    if places.get(place) != own:
                        strays.setdefault(own, []).append(place)
            if strays.get(tail):
                stream.seek(strays[tail].pop(0))
                data = _unpack(stream.read(size))
        if data is not None:
            yield number, begin, data
        at += size
        begin += length


def _record_id(data: bytes) -> str:
    for line in data[:data.index(_END)].split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.lower() == b"warc-record-id":
            return value.strip().decode("utf-8", "replace")
    return ""


def hash_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per readable record of an archive written by :func:`write_archive`.

    Returns ``file`` and ``record`` (their numbers), ``record_id``, ``begin`` and
    ``end`` (offsets in the unpacked file) and ``digest`` (SHA-256).  Records that
    cannot be unpacked have no row; all others keep their number and offsets.
    """

    def read(number, name, before, stream):
        import hashlib

        import pyarrow as pa

        index = _read_index(files.join(path, name + INDEX))
        rows = [(number, record, _record_id(data), begin, begin + len(data),
                 hashlib.sha256(data).digest()) for record, begin, data in read_members(stream, index)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))],
                ["file", "record", "record_id", "begin", "end", "digest"])

    return read_parts(spark, path, read, "file bigint, record bigint, record_id string, "
                                         "begin bigint, end bigint, digest binary")


def tree_levels(records: DataFrame) -> list[DataFrame]:
    """The tree over each file's records, leaves first, roots last.

    Every level has ``file``, ``node``, ``begin``, ``end`` and ``digest``.
    """
    place = F.concat_ws("-", "begin", "end").cast("binary")
    level = records.select("file", F.col("record").alias("node"), "begin", "end",
                           F.unhex(F.sha2(F.concat(place, "digest"), 256)).alias("digest"))
    levels = [level.checkpoint()]
    widest = levels[0].agg(F.max("node")).first()[0] or 0
    while widest:
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        level = (levels[-1].groupBy("file", F.expr(f"node div {FANOUT}").alias("node"))
                 .agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                      children.alias("children"))
                 .select("file", "node", "begin", "end", F.unhex(F.sha2(F.aggregate(
                     "children", F.lit(b""), lambda a, c: F.concat(a, c["digest"])), 256))
                     .alias("digest")))
        levels.append(level.checkpoint())
        widest //= FANOUT
    return levels


def find_damage(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given as hashed records.

    Returns ``file``, ``record`` and ``damage``: ``changed``, ``moved`` to another
    place in the file, ``missing`` from the right or ``added`` to it.  ``record``
    is the number on the left, and for added records that on the right.  Equal
    replicas, and two empty ones, give an empty result.
    """
    checkpoint_dir(left.sparkSession)
    ours, theirs = tree_levels(left), tree_levels(right)
    while len(ours) < len(theirs):
        ours.append(ours[-1])
    while len(theirs) < len(ours):
        theirs.append(theirs[-1])
    differing = None
    for a, b in zip(reversed(ours), reversed(theirs)):
        if differing is not None:
            parent = F.expr(f"node div {FANOUT}")
            a, b = (x.withColumn("parent", parent).join(
                differing.select("file", F.col("node").alias("parent")), ["file", "parent"],
                "left_semi") for x in (a, b))
        a = a.select("file", "node", F.col("digest").alias("ours"))
        b = b.select("file", "node", F.col("digest").alias("theirs"))
        differing = (a.join(b, ["file", "node"], "full").where("not ours <=> theirs")
                     .checkpoint())

    def nth(records, by):
        order = Window.partitionBy("file", by).orderBy("record")
        return records.withColumn("nth", F.row_number().over(order))

    def leaves(records, side):
        places = differing.where(F.col(side).isNotNull()).select("file", F.col("node").alias("record"))
        return nth(records.join(places, ["file", "record"]).select(
            "file", "record", "record_id", "digest"), "digest")

    # Records with equal bytes have moved; the others are paired by their ids.
    theirs = leaves(right, "theirs").select(
        "file", "digest", "nth", F.col("record").alias("other"), F.col("record_id").alias("other_id"))
    pairs = leaves(left, "ours").join(theirs, ["file", "digest", "nth"], "full").drop("nth").checkpoint()
    gone = nth(pairs.where("other is null").select("file", "record", "record_id"), "record_id")
    new = nth(pairs.where("record is null").select(
        "file", F.col("other").alias("record"), F.col("other_id").alias("record_id")), "record_id")
    named = gone.join(new.withColumnRenamed("record", "other"), ["file", "record_id", "nth"], "full")
    return pairs.where("record is not null and other is not null").select(
        "file", "record", F.lit("moved").alias("damage")).union(named.select(
            "file", F.coalesce("record", "other"), F.expr(
                "case when other is null then 'missing' when record is null then 'added' "
                "else 'changed' end")))
