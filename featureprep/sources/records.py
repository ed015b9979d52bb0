"""TFRecord framing, Example decoding and encoding as Spark operators.

A record is ``uint64 length | masked CRC-32C(length) | payload | masked
CRC-32C(payload)``, little-endian.  Files are read in order and stop at the
first failure: a length checksum is checked before the length is used, and a
record cut off by the end of the file is a truncation.  Records before the
failure count; the file's status says what failed and where.

All per-file and per-record work runs in Python tasks on Arrow batches.  Files are
dealt out over the cluster and reach Python one at a time, so a task's memory
depends on its largest file, not on their number.  Checksums are verified for all
records of a file at once (:func:`featureprep.functions.crc32c.crc32c_many`).
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions import example_proto
from featureprep.functions.crc32c import crc32c_many, mask_array
from featureprep.session import ensure_package, spread

OK, CHECKSUM, TRUNCATED = "ok", "checksum", "truncated"

# Largest number of decoded records per output Arrow batch.
OUTPUT_BATCH_ROWS = 4096

FRAMED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("compression", T.StringType()),
    T.StructField("is_record", T.BooleanType()),
    T.StructField("record_index", T.LongType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("length", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("bad_offset", T.LongType()),
])

KIND_TYPES = {
    example_proto.BYTES: T.ArrayType(T.BinaryType()),
    example_proto.INT: T.ArrayType(T.LongType()),
    example_proto.FLOAT: T.ArrayType(T.FloatType()),
}


# --------------------------------------------------------------------------
# Framing
# --------------------------------------------------------------------------

# Packed bytes read at a time, and the most that a gzip header may take.
_PACKED_BLOCK = 1 << 14
_HEADER_BYTES = 1 << 16


class GzipStream:
    """Reads what a gzip file holds, without having it all in memory.

    The file may consist of several parts, one after the other.  Each part's own
    checksum and length are compared.  At damage, everything unpacked so far is
    given out, and ``status`` tells the reason: ``'checksum'`` or ``'truncated'``.
    """

    def __init__(self, source):
        self.status = OK
        self._source, self._packed, self._ready = source, b"", bytearray()
        self._blocks = self._unpack()

    def read(self, n: int) -> bytes:
        """The next ``n`` bytes, or fewer at the end."""
        while len(self._ready) < n:
            block = next(self._blocks, None)
            if block is None:
                break
            self._ready += block
        out = bytes(self._ready[:n])
        del self._ready[:n]
        return out

    def read_all(self) -> bytes:
        return b"".join(self._blocks)

    def _fill(self, n: int) -> None:
        while len(self._packed) < n:
            more = self._source.read(n - len(self._packed))
            if not more:
                break
            self._packed += more

    def _next_part(self) -> bool:
        self._fill(_HEADER_BYTES)
        while self._packed and not self._packed.strip(b"\0"):  # zero bytes may pad the end
            self._packed = b""
            self._fill(_HEADER_BYTES)
        return bool(self._packed)

    def _unpack(self):
        while self._next_part():
            body = _gzip_body(self._packed)
            if body is None:
                self.status = TRUNCATED if len(self._packed) < 18 else CHECKSUM
                return
            self._packed = self._packed[body:]
            # Raw decoding leaves the check of the trailer, and so its data, to us.
            d, crc, size = zlib.decompressobj(wbits=-zlib.MAX_WBITS), 0, 0
            while not d.eof:
                self._fill(_PACKED_BLOCK)
                if not self._packed:
                    self.status = TRUNCATED
                    return
                try:
                    data = d.decompress(self._packed[:_PACKED_BLOCK])
                except zlib.error:
                    self.status = CHECKSUM
                    return
                self._packed = self._packed[_PACKED_BLOCK:]
                crc, size = zlib.crc32(data, crc), size + len(data)
                yield data
            self._packed = d.unused_data + self._packed
            self._fill(8)
            if len(self._packed) < 8:
                self.status = TRUNCATED
                return
            if struct.unpack_from("<II", self._packed) != (crc, size & 0xFFFFFFFF):
                self.status = CHECKSUM
                return
            self._packed = self._packed[8:]


def unpack(content: bytes, compression: str | None) -> tuple[bytes, str]:
    """The unpacked content of a file, and whether its packing was sound."""
    if compression not in ("gzip", "gz"):
        return content, OK
    stream = GzipStream(io.BytesIO(content))
    return stream.read_all(), stream.status


def decompress(content: bytes, compression: str | None) -> bytes:
    """The unpacked content of a file, up to the first damage if there is any."""
    return unpack(content, compression)[0]


def _gzip_body(part: bytes) -> int | None:
    """Where the packed data of a gzip part starts; None without a whole header."""
    if len(part) < 10 or part[:3] != b"\x1f\x8b\x08":
        return None
    flags, at = part[3], 10
    if flags & 4:  # an extra field with its length
        at += 2 + int.from_bytes(part[10:12], "little")
    for flag in (8, 16):  # a file name and a comment, each ended by a zero byte
        if flags & flag:
            at = part.find(b"\0", at) + 1
            if not at:
                return None
    at += 2 if flags & 2 else 0
    return at if at < len(part) else None


def _u32_at(buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    b = [buf[offsets + i].astype(np.uint32) for i in range(4)]
    return b[0] | (b[1] << np.uint32(8)) | (b[2] << np.uint32(16)) | (b[3] << np.uint32(24))


def frame(content: bytes):
    """Split one file's bytes into records.

    Returns ``(starts, lengths, status, bad_offset)``: payload starts and
    lengths of the records before the first failure, ``'ok'``,
    ``'checksum'`` or ``'truncated'``, and the byte offset where the failing
    record starts (``None`` when ok).
    """
    n = len(content)
    heads: list[int] = []
    lengths: list[int] = []
    pos = 0
    stop, stop_at = OK, None
    while pos < n:
        if n - pos < 12:
            stop, stop_at = TRUNCATED, pos
            break
        length = struct.unpack_from("<Q", content, pos)[0]
        heads.append(pos)
        if length > n - pos - 16:
            stop, stop_at = TRUNCATED, pos
            break
        lengths.append(length)
        pos += 16 + length
    buf = np.frombuffer(content, dtype=np.uint8)
    head_arr = np.asarray(heads, dtype=np.int64)
    len_arr = np.asarray(lengths, dtype=np.int64)
    complete = len(lengths)
    first_bad = None
    if len(heads):
        got = mask_array(crc32c_many(buf, head_arr, np.full(len(heads), 8, dtype=np.int64)))
        bad = np.nonzero(got != _u32_at(buf, head_arr + 8))[0]
        if len(bad):
            first_bad = int(bad[0])
    if complete:
        starts = head_arr[:complete] + 12
        got = mask_array(crc32c_many(buf, starts, len_arr))
        bad = np.nonzero(got != _u32_at(buf, starts + len_arr))[0]
        if len(bad) and (first_bad is None or int(bad[0]) < first_bad):
            first_bad = int(bad[0])
    if first_bad is not None:
        return (head_arr[:first_bad] + 12, len_arr[:first_bad], CHECKSUM, int(heads[first_bad]))
    return head_arr[:complete] + 12, len_arr, stop, stop_at


def _frame_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frame the files of one group; Spark tells from the annotation to stream the result."""
    arrow_schema = pa.schema([
        ("file_id", pa.int64()), ("path", pa.string()), ("split", pa.string()),
        ("compression", pa.string()), ("is_record", pa.bool_()), ("record_index", pa.int64()),
        ("payload", pa.binary()), ("length", pa.int64()), ("status", pa.string()),
        ("n_records", pa.int64()), ("bad_offset", pa.int64())])
    for rb in batches:
        cols = {n: rb.column(n) for n in rb.schema.names}
        for i in range(rb.num_rows):
            file_id = cols["file_id"][i].as_py()
            path = cols["path"][i].as_py()
            split = cols["split"][i].as_py() if "split" in cols else None
            comp = cols["compression"][i].as_py() if "compression" in cols else None
            raw = cols["content"][i].as_py() or b""
            content, packing = unpack(raw, comp)
            starts, lengths, status, bad = frame(content)
            if status == OK and packing != OK:
                status, bad = packing, len(content)
            for lo in range(0, len(starts), OUTPUT_BATCH_ROWS):
                s = starts[lo:lo + OUTPUT_BATCH_ROWS]
                ln = lengths[lo:lo + OUTPUT_BATCH_ROWS]
                k = len(s)
                payloads = [content[a:a + b] for a, b in zip(s.tolist(), ln.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([file_id] * k, pa.int64()), pa.array([path] * k, pa.string()),
                    pa.array([split] * k, pa.string()), pa.array([comp] * k, pa.string()),
                    pa.array([True] * k, pa.bool_()),
                    pa.array(np.arange(lo, lo + k, dtype=np.int64)),
                    pa.array(payloads, pa.binary()), pa.array(ln, pa.int64()),
                    pa.nulls(k, pa.string()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()),
                ], schema=arrow_schema)
            yield pa.RecordBatch.from_arrays([
                pa.array([file_id], pa.int64()), pa.array([path], pa.string()),
                pa.array([split], pa.string()), pa.array([comp], pa.string()),
                pa.array([False], pa.bool_()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                pa.nulls(1, pa.int64()), pa.array([status], pa.string()),
                pa.array([len(starts)], pa.int64()), pa.array([bad], pa.int64()),
            ], schema=arrow_schema)


def distinct_files(files: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """One row per ``file_id`` from a file listing whose repeated ids are copies.

    Which copy stays is decided on a narrow key table (id and source row),
    so the file contents themselves are never shuffled; the winners are
    broadcast when their count is under ``broadcast_limit``.
    """
    try:
        keyed = files.withColumn("_fp_src", F.struct(F.col("_metadata.file_path"),
                                                     F.col("_metadata.row_index")))
    except Exception:
        return files.dropDuplicates(["file_id"])
    winners = keyed.groupBy("file_id").agg(F.min("_fp_src").alias("_fp_src"))
    n = winners.count()
    if n <= broadcast_limit:
        winners = F.broadcast(winners)
    return keyed.join(winners, ["file_id", "_fp_src"], "left_semi").drop("_fp_src")


def frame_record_files(files: DataFrame) -> DataFrame:
    """Frame every listed file: record rows plus one status row per file.

    ``files`` holds ``file_id, path, content`` and optionally ``split`` and
    ``compression``.  Use :func:`records_of` and :func:`file_status_of` on
    the result; persist it when both are needed.  A batch of files could hold more
    than Python has memory for, so each file is a group of its own.
    """
    ensure_package(files.sparkSession)
    cols = ["file_id", "path", "content"] + [c for c in ("split", "compression")
                                              if c in files.columns]
    return files.select(*cols).groupBy("file_id").applyInArrow(_frame_files, FRAMED_SCHEMA)


def records_of(framed: DataFrame) -> DataFrame:
    return framed.filter(F.col("is_record")).select(
        "file_id", "path", "split", "compression", "record_index", "payload", "length")


def file_status_of(framed: DataFrame) -> DataFrame:
    return framed.filter(~F.col("is_record")).select(
        "file_id", "path", "split", "compression", "status", "n_records", "bad_offset")


# --------------------------------------------------------------------------
# Decoding Examples
# --------------------------------------------------------------------------

# Records whose values are Python objects at the same time, at most.
DECODED_ROWS = 1000


def _python_lists(column: pa.ListArray) -> list[list | None]:
    """``column.to_pylist()``, several times faster unless lists hold nulls."""
    offsets = column.offsets.to_numpy()
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    if values.null_count or not len(values):
        return column.to_pylist()
    if values.type == pa.binary():
        _, ends, data = values.buffers()
        ends = np.frombuffer(ends, np.int32)[values.offset:values.offset + len(values) + 1]
        block = bytes(memoryview(data)[ends[0]:ends[-1]]) if data else b""
        ends = (ends - ends[0]).tolist()
        flat = [block[a:b] for a, b in zip(ends, ends[1:])]
    else:
        flat = values.to_numpy(zero_copy_only=False).tolist()
    offsets = (offsets - offsets[0]).tolist()
    out = [flat[a:b] for a, b in zip(offsets, offsets[1:])]
    if column.null_count:
        for i in np.flatnonzero(column.is_null().to_numpy(zero_copy_only=False)).tolist():
            out[i] = None
    return out


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, DECODED_ROWS):
            yield batch.slice(start, DECODED_ROWS)


def _decode_typed(spec: Sequence[tuple[str, str]], keep: Sequence[str], keep_sound: bool):
    def run(batches):
        from google.protobuf.message import DecodeError

        kinds = dict(spec)
        arrow_types = {example_proto.BYTES: pa.list_(pa.binary()),
                       example_proto.INT: pa.list_(pa.int64()),
                       example_proto.FLOAT: pa.list_(pa.float32())}
        for rb in _slices(batches):
            values = {name: [] for name, _ in spec}
            reject = []
            payloads = rb.column("payload").to_pylist()
            for payload in payloads:
                reason = None
                try:
                    parsed = example_proto.decode(payload or b"")
                except DecodeError:
                    parsed, reason = {}, "unparsable payload"
                row = {}
                for name, kind in spec:
                    got = parsed.get(name)
                    if got is None:
                        row[name] = None
                    elif got[0] is None or got[0] == kind:
                        row[name] = got[1]
                    else:
                        reason = reason or f"feature {name} is {got[0]}, declared {kinds[name]}"
                        row[name] = None
                for name, _ in spec:
                    values[name].append(None if reason and not keep_sound else row.get(name))
                reject.append(reason)
            arrays = [rb.column(k) for k in keep]
            arrays += [pa.array(values[name], arrow_types[kind]) for name, kind in spec]
            arrays.append(pa.array(reject, pa.string()))
            yield pa.RecordBatch.from_arrays(
                arrays, names=list(keep) + [n for n, _ in spec] + ["reject_reason"])
    return run


def decode_examples(records: DataFrame, spec: Sequence[tuple[str, str]],
                    keep: Sequence[str] = ("file_id", "record_index"),
                    keep_sound: bool = False) -> DataFrame:
    """Parse ``payload`` under ``spec`` (``[(feature, kind)]``).

    Every feature is variable-length: absent is null, present but empty is
    ``[]``.  Features outside the spec are dropped.  A record that does not
    parse, or holds a spec feature of another kind, gets a ``reject_reason``
    and null features; split on that column to quarantine it.  With ``keep_sound``
    only the features at fault are null.
    """
    ensure_package(records.sparkSession)
    in_schema = records.select(*keep).schema
    fields = list(in_schema.fields) + [T.StructField(n, KIND_TYPES[k]) for n, k in spec]
    fields.append(T.StructField("reject_reason", T.StringType()))
    return spread(records.select(*keep, "payload")).mapInArrow(
        _decode_typed(spec, keep, keep_sound), T.StructType(fields))


LONG_FORM_FIELDS = [
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_values", T.LongType()),
    T.StructField("bytes_values", T.ArrayType(T.BinaryType())),
    T.StructField("num_values", T.ArrayType(T.DoubleType())),
]


def decode_files(files: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Frame and decode listed files in one pass, with a row for each file's status.

    Persist the result before splitting it with :func:`sort_out`.
    """
    return decode_examples(frame_record_files(files), spec, keep=(
        "split", "file_id", "path", "record_index", "is_record", "status", "n_records", "bad_offset"))


def sort_out(decoded: DataFrame, spec: Sequence[tuple[str, str]]
             ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted records, failed files and rejected records of :func:`decode_files`.

    Accepted rows have ``split, file_id, record_index`` and the features, byte
    strings as ``array<string>`` with their bytes kept.
    """
    failed = decoded.filter(~F.col("is_record") & (F.col("status") != OK)).select(
        "file_id", "path", "split", "status", "n_records", "bad_offset")
    records = decoded.filter(F.col("is_record"))
    rejected = records.filter(F.col("reject_reason").isNotNull()).select(
        "split", "file_id", "record_index", "reject_reason")
    accepted = records.filter(F.col("reject_reason").isNull()).select(
        "split", "file_id", "record_index",
        *[(F.col(n).cast("array<string>") if k == example_proto.BYTES else F.col(n)).alias(n)
          for n, k in spec])
    return accepted, failed, rejected


def _decode_long(keep: Sequence[str]):
    def run(batches):
        from google.protobuf.message import DecodeError

        for rb in _slices(batches):
            keep_cols = [rb.column(k).to_pylist() for k in keep]
            out_keep = [[] for _ in keep]
            feature, kind, nvals, bvals, fvals = [], [], [], [], []
            for i, payload in enumerate(rb.column("payload").to_pylist()):
                try:
                    parsed = example_proto.decode(payload or b"")
                except DecodeError:
                    continue
                for name, (k, vals) in parsed.items():
                    for j, col in enumerate(keep_cols):
                        out_keep[j].append(col[i])
                    feature.append(name)
                    kind.append(k)
                    nvals.append(len(vals))
                    bvals.append(vals if k == example_proto.BYTES else None)
                    fvals.append([float(v) for v in vals]
                                 if k in (example_proto.INT, example_proto.FLOAT) else None)
            arrays = [pa.array(v, rb.schema.field(k).type) for v, k in zip(out_keep, keep)]
            arrays += [pa.array(feature, pa.string()), pa.array(kind, pa.string()),
                       pa.array(nvals, pa.int64()), pa.array(bvals, pa.list_(pa.binary())),
                       pa.array(fvals, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                arrays, names=list(keep) + ["feature", "kind", "n_values", "bytes_values",
                                            "num_values"])
    return run


def example_features(records: DataFrame, keep: Sequence[str] = ("file_id", "record_index")
                     ) -> DataFrame:
    """Long form of every record: one row per feature with its kind and values.

    The discovery scan: it needs no schema, so unknown features and kind
    conflicts show up.  Bytes values are kept for value checks.
    """
    ensure_package(records.sparkSession)
    in_schema = records.select(*keep).schema
    schema = T.StructType(list(in_schema.fields) + LONG_FORM_FIELDS)
    return spread(records.select(*keep, "payload")).mapInArrow(_decode_long(keep), schema)


# --------------------------------------------------------------------------
# Encoding Examples
# --------------------------------------------------------------------------

def _feature_kind(dtype: T.DataType) -> str:
    element = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    if isinstance(element, (T.FloatType, T.DoubleType, T.DecimalType)):
        return example_proto.FLOAT
    if isinstance(element, (T.StringType, T.BinaryType)):
        return example_proto.BYTES
    if isinstance(element, (T.StructType, T.MapType, T.ArrayType)):
        raise TypeError(f"nested type {dtype.simpleString()} cannot be a feature")
    return example_proto.INT


def _prefix_free(names) -> bool:
    raw = sorted(n.encode("utf-8") for n in names)
    return not any(b.startswith(a) for a, b in zip(raw, raw[1:]))


def _encode_rows(kinds, keep):
    def run(batches):
        ordered = sorted(kinds, key=lambda k: k[0].encode("utf-8"))
        # Both encoders give the same bytes unless a name prefixes another;
        # the message-based one is faster.
        encode = (example_proto.encode_with_messages if _prefix_free([n for n, _ in kinds])
                  else example_proto.encode)
        for rb in _slices(batches):
            cols = {name: _python_lists(rb.column(name)) for name, _ in kinds}
            out = []
            for i in range(rb.num_rows):
                feats = [(name, kind, cols[name][i]) for name, kind in ordered
                         if cols[name][i] is not None]
                out.append(encode(feats))
            arrays = [rb.column(k) for k in keep] + [pa.array(out, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["payload"])
    return run


def encode_examples(df: DataFrame, features: Sequence[str] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """One serialized Example per row (features in ascending name order).

    Scalars become one-value lists; timestamps epoch microseconds, dates
    epoch days, booleans 0/1, doubles 32-bit floats.  Null columns are left
    out; ``[]`` gives a present feature with no values.  Returns the ``keep``
    columns and ``payload``.
    """
    ensure_package(df.sparkSession)
    features = list(features or df.columns)
    kinds = [(name, _feature_kind(df.schema[name].dataType)) for name in features]
    keep_names = [f"_keep_{k}" for k in keep]
    staged = spread(df.select(*[F.col(k).alias(n) for k, n in zip(keep, keep_names)],
                              *[_feature_list(df, name) for name in features]))
    schema = T.StructType([staged.schema[k] for k in keep_names] +
                          [T.StructField("payload", T.BinaryType())])
    encoded = staged.mapInArrow(_encode_rows(kinds, keep_names), schema)
    return encoded.select(*[F.col(n).alias(k) for k, n in zip(keep, keep_names)], "payload")


def feature_lists(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns, and each feature as the value list its Example has."""
    return df.select(*keep, *[_feature_list(df, name) for name in features])


def _feature_list(df: DataFrame, name: str):
    """A column as the value list of its Example kind (plain casts where possible)."""
    from featureprep.functions.tokens import epoch_micros

    dtype = df.schema[name].dataType
    kind = _feature_kind(dtype)
    element = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    col = F.col(name)
    target = {example_proto.INT: "bigint", example_proto.FLOAT: "float",
              example_proto.BYTES: "binary"}[kind]
    if isinstance(element, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        def conv(c):
            if isinstance(element, T.DateType):
                return F.unix_date(c).cast("bigint")
            return epoch_micros(c, element)
        if isinstance(dtype, T.ArrayType):
            return F.transform(col, conv).alias(name)
        return F.when(col.isNull(), F.lit(None)).otherwise(F.array(conv(col))).alias(name)
    if isinstance(dtype, T.ArrayType):
        return col.cast(f"array<{target}>").alias(name)
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array(col.cast(target))).alias(name)


def frame_payloads(payloads: list[bytes]) -> bytes:
    """Frame serialized records with length and payload checksums."""
    if not payloads:
        return b""
    lengths = np.asarray([len(p) for p in payloads], dtype=np.int64)
    heads = b"".join(struct.pack("<Q", n) for n in lengths.tolist())
    head_crc = mask_array(crc32c_many(heads, np.arange(len(payloads)) * 8,
                                      np.full(len(payloads), 8)))
    body = b"".join(payloads)
    body_crc = mask_array(crc32c_many(body, np.cumsum(lengths) - lengths, lengths))
    out = bytearray()
    for i, p in enumerate(payloads):
        out += heads[8 * i: 8 * i + 8]
        out += struct.pack("<I", int(head_crc[i]))
        out += p
        out += struct.pack("<I", int(body_crc[i]))
    return bytes(out)


def stream_records(stream, batch_records: int = 4096):
    """Frame records from a readable binary stream without loading the file.

    Yields ``("records", first_index, payloads)`` batches, then one final
    ``("status", status, bad_offset, n_records)``.  Each length checksum is
    checked before its length is used; payload checksums are verified for a
    whole batch at once, and nothing after the first failure is yielded.
    """
    from featureprep.functions.crc32c import crc32c, mask

    pos = 0
    index = 0
    pending: list[bytes] = []
    stored: list[int] = []
    offsets: list[int] = []

    def verify():
        if not pending:
            return None
        lengths = np.asarray([len(p) for p in pending], dtype=np.int64)
        got = mask_array(crc32c_many(b"".join(pending), np.cumsum(lengths) - lengths, lengths))
        bad = np.nonzero(got != np.asarray(stored, dtype=np.uint32))[0]
        return int(bad[0]) if len(bad) else None

    status, bad_offset = OK, None
    while True:
        try:
            head = stream.read(12)
        except (EOFError, OSError, zlib.error):
            head = b""
            status, bad_offset = TRUNCATED, pos
        if status != OK or not head:
            break
        if len(head) < 12:
            status, bad_offset = TRUNCATED, pos
            break
        length = struct.unpack_from("<Q", head, 0)[0]
        if mask(crc32c(head[:8])) != struct.unpack_from("<I", head, 8)[0]:
            status, bad_offset = CHECKSUM, pos
            break
        try:
            body = stream.read(length + 4)
        except (EOFError, OSError, zlib.error):
            body = b""
        if len(body) < length + 4:
            status, bad_offset = TRUNCATED, pos
            break
        pending.append(body[:length])
        stored.append(struct.unpack_from("<I", body, length)[0])
        offsets.append(pos)
        pos += 16 + length
        if len(pending) >= batch_records:
            bad = verify()
            if bad is not None:
                yield ("records", index, pending[:bad])
                yield ("status", CHECKSUM, offsets[bad], index + bad)
                return
            yield ("records", index, pending)
            index += len(pending)
            pending, stored, offsets = [], [], []
    bad = verify()
    if bad is not None:
        yield ("records", index, pending[:bad])
        yield ("status", CHECKSUM, offsets[bad], index + bad)
        return
    if pending:
        yield ("records", index, pending)
        index += len(pending)
    yield ("status", status, bad_offset, index)
