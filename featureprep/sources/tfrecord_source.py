"""``spark.read.format("tfrecord")`` and ``df.write.format("tfrecord")``.

Reading: one partition per file (``.gz`` files are decompressed on the fly);
each task streams its file record by record, never holding the whole file,
and yields Arrow batches of ``(path, record_index, payload)``, or of the typed
columns of the schema that the reader is given; see
:mod:`featureprep.sources.typed_records`.  Record files have no sync markers, so
parallelism comes from the number of files.  A corrupt or truncated file fails the
read unless the option ``on_corrupt`` is ``stop``, which keeps the records before
the failure.

Writing: the input must have a binary ``payload`` column.  Each task frames
its rows into a shard under ``<path>/_temporary/<job>/``; the job commit moves
the shards into ``<path>`` and removes its own temporary folder, and an abort
removes only the temporary folder, so readers never see a partial shard.

Mode ``overwrite`` names the shards ``data-NNNNN-of-NNNNN.tfrecords``.  If shards of
an earlier run with another count remain beside them, the new ones are listed in
``<path>/_shards.json``.  The reader follows that list, so the others no longer
belong to the folder; they are not deleted.  Mode ``append`` adds shards under names of their own.
"""

from __future__ import annotations

import fnmatch
import json
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from featureprep.session import ensure_package
from featureprep.sources import files
from featureprep.sources.typed_records import RecordParser

READ_SCHEMA = "path string, record_index bigint, payload binary"
RAW_NAMES = ["path", "record_index", "payload"]
SHARD_LIST = "_shards.json"


def _listed_shards(path: str) -> list[str] | None:
    """Names of the shards that belong to a folder; None where all files do."""
    listing = files.join(path, SHARD_LIST)
    return json.loads(files.read_bytes(listing)) if files.exists(listing) else None


def _list_record_files(path: str) -> list[str]:
    fs, p = files.resolve(path)
    import pyarrow.fs as pafs

    info = fs.get_file_info(p)
    if info.type == pafs.FileType.File:
        return [path]
    if info.type == pafs.FileType.Directory:
        found = files.list_files(path)
        listed = _listed_shards(path)
        if listed is not None:
            return [files.join(path, name) for name in listed]
    else:
        parent, pattern = posixpath.split(path)
        found = [f for f in files.list_files(parent) if fnmatch.fnmatch(posixpath.basename(f),
                                                                        pattern)]
    return [f for f in found if not posixpath.basename(f).startswith(("_", "."))
            and ".tfrecord" in posixpath.basename(f)]


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class TFRecordReader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.options, self.schema = options, schema

    def partitions(self):
        paths = []
        for p in self.options["path"].split(","):
            paths.extend(_list_record_files(p.strip()))
        return [_FilePartition(p) for p in sorted(set(paths))]

    def read(self, partition):
        from featureprep.sources.records import OK, GzipStream, stream_records

        to_batch = _raw_batch if self.schema.names == RAW_NAMES else RecordParser(
            self.schema, self.options.get("on_error", "fail")).batch
        fs, p = files.resolve(partition.path)
        with fs.open_input_stream(p, compression=None) as raw:
            stream = GzipStream(raw) if partition.path.endswith(".gz") else raw
            for item in stream_records(stream):
                if item[0] == "records":
                    _, first, payloads = item
                    if payloads:
                        yield to_batch(partition.path, first, payloads)
                    continue
                _, status, offset, _ = item
                if status == OK:
                    status = getattr(stream, "status", OK)
                if status != OK and self.options.get("on_corrupt", "error") != "stop":
                    at = "its end" if offset is None else f"byte {offset}"
                    raise OSError(f"{partition.path}: {status} record at {at}")


def _raw_batch(path: str, first: int, payloads: list[bytes]):
    import numpy as np
    import pyarrow as pa

    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(payloads), pa.string()),
         pa.array(np.arange(first, first + len(payloads), dtype=np.int64)),
         pa.array(payloads, pa.binary())], names=RAW_NAMES)


@dataclass
class ShardMessage(WriterCommitMessage):
    temp_path: str
    partition: int
    records: int


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, options, overwrite: bool):
        self.path = options["path"]
        self.overwrite = overwrite
        self.job = options.get("job_id") or uuid.uuid4().hex
        # Created on the driver before any task runs: remember whether this job
        # makes the temporary parent folder, so only then may it remove it.
        self.owns_parent = not files.exists(files.join(self.path, "_temporary"))

    def _temp_dir(self) -> str:
        return files.join(self.path, "_temporary", self.job)

    def write(self, iterator):
        from pyspark import TaskContext

        from featureprep.sources.records import frame_payloads

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        temp = files.join(self._temp_dir(), f"part-{pid:05d}-{attempt}.tfrecords")
        fs, p = files.resolve(temp)
        fs.create_dir(posixpath.dirname(p), recursive=True)
        n = 0
        with fs.open_output_stream(p) as out:
            for batch in iterator:
                payloads = batch.column("payload").to_pylist()
                out.write(frame_payloads([x or b"" for x in payloads]))
                n += len(payloads)
        return ShardMessage(temp_path=temp, partition=pid, records=n)

    def commit(self, messages):
        done = sorted((m for m in messages if m is not None), key=lambda m: m.partition)
        prefix = "data" if self.overwrite else f"data-{self.job}"
        names = [f"{prefix}-{i:05d}-of-{len(done):05d}.tfrecords" for i in range(len(done))]
        for m, name in zip(done, names):
            files.move(m.temp_path, files.join(self.path, name))
        listed = _listed_shards(self.path)
        if self.overwrite:
            present = map(posixpath.basename, _list_record_files(self.path))
            listed = [] if listed is not None or set(present) - set(names) else None
        if listed is not None:
            files.write_text_atomic(files.join(self.path, SHARD_LIST), json.dumps(listed + names))
        self._drop_temp()

    def abort(self, messages):
        self._drop_temp()

    def _drop_temp(self):
        temp = self._temp_dir()
        if files.exists(temp):
            files.delete_dir(temp)
        parent = files.join(self.path, "_temporary")
        if self.owns_parent and files.exists(parent) and not files.list_entries(parent):
            files.delete_dir(parent)


class TFRecordDataSource(DataSource):
    @classmethod
    def name(cls):
        return "tfrecord"

    def schema(self):
        return READ_SCHEMA

    def reader(self, schema):
        return TFRecordReader(self.options, schema)

    def writer(self, schema, overwrite):
        return TFRecordWriter(self.options, overwrite)


_REGISTERED: set[str] = set()


def register(spark: SparkSession) -> None:
    """Register the ``tfrecord`` format with the session (once per application)."""
    ensure_package(spark)
    app = spark.sparkContext.applicationId
    if app not in _REGISTERED:
        spark.dataSource.register(TFRecordDataSource)
        _REGISTERED.add(app)


def write_tfrecords(payloads: DataFrame, path: str, num_shards: int | None = None) -> None:
    """Write the ``payload`` column as framed shards, the whole content of ``path``.

    Shards that an earlier run left there no longer count.  With ``num_shards``
    the rows are spread evenly over exactly that many shards first (a
    round-robin shuffle).
    """
    register(payloads.sparkSession)
    df = payloads.select("payload")
    if num_shards:
        df = df.repartition(num_shards)
    df.write.format("tfrecord").mode("overwrite").save(path)


def read_typed_records(spark: SparkSession, path: str, schema: StructType, *,
                       on_corrupt: str = "error", on_error: str = "fail") -> DataFrame:
    """Records of every record file at ``path`` in the typed columns of ``schema``."""
    register(spark)
    return (spark.read.format("tfrecord").schema(schema).option("on_corrupt", on_corrupt)
            .option("on_error", on_error).load(path))


def read_tfrecords(spark: SparkSession, path: str, on_corrupt: str = "error") -> DataFrame:
    """Records of every record file at ``path`` (a file, folder or glob)."""
    register(spark)
    return (spark.read.format("tfrecord").option("on_corrupt", on_corrupt).load(path))
