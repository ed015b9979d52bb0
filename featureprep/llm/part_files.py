"""Writing one file per partition, in order, and reading such files back.

Every task writes a file of its own name.  The list of the files that count is
written last, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureprep.session import ensure_package
from featureprep.sources import files

LIST = "_files.json"


def write_parts(rows: DataFrame, path: str, suffix: str, write: Callable,
                beside: str | None = None) -> None:
    """Write each partition with ``write(batches, stream) -> count``.

    ``path`` must be new or hold no finished list.  Partitions keep their order.
    With ``beside``, ``write`` also returns the bytes of a second file, whose name
    is that of the first and this suffix.
    """
    ensure_package(rows.sparkSession)
    if files.exists(files.join(path, LIST)):
        raise FileExistsError(f"{path} already holds files")
    files.makedirs(path)

    def run(batches: Iterator):
        import pyarrow as pa
        from pyspark import TaskContext

        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}{suffix}"
        system, target = files.resolve(files.join(path, name))
        with system.open_output_stream(target, compression=None) as stream:
            count = write(batches, stream)
        if beside:
            count, more = count
            files.write_bytes(files.join(path, name + beside), more)
        yield pa.RecordBatch.from_pydict(
            {"part": [context.partitionId()], "name": [name], "count": [count]})

    done = rows.mapInArrow(run, "part bigint, name string, count bigint").collect()
    listed = [{"name": r["name"], "count": r["count"]} for r in sorted(done)]
    files.write_text_atomic(files.join(path, LIST), json.dumps(listed))


def read_parts(spark: SparkSession, path: str, read: Callable, schema: str) -> DataFrame:
    """Read the listed files, one task each.

    ``read(number, name, before, stream)`` yields Arrow batches; ``before`` is
    the sum of the counts of all earlier files.
    """
    ensure_package(spark)
    listed = json.loads(files.read_bytes(files.join(path, LIST)))
    before, total = [], 0
    for entry in listed:
        before.append(total)
        total += entry["count"]
    out = StructType.fromDDL(schema)

    def run(batches: Iterator):
        for batch in batches:
            for number in batch.column(0).to_pylist():
                name = listed[number]["name"]
                system, source = files.resolve(files.join(path, name))
                with system.open_input_file(source) as stream:
                    yield from read(number, name, before[number], stream)

    return spark.range(0, len(listed), 1, max(1, len(listed))).mapInArrow(run, out)
