"""Exactly-once outputs for ``foreachBatch`` sinks.

Spark may replay a micro-batch after a failure.  Each batch writes into its
own folder ``<table>/batch_id=<id>/`` and finishes with Spark's ``_SUCCESS``
marker; a replay of a batch that already committed is skipped, and readers
only take committed batches.  Files appear in a batch folder only when
Spark's commit protocol moves them there, so a batch that died mid-write
leaves nothing visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.sources import files


def batch_path(table: str, batch_id: int) -> str:
    return files.join(table, f"batch_id={batch_id:012d}")


def committed(table: str, batch_id: int) -> bool:
    return files.exists(files.join(batch_path(table, batch_id), "_SUCCESS"))


def write_batch_once(df: DataFrame, table: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``table`` unless already committed."""
    if committed(table, batch_id):
        return False
    # Overwriting drops files that a failed attempt moved here before it finished.
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))
    return True


def read_committed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All committed batches of ``table`` with a ``batch_id`` column."""
    fs, p = files.resolve(table)
    import pyarrow.fs as pafs

    infos = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    done = [i.path for i in infos if i.type == pafs.FileType.Directory
            and i.base_name.startswith("batch_id=")
            and fs.get_file_info(i.path + "/_SUCCESS").type == pafs.FileType.File]
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not done:
        return spark.createDataFrame([], full)
    prefix = table if "://" in table or table.startswith("file:") else table
    paths = [files.join(prefix, d.rsplit("/", 1)[-1]) for d in sorted(done)]
    return (spark.read.schema(schema).option("basePath", table).parquet(*paths)
            .withColumn("batch_id", F.regexp_extract(F.input_file_name(),
                                                     r"batch_id=(\d+)", 1).cast("bigint")))
