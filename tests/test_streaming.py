import datetime
import os
import tempfile

import pytest

from featureprep.operators import vocabulary
from featureprep.operators.vocabulary import VocabularyParams
from featureprep.streaming import sinks

# Made-up arrivals: example 1 arrives twice (its re-delivery an hour later
# and with the other label), example 2 twice in the same file.
T0 = datetime.datetime(2026, 1, 1, 0, 0, 0)
SCHEMA = "example_id long, ingested_at timestamp, label long, title_tokens array<string>"
FIRST = [(1, T0, 0, ["a", "b"]), (2, T0 + datetime.timedelta(minutes=5), 1, ["b"]),
         (2, T0 + datetime.timedelta(minutes=1), 0, ["c", ""])]
SECOND = [(1, T0 + datetime.timedelta(hours=1), 1, ["a"]), (3, T0, 1, None)]


def _arrive(spark, folder, k, rows):
    part = os.path.join(folder, f"part-{k}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(part)


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_replay_of_a_half_written_batch_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(10)
    # A made-up stop: the files are in place, the marker is not.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        sinks.batch_path(table, 3))
    assert not sinks.committed(table, 3)
    assert sinks.write_batch_once(rows, table, 3)
    assert not sinks.write_batch_once(rows, table, 3)
    assert sinks.read_committed(spark, table, rows.schema).count() == 10
