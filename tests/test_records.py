import datetime
import gzip
import math
import os
import tempfile

from pyspark.sql import functions as F

from featureprep.functions import example_proto
from featureprep.sources import files
from featureprep.sources import records as rec
from featureprep.sources.tfrecord_source import read_tfrecords, write_tfrecords


def _payload(i):
    return example_proto.encode([("id", "int", [i]), ("name", "bytes", [f"n{i}".encode()])])


def test_table_framing_statuses(spark):
    good = rec.frame_payloads([_payload(i) for i in range(3)])
    flipped = bytearray(good)
    flipped[len(rec.frame_payloads([_payload(0)])) + 14] ^= 0x55  # damaged second payload
    rows = [
        (1, "a.tfrecords", "train", "none", good),
        (1, "a.tfrecords", "train", "none", good),  # the same file listed twice
        (2, "b.tfrecords", "train", "none", good[:-3]),
        (3, "c.tfrecords", "eval", "none", bytes(flipped)),
        (4, "d.tfrecords.gz", "eval", "gzip", gzip.compress(good)),
        (5, "e.tfrecords", "eval", "none", b""),
    ]
    df = spark.createDataFrame(rows, "file_id long, path string, split string, "
                                     "compression string, content binary")
    framed = rec.frame_record_files(rec.distinct_files(df))
    status = {r["file_id"]: (r["status"], r["n_records"], r["bad_offset"])
              for r in rec.file_status_of(framed).collect()}
    second = len(rec.frame_payloads([_payload(0)]))
    third = len(rec.frame_payloads([_payload(0), _payload(1)]))
    assert status == {1: ("ok", 3, None), 2: ("truncated", 2, third),
                      3: ("checksum", 1, second), 4: ("ok", 3, None), 5: ("ok", 0, None)}
    records = rec.records_of(framed)
    assert records.count() == 3 + 2 + 1 + 3
    decoded = rec.decode_examples(records, [("id", "int"), ("name", "bytes")]).collect()
    assert sorted(r["id"][0] for r in decoded if r["reject_reason"] is None) == [
        0, 0, 0, 0, 1, 1, 1, 2, 2]
    kinds = rec.decode_examples(records, [("id", "bytes")]).filter(
        F.col("reject_reason").isNotNull()).count()
    assert kinds == records.count()


def test_files_of_one_table_part_are_framed_by_several_tasks(spark, tmp_path):
    content = rec.frame_payloads([os.urandom(1000) for _ in range(1500)])
    listing = spark.createDataFrame([(i, f"{i}.tfrecords", content) for i in range(16)],
                                    "file_id long, path string, content binary")
    listing.coalesce(1).write.parquet(str(tmp_path / "files"))
    stored = spark.read.parquet(str(tmp_path / "files"))
    framed = rec.records_of(rec.frame_record_files(rec.distinct_files(stored)))
    found = framed.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(found) > 1
    assert sum(r["count"] for r in found) == 16 * 1500


def test_write_read_round_trip(spark):
    # Rows made up for the test: nulls, empty lists, NaN, negative integers,
    # a timestamp and non-ASCII text.
    rows = [
        (1, [1.5, float("nan")], "héllo", [-1, 2**40], datetime.datetime(2026, 1, 2, 3, 4, 5)),
        (2, [], None, [], None),
        (3, None, "", None, datetime.datetime(1970, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, f array<double>, s string, t array<bigint>, "
                                     "ts timestamp")
    out = tempfile.mkdtemp(prefix="fp-test-")
    write_tfrecords(rec.encode_examples(df), out, num_shards=2)
    names = sorted(os.path.basename(p) for p in files.list_files(out))
    assert names == ["data-00000-of-00002.tfrecords", "data-00001-of-00002.tfrecords"]
    assert not files.exists(files.join(out, "_temporary"))
    back = rec.decode_examples(read_tfrecords(spark, out),
                               [("k", "int"), ("f", "float"), ("s", "bytes"), ("t", "int"),
                                ("ts", "int")], keep=("path",)).collect()
    by_key = {r["k"][0]: r for r in back}
    assert set(by_key) == {1, 2, 3}
    assert by_key[1]["f"][0] == 1.5 and math.isnan(by_key[1]["f"][1])
    assert by_key[1]["s"] == ["héllo".encode()] and by_key[1]["t"] == [-1, 2**40]
    assert by_key[1]["ts"] == [int(datetime.datetime(2026, 1, 2, 3, 4, 5,
                                                     tzinfo=datetime.timezone.utc).timestamp()
                                   * 1_000_000)]
    assert by_key[2]["f"] == [] and by_key[2]["s"] is None and by_key[2]["t"] == []
    assert by_key[3]["f"] is None and by_key[3]["s"] == [b""] and by_key[3]["ts"] == [0]


def test_rerun_replaces_all_shards_and_append_adds(spark):
    def numbers(path):
        back = rec.decode_examples(read_tfrecords(spark, path), [("id", "int")], keep=("path",))
        return sorted(r["id"][0] for r in back.collect())

    out = tempfile.mkdtemp(prefix="fp-test-")
    rows = rec.encode_examples(spark.range(20))
    write_tfrecords(rows, out, num_shards=5)
    write_tfrecords(rows, out, num_shards=2)
    assert numbers(out) == list(range(20))
    write_tfrecords(rows, out, num_shards=3)
    assert numbers(out) == list(range(20))
    for _ in range(2):
        rec.encode_examples(spark.range(20, 23)).write.format("tfrecord").mode("append").save(out)
    assert numbers(out) == sorted([*range(20), *range(20, 23), *range(20, 23)])
