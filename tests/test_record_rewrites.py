"""Typed reads, even shards and comparisons of record files."""

import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from featureprep.functions import example_proto
from featureprep.operators.comparison import compare_rows
from featureprep.operators.reshuffle import random_places
from featureprep.plans import pipeline, record_jobs
from featureprep.sources import records as rec
from featureprep.sources.tfrecord_source import read_typed_records
from featureprep.sources.typed_records import fixed_length

LISTING = "file_id bigint, path string, split string, compression string, content binary"


def store(spark, folder, name, rows):
    spark.createDataFrame(rows, LISTING).write.parquet(f"{folder}/{name}.parquet")


def encode(**features):
    kinds = {int: "int", float: "float", bytes: "bytes"}
    return example_proto.encode([(name, kinds[kind], values) for name, (kind, *values)
                                 in features.items()])


# Records made up for the test, one for each thing that can be wrong.
RECORDS = [
    encode(dense=(float, 1.0, 2.0), label=(int, 1), words=(bytes, b"a", b"\xff"), extra=(int, 5)),
    encode(dense=(float, 1.0), label=(int, 0), weight=(float, 2.0)),
    encode(dense=(float, 1.0, 2.0)),
    encode(dense=(float, 1.0, 2.0), label=(bytes, b"1"), weight=(float,)),
    b"\xff\xff\xff",
]
FEATURES = [fixed_length("dense", T.FloatType(), 2), fixed_length("label", T.LongType()),
            fixed_length("weight", T.FloatType(), default=[1.0]),
            T.StructField("words", T.ArrayType(T.BinaryType()))]


def test_typed_reads(spark, tmp_path):
    framed = rec.frame_payloads(RECORDS)
    (tmp_path / "a.tfrecords").write_bytes(framed)
    (tmp_path / "b.tfrecords.gz").write_bytes(gzip.compress(framed[:70]) + gzip.compress(framed[70:]))
    rows = record_jobs.read_with_quarantine(spark, str(tmp_path), FEATURES).collect()
    assert len(rows) == 10
    for name in ("a.tfrecords", "b.tfrecords.gz"):
        found = sorted((r for r in rows if r["_path"].endswith(name)), key=lambda r: r["_record_index"])
        assert [tuple(r)[3:] for r in found] == [
            ([1.0, 2.0], 1, 1.0, [b"a", b"\xff"])] + [(None,) * 4] * 4
        assert [r["_errors"] for r in found] == [
            {}, {"dense": "has 1 values, not 2"}, {"label": "absent"},
            {"label": "holds bytes, not int", "weight": "has 0 values, not 1"},
            dict.fromkeys(["dense", "label", "weight", "words"], "the record is not an Example")]


def test_typed_reads_without_an_error_column(spark, tmp_path):
    (tmp_path / "a.tfrecords").write_bytes(rec.frame_payloads(RECORDS))
    schema = T.StructType([*FEATURES[1:3], T.StructField("_record_index", T.LongType())])
    found = read_typed_records(spark, str(tmp_path), schema, on_error="drop").collect()
    assert [tuple(r) for r in found] == [(1, 1.0, 0), (0, 2.0, 1)]
    with pytest.raises(Exception, match="feature label of record 2 absent"):
        read_typed_records(spark, str(tmp_path), schema).collect()
    with pytest.raises(ValueError, match="needs 2 values"):
        fixed_length("dense", T.FloatType(), 2, [1.0])


def test_gzip_streams_give_all_they_can():
    data = random.Random(1).randbytes(300_000)
    packed = gzip.compress(data[:200_000]) + gzip.compress(data[200_000:]) + bytes(70_000)

    def read(content):
        stream = rec.GzipStream(io.BytesIO(content))
        parts = list(iter(lambda: stream.read(777), b""))
        assert rec.unpack(content, "gzip") == (b"".join(parts), stream.status)
        return b"".join(parts), stream.status

    assert read(packed) == (data, rec.OK)
    got, status = read(packed[:250_000])
    assert status == rec.TRUNCATED and 230_000 < len(got) and data.startswith(got)
    got, status = read(packed[:100_000] + b"damage" + packed[100_006:])
    assert status == rec.CHECKSUM and len(got) >= 80_000
    assert read(b"") == (b"", rec.OK) and read(b"\x1f\x8b") == (b"", rec.TRUNCATED)


def made_up_files(sizes):
    return [(i, f"{i}.tfrecords", "train", "none", rec.frame_payloads(
        [encode(n=(int, 7)) if k % 3 else encode(f=(int, i), n=(int, k)) for k in range(size)]))
        for i, size in enumerate(sizes)]


def test_reshuffled_shards_hold_every_record(spark, tmp_path):
    sizes = [0, 1, 150, 7]
    store(spark, tmp_path, "record_files", made_up_files(sizes) + made_up_files(sizes)[:2] + [
        (9, "9.tfrecords", "eval", "none", rec.frame_payloads([b""]))])
    rows = record_jobs.reshuffle_record_shards(spark, str(tmp_path)).collect()
    inputs = {(i, k): p for i, _, _, _, content in made_up_files(sizes) for k, p in enumerate(
        content[a:a + n] for a, n in zip(*rec.frame(content)[:2]))}
    assert {(r["file_id"], r["record_index"]): bytes(r["payload"]) for r in rows} == inputs
    places = Counter(r["shard"] for r in rows)
    assert set(places) == set(range(16)) and set(places.values()) <= {9, 10}
    assert {(r["shard"], r["position"]) for r in rows} == {(s, p) for s in places for p in range(places[s])}


def test_places_depend_on_the_seed_alone(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS file_id", "id div 3 AS record_index")
    first, again, other = ({tuple(r)[:2]: (r["shard"], r["position"]) for r in random_places(
        rows.repartition(n), 7, seed).collect()} for n, seed in ((1, 5), (6, 5), (1, 6)))
    assert first == again != other
    # Neighbours end up apart: about one pair in seven shares a shard.
    together = sum(first[0, i][0] == first[0, i + 1][0] for i in range(333))
    assert 20 < together < 80
    assert random_places(rows.limit(0), 7, 5).count() == 0
    assert sorted(r["shard"] for r in random_places(rows.limit(3), 7, 5).collect()) == [0, 2, 4]


def test_compared_rows(spark):
    nan = float("nan")
    expected = [(1, [nan]), (1, [nan]), (1, [2.0]), (2, None), (3, []), (None, [1.0]), (4, [1.0]), (4, [1.0])]
    found = [(1, [nan]), (1, [3.0]), (1, [4.0]), (1, [5.0]), (2, []), (3, []), (None, [1.0]), (5, None)]
    frames = [spark.createDataFrame(rows, "k int, v array<float>") for rows in (expected, found)]
    got = {r["k"]: tuple(r)[1:] for r in compare_rows(*frames, ["k"]).collect()}
    # Expected, found, equal, different, missing, extra.
    assert got == {1: (3, 4, 1, 2, 0, 1), 2: (1, 1, 0, 1, 0, 0), 3: (1, 1, 1, 0, 0, 0),
                   None: (1, 1, 1, 0, 0, 0), 4: (2, 0, 0, 0, 2, 0), 5: (0, 1, 0, 0, 0, 1)}


def test_export_audit(spark, tmp_path):
    columns = ("example_id bigint, user_id bigint, logged_at timestamp_ntz, query_tokens array<string>, "
               "category array<string>, tag_ids array<bigint>, dense array<float>, label bigint, "
               "weight float")
    table = spark.sql("SELECT id AS example_id, 5L AS user_id, timestamp_ntz'2026-01-02 03:04:05' AS "
                      "logged_at, array('a', 'ü') AS query_tokens, cast(null AS array<string>) AS "
                      "category, array(id) AS tag_ids, array(float('nan')) AS dense, 1L AS label, "
                      "0.1f AS weight FROM range(6)")
    assert table.schema.simpleString() == spark.createDataFrame([], columns).select(
        *table.columns).schema.simpleString()
    table.write.parquet(f"{tmp_path}/train_examples.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/eval_examples.parquet")
    payloads = {r["example_id"]: bytes(r["payload"]) for r in rec.encode_examples(
        table, keep=("example_id",)).collect()}
    wrong_kind = example_proto.encode([("example_id", "int", [3]), ("label", "bytes", [b"1"])])
    framed = rec.frame_payloads([payloads[0], payloads[1], payloads[1], wrong_kind, payloads[4]])
    store(spark, tmp_path, "export_files", [
        (1, "a", "train", "gzip", gzip.compress(framed[:99]) + gzip.compress(framed[99:])),
        (1, "a", "train", "gzip", gzip.compress(framed[:99]) + gzip.compress(framed[99:])),
        (2, "b", "eval", "none", rec.frame_payloads([payloads[5]]) + b"cut")])
    matches, totals, damaged = record_jobs.audit_export(spark, str(tmp_path))
    found = record_jobs.record_split_consistency(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [
        ("eval", 5, 0, 1, 0), ("train", 1, 0, 1, 0), ("train", 2, 1, 0, 0), ("train", 3, 0, 0, 1),
        ("train", 5, 1, 0, 0)]
    assert {r["split"]: (r["n_expected"], r["n_found"], r["n_equal"]) for r in totals.collect()} == {
        "train": (6, 5, 3), "eval": (0, 1, 0)}
    assert [(r["file_id"], r["status"]) for r in damaged.collect()] == [(2, "truncated")]


def test_schema_comes_from_the_training_files(spark, tmp_path):
    train = [encode(x=(int, 1), tie=(int, 1), tag_ids=(int, 4)), encode(x=(int, 2), tie=(bytes, b"z"))]
    evals = [encode(x=(int, 3), tag_ids=(int, 4, 9), only=(int, 1)), encode(x=(float, 1.0))]
    listing = spark.createDataFrame([(1, "a", "train", "none", rec.frame_payloads(train)),
                                     (2, "b", "eval", "none", rec.frame_payloads(evals) + b"cut")], LISTING)
    params = pipeline.VocabularyParams(num_oov_buckets=1)
    for _ in range(2):  # a second run replaces the first one's quarantine
        encoded = pipeline.vocab_transform_job(listing, str(tmp_path), explicit_schema=None,
                                               params=params, features=["tag_ids"])
        model = pipeline.VocabularyModel.load(spark, pipeline.transform_path(str(tmp_path)))
        counts = pipeline.feature_counts(encoded, pipeline.load_schema(str(tmp_path)), model)
        # On a tie a feature holds bytes, so the first training record is refused.
        assert sorted(map(tuple, counts.collect())) == [
            ("eval", "tag_ids", "int", 1, 2, 2), ("eval", "tie", "bytes", 0, 0, None),
            ("eval", "x", "int", 1, 1, None), ("train", "tag_ids", "int", 0, 0, 0),
            ("train", "tie", "bytes", 1, 1, None), ("train", "x", "int", 1, 1, None)]
        failed, rejected = pipeline.quarantined(spark, str(tmp_path))
        assert [r["status"] for r in failed.collect()] == ["truncated"]
        assert sorted((r["file_id"], r["record_index"]) for r in rejected.collect()) == [(1, 0), (2, 1)]
