"""Record-file jobs: framing checks, parsing, discovery, size and UTF-8 audits,
and writing tables as sharded record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions import example_proto
from featureprep.operators.batching import with_batches
from featureprep.operators.comparison import compare_rows
from featureprep.operators.distributions import feature_histograms
from featureprep.operators.reshuffle import reshuffle_records
from featureprep.session import work_dir
from featureprep.sources import records as rec
from featureprep.sources.tables import read_table
from featureprep.sources.tfrecord_source import (
    read_tfrecords,
    read_typed_records,
    write_tfrecords,
)
from featureprep.sources.typed_records import ERRORS, ERRORS_TYPE, INDEX, PATH

BATCH_SIZE = 32


def record_files(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """The file listing with each file once, optionally one split only."""
    files = read_table(spark, data_dir, "record_files")
    if split is not None:
        files = files.filter(F.col("split") == F.lit(split))
    return rec.distinct_files(files)


def framed_files(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return rec.frame_record_files(record_files(spark, data_dir, split))


def declared_spec(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """``[(feature, kind)]`` of the declared input schema, in table order."""
    rows = read_table(spark, data_dir, "input_schema").select("feature", "kind").collect()
    return [(r["feature"], r["kind"]) for r in rows]


def _write_quarantine(df: DataFrame, name: str) -> str:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path + "/quarantine")
    return path + "/quarantine"


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw framed records of every file; failing files go to a quarantine table."""
    framed = framed_files(spark, data_dir).persist()
    status = rec.file_status_of(framed)
    _write_quarantine(status.filter(F.col("status") != rec.OK), "scan_records")
    return rec.records_of(framed).select("file_id", "path", "record_index", "payload", "length")


def quarantine_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: sound or not, usable records, and the offset where it breaks."""
    status = rec.file_status_of(framed_files(spark, data_dir)).select(
        "file_id", "path", "split", "status", "n_records", "bad_offset").persist()
    _write_quarantine(status.filter(F.col("status") != rec.OK), "quarantine_corrupt_records")
    return status


def _parsed(spark, data_dir, split=None, quarantine_name=None) -> DataFrame:
    spec = declared_spec(spark, data_dir)
    records = rec.records_of(framed_files(spark, data_dir, split))
    decoded = rec.decode_examples(records, spec, keep=("file_id", "record_index")).persist()
    if quarantine_name:
        _write_quarantine(decoded.filter(F.col("reject_reason").isNotNull())
                          .select("file_id", "record_index", "reject_reason"), quarantine_name)
    accepted = decoded.filter(F.col("reject_reason").isNull())
    return accepted.select("file_id", "record_index", *[n for n, _ in spec])


def parse_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature columns of every record under the declared schema."""
    return _parsed(spark, data_dir, None, "parse_examples")


def scan_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation record files read straight into typed feature columns."""
    return _parsed(spark, data_dir, "eval", "scan_examples")


def read_with_quarantine(spark: SparkSession, path: str, features: list[T.StructField]) -> DataFrame:
    """Record files at ``path`` in the columns that the caller asks for.

    Also has ``_path``, ``_record_index`` and ``_errors``.  Records with errors have
    null features and are listed in a quarantine table with the reasons.  The files
    are read once.
    """
    schema = T.StructType([T.StructField(PATH, T.StringType()), T.StructField(INDEX, T.LongType()),
                           T.StructField(ERRORS, ERRORS_TYPE), *features])
    out = work_dir(spark, "typed_records") + "/rows"
    read_typed_records(spark, path, schema, on_corrupt="stop").write.parquet(out)
    rows = spark.read.parquet(out)
    _write_quarantine(rows.filter(F.size(ERRORS) > 0).select(PATH, INDEX, ERRORS), "typed_records")
    return rows


def discover_record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of the training files with each kind it appears as."""
    records = rec.records_of(framed_files(spark, data_dir, "train"))
    long = rec.example_features(records)
    return long.groupBy("feature", "kind").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("n_values").cast("bigint").alias("n_values"),
        F.min("n_values").alias("min_count"),
        F.max("n_values").alias("max_count"))


def record_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload sizes per split and compression of the readable records."""
    records = rec.records_of(framed_files(spark, data_dir))
    return records.groupBy("split", "compression").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("length").cast("bigint").alias("total_payload_bytes"),
        F.min("length").alias("min_payload_bytes"),
        F.max("length").alias("max_payload_bytes"),
        (F.sum("length") / F.count(F.lit(1))).alias("mean_payload_bytes"))


def invalid_utf8_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-string values that are not well-formed UTF-8, per split and feature."""
    records = rec.records_of(framed_files(spark, data_dir))
    long = rec.example_features(records, keep=("split",)).filter(
        F.col("kind") == example_proto.BYTES)
    values = long.select("split", "feature", F.explode("bytes_values").alias("v"))
    valid = F.is_valid_utf8(F.col("v").cast("string"))
    return values.groupBy("split", "feature").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(~valid, F.lit(1))).alias("n_invalid"))


def train_split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature statistics of the training record files.

    One row per feature and kind seen: records holding it, its share of all
    readable records, values per record; for numbers the mean, population
    deviation, zeros, NaNs, minimum and maximum; for byte strings the empty,
    invalid-UTF-8 and approximate distinct values and the mean byte length.
    Every aggregate is partial, so the shuffle carries a few rows per task.
    """
    records = rec.records_of(framed_files(spark, data_dir, "train")).persist()
    total = records.count()
    long = rec.example_features(records).persist()
    stats = long.groupBy("feature", "kind").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("n_values").cast("bigint").alias("n_values"),
        F.min("n_values").alias("min_count"),
        F.max("n_values").alias("max_count"),
        F.avg("n_values").alias("mean_count"))
    nums = long.select("feature", "kind", F.explode("num_values").alias("x"))
    clean = F.when(~F.isnan("x"), F.col("x"))
    numeric = nums.groupBy("feature", "kind").agg(
        F.avg(clean).alias("mean"), F.stddev_pop(clean).alias("std"),
        F.count(F.when(F.col("x") == 0, F.lit(1))).alias("n_zeros"),
        F.count(F.when(F.isnan("x"), F.lit(1))).alias("n_nan"),
        F.min(clean).alias("min"), F.max(clean).alias("max"))
    values = long.select("feature", "kind", F.explode("bytes_values").alias("v"))
    strings = values.groupBy("feature", "kind").agg(
        F.count(F.when(F.octet_length("v") == 0, F.lit(1))).alias("n_empty"),
        F.count(F.when(~F.is_valid_utf8(F.col("v").cast("string")), F.lit(1)))
        .alias("n_invalid_utf8"),
        F.approx_count_distinct("v", rsd=0.01).alias("approx_distinct"),
        F.avg(F.octet_length("v")).alias("mean_bytes"))
    return (stats.join(numeric, ["feature", "kind"], "left")
            .join(strings, ["feature", "kind"], "left")
            .withColumn("presence_fraction", F.col("n_records") / F.lit(float(max(total, 1)))))


def record_file_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributions of every feature in the training record files, and of how
    many values records hold."""
    out = work_dir(spark, "record_file_histograms") + "/features"
    # The files are decoded once; each histogram then reads only its own column.
    rec.example_features(rec.records_of(framed_files(spark, data_dir, "train"))).write.parquet(out)
    return feature_histograms(spark.read.parquet(out))


def read_labeled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records under a label spec, numbered by path and position, in
    batches of 32."""
    spec = [("dense", example_proto.FLOAT), ("tag_ids", example_proto.INT),
            ("label", example_proto.INT), ("weight", example_proto.FLOAT)]
    records = rec.records_of(framed_files(spark, data_dir, "train"))
    decoded = rec.decode_examples(records, spec, keep=("file_id", "path", "record_index"))
    accepted = decoded.filter(F.col("reject_reason").isNull())
    batched = with_batches(accepted, [F.col("path").asc(), F.col("record_index").asc()],
                           BATCH_SIZE)
    return batched.select("batch_id", "file_id", "record_index", "dense", "tag_ids",
                          F.get(F.col("label"), 0).alias("label"),
                          F.get(F.col("weight"), 0).alias("weight"))


COMPARED = ["category", "dense", "example_id", "label", "logged_at", "query_tokens", "tag_ids",
            "user_id", "weight"]
COMPARED_SPEC = [("category", example_proto.BYTES), ("dense", example_proto.FLOAT),
                 ("example_id", example_proto.INT), ("label", example_proto.INT),
                 ("logged_at", example_proto.INT), ("query_tokens", example_proto.BYTES),
                 ("tag_ids", example_proto.INT), ("user_id", example_proto.INT),
                 ("weight", example_proto.FLOAT)]


def audit_export(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare exported record files with the example tables they were made from.

    Returns the matches per split and example, their totals per split, and the
    damaged or cut-off files with the reason.
    """
    exported = rec.frame_record_files(rec.distinct_files(read_table(spark, data_dir, "export_files")))
    damaged = rec.file_status_of(exported).filter(F.col("status") != rec.OK)
    # A record with a feature of a wrong kind equals no row, but still has its example id.
    records = rec.decode_examples(rec.records_of(exported), COMPARED_SPEC, keep=("split",),
                                  keep_sound=True)
    rows = [rec.feature_lists(read_table(spark, data_dir, f"{split}_examples"), COMPARED)
            .select(F.lit(split).alias("split"), *COMPARED,
                    F.lit(None).cast("string").alias("reject_reason"))
            for split in ("train", "eval")]
    with_id = {"example_id": F.get("example_id", 0)}
    matches = compare_rows(rows[0].unionByName(rows[1]).withColumns(with_id),
                           records.withColumns(with_id), ["split", "example_id"])
    out = work_dir(spark, "record_split_consistency")
    matches.write.parquet(out + "/matches")
    matches = spark.read.parquet(out + "/matches")
    totals = matches.groupBy("split").agg(*[F.sum(c).alias(c) for c in matches.columns
                                            if c.startswith("n_")])
    totals.write.parquet(out + "/totals")
    damaged.write.parquet(out + "/damaged")
    return matches, spark.read.parquet(out + "/totals"), spark.read.parquet(out + "/damaged")


def record_split_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples that an export lacks, has too often or holds with other values."""
    matches, _, _ = audit_export(spark, data_dir)
    return matches.where("n_missing + n_extra + n_different > 0").select(
        "split", "example_id", "n_missing", "n_extra", "n_different")


# --------------------------------------------------------------------------
# Writing
# --------------------------------------------------------------------------

def encode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One serialized Example per training row, features in name order."""
    train = read_table(spark, data_dir, "train_examples")
    return rec.encode_examples(train, keep=("example_id",))


VECTOR_SPEC = [("row_id", example_proto.INT), ("features", example_proto.FLOAT),
               ("label", example_proto.FLOAT), ("weight", example_proto.FLOAT),
               ("source", example_proto.BYTES)]

EXAMPLE_SPEC = [("example_id", example_proto.INT), ("user_id", example_proto.INT),
                ("logged_at", example_proto.INT), ("ingested_at", example_proto.INT),
                ("query_tokens", example_proto.BYTES), ("title_tokens", example_proto.BYTES),
                ("category", example_proto.BYTES), ("tag_ids", example_proto.INT),
                ("dense", example_proto.FLOAT), ("label", example_proto.INT),
                ("weight", example_proto.FLOAT)]


def _write_and_read_back(df: DataFrame, name: str, spec) -> DataFrame:
    spark = df.sparkSession
    out = work_dir(spark, name)
    # One shard per partition: no shuffle before the write.
    write_tfrecords(rec.encode_examples(df), out)
    back = read_tfrecords(spark, out)
    decoded = rec.decode_examples(back, spec, keep=("path", "record_index"))
    return decoded.filter(F.col("reject_reason").isNull())


def write_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled vectors written as record shards, returned as read back."""
    vectors = read_table(spark, data_dir, "labeled_vectors")
    back = _write_and_read_back(vectors, "write_examples", VECTOR_SPEC)
    return back.select(
        F.get(F.col("row_id"), 0).alias("row_id"), "features",
        F.get(F.col("label"), 0).alias("label"), F.get(F.col("weight"), 0).alias("weight"),
        F.get(F.col("source"), 0).cast("string").alias("source"))


def export_examples_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples written as record shards, returned as read back."""
    train = read_table(spark, data_dir, "train_examples")
    back = _write_and_read_back(train, "export_examples_tfrecords", EXAMPLE_SPEC)
    scalar = ["example_id", "user_id", "logged_at", "ingested_at", "label", "weight"]
    out = []
    for name, kind in EXAMPLE_SPEC:
        if name in scalar:
            out.append(F.get(F.col(name), 0).alias(name))
        elif kind == example_proto.BYTES:
            out.append(F.col(name).cast("array<string>").alias(name))
        else:
            out.append(F.col(name))
    return back.select(*out)


TRAINING_SHARDS = 16
SHUFFLE_SEED = 42


def reshuffle_record_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records in one random order over 16 even shards, as read back,
    with the file and position each record came from."""
    framed = framed_files(spark, data_dir, "train")
    _write_quarantine(rec.file_status_of(framed).filter(F.col("status") != rec.OK),
                      "reshuffle_record_shards")
    out = work_dir(spark, "reshuffle_record_shards") + "/shards"
    places = reshuffle_records(rec.records_of(framed), out, TRAINING_SHARDS, SHUFFLE_SEED)
    written = read_tfrecords(spark, out).select(
        F.regexp_extract("path", r"data-(\d+)-of-\d+\.tfrecords$", 1).cast("int").alias("shard"),
        F.col("record_index").alias("position"), "payload")
    return places.join(written, ["shard", "position"]).select(
        "file_id", "record_index", "shard", "position", "payload")
