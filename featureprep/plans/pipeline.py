"""The preprocessing pipeline: resolve a schema, fit vocabularies on the
training split, encode and write both splits, save the fitted transform.

Output layout under ``output_dir``::

    train/, eval/                 data-NNNNN-of-NNNNN.tfrecords shards
    transform_output/metadata/    schema.json (the resolved input schema)
    transform_output/versions/    saved vocabularies, one version per save
    transform_output/LATEST       name of the current version
    transform_output/PREPROCESSING  the same for preprocessing functions of the user
    quarantine/                   files and records that could not be used, by run
    quarantine/LATEST             name of the latest run

Every stage can be rerun on the same folder: a saved schema is reused, a split's
new shards replace all earlier ones, whatever their number, and a transform save
never touches the schema file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions import example_proto
from featureprep.operators import profile
from featureprep.operators.preprocessing import (
    Preprocessing,
    PreprocessingFunction,
    fit_preprocessing,
)
from featureprep.operators.vocabulary import VocabularyEncoder, VocabularyModel, VocabularyParams
from featureprep.sources import files
from featureprep.sources import records as rec
from featureprep.sources.tfrecord_source import read_tfrecords, write_tfrecords

SCHEMA_FIELDS = ["feature", "kind", "min_fraction", "min_count", "max_count", "domain"]
SCHEMA_TYPE = ("feature string, kind string, min_fraction double, min_count int, "
               "max_count int, domain array<string>")


def schema_path(output_dir: str) -> str:
    return files.join(output_dir, "transform_output", "metadata", "schema.json")


def transform_path(output_dir: str) -> str:
    return files.join(output_dir, "transform_output")


def save_schema(rows: Sequence[dict], output_dir: str) -> None:
    body = [{k: r.get(k) for k in SCHEMA_FIELDS} for r in rows]
    files.write_text_atomic(schema_path(output_dir), json.dumps(body, indent=1))


def load_schema(output_dir: str) -> list[dict] | None:
    path = schema_path(output_dir)
    if not files.exists(path):
        return None
    return json.loads(files.read_bytes(path).decode("utf-8"))


def inferred_schema_rows(train: DataFrame, features: Sequence[str]) -> list[dict]:
    """Schema rows inferred from training statistics (one per feature)."""
    return declared_rows(profile.infer_schema(train, features).collect())


def declared_rows(inferred: Sequence) -> list[dict]:
    """Rows of :func:`profile.infer_schema` in the form of a declared schema."""
    return [{"feature": r["feature"], "kind": r["kind"],
             "min_fraction": float(r["presence_fraction"]),
             "min_count": int(r["min_count"]) if r["min_count"] is not None else 0,
             "max_count": int(r["max_count"]) if r["max_count"] is not None else None,
             "domain": list(r["domain"]) if r["domain"] is not None else None}
            for r in inferred]


def record_schema_rows(files_df: DataFrame, domain_limit: int = 100) -> list[dict]:
    """Schema rows inferred from the training files of a file listing.

    A feature stored with several kinds gets the one that most records use; on a
    tie, bytes come before integers and integers before floats.  One without any
    values is taken as bytes.
    """
    train = files_df.filter(F.col("split") == "train")
    records = rec.records_of(rec.frame_record_files(rec.distinct_files(train)))
    found = rec.example_features(records)
    total = records.count()
    # One row per feature and kind reaches the Spark driver.
    seen: dict[str, list] = {}
    for r in found.groupBy("feature", "kind").agg(
            F.count(F.lit(1)).alias("n"), F.min("n_values").alias("low"),
            F.max("n_values").alias("high")).collect():
        seen.setdefault(r["feature"], []).append(r)
    values = found.select("feature", F.explode(
        F.col("bytes_values").cast("array<string>")).alias("value"))
    domains = {r["feature"]: list(r["domain"])
               for r in profile.domains_of(values, domain_limit).collect()}
    out = []
    for feature, kinds in sorted(seen.items()):
        most = max(kinds, key=lambda r: (r["kind"] is not None, r["n"],
                                         r["kind"] == example_proto.BYTES,
                                         r["kind"] == example_proto.INT))
        kind = most["kind"] or example_proto.BYTES
        out.append({"feature": feature, "kind": kind,
                    "min_fraction": sum(r["n"] for r in kinds) / total,
                    "min_count": min(r["low"] for r in kinds),
                    "max_count": max(r["high"] for r in kinds),
                    "domain": domains.get(feature) if kind == example_proto.BYTES else None})
    return out


def resolve_schema(output_dir: str, explicit: Sequence[dict] | None = None,
                   train: DataFrame | None = None,
                   features: Sequence[str] | None = None) -> list[dict]:
    """Dataset schema: explicit (copied into the output), else saved, else inferred.

    Only the last branch reads data; its result is saved for later runs.
    """
    if explicit is not None:
        rows = [{k: r.get(k) for k in SCHEMA_FIELDS} for r in explicit]
        save_schema(rows, output_dir)
        return rows
    saved = load_schema(output_dir)
    if saved is not None:
        return saved
    if train is None:
        raise ValueError("no explicit or saved schema, and no training data to infer one")
    rows = inferred_schema_rows(train, features or train.columns)
    save_schema(rows, output_dir)
    return rows


def refresh_schema(output_dir: str, train: DataFrame) -> list[dict]:
    """Replace the saved schema by one that ``train`` passes; see
    :func:`featureprep.operators.profile.loosen_schema`."""
    saved = load_schema(output_dir)
    if saved is None:
        raise ValueError(f"no schema is saved in {output_dir}")
    rows = profile.loosen_schema(train, saved)
    save_schema(rows, output_dir)
    return rows


def schema_frame(spark: SparkSession, rows: Sequence[dict], **more: str) -> DataFrame:
    """Schema rows as a table; ``more`` names further columns with their types."""
    data = [tuple(r.get(k) for k in [*SCHEMA_FIELDS, *more]) for r in rows]
    return spark.createDataFrame(data, ", ".join([SCHEMA_TYPE, *map(" ".join, more.items())]))


def encoding_counts(encoded: DataFrame, model: VocabularyModel, split: str) -> DataFrame:
    """Per feature: rows, token occurrences and occurrences given an OOV id."""
    parts = []
    for f in model.features:
        ids = F.col(f)
        size = model.size_of(f)
        parts.append(F.struct(
            F.lit(f).alias("feature"),
            F.coalesce(F.size(ids), F.lit(0)).cast("bigint").alias("t"),
            F.coalesce(F.size(F.filter(ids, _oov_test(size, model.params.num_oov_buckets))),
                       F.lit(0)).cast("bigint").alias("o")))
    long = encoded.select(F.explode(F.array(*parts)).alias("_c")).select("_c.*")
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("t").alias("n_tokens"),
        F.sum("o").alias("n_oov")).select(F.lit(split).alias("split"), "feature", "n_rows",
                                          "n_tokens", "n_oov")


def _oov_test(size: int, buckets: int):
    def test(x):
        return x < F.lit(0) if buckets <= 0 else x >= F.lit(size)
    return test


def write_split(encoded: DataFrame, path: str, num_shards: int | None = None) -> None:
    """Encode rows as Examples and write them as record shards.

    By default every partition becomes one shard, with no shuffle.  A rerun
    replaces all earlier shards.  ``num_shards`` deals rows into exactly that many shards.
    """
    write_tfrecords(rec.encode_examples(encoded), path, num_shards=num_shards)


def run_preprocessing(train: DataFrame, evals: DataFrame, output_dir: str, *,
                      features: Sequence[str], params: VocabularyParams,
                      explicit_schema: Sequence[dict] | None = None,
                      num_shards: int | None = None) -> DataFrame:
    """The whole preprocessing on parsed splits; returns per-split encoding counts."""
    resolve_schema(output_dir, explicit_schema, train, None)
    model = VocabularyEncoder(features, params).fit(train)
    outputs = []
    for split, df in (("train", train), ("eval", evals)):
        write_split(model.transform(df), files.join(output_dir, split), num_shards)
        # Counting rereads only the token columns instead of caching the split.
        outputs.append(encoding_counts(model.transform(df.select(*features)), model, split))
    model.save(transform_path(output_dir))
    result = outputs[0].unionByName(outputs[1])
    return result


def preprocess_splits(train: DataFrame, evals: DataFrame, output_dir: str,
                      function: PreprocessingFunction, *,
                      explicit_schema: Sequence[dict] | None = None,
                      num_shards: int | None = None
                      ) -> tuple[Preprocessing, DataFrame, DataFrame]:
    """The whole preprocessing with a function of the user's own.

    Resolves the schema, fits ``function`` on the training rows, writes both
    splits as record shards and saves the fitted function.  Returns it with the
    transformed splits.  See :mod:`featureprep.operators.preprocessing`.
    """
    resolve_schema(output_dir, explicit_schema, train)
    fitted, done = fit_preprocessing(function, train, transform_path(output_dir))
    others = fitted.transform(evals)
    write_split(done, files.join(output_dir, "train"), num_shards)
    write_split(others, files.join(output_dir, "eval"), num_shards)
    return fitted, done, others


# --------------------------------------------------------------------------
# From record files to encoded record files
# --------------------------------------------------------------------------

VOCAB_FEATURES = ["query_tokens", "title_tokens", "category", "tag_ids"]


def parse_record_files(files_df: DataFrame, schema_rows: Sequence[dict]) -> tuple[DataFrame,
                                                                                  DataFrame,
                                                                                  DataFrame]:
    """Frame and parse listed record files under a declared schema.

    Returns ``(accepted, failed_files, rejected_records)``; accepted rows
    carry ``split, file_id, record_index`` and one column per declared
    feature (bytes as ``array<string>``, bytes kept).
    """
    spec = [(r["feature"], r["kind"]) for r in schema_rows]
    # Only the typed result is cached for the quarantine, fit and encode.
    return rec.sort_out(rec.decode_files(rec.distinct_files(files_df), spec).persist(), spec)


def vocab_transform_job(files_df: DataFrame, output_dir: str, *,
                        explicit_schema: Sequence[dict] | None,
                        params: VocabularyParams,
                        features: Sequence[str] = VOCAB_FEATURES,
                        num_shards: int | None = None) -> DataFrame:
    """Fit vocabularies on the training files and write both splits encoded.

    Without an explicit or saved schema, the training files decide it.

    Files and records that cannot be used are written to ``quarantine/``
    with their reason; evaluation files never reach the vocabulary.  Returns
    the encoded rows as written.
    """
    if explicit_schema is None and load_schema(output_dir) is None:
        explicit_schema = record_schema_rows(files_df)
    schema_rows = resolve_schema(output_dir, explicit_schema)
    accepted, failed, rejected = parse_record_files(files_df, schema_rows)
    run = f"run-{uuid.uuid4().hex[:12]}"
    quarantine = files.join(output_dir, "quarantine")
    failed.write.parquet(files.join(quarantine, run, "files"))
    rejected.write.parquet(files.join(quarantine, run, "records"))
    files.write_text_atomic(files.join(quarantine, "LATEST"), run)
    train = accepted.filter(F.col("split") == "train")
    model = VocabularyEncoder(list(features), params).fit(train)
    for split in ("train", "eval"):
        encoded = model.transform(accepted.filter(F.col("split") == split))
        write_split(encoded, files.join(output_dir, split), num_shards)
    model.save(transform_path(output_dir))
    return model.transform(accepted)


def quarantined(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The files and the records that the latest run could not use, with reasons."""
    quarantine = files.join(output_dir, "quarantine")
    run = files.join(quarantine, files.read_bytes(files.join(quarantine, "LATEST")).decode())
    return (spark.read.parquet(files.join(run, "files")),
            spark.read.parquet(files.join(run, "records")))


def feature_counts(encoded: DataFrame, schema_rows: Sequence[dict],
                   model: VocabularyModel) -> DataFrame:
    """Per split and schema feature: the records that have it, their values, and
    those outside the vocabulary (null for features without one).

    One pass over the rows; a split without any has a row of zeros per feature.
    """
    columns = []
    for r in schema_rows:
        values, name = F.col(r["feature"]), r["feature"]
        columns += [F.count(values).alias(f"{name}.records"),
                    F.sum(F.size(values)).alias(f"{name}.values")]
        if name in model.features:
            unknown = F.filter(values, _oov_test(model.size_of(name), model.params.num_oov_buckets))
            columns.append(F.sum(F.size(unknown)).alias(f"{name}.oov"))
    # Two rows, one per split.
    found = {r["split"]: r.asDict() for r in encoded.groupBy("split").agg(*columns).collect()}
    out = []
    for split in ("train", "eval"):
        got = found.get(split, {})
        for r in schema_rows:
            name = r["feature"]
            oov = got.get(f"{name}.oov") or 0 if name in model.features else None
            out.append((split, name, r["kind"], got.get(f"{name}.records") or 0,
                        got.get(f"{name}.values") or 0, oov))
    return encoded.sparkSession.createDataFrame(
        out, "split string, feature string, kind string, n_records bigint, n_values bigint, "
             "n_oov bigint")


ENCODED_SPEC_EXTRA = [("split", example_proto.BYTES), ("file_id", example_proto.INT),
                      ("record_index", example_proto.INT)]


def read_encoded_splits(spark: SparkSession, output_dir: str,
                        schema_rows: Sequence[dict]) -> DataFrame:
    """Read ``train/`` and ``eval/`` back; encoded features are integer lists."""
    spec = list(ENCODED_SPEC_EXTRA)
    for r in schema_rows:
        kind = example_proto.INT if r["feature"] in VOCAB_FEATURES else r["kind"]
        spec.append((r["feature"], kind))
    paths = ",".join(files.join(output_dir, s) for s in ("train", "eval"))
    back = read_tfrecords(spark, paths)
    decoded = rec.decode_examples(back, spec, keep=("path",))
    return decoded.filter(F.col("reject_reason").isNull())


def transform_summary(model: VocabularyModel) -> DataFrame:
    """One row per feature: size, parameters and the token with id 0."""
    spark = model.vocabulary.sparkSession
    first = (model.vocabulary.filter(F.col("id") == 0)
             .select("feature", F.col("token").alias("first_token")))
    p = model.params
    base = spark.createDataFrame(
        [(f, model.size_of(f), p.top_k, p.frequency_threshold, p.num_oov_buckets)
         for f in model.features],
        T.StructType([T.StructField("feature", T.StringType()),
                      T.StructField("vocab_size", T.LongType()),
                      T.StructField("top_k", T.IntegerType()),
                      T.StructField("frequency_threshold", T.IntegerType()),
                      T.StructField("num_oov_buckets", T.IntegerType())]))
    return base.join(first, "feature", "left")
