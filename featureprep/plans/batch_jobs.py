"""Batching, padding and splitting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.operators.batching import (
    arrival_order,
    batch_lists,
    pad_to_batch_width,
    seeded_split,
    with_batches,
)
from featureprep.operators.vocabulary import VocabularyEncoder
from featureprep.plans.vocabulary_jobs import PREPROCESSING_PARAMS
from featureprep.sources.tables import read_table

BATCH_SIZE = 32
SPLIT_SEED = 42


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows in batches of 32 in arrival order."""
    train = read_table(spark, data_dir, "train_examples").select("ingested_at", "example_id")
    batched = with_batches(train, arrival_order(train, ["ingested_at", "example_id"]),
                           BATCH_SIZE)
    lists = batch_lists(batched, ["example_id"])
    return lists.select("batch_id", "n_rows", F.col("example_id").alias("example_ids"))


def densify_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens right-padded with empty strings to the longest in the batch."""
    train = read_table(spark, data_dir, "train_examples")
    batched = with_batches(train, arrival_order(train, ["ingested_at", "example_id"]),
                           BATCH_SIZE)
    padded = pad_to_batch_width(batched, "title_tokens", "")
    return padded.select("batch_id", "position", "example_id", "padded", "width")


def distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled vectors with exact copies removed (rows equal in row_id are copies)."""
    return read_table(spark, data_dir, "labeled_vectors").dropDuplicates(["row_id"])


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, exact-size train / validation / test assignment of labeled vectors."""
    vectors = distinct_vectors(spark, data_dir).select("row_id")
    return seeded_split(vectors, "row_id", SPLIT_SEED).select("row_id", "part")


def padded_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled training rows in batches of 32: padded query ids, labels, weights."""
    train = read_table(spark, data_dir, "train_examples")
    model = VocabularyEncoder(["query_tokens"], PREPROCESSING_PARAMS).fit(train)
    labeled = train.filter(F.col("label").isNotNull())
    batched = with_batches(labeled, arrival_order(labeled, ["ingested_at", "example_id"]),
                           BATCH_SIZE)
    encoded = model.transform(batched.select("batch_id", "position", "query_tokens", "label",
                                             "weight"))
    padded = pad_to_batch_width(encoded, "query_tokens", 0, out_col="ids")
    padded = padded.withColumn("weight", F.coalesce(F.col("weight"), F.lit(1.0).cast("float")))
    lists = batch_lists(padded, ["ids", "label", "weight"])
    return lists.select("batch_id", "ids", F.col("label").alias("labels"),
                        F.col("weight").alias("weights"))


def dedupe_then_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual input of a training epoch: the latest delivery of each
    example, in arrival order, in batches of 32.

    Deduplication is a ``row_number`` window per example id (groups are an
    example's few deliveries); batches come from the distributed row index.
    """
    from pyspark.sql import Window

    train = read_table(spark, data_dir, "train_examples")
    latest = Window.partitionBy("example_id").orderBy(F.col("ingested_at").desc())
    deduped = (train.withColumn("_fp_rank", F.row_number().over(latest))
               .filter(F.col("_fp_rank") == 1).drop("_fp_rank"))
    batched = with_batches(deduped, arrival_order(deduped, ["ingested_at", "example_id"]),
                           BATCH_SIZE)
    lists = batch_lists(batched, ["example_id"])
    return lists.select("batch_id", "n_rows", F.col("example_id").alias("example_ids"))
