"""From record files to a classifier that is saved with its category vocabulary.

The saved folder holds ``vocabulary/`` and ``model/``; :func:`score_records` needs
nothing else to score new records.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.functions import example_proto, layers
from featureprep.operators import models as M
from featureprep.operators.training import TrainConfig, fit_minibatch
from featureprep.operators.vocabulary import VocabularyEncoder, VocabularyModel, VocabularyParams
from featureprep.session import work_dir
from featureprep.sources import files
from featureprep.sources import records as rec
from featureprep.sources.tables import read_table

SPEC = [("dense", example_proto.FLOAT), ("label", example_proto.INT),
        ("weight", example_proto.FLOAT), ("category", example_proto.BYTES)]
WIDTH = 8
HIDDEN = [16, 8]
CATEGORY_PARAMS = VocabularyParams(top_k=10_000, frequency_threshold=3, num_oov_buckets=1)


def usable_records(accepted: DataFrame) -> DataFrame:
    """Records with one label of 0 or 1, all dense values and at most one weight.

    Numbers must be finite.  ``label`` and ``weight`` become plain values.
    """
    def finite(values):
        return ~F.exists(values, lambda v: F.isnan(v) | (F.abs(v) == float("inf")))

    label, weight = F.col("label"), F.col("weight")
    good = ((F.size(label) == 1) & F.get(label, 0).isin(0, 1)
            & (F.size("dense") == WIDTH) & finite(F.col("dense"))
            & (weight.isNull() | ((F.size(weight) == 1) & finite(weight))))
    return accepted.filter(good).withColumns(
        {"label": F.get(label, 0), "weight": F.get(weight, 0)})


def fit_records(train: DataFrame, output_dir: str, config: TrainConfig) -> None:
    """Learn the category vocabulary and the classifier, and save both together."""
    vocabulary = VocabularyEncoder(["category"], CATEGORY_PARAMS).fit(train)
    vocabulary.save(files.join(output_dir, "vocabulary"))
    # Every known category has an input of its own; the others share one.
    n_categories = vocabulary.size_of("category") + 1
    spec, params = layers.init_dense(np.random.default_rng(config.seed), WIDTH + n_categories, HIDDEN)
    rows = vocabulary.transform(train).withColumn("key", F.xxhash64("file_id", "record_index"))
    params = fit_minibatch(rows, spec, params, config, key="key", features="dense", label="label",
                           weight="weight", width=WIDTH, categories="category",
                           n_categories=n_categories)
    M.save_model(files.join(output_dir, "model"), spec, params)


def score_records(records: DataFrame, output_dir: str) -> DataFrame:
    """``file_id, record_index, label, p`` of usable records under a saved classifier."""
    vocabulary = VocabularyModel.load(records.sparkSession, files.join(output_dir, "vocabulary"))
    spec, params, _ = M.load_model(files.join(output_dir, "model"))
    return M.score(vocabulary.transform(records), {"m": (spec, params)}, features="dense",
                   width=WIDTH, keep=("file_id", "record_index", "label"), categories="category",
                   n_categories=vocabulary.size_of("category") + 1).drop("model_id")


def train_from_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training files of an export and score its evaluation records.

    Also writes the mean loss and accuracy of the scores, and the damaged files.
    """
    out = work_dir(spark, "train_from_record_files")
    # The files are read once; every later step reads the decoded features.
    listed = rec.distinct_files(read_table(spark, data_dir, "export_files"))
    rec.decode_files(listed, SPEC).write.parquet(out + "/decoded")
    accepted, damaged, _ = rec.sort_out(spark.read.parquet(out + "/decoded"), SPEC)
    damaged.write.parquet(out + "/damaged_files")
    rows = usable_records(accepted)
    fit_records(rows.filter("split = 'train'"), out, TrainConfig(epochs=5, seed=42))
    score_records(rows.filter("split = 'eval'"), out).write.parquet(out + "/scores")
    scores = spark.read.parquet(out + "/scores")
    M.evaluate(scores, by=()).write.parquet(out + "/evaluation")
    return scores
