"""Scoring, evaluation and training jobs over labeled vectors and examples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.functions import layers
from featureprep.operators import models as M
from featureprep.operators.batching import seeded_split
from featureprep.operators.training import (
    TrainConfig,
    fit_candidates,
    fit_minibatch,
    full_batch_steps,
)
from featureprep.session import work_dir
from featureprep.sources.tables import read_table

WIDTH = 16
DENSE_MODELS = ["dense_plain", "dense_norm"]
RESNET_MODEL = "resnet_a"
SPLIT_SEED = 42


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled vectors with exact copies removed (equal row_id means copy)."""
    return read_table(spark, data_dir, "labeled_vectors").dropDuplicates(["row_id"])


def _models(spark, data_dir, ids):
    return M.models_from_weights(read_table(spark, data_dir, "model_weights"), ids)


def score_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """p of every distinct labeled vector under both fixed dense models."""
    scored = M.score(vectors(spark, data_dir), _models(spark, data_dir, DENSE_MODELS),
                     width=WIDTH)
    return scored.select("row_id", "model_id", "p")


def score_resnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual block output and p of every distinct labeled vector."""
    scored = M.score(vectors(spark, data_dir), _models(spark, data_dir, [RESNET_MODEL]),
                     width=WIDTH, with_block=True)
    return scored.select("row_id", "block", "p")


def _all_scores(spark, data_dir, keep):
    models = _models(spark, data_dir, DENSE_MODELS + [RESNET_MODEL])
    return M.score(vectors(spark, data_dir), models, width=WIDTH, keep=keep)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss and accuracy of each fixed-weight model."""
    scored = _all_scores(spark, data_dir, ("row_id", "label"))
    return M.evaluate(scored).select("model_id", "n_rows", "loss", "accuracy")


def weighted_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-weighted loss and accuracy (null weight counts as 1.0)."""
    scored = _all_scores(spark, data_dir, ("row_id", "label", "weight"))
    return M.evaluate(scored, weight="weight").select(
        "model_id", "n_rows", "total_weight", "loss", "accuracy")


def evaluate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, accuracy and positive rate per model and exact source string."""
    scored = _all_scores(spark, data_dir, ("row_id", "label", "source"))
    rows = scored.filter(F.col("p").isNotNull() & F.col("label").isNotNull())
    y = F.col("label").cast("double")
    return rows.groupBy("model_id", "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(M.row_loss(F.col("p"), y)).alias("loss"),
        F.avg(M.row_correct(F.col("p"), y)).alias("accuracy"),
        F.avg((y == 1.0).cast("double")).alias("positive_rate"))


def trainable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vectors with 16 finite values and a label: ``row_id, x, y``."""
    v = vectors(spark, data_dir)
    return v.filter(M.valid_vector(F.col("features"), WIDTH) & F.col("label").isNotNull()).select(
        "row_id", F.col("features").alias("x"), F.col("label").alias("y"), "weight", "source")


def adam_full_batch_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five exact full-batch Adam steps from the fixed dense_plain weights."""
    spec, params = _models(spark, data_dir, ["dense_plain"])["dense_plain"]
    history = full_batch_steps(trainable_vectors(spark, data_dir), spec, params, 5,
                               layers.Adam(1e-3, 0.9, 0.999, 1e-7), width=WIDTH)
    return spark.createDataFrame(history, "step int, loss double, accuracy double")


@contextmanager
def _split(spark, data_dir) -> Iterator[DataFrame]:
    """The trainable vectors with their part, cached while they are in use.

    Results that are computed later read the split's checkpoint instead.
    """
    split = seeded_split(trainable_vectors(spark, data_dir), "row_id", SPLIT_SEED).persist()
    try:
        yield split
    finally:
        split.unpersist()


def _metrics_by_part(parts: DataFrame, spec, params, weight: str | None = None) -> dict:
    keep = ("part", "y") if weight is None else ("part", "y", weight)
    scored = M.score(parts, {"m": (spec, params)}, features="x", width=WIDTH, keep=keep)
    rows = M.evaluate(scored, label="y", by=("part",), weight=weight).collect()
    return {r["part"]: (int(r["n_rows"]), float(r["loss"]), float(r["accuracy"])) for r in rows}


def _save_model(spark, name: str, spec: dict, params: dict, **settings) -> None:
    M.save_model(work_dir(spark, name), spec, params, **settings)


def _train_with_history(spark, data_dir, spec, params, epochs, weight: str | None = None):
    """The final parameters, and per epoch the metrics of the training and validation rows."""
    history = []
    with _split(spark, data_dir) as split:
        watched = split.filter(F.col("part").isin("train", "validation"))

        def record(epoch, spec_, params_):
            m = _metrics_by_part(watched, spec_, params_, weight)
            history.append((epoch, *m["train"][1:], *m["validation"][1:]))

        final = fit_minibatch(split.filter(F.col("part") == "train"), spec, params,
                              TrainConfig(epochs=epochs, seed=SPLIT_SEED), width=WIDTH,
                              weight=weight, on_epoch=record)
    return final, history


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 16-8 classifier, 10 epochs of Adam; per-epoch train/validation metrics."""
    spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, [16, 8])
    _, history = _train_with_history(spark, data_dir, spec, params, 10)
    return spark.createDataFrame(
        history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


def train_dense_batchnorm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense classifier with batch and layer norm after each hidden activation."""
    spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, [16, 8],
                                     batch_norm=True, layer_norm=True)
    final, history = _train_with_history(spark, data_dir, spec, params, 10)
    _save_model(spark, "train_dense_batchnorm", spec, final)
    return spark.createDataFrame([(h[0], h[3], h[4]) for h in history],
                                 "epoch int, val_loss double, val_accuracy double")


def weighted_train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense classifier trained with the rows' sample weights in the loss;
    weighted validation metrics per epoch."""
    spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, [16, 8])
    final, history = _train_with_history(spark, data_dir, spec, params, 10, weight="weight")
    _save_model(spark, "weighted_train_classifier", spec, final)
    return spark.createDataFrame([(h[0], h[3], h[4]) for h in history],
                                 "epoch int, val_loss double, val_accuracy double")


def train_softmax_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense classifier with one softmax unit per label; every row's probability
    for each class, in ascending order of the labels."""
    with _split(spark, data_dir) as split:
        # One row per class.
        classes = [r["y"] for r in split.select("y").distinct().orderBy("y").collect()]
        unit = F.array_position(F.array(*map(F.lit, classes)), F.col("y")) - 1 if classes else F.lit(0)
        rows = split.select("row_id", "x", "y", unit.alias("unit"), F.when(
            F.col("part") == "test", "test").otherwise("train").alias("part"))
        spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, [16, 8],
                                         units=max(1, len(classes)), output="softmax")
        if len(classes) > 1:  # a single class has nothing to learn
            params = fit_minibatch(rows.where("part = 'train'"), spec, params,
                                   TrainConfig(epochs=10, seed=SPLIT_SEED), width=WIDTH, label="unit")
    _save_model(spark, "train_softmax_classifier", spec, params, classes=classes)
    scored = M.score(rows, {"m": (spec, params)}, features="x", width=WIDTH,
                     keep=("row_id", "part", "y"), with_outputs=True)
    best = F.array_position("outputs", F.array_max("outputs")).cast("int")
    return scored.select("row_id", "part", F.col("y").alias("label"),
                         F.col("outputs").alias("probabilities"),
                         F.element_at(F.array(*map(F.lit, classes)).cast("array<double>"), best)
                         .alias("predicted"))


# Settings that are tried for the dense classifier: hidden layers and batch norm.
CANDIDATES = [(hidden, batch_norm) for hidden in ((16, 8), (32, 16)) for batch_norm in (False, True)]


def tune_dense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all candidates on the same rows, choose by validation loss and test
    only the chosen one, which is saved with its settings."""
    models = [layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, hidden, batch_norm=norm)
              for hidden, norm in CANDIDATES]
    with _split(spark, data_dir) as split:
        final = fit_candidates(split.where("part = 'train'"), models,
                               TrainConfig(epochs=10, seed=SPLIT_SEED), width=WIDTH)
        trained = {str(i): (spec, params) for i, ((spec, _), params) in enumerate(zip(models, final))}
        scored = M.score(split.where("part = 'validation'"), trained, features="x", width=WIDTH,
                         keep=("y",))
        found = {int(r["model_id"]): r for r in M.evaluate(scored, label="y").collect()}
        best = min(found, key=lambda i: found[i]["loss"], default=None)
        tested = (None if best is None else _metrics_by_part(
            split.where("part = 'test'"), *trained[str(best)]).get("test"))
    rows = []
    for i, (hidden, batch_norm) in enumerate(CANDIDATES):
        loss, accuracy = (found[i]["loss"], found[i]["accuracy"]) if i in found else (None, None)
        rows.append(("-".join(map(str, hidden)), batch_norm, loss, accuracy, i == best,
                     tested[2] if i == best and tested else None))
    if best is not None:
        _save_model(spark, "tune_dense_classifier", *trained[str(best)], hidden=rows[best][0],
                    batch_norm=rows[best][1], val_loss=rows[best][2])
    return spark.createDataFrame(rows, "hidden string, batch_norm boolean, val_loss double, "
                                       "val_accuracy double, selected boolean, test_accuracy double")


def score_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the fitting rows for 5 epochs, then score every test row."""
    spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, [16, 8])
    with _split(spark, data_dir) as split:
        final = fit_minibatch(split.filter(F.col("part") == "train"), spec, params,
                              TrainConfig(epochs=5, seed=SPLIT_SEED), width=WIDTH)
    _save_model(spark, "score_with_trained_model", spec, final)
    test = split.filter(F.col("part") == "test")
    scored = M.score(test, {"m": (spec, final)}, features="x", width=WIDTH, keep=("row_id", "y"))
    return scored.select("row_id", F.col("y").alias("label"), "p",
                         (F.col("p") > 0.5).cast("int").alias("predicted"))


def _train_eval(spark, data_dir, spec, params) -> DataFrame:
    with _split(spark, data_dir) as split:
        final = fit_minibatch(split.filter(F.col("part") == "train"), spec, params,
                              TrainConfig(epochs=5, seed=SPLIT_SEED), width=WIDTH)
        m = _metrics_by_part(split, spec, final)
    rows = [(part, *m[part]) for part in ("train", "validation", "test") if part in m]
    return spark.createDataFrame(rows, "part string, n_rows bigint, loss double, accuracy double")


def train_eval_dense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, train the dense classifier 5 epochs, evaluate every part."""
    spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), WIDTH, [16, 8])
    return _train_eval(spark, data_dir, spec, params)


def train_eval_resnet_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, train the residual classifier (8 units, dropout 0.2), evaluate every part."""
    spec, params = layers.init_resnet(np.random.default_rng(SPLIT_SEED), WIDTH, 8, 0.2)
    return _train_eval(spark, data_dir, spec, params)


def train_dense_on_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense classifier on the examples' 8 dense values; evaluated on the eval split."""
    def usable(df):
        return df.filter(F.col("label").isNotNull() & M.valid_vector(F.col("dense"), 8)).select(
            F.xxhash64(*[F.col(c) for c in df.columns]).alias("key"),
            F.col("dense").alias("x"), F.col("label").alias("y"))
    train = usable(read_table(spark, data_dir, "train_examples"))
    spec, params = layers.init_dense(np.random.default_rng(SPLIT_SEED), 8, [16, 8])
    final = fit_minibatch(train, spec, params, TrainConfig(epochs=5, seed=SPLIT_SEED),
                          key="key", width=8)
    evals = usable(read_table(spark, data_dir, "eval_examples"))
    scored = M.score(evals, {"m": (spec, final)}, features="x", width=8, keep=("y",))
    out = M.evaluate(scored, label="y", by=())
    return out.select(F.lit("eval").alias("split"), "n_rows", "loss", "accuracy")
