"""Preprocessing functions of the user's own, and growing vocabularies."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureprep.operators.preprocessing import Preprocessing, fit_preprocessing
from featureprep.operators.vocabulary import VocabularyModel, VocabularyParams, model_from_table
from featureprep.plans import pipeline, pipeline_jobs, vocabulary_jobs
from featureprep.plans.pipeline_jobs import lower_and_scale
from featureprep.sources import records as rec
from featureprep.sources.tfrecord_source import read_tfrecords

SCHEMA = "example_id bigint, title_tokens array<string>, dense array<float>"
NAN = float("nan")
# Made up for the test: cases of one word, refused tokens, nulls, empty and uneven lists.
TRAIN = [
    (1, ["Straße", "STRASSE", "Apple", "apple", "APPLE"], [1.0, 2.0, 5.0]),
    (2, ["", "a\nb", "apple", "É", "é", "É"], [3.0, NAN, 5.0, 7.5]),
    (2, ["", "a\nb", "apple", "É", "é", "É"], [3.0, NAN, 5.0, 7.5]),
    (3, None, None), (4, [], []), (5, ["pear"], [NAN, 4.0]),
]
EVAL = [(6, ["APPLE", "unseen", "", "PEAR"], [2.0, 3.0, 9.0, 1.0, 1.0]), (7, None, [NAN]), (8, [], None)]


def plain_result(train, rows):
    counts = Counter(t.lower() for _, tokens, _ in train for t in tokens or [])
    kept = [t for t in counts if t and "\n" not in t and "\r" not in t]
    kept.sort(key=lambda t: (counts[t], t.encode()), reverse=True)
    ids = {t: i for i, t in enumerate(kept[:10_000])}
    columns = {}
    for _, _, values in train:
        for i, x in enumerate(values or []):
            if not math.isnan(x):
                columns.setdefault(i, []).append(x)

    def scale(i, x):
        if math.isnan(x):
            return "nan"
        deviation = np.std(columns[i]) if i in columns else 0
        return round((x - np.mean(columns[i])) / deviation, 6) if deviation else 0.0

    return [(key, None if tokens is None else [ids.get(t.lower(), len(ids)) for t in tokens],
             None if values is None else [scale(i, x) for i, x in enumerate(values)])
            for key, tokens, values in rows]


def results(df):
    return sorted(((r["example_id"], r["title_ids"], None if r["dense"] is None else [
        "nan" if math.isnan(x) else round(x, 6) for x in r["dense"]]) for r in df.collect()), key=repr)


def test_both_splits_follow_the_training_rows(spark, tmp_path):
    train, evals = spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(EVAL, SCHEMA)
    out = str(tmp_path)
    fitted, done, others = pipeline.preprocess_splits(train, evals, out, lower_and_scale)
    assert results(done) == sorted(plain_result(TRAIN, TRAIN), key=repr)
    assert results(others) == sorted(plain_result(TRAIN, EVAL), key=repr)
    for split, rows in (("train", TRAIN), ("eval", EVAL)):
        back = rec.decode_examples(read_tfrecords(spark, f"{out}/{split}"),
                                   [("example_id", "int"), ("title_ids", "int")], keep=("path",))
        assert (sorted((repr((r["example_id"][0], r["title_ids"])) for r in back.collect()))
                == sorted(repr(r[:2]) for r in plain_result(TRAIN, rows)))
    # A later job applies what was saved.
    loaded = Preprocessing.load(pipeline.transform_path(out))
    assert results(loaded.transform(evals)) == results(others)


def test_job_over_stored_tables(spark, tmp_path):
    for name, rows in (("train", TRAIN), ("eval", EVAL)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}_examples.parquet")
    found = pipeline_jobs.run_custom_preprocessing(spark, str(tmp_path))
    assert results(found.where("split = 'train'")) == sorted(plain_result(TRAIN, TRAIN), key=repr)
    assert results(found.where("split = 'eval'")) == sorted(plain_result(TRAIN, EVAL), key=repr)


def test_any_function_is_saved_with_its_settings(spark, tmp_path):
    offset = 100

    def above_mean_of_its_group(df, learned):
        means = learned.table("means", df.groupBy("g").agg(F.avg("x").alias("mean")))
        top = learned.rows("top", df.agg(F.max("x").alias("top")))[0]["top"]
        return df.join(means, "g", "left").select("x", (F.col("x") - F.col("mean") + offset).alias("d"),
                                                  F.lit(top).alias("top"))

    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0)], "g string, x double")
    _, done = fit_preprocessing(above_mean_of_its_group, train, str(tmp_path))
    assert sorted(map(tuple, done.collect())) == [(1.0, 99.0, 10.0), (3.0, 101.0, 10.0), (10.0, 100.0, 10.0)]
    other = spark.createDataFrame([("a", 50.0), ("c", 1.0)], "g string, x double")
    found = Preprocessing.load(str(tmp_path)).transform(other)
    assert sorted(map(tuple, found.collect())) == [(1.0, None, 10.0), (50.0, 148.0, 10.0)]


def test_learned_names_are_checked(spark, tmp_path):
    rows = spark.range(3)

    def twice(df, learned):
        learned.rows("n", df)
        learned.rows("n", df)

    def late(df, learned):
        return df if df.count() == 3 else learned.table("more", df)

    with pytest.raises(ValueError, match="two learned values"):
        fit_preprocessing(twice, rows, f"{tmp_path}/a")
    fitted, _ = fit_preprocessing(late, rows, f"{tmp_path}/b")
    with pytest.raises(KeyError, match="nothing called 'more'"):
        fitted.transform(spark.range(5))


def test_saved_vocabulary_grows_behind_its_last_id(spark, tmp_path):
    # "b" has the highest id although an id below it is missing.
    saved = [("title_tokens", "a", 0, 10), ("title_tokens", "b", 5, 4), ("tag_ids", "-1", 0, 7)]
    spark.createDataFrame(saved, "feature string, token string, id bigint, frequency bigint"
                          ).write.parquet(f"{tmp_path}/saved_vocabulary.parquet")
    rows = [(["x", "z"], ["a", "new", "Ünï", "rare", ""], None, [5, -1]),
            (["x"], ["a", "new", "Ünï", "rare", "", "l\nf"], ["c"], [5]),
            (["x", "y", "y", "y"], ["new", "Ünï", "new", "", "l\nf", "l\nf"], [], [5, 40, 40, 40, None])]
    spark.createDataFrame(rows, "query_tokens array<string>, title_tokens array<string>, "
                                "category array<string>, tag_ids array<bigint>"
                          ).write.parquet(f"{tmp_path}/train_examples.parquet")
    found = vocabulary_jobs.extend_saved_vocabulary(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted([
        ("title_tokens", "a", 0, 12, False), ("title_tokens", "b", 5, 4, False),
        ("title_tokens", "new", 6, 4, True), ("title_tokens", "Ünï", 7, 3, True),
        ("tag_ids", "-1", 0, 8, False), ("tag_ids", "5", 1, 3, True), ("tag_ids", "40", 2, 3, True),
        ("query_tokens", "y", 0, 3, True), ("query_tokens", "x", 1, 3, True)])
    model = model_from_table(found, vocabulary_jobs.TOKEN_FEATURES, VocabularyParams(num_oov_buckets=1))
    model.save(f"{tmp_path}/saved")
    again = VocabularyModel.load(spark, f"{tmp_path}/saved")
    row = again.transform(spark.createDataFrame(rows[:1], "query_tokens array<string>, title_tokens "
                          "array<string>, category array<string>, tag_ids array<bigint>")).first()
    # Unknown tokens come after the highest known id.
    assert tuple(row) == ([1, 2], [0, 6, 7, 8, 8], None, [1, 0])
