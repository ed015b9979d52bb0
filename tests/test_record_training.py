"""Training on decoded records with category inputs."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from featureprep.functions import layers
from featureprep.operators import models as M
from featureprep.operators.training import TrainConfig, _ShortLists
from featureprep.operators.vocabulary import VocabularyModel
from featureprep.plans.record_training import fit_records, score_records, usable_records

SCHEMA = ("file_id long, record_index long, dense array<float>, label array<long>, "
          "weight array<float>, category array<string>")
DENSE = [0.5] * 8


def test_only_whole_records_are_usable(spark):
    bad = [(DENSE, [2], None, None), (DENSE, [0, 1], None, None), (DENSE, [], None, None),
           (DENSE, None, None, None), (DENSE[1:], [1], None, None), (None, [1], None, None),
           ([math.nan] * 8, [1], None, None), ([math.inf] * 8, [1], None, None),
           (DENSE, [1], [], None), (DENSE, [1], [math.nan], None), (DENSE, [1], [1.0, 1.0], None)]
    good = [(DENSE, [1], None, ["a"]), (DENSE, [0], [0.5], None)]
    df = spark.createDataFrame([(1, i, *r) for i, r in enumerate(good + bad)], SCHEMA)
    assert sorted((r["record_index"], r["label"], r["weight"])
                  for r in usable_records(df).collect()) == [(0, 1, None), (1, 0, 0.5)]


def test_categories_are_learned_saved_and_scored(spark, tmp_path):
    # Made-up records whose label depends on nothing but the category.
    kinds = [["yes"], ["no"], ["no", "other"], None, ["rare"]]
    rows = [(1, i, DENSE, [int(i % 3 == 0)], None, kinds[0] if i % 3 == 0 else kinds[1])
            for i in range(900)]
    train = usable_records(spark.createDataFrame(rows, SCHEMA))
    fit_records(train, str(tmp_path), TrainConfig(epochs=20, seed=1))
    new = usable_records(spark.createDataFrame(
        [(2, i, DENSE, [0], None, k) for i, k in enumerate(kinds)], SCHEMA))
    got = {r["record_index"]: r["p"] for r in score_records(new, str(tmp_path)).collect()}
    assert got[0] > 0.9 and got[1] < 0.1

    vocabulary = VocabularyModel.load(spark, str(tmp_path / "vocabulary"))
    ids = {r["token"]: r["id"] for r in vocabulary.vocabulary_of("category").collect()}
    assert ids == {"no": 0, "yes": 1}
    spec, params, _ = M.load_model(str(tmp_path / "model"))
    # Inputs: dense values, "no", "yes", any other category.
    x = np.array([DENSE + hot for hot in ([0, 1, 0], [1, 0, 0], [1, 0, 1], [0, 0, 0], [0, 0, 1])])
    expected, _ = layers.forward(spec, params, x.astype(float))
    assert np.allclose([got[i] for i in range(5)], expected)


def test_wide_inputs_are_scored_in_slices(spark, monkeypatch):
    spec, params = layers.init_dense(np.random.default_rng(0), 11, [4])
    df = spark.range(50).selectExpr("id AS row_id", "array_repeat(0.5D, 8) AS features",
                                    "array(id % 3) AS kinds")

    def scores():
        return {r["row_id"]: r["p"] for r in M.score(
            df, {"m": (spec, params)}, width=8, categories="kinds", n_categories=3).collect()}

    whole = scores()
    monkeypatch.setattr(M, "MATRIX_CELLS", 1)
    assert scores() == pytest.approx(whole)
    assert len({round(p, 9) for p in whole.values()}) == 3


def test_categories_of_a_shard_take_no_object_per_row():
    rows = [[9], [1, 2], [], [3]] * 25_000
    whole = pa.array(rows, pa.list_(pa.int64()))
    column = pa.chunked_array([whole.slice(1, 50_000), whole.slice(50_001)])
    order = np.arange(len(column))[::-1]
    tracemalloc.start()
    try:
        lists = _ShortLists(column, order)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    picked = np.array([0, 7, 50_001, len(column) - 1])
    assert [found.tolist() for found in lists[picked]] == [rows[::-1][i] for i in picked]
    assert held < 40 * len(column)
