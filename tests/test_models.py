import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureprep.functions import layers
from featureprep.operators import models as M
from featureprep.operators import training
from featureprep.operators.training import (
    TrainConfig,
    fit_candidates,
    fit_minibatch,
    full_batch_steps,
)
from featureprep.plans import model_jobs
from featureprep.sources.tables import read_table


def _weights(spark, sf_dir):
    rows = read_table(spark, sf_dir, "model_weights").collect()
    out = {}
    for r in rows:
        out.setdefault(r["model_id"], {})[(r["layer"], r["param"])] = (list(r["shape"]),
                                                                      list(r["values"]))
    return out


def _dense(vec, shape_values):
    (i, o), values = shape_values
    return [sum(vec[r] * values[r * o + c] for r in range(i)) for c in range(o)]


def _norm(h, gamma, beta, mean=None, var=None):
    m = sum(h) / len(h) if mean is None else None
    v = sum((x - m) ** 2 for x in h) / len(h) if var is None else None
    if mean is not None:
        return [g * (x - mu) / math.sqrt(s + 1e-3) + b
                for x, g, b, mu, s in zip(h, gamma, beta, mean, var)]
    return [g * (x - m) / math.sqrt(v + 1e-3) + b for x, g, b in zip(h, gamma, beta)]


def brute_force_p(w, x):
    """Plain-Python scoring, written independently of the NumPy layers."""
    layers_ = sorted({k[0] for k in w})
    h = list(x)
    for layer in layers_[:-1]:
        z = _dense(h, w[(layer, "kernel")])
        z = [a + b for a, b in zip(z, w[(layer, "bias")][1])]
        h = [max(a, 0.0) for a in z]
        if (layer, "bn_gamma") in w:
            h = _norm(h, w[(layer, "bn_gamma")][1], w[(layer, "bn_beta")][1],
                      w[(layer, "bn_moving_mean")][1], w[(layer, "bn_moving_variance")][1])
        if (layer, "ln_gamma") in w:
            h = _norm(h, w[(layer, "ln_gamma")][1], w[(layer, "ln_beta")][1])
    last = layers_[-1]
    z = _dense(h, w[(last, "kernel")])[0] + w[(last, "bias")][1][0]
    return 1 / (1 + math.exp(-z))


def brute_force_resnet(w, x):
    a = [max(v + b, 0.0) for v, b in zip(_dense(x, w[(0, "kernel")]), w[(0, "bias")][1])]
    c = [max(v + b, 0.0) for v, b in zip(_dense(a, w[(1, "kernel")]), w[(1, "bias")][1])]
    block = _norm([u + v for u, v in zip(x, c)], w[(1, "ln_gamma")][1], w[(1, "ln_beta")][1])
    z = _dense(block, w[(2, "kernel")])[0] + w[(2, "bias")][1][0]
    return block, 1 / (1 + math.exp(-z))


def test_scores_match_brute_force(spark, sf_dir):
    w = _weights(spark, sf_dir)
    vectors = {r["row_id"]: r["features"]
               for r in model_jobs.vectors(spark, sf_dir).collect()}
    dense = model_jobs.score_dense(spark, sf_dir).collect()
    checked = 0
    for r in dense:
        x = vectors[r["row_id"]]
        if x is None or len(x) != 16 or any(math.isnan(v) for v in x):
            assert r["p"] is None
            continue
        if checked < 300:
            assert r["p"] == pytest.approx(brute_force_p(w[r["model_id"]], x), abs=1e-9)
            checked += 1
    for r in model_jobs.score_resnet(spark, sf_dir).limit(100).collect():
        x = vectors[r["row_id"]]
        if r["p"] is None:
            continue
        block, p = brute_force_resnet(w["resnet_a"], x)
        assert r["p"] == pytest.approx(p, abs=1e-9)
        assert np.allclose(r["block"], block, atol=1e-9)


def test_evaluation_matches_manual_aggregate(spark, sf_dir):
    scored = model_jobs._all_scores(spark, sf_dir, ("row_id", "label")).filter(
        F.col("p").isNotNull() & F.col("label").isNotNull()).collect()
    got = {r["model_id"]: r for r in model_jobs.evaluate_classifier(spark, sf_dir).collect()}
    for model_id in ("dense_plain", "dense_norm", "resnet_a"):
        rows = [(r["p"], r["label"]) for r in scored if r["model_id"] == model_id]
        p = np.array([a for a, _ in rows])
        y = np.array([b for _, b in rows])
        assert got[model_id]["n_rows"] == len(rows)
        assert got[model_id]["loss"] == pytest.approx(layers.bce(p, y).mean(), abs=1e-9)
        assert got[model_id]["accuracy"] == pytest.approx(((p > 0.5) == (y == 1)).mean())


def _clusters(spark, n=1000, seed=0):
    # Two made-up Gaussian clusters, 16 features each.
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    x = rng.normal(size=(n, 16)) + y[:, None] * 1.5
    rows = [(i, x[i].tolist(), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, x array<double>, y double")


@pytest.mark.parametrize("make", [
    lambda r: layers.init_dense(r, 16, [16, 8]),
    lambda r: layers.init_dense(r, 16, [16, 8], batch_norm=True, layer_norm=True),
    lambda r: layers.init_resnet(r, 16, 8, 0.2),
])
def test_training_separates_clusters(spark, make):
    data = _clusters(spark)
    spec, params = make(np.random.default_rng(1))
    final = fit_minibatch(data, spec, params, TrainConfig(epochs=10, seed=3))
    scored = M.score(data, {"m": (spec, final)}, features="x", keep=("y",))
    acc = M.evaluate(scored, label="y", by=()).first()["accuracy"]
    assert acc >= 0.9


def test_sharded_training_is_deterministic(spark):
    data = _clusters(spark, n=300)
    spec, params = layers.init_dense(np.random.default_rng(1), 16, [8])
    config = TrainConfig(epochs=2, seed=5, rows_per_shard=100)
    a = fit_minibatch(data, spec, params, config)
    b = fit_minibatch(data.repartition(7), spec, params, config)
    for k in a:
        assert np.allclose(a[k], b[k])


def test_full_batch_steps_match_local_adam(spark):
    data = _clusters(spark, n=120)
    spec, params = layers.init_dense(np.random.default_rng(2), 16, [4])
    history = full_batch_steps(data.repartition(3), spec, params, 3, layers.Adam())
    rows = data.collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["y"] for r in rows])
    local = {k: v.copy() for k, v in params.items()}
    state: dict = {}
    adam = layers.Adam()
    for step, loss, _ in history:
        p, cache = layers.forward(spec, local, x)
        assert loss == pytest.approx(layers.bce(p, y, clip=False).mean(), abs=1e-9)
        adam.step(local, layers.backward(spec, local, cache, p, y, 1 / len(y)), state)


@pytest.mark.parametrize("units, batch_norm", [(1, False), (3, False), (3, True)])
def test_gradients_match_finite_differences(units, batch_norm):
    rng = np.random.default_rng(4)
    spec, params = layers.init_dense(rng, 5, [4], batch_norm=batch_norm, layer_norm=True,
                                     activation="tanh", units=units)
    x, y, weights = rng.normal(size=(7, 5)), rng.integers(0, max(units, 2), 7), rng.random(7)

    def loss():
        p = layers.forward(spec, params, x, training=True)[0]
        each = layers.bce(p, y) if units == 1 else -np.log(p[np.arange(7), y])
        return (weights * each).sum()

    p, cache = layers.forward(spec, params, x, training=True)
    for name, grad in layers.backward(spec, params, cache, p, y, weights).items():
        for at in np.ndindex(grad.shape):
            params[name][at] += 1e-5
            above = loss()
            params[name][at] -= 2e-5
            assert grad[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-5), name
            params[name][at] += 1e-5


def test_rows_without_weight_teach_nothing(spark):
    data = _clusters(spark, n=200).withColumn("w", (F.col("row_id") % 3 > 0).cast("double"))
    changed = data.withColumn("y", F.when(F.col("w") == 0, 1 - F.col("y")).otherwise(F.col("y")))
    spec, params = layers.init_dense(np.random.default_rng(1), 16, [8])
    config = TrainConfig(epochs=2)
    a, b, plain = (fit_minibatch(d, spec, params, config, weight=w)
                   for d, w in ((data, "w"), (changed, "w"), (data, None)))
    assert all(np.allclose(a[k], b[k]) for k in a)
    assert not np.allclose(a["0.kernel"], plain["0.kernel"])


def test_candidates_train_as_if_alone(spark):
    data, config = _clusters(spark, n=300), TrainConfig(epochs=2, rows_per_shard=15)
    models = [layers.init_dense(np.random.default_rng(i), 16, [8], batch_norm=bool(i)) for i in (0, 1)]
    together = fit_candidates(data, models, config)
    for (spec, params), found in zip(models, together):
        alone = fit_minibatch(data, spec, params, config)
        assert all(np.allclose(alone[k], found[k]) for k in alone)


def test_other_outputs_are_kept(spark):
    weights = [("m", "dense", 0, "kernel", "linear", [2, 1], [2.0, 1.0]),
               ("m", "dense", 0, "bias", "linear", [1], [0.5]),
               ("k", "dense", 0, "kernel", None, [2, 2], [1.0, 0.0, 0.0, 1.0]),
               ("k", "dense", 0, "bias", None, [2], [0.0, 0.0])]
    table = spark.createDataFrame(weights, "model_id string, kind string, layer int, param string, "
                                           "activation string, shape array<int>, values array<double>")
    rows = spark.createDataFrame([(1, [3.0, 4.0]), (2, None), (3, [1.0, 1.0])],
                                 "row_id int, features array<double>")
    found = {(r["model_id"], r["row_id"]): (r["p"], r["outputs"]) for r in M.score(
        rows, M.models_from_weights(table), width=2, with_outputs=True).collect()}
    assert found["m", 1] == (10.5, [10.5]) and found["m", 2] == (None, None)
    assert found["k", 1][0] is None and found["k", 1][1] == pytest.approx([1 / (1 + math.e), math.e / (1 + math.e)])
    assert found["k", 2] == (None, None) and found["k", 3] == (None, [0.5, 0.5])


def test_saved_models_come_back(tmp_path):
    spec, params = layers.init_dense(np.random.default_rng(0), 3, [2], batch_norm=True, units=3)
    M.save_model(str(tmp_path), spec, params, classes=[1.0, 2.0, 4.0])
    spec_, params_, settings = M.load_model(str(tmp_path))
    assert spec_ == spec and settings == {"classes": [1.0, 2.0, 4.0]} and params.keys() == params_.keys()
    assert all((params[k] == params_[k]).all() for k in params)


def test_trained_jobs_keep_their_promises(spark, sf_dir):
    rows = model_jobs.train_softmax_classifier(spark, sf_dir).collect()
    n = model_jobs.trainable_vectors(spark, sf_dir).count()
    assert len(rows) == n and sum(r["part"] == "train" for r in rows) == n * 8 // 10
    assert all(len(r["probabilities"]) == 2 and abs(sum(r["probabilities"]) - 1) < 1e-6
               and r["predicted"] == float(r["probabilities"][1] > r["probabilities"][0]) for r in rows)
    test = [r for r in rows if r["part"] == "test"]
    assert sum(r["predicted"] == r["label"] for r in test) >= 0.75 * len(test)

    epochs = {r["epoch"]: r for r in model_jobs.weighted_train_classifier(spark, sf_dir).collect()}
    assert epochs[10]["val_accuracy"] >= 0.75 and epochs[10]["val_loss"] < epochs[1]["val_loss"]

    tuned = model_jobs.tune_dense_classifier(spark, sf_dir).collect()
    best, = [r for r in tuned if r["selected"]]
    assert best["val_loss"] == min(r["val_loss"] for r in tuned) and best["test_accuracy"] >= 0.75
    assert len(tuned) == 4 and sum(r["test_accuracy"] is None for r in tuned) == 3

    normed = {r["epoch"]: r for r in model_jobs.train_dense_batchnorm(spark, sf_dir).collect()}
    assert normed[10]["val_accuracy"] >= 0.70


def test_no_task_trains_several_shards(spark, monkeypatch):
    def count_shards(*_):
        def run(batches):
            shards = {s for batch in batches for s in batch.column("_shard").to_pylist()}
            assert len(shards) <= 1, shards
            yield from ()
        return run

    monkeypatch.setattr(training, "_epoch_fn", count_shards)
    data = spark.range(4000).selectExpr("id AS row_id", "array(1D, 2D) AS x", "id % 2 AS y")
    spec, params = layers.init_dense(np.random.default_rng(1), 2, [2])
    training.fit_minibatch(data, spec, params, training.TrainConfig(epochs=1, rows_per_shard=500),
                           width=2)
