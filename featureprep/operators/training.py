"""Training classifiers as Spark jobs.

Two strategies, both keeping only weight-sized data on the Spark driver:

* :func:`fit_minibatch` - data-parallel mini-batch Adam.  Rows are assigned to
  shards by a seeded hash of their key, with at most about ``rows_per_shard``
  rows per shard.  Each epoch every shard runs ordinary sequential Adam over
  its rows (reshuffled with a seed derived from seed, epoch and shard), and
  the shards' weights, optimizer moments and batch-norm moving moments are
  averaged, weighted by rows, in a Spark aggregate (Zinkevich et al. 2010).
  With one shard this is exactly sequential mini-batch training.
* :func:`full_batch_steps` - exact full-batch gradient steps: every task sums
  the gradient of its rows, Spark adds the partial sums, the Spark driver applies
  Adam to the weight vector.

Seeds depend only on the configured seed, the epoch and the shard, so a
retried task recomputes the same update.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions import layers
from featureprep.operators.models import _matrix, category_places, with_categories
from featureprep.session import ensure_package


@dataclass(frozen=True)
class TrainConfig:
    epochs: int = 5
    batch_size: int = 32
    rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7
    bn_momentum: float = 0.99
    seed: int = 7
    rows_per_shard: int = 500_000


def _flatten(params: dict, state: dict) -> tuple[list, np.ndarray]:
    names = sorted(params)
    parts = [params[n].ravel() for n in names]
    layout = [("p", n, params[n].shape) for n in names]
    for n in names:
        if "m." + n in state:
            parts += [state["m." + n].ravel(), state["v." + n].ravel()]
            layout += [("m", n, params[n].shape), ("v", n, params[n].shape)]
    parts.append(np.asarray([float(state.get("t", 0))]))
    layout.append(("t", "t", (1,)))
    return layout, np.concatenate(parts)


def _unflatten(layout, vec: np.ndarray) -> tuple[dict, dict]:
    params, state, pos = {}, {}, 0
    for what, name, shape in layout:
        size = int(np.prod(shape))
        chunk = vec[pos:pos + size].reshape(shape)
        pos += size
        if what == "p":
            params[name] = chunk.copy()
        elif what == "t":
            state["t"] = int(round(float(chunk[0])))
        else:
            state[f"{what}.{name}"] = chunk.copy()
    return params, state


def _in_one(arrays: dict, names: list[str]) -> np.ndarray:
    return np.concatenate([arrays[n].ravel() for n in names])


def _views(vec: np.ndarray, like: dict, names: list[str]) -> dict:
    """The parts of ``vec`` in the shapes of the arrays that :func:`_in_one` joined."""
    ends = np.cumsum([like[n].size for n in names])
    return {n: vec[end - like[n].size:end].reshape(like[n].shape) for n, end in zip(names, ends)}


def _train_shard(spec, params, state, x, places, n_categories, y, weights, config: TrainConfig, rng):
    adam = layers.Adam(config.rate, config.beta1, config.beta2, config.eps)
    # The optimizer treats every number alike, so it updates all parameters as one vector.
    names = [n for n in params if layers.trainable(n)]
    vec = _in_one(params, names)
    params.update(_views(vec, params, names))
    joined = {f"{moment}.all": _in_one({n: state[f"{moment}.{n}"] for n in names}, names)
              for moment in "mv"} | {"t": state.get("t", 0)}
    order = rng.permutation(len(y))
    for lo in range(0, len(order), config.batch_size):
        idx = order[lo:lo + config.batch_size]
        xb, yb = with_categories(x[idx], places[idx], n_categories), y[idx]
        p, cache = layers.forward(spec, params, xb, training=True, rng=rng)
        grads = layers.backward(spec, params, cache, p, yb, weights[idx] / len(yb))
        whole = {"all": vec}
        adam.step(whole, {"all": _in_one(grads, names)}, joined)
        vec[:] = whole["all"]
        for i, entry in enumerate(cache.get("layers", [])):
            if "bn_mean" in entry:
                mom = config.bn_momentum
                params[f"{i}.bn_moving_mean"] = (mom * params[f"{i}.bn_moving_mean"]
                                                 + (1 - mom) * entry["bn_mean"])
                params[f"{i}.bn_moving_variance"] = (mom * params[f"{i}.bn_moving_variance"]
                                                     + (1 - mom) * entry["bn_var"])
    state["t"] = joined["t"]
    for moment in "mv":
        state.update({f"{moment}.{n}": part for n, part in
                      _views(joined[f"{moment}.all"], params, names).items()})


class _ShortLists:
    """The rows of an Arrow list column in a given order, without an object for each."""

    def __init__(self, column: pa.ChunkedArray, order: np.ndarray):
        chunks = [c.flatten() for c in column.chunks]
        self._values = np.concatenate([c.to_numpy(zero_copy_only=False) for c in chunks])
        sizes = np.concatenate([np.diff(c.offsets.to_numpy()) for c in column.chunks])
        ends = np.cumsum(sizes, dtype=np.int64)
        self._starts, self._ends = (ends - sizes)[order], ends[order]

    def __getitem__(self, rows: np.ndarray) -> list[np.ndarray]:
        return [self._values[a:b] for a, b in zip(self._starts[rows].tolist(),
                                                  self._ends[rows].tolist())]


def _epoch_fn(bc, config: TrainConfig, epoch: int, width: int, n_categories: int):
    def run(batches):
        # A partition is a shard; one may be empty.
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        del parts
        shard = table["_shard"][0].as_py()
        order = table["_key"].to_pandas().sort_values(kind="stable").index.to_numpy()
        # Features go straight into one matrix; as lists they would take several times its size.
        x = np.concatenate([c.flatten().to_numpy(zero_copy_only=False)
                            for c in table["_x"].chunks]).reshape(-1, width)[order]
        y, weights = (table[c].to_numpy()[order] for c in ("_y", "_w"))
        # Categories stay lists and become columns only inside a mini-batch.
        places = _ShortLists(table["_places"], order) if n_categories else y
        del table, order
        out = []
        for number, (spec, params, state) in enumerate(pickle.loads(bc.value)):
            # Every candidate sees the rows in the same order.
            rng = np.random.default_rng([config.seed, epoch, shard])
            _train_shard(spec, params, state, x, places, n_categories, y, weights, config, rng)
            _, vec = _flatten(params, state)
            out.append((number, len(y), vec * len(y)))
        numbers, sizes, vectors = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(sizes, pa.int64()),
             pa.array(vectors, pa.list_(pa.float64()))], names=["model", "n", "vec"])
    return run


# Up to this many shards, their weight vectors are fetched and averaged on
# the Spark driver; beyond it Spark sums them position by position.
DIRECT_SHARDS = 16


def _weighted_mean_vectors(parts: DataFrame, n_shards: int, n_rows: int) -> dict[int, np.ndarray]:
    """Per model, the row-weighted mean of the shards' (already row-scaled) vectors."""
    if n_shards <= DIRECT_SHARDS:
        found = parts.collect()
        return {m: np.sum([np.asarray(r["vec"]) for r in found if r["model"] == m], axis=0) / n_rows
                for m in {r["model"] for r in found}}
    sums = (parts.select("model", F.posexplode("vec").alias("pos", "v"))
            .groupBy("model", "pos").agg(F.sum("v").alias("s")).collect())
    out: dict[int, np.ndarray] = {}
    for m in {r["model"] for r in sums}:
        mine = sorted((r["pos"], r["s"]) for r in sums if r["model"] == m)
        out[m] = np.array([v for _, v in mine]) / n_rows
    return out


def fit_candidates(data: DataFrame, candidates: Sequence[tuple[dict, dict]], config: TrainConfig, *,
                   key: str = "row_id", features: str = "x", label: str = "y",
                   weight: str | None = None, width: int = 16, categories: str | None = None,
                   n_categories: int = 0,
                   on_epoch: Callable[[int, list[dict]], None] | None = None) -> list[dict]:
    """Train several ``(spec, params)`` on the same rows; returns their final parameters.

    ``data`` holds the key, a feature list of ``width`` numbers and a label: 0 or 1,
    or the number of the right output unit for a softmax.  With ``weight``, each row's
    loss is multiplied by that column (null counts as 1).  With ``categories``, a list
    of numbers below ``n_categories``, the models have one more input per category,
    which is 1 for the rows that list it.  The rows are placed once
    and every task trains all candidates on its shard, so more candidates cost no
    more passes over the data.  ``on_epoch(epoch, params of all)`` runs after every
    epoch, e.g. to evaluate.
    """
    spark = data.sparkSession
    ensure_package(spark)
    n = data.count()
    n_shards = max(1, math.ceil(n / config.rows_per_shard))
    row_weight = F.lit(1.0) if weight is None else F.coalesce(
        F.col(weight).cast("double"), F.lit(1.0))
    # Rows are placed once, each shard in a partition of its own, and cached, so
    # every epoch reads its shards locally and no task has several of them.
    staged = data.select(
        F.col(key).alias("_key"), F.col(features).cast("array<double>").alias("_x"),
        F.col(label).cast("double").alias("_y"), row_weight.alias("_w"),
        F.pmod(F.xxhash64(F.lit(config.seed), F.col(key)), F.lit(n_shards)).alias("_shard"),
        *category_places(categories)).repartitionById(n_shards, F.col("_shard").cast("int")).persist()
    models = []
    for spec, params in candidates:
        params = {k: np.asarray(v, dtype=np.float64).copy() for k, v in params.items()}
        state = {f"{moment}.{name}": np.zeros_like(params[name]) for name in params
                 if layers.trainable(name) for moment in "mv"}
        models.append((spec, params, state))
    try:
        for epoch in range(1, config.epochs + 1):
            bc = spark.sparkContext.broadcast(pickle.dumps(models))
            parts = staged.mapInArrow(
                _epoch_fn(bc, config, epoch, width, n_categories), "model int, n long, vec array<double>")
            means = _weighted_mean_vectors(parts, n_shards, n)
            models = [(spec, *_unflatten(_flatten(params, state)[0], means[number]))
                      if number in means else (spec, params, state)
                      for number, (spec, params, state) in enumerate(models)]
            bc.unpersist()
            if on_epoch is not None:
                on_epoch(epoch, [params for _, params, _ in models])
    finally:
        staged.unpersist()
    return [params for _, params, _ in models]


def fit_minibatch(data: DataFrame, spec: dict, params: dict, config: TrainConfig, *,
                  on_epoch: Callable[[int, dict, dict], None] | None = None, **columns) -> dict:
    """Train one model; see :func:`fit_candidates`.  ``on_epoch(epoch, spec, params)``
    runs after every epoch."""
    def tell(epoch: int, all_params: list[dict]) -> None:
        on_epoch(epoch, spec, all_params[0])

    return fit_candidates(data, [(spec, params)], config,
                          on_epoch=tell if on_epoch is not None else None, **columns)[0]


def _gradient_fn(bc, width: int):
    def run(batches):
        spec, params, names = pickle.loads(bc.value)
        total = None
        stats = np.zeros(3)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = _matrix(rb.column("_x"), np.arange(rb.num_rows), width)
            y = rb.column("_y").to_numpy(zero_copy_only=False).astype(np.float64)
            p, cache = layers.forward(spec, params, x)
            grads = layers.backward(spec, params, cache, p, y, 1.0)
            vec = np.concatenate([grads[n].ravel() for n in names])
            total = vec if total is None else total + vec
            stats += [layers.bce(p, y, clip=False).sum(), ((p > 0.5) == (y == 1)).sum(), len(y)]
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.concatenate([total, stats]).tolist()], pa.list_(pa.float64()))],
                names=["vec"])
    return run


def full_batch_steps(data: DataFrame, spec: dict, params: dict, steps: int,
                     adam: layers.Adam, *, features: str = "x", label: str = "y",
                     width: int = 16) -> list[tuple[int, float, float]]:
    """Exact full-batch Adam steps; returns ``(step, mean loss, accuracy)`` for
    the weights after 0..``steps`` steps (loss unclipped)."""
    spark = data.sparkSession
    ensure_package(spark)
    staged = data.select(F.col(features).cast("array<double>").alias("_x"),
                         F.col(label).cast("double").alias("_y")).persist()
    params = {k: np.asarray(v, dtype=np.float64).copy() for k, v in params.items()}
    names = sorted(n for n in params if layers.trainable(n))
    state: dict = {}
    history = []
    schema = T.StructType([T.StructField("vec", T.ArrayType(T.DoubleType()))])
    try:
        for step in range(steps + 1):
            bc = spark.sparkContext.broadcast(pickle.dumps((spec, params, names)))
            parts = staged.mapInArrow(_gradient_fn(bc, width), schema)
            summed = (parts.select(F.posexplode("vec").alias("pos", "v"))
                      .groupBy("pos").agg(F.sum("v").alias("s")).collect())
            vec = np.zeros(len(summed))
            for r in summed:
                vec[r["pos"]] = r["s"]
            loss_sum, correct, count = vec[-3:]
            history.append((step, float(loss_sum / count), float(correct / count)))
            if step < steps:
                grads, pos = {}, 0
                for n in names:
                    size = params[n].size
                    grads[n] = vec[pos:pos + size].reshape(params[n].shape) / count
                    pos += size
                adam.step(params, grads, state)
            bc.unpersist()
    finally:
        staged.unpersist()
    return history
