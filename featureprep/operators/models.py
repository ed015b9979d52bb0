"""Scoring and evaluating fixed-weight classifiers over tables.

Weights are small and bounded by the model's size, so they are broadcast;
every row is scored inside its own task on Arrow batches with NumPy matrix
products (no shuffle).  Losses and accuracies are plain Spark aggregates.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions import layers
from featureprep.session import ensure_package
from featureprep.sources import files

# A model above this many parameters is not broadcast for scoring.
MAX_BROADCAST_PARAMS = 50_000_000


def models_from_weights(weights: DataFrame, model_ids: Sequence[str] | None = None) -> dict:
    """``{model_id: (spec, params)}`` from a ``(model_id, kind, layer, param,
    activation, shape, values)`` table; kernels are row-major ``[in, out]``.

    An output layer without an activation gets a sigmoid for one unit and a softmax
    for several.
    """
    if model_ids is not None:
        weights = weights.filter(F.col("model_id").isin(list(model_ids)))
    weights = weights.dropDuplicates(["model_id", "layer", "param"])
    total = weights.agg(F.sum(F.size("values"))).first()[0] or 0
    if total > MAX_BROADCAST_PARAMS:
        raise ValueError(f"models hold {total} parameters, above the broadcast bound")
    rows = weights.collect()
    models: dict = {}
    for r in rows:
        spec, params = models.setdefault(r["model_id"], ({"kind": r["kind"], "acts": {}}, {}))
        shape = [int(s) for s in r["shape"]]
        params[f"{r['layer']}.{r['param']}"] = np.asarray(r["values"], dtype=np.float64).reshape(
            shape)
        if r["activation"]:
            spec["acts"][int(r["layer"])] = r["activation"]
    out = {}
    for model_id, (spec, params) in models.items():
        n_layers = max(int(k.split(".")[0]) for k in params) + 1
        units = params[f"{n_layers - 1}.kernel"].shape[1]
        acts = [spec["acts"].get(i, "relu") for i in range(n_layers - 1)]
        acts.append(spec["acts"].get(n_layers - 1, "sigmoid" if units == 1 else "softmax"))
        if units == 1 and acts[-1] == "softmax":
            warnings.warn(f"model {model_id}: a softmax over one unit is 1 for every row")
        full = {"kind": spec["kind"], "activations": acts, "drop_rate": 0.0}
        out[model_id] = (full, params)
    return out


def save_model(path: str, spec: dict, params: dict, **settings) -> None:
    """Save weights, with moving moments and the settings they were trained under."""
    body = {"spec": spec, "settings": settings,
            "params": {k: {"shape": list(v.shape), "values": v.ravel().tolist()}
                       for k, v in params.items()}}
    files.write_bytes(files.join(path, "model.json"), json.dumps(body).encode("utf-8"))


def load_model(path: str) -> tuple[dict, dict, dict]:
    """The ``(spec, params, settings)`` that :func:`save_model` wrote."""
    body = json.loads(files.read_bytes(files.join(path, "model.json")))
    params = {k: np.asarray(v["values"], dtype=np.float64).reshape(v["shape"])
              for k, v in body["params"].items()}
    return body["spec"], params, body["settings"]


def valid_vector(col: Column, width: int) -> Column:
    """True when the list holds exactly ``width`` values and none is NaN or null."""
    return (F.coalesce(F.size(col) == F.lit(width), F.lit(False))
            & ~F.exists(col, lambda v: v.isNull() | F.isnan(v)))


def _matrix(arr, rows: np.ndarray, width: int) -> np.ndarray:
    offsets = arr.offsets.to_numpy()
    values = arr.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = offsets[rows]
    return values[starts[:, None] + np.arange(width)[None, :]]


def with_categories(x: np.ndarray, places: list, n_categories: int) -> np.ndarray:
    """``x`` with a further column per category: 1 where ``places`` of the row names it."""
    if not n_categories:
        return x
    out = np.zeros((len(x), x.shape[1] + n_categories))
    out[:, :x.shape[1]] = x
    rows = np.repeat(np.arange(len(x)), [len(p) for p in places])
    if len(rows):
        out[rows, x.shape[1] + np.concatenate(places).astype(np.int64)] = 1.0
    return out


# Numbers in the input matrix that is scored at a time, at most.
MATRIX_CELLS = 4_000_000


def _slices(batches, rows: int):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _lists(table: np.ndarray, rows: np.ndarray, n: int):
    """One list per row of ``table``, at the places ``rows`` of ``n``; the others are null."""
    import pyarrow as pa

    sizes = np.zeros(n + 1, np.int32)
    sizes[rows + 1] = table.shape[1]
    missing = np.ones(n, bool)
    missing[rows] = False
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)),
                                    pa.array(table.ravel(), pa.float64()), mask=pa.array(missing))


def _scorer(bc, keep: Sequence[str], width: int, with_block: bool, with_outputs: bool,
            n_categories: int):
    def run(batches):
        import pyarrow as pa

        models = bc.value
        for rb in _slices(batches, max(1, MATRIX_CELLS // (width + n_categories))):
            valid = rb.column("_valid").to_numpy(zero_copy_only=False).astype(bool)
            rows = np.nonzero(valid)[0]
            x = _matrix(rb.column("_x"), rows, width) if len(rows) else np.zeros((0, width))
            if n_categories:
                x = with_categories(x, rb.column("_places").take(pa.array(rows)).to_pylist(),
                                    n_categories)
            for model_id, (spec, params) in models.items():
                out, cache = layers.forward(spec, params, x)
                p, missing = np.zeros(rb.num_rows), np.ones(rb.num_rows, bool)
                if out.ndim == 1:
                    p[rows], missing = out, ~valid
                arrays = [rb.column(k) for k in keep]
                arrays += [pa.array([model_id] * rb.num_rows, pa.string()),
                           pa.array(p, pa.float64(), mask=missing)]
                names = list(keep) + ["model_id", "p"]
                if with_block:
                    is_block = spec["kind"] == "resnet"
                    arrays.append(_lists(cache["block"] if is_block else np.zeros((0, 0)),
                                         rows if is_block else rows[:0], rb.num_rows))
                    names.append("block")
                if with_outputs:
                    arrays.append(_lists(out.reshape(len(rows), -1) if len(rows) else
                                         np.zeros((0, 0)), rows, rb.num_rows))
                    names.append("outputs")
                yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def category_places(column: str | None) -> list[Column]:
    """The list of category numbers as ``_places``, if there is such a column."""
    empty = F.array().cast("array<bigint>")
    return [] if column is None else [F.coalesce(F.col(column), empty).alias("_places")]


def score(df: DataFrame, models: Mapping, features: str = "features", width: int = 16,
          keep: Sequence[str] = ("row_id",), with_block: bool = False,
          with_outputs: bool = False, categories: str | None = None,
          n_categories: int = 0) -> DataFrame:
    """One row per input row and model: ``keep`` columns, ``model_id`` and ``p``.

    ``p`` is the output of a model with one output unit.  It is null for other models
    and for rows whose feature list is not ``width`` finite values.  ``with_block``
    adds the residual block's output (null for dense models), and ``with_outputs``
    the outputs of all units in order.  ``categories`` is as in
    :func:`featureprep.operators.training.fit_candidates`.
    """
    spark = df.sparkSession
    ensure_package(spark)
    bc = spark.sparkContext.broadcast(dict(models))
    staged = df.select(*keep, F.col(features).cast("array<double>").alias("_x"),
                       valid_vector(F.col(features), width).alias("_valid"),
                       *category_places(categories))
    fields = [staged.schema[k] for k in keep] + [
        T.StructField("model_id", T.StringType()), T.StructField("p", T.DoubleType())]
    fields += [T.StructField(name, T.ArrayType(T.DoubleType()))
               for name, wanted in (("block", with_block), ("outputs", with_outputs)) if wanted]
    return staged.mapInArrow(_scorer(bc, keep, width, with_block, with_outputs, n_categories),
                             T.StructType(fields))


def row_loss(p: Column, y: Column) -> Column:
    """Binary cross-entropy with ``p`` clipped to ``[1e-7, 1 - 1e-7]``."""
    pc = F.least(F.greatest(p, F.lit(layers.P_CLIP)), F.lit(1.0 - layers.P_CLIP))
    return -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))


def row_correct(p: Column, y: Column) -> Column:
    return ((p > F.lit(0.5)) == (y == F.lit(1.0))).cast("double")


def evaluate(scored: DataFrame, label: str = "label", weight: str | None = None,
             by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Mean loss and accuracy per group over rows with a score and a label.

    With ``weight`` (null counts as 1.0) both means are weighted and the total
    weight is reported.
    """
    y = F.col(label).cast("double")
    rows = scored.filter(F.col("p").isNotNull() & F.col(label).isNotNull())
    loss, correct = row_loss(F.col("p"), y), row_correct(F.col("p"), y)
    if weight is None:
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.avg(loss).alias("loss"), F.avg(correct).alias("accuracy"))
    w = F.coalesce(F.col(weight).cast("double"), F.lit(1.0))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("total_weight"),
        (F.sum(w * loss) / F.sum(w)).alias("loss"),
        (F.sum(w * correct) / F.sum(w)).alias("accuracy"))
