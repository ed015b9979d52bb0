"""Forward and backward passes of the classifier layers, on NumPy batches.

Two model shapes are supported.  Both end in one output unit, a sigmoid by default,
or in several, such as a softmax over classes:

* ``dense``: hidden layers ``act(hK + b)``, each optionally followed by batch
  normalization and then layer normalization (norms come after the
  activation), then the output layer.
* ``resnet``: ``LayerNorm(x + Dropout(relu(relu(xK0 + b0)K1 + b1)))``, then
  the output layer.

Parameters are a flat ``dict`` of float64 arrays with names such as
``"0.kernel"`` or ``"1.ln_gamma"``; this module only computes, Spark tasks
call it on their Arrow batches.  Math follows Glorot & Bengio (2010), Ioffe &
Szegedy (2015), Ba et al. (2016), Srivastava et al. (2014), He et al. (2016)
and Kingma & Ba (2015).
"""

from __future__ import annotations

import numpy as np

EPS_NORM = 1e-3
P_CLIP = 1e-7


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0.0), lambda z, a: (z > 0).astype(z.dtype)),
    "linear": (lambda z: z, lambda z, a: np.ones_like(z)),
    "tanh": (np.tanh, lambda z, a: 1.0 - a * a),
    "sigmoid": (sigmoid, lambda z, a: a * (1.0 - a)),
}


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def output_activation(spec: dict) -> str:
    return spec.get("activations", ["sigmoid"])[-1]


def _output(spec: dict, z: np.ndarray) -> np.ndarray:
    """What the output units give: a number per row for one unit, else a row of numbers."""
    name = output_activation(spec)
    out = softmax(z) if name == "softmax" else ACTIVATIONS[name][0](z)
    return out[:, 0] if out.shape[1] == 1 else out


def _output_gradient(spec: dict, p: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of each row's cross-entropy by the inputs of the output units.

    ``y`` is 0 or 1 for one sigmoid unit, and the number of the right unit for a softmax.
    """
    name = output_activation(spec)
    if name == "sigmoid" and p.ndim == 1:
        return (p - y)[:, None]
    if name == "softmax" and p.ndim == 2:
        dz = p.copy()
        dz[np.arange(len(y)), y.astype(np.int64)] -= 1.0
        return dz
    raise ValueError(f"training needs one sigmoid unit or several softmax units, not {name}")


def bce(p: np.ndarray, y: np.ndarray, clip: bool = True) -> np.ndarray:
    """Row-wise binary cross-entropy; ``p`` clipped to ``[1e-7, 1 - 1e-7]``."""
    if clip:
        p = np.clip(p, P_CLIP, 1.0 - P_CLIP)
    with np.errstate(divide="ignore", invalid="ignore"):
        return -(y * np.log(p) + (1.0 - y) * np.log(1.0 - p))


def _mean(h: np.ndarray, axis: int) -> np.ndarray:
    # Several times as fast as the array's own method for the small arrays of a mini-batch.
    return np.add.reduce(h, axis=axis, keepdims=True) / h.shape[axis]


def _norm(h: np.ndarray, axis: int, mean=None, var=None):
    m = _mean(h, axis) if mean is None else mean
    centred = h - m
    v = _mean(centred * centred, axis) if var is None else var
    inv = 1.0 / np.sqrt(v + EPS_NORM)
    return centred * inv, inv, m, v


def _norm_backward(dy, xhat, inv, gamma, axis):
    dxhat = dy * gamma
    return inv * (dxhat - _mean(dxhat, axis) - xhat * _mean(dxhat * xhat, axis))


def hidden_layers(params: dict) -> int:
    n = 0
    while f"{n}.kernel" in params:
        n += 1
    return n - 1


def forward(spec: dict, params: dict, x: np.ndarray, *, training: bool = False,
            rng: np.random.Generator | None = None):
    """Scores ``p`` of a batch, and the cache needed by :func:`backward`.

    ``spec`` holds ``kind`` and per-layer ``activation`` names plus, for
    dense models, ``batch_norm`` and ``layer_norm`` flags and, for residual
    models, ``drop_rate``.  In training, batch norm uses the batch moments
    and returns them in the cache; in scoring it uses the moving moments.
    """
    cache: dict = {"x": x}
    if spec["kind"] == "resnet":
        z0 = x @ params["0.kernel"] + params["0.bias"]
        a0 = np.maximum(z0, 0.0)
        z1 = a0 @ params["1.kernel"] + params["1.bias"]
        a1 = np.maximum(z1, 0.0)
        keep = None
        rate = spec.get("drop_rate", 0.0)
        if training and rate > 0:
            keep = (rng.random(a1.shape) >= rate) / (1.0 - rate)
            a1d = a1 * keep
        else:
            a1d = a1
        s = x + a1d
        xhat, inv, _, _ = _norm(s, axis=1)
        block = params["1.ln_gamma"] * xhat + params["1.ln_beta"]
        p = _output(spec, block @ params["2.kernel"] + params["2.bias"])
        cache.update(z0=z0, a0=a0, z1=z1, keep=keep, xhat=xhat, inv=inv, block=block)
        return p, cache
    h = x
    layers = []
    n_hidden = hidden_layers(params)
    for i in range(n_hidden):
        act, _ = ACTIVATIONS[spec["activations"][i]]
        z = h @ params[f"{i}.kernel"] + params[f"{i}.bias"]
        a = act(z)
        entry = {"in": h, "z": z, "a": a}
        out = a
        if f"{i}.bn_gamma" in params:
            if training:
                xhat, inv, m, v = _norm(out, axis=0)
                entry.update(bn_mean=m[0], bn_var=v[0])
            else:
                xhat, inv, _, _ = _norm(out, axis=0, mean=params[f"{i}.bn_moving_mean"],
                                        var=params[f"{i}.bn_moving_variance"])
            entry.update(bn_xhat=xhat, bn_inv=inv)
            out = params[f"{i}.bn_gamma"] * xhat + params[f"{i}.bn_beta"]
        if f"{i}.ln_gamma" in params:
            xhat, inv, _, _ = _norm(out, axis=1)
            entry.update(ln_xhat=xhat, ln_inv=inv)
            out = params[f"{i}.ln_gamma"] * xhat + params[f"{i}.ln_beta"]
        layers.append(entry)
        h = out
    p = _output(spec, h @ params[f"{n_hidden}.kernel"] + params[f"{n_hidden}.bias"])
    cache.update(layers=layers, last=h)
    return p, cache


def backward(spec: dict, params: dict, cache: dict, p: np.ndarray, y: np.ndarray,
             scale: float | np.ndarray) -> dict:
    """Gradient of ``sum(scale * cross-entropy)`` for every trainable parameter.

    ``scale`` is one number, or one for each row.
    """
    grads: dict = {}
    dz = _output_gradient(spec, p, y) * np.reshape(scale, (-1, 1))
    if spec["kind"] == "resnet":
        grads["2.kernel"] = cache["block"].T @ dz
        grads["2.bias"] = dz.sum(axis=0)
        dblock = dz @ params["2.kernel"].T
        grads["1.ln_gamma"] = (dblock * cache["xhat"]).sum(axis=0)
        grads["1.ln_beta"] = dblock.sum(axis=0)
        ds = _norm_backward(dblock, cache["xhat"], cache["inv"], params["1.ln_gamma"], axis=1)
        da1 = ds if cache["keep"] is None else ds * cache["keep"]
        dz1 = da1 * (cache["z1"] > 0)
        grads["1.kernel"] = cache["a0"].T @ dz1
        grads["1.bias"] = dz1.sum(axis=0)
        da0 = dz1 @ params["1.kernel"].T
        dz0 = da0 * (cache["z0"] > 0)
        grads["0.kernel"] = cache["x"].T @ dz0
        grads["0.bias"] = dz0.sum(axis=0)
        return grads
    n_hidden = hidden_layers(params)
    grads[f"{n_hidden}.kernel"] = cache["last"].T @ dz
    grads[f"{n_hidden}.bias"] = dz.sum(axis=0)
    dh = dz @ params[f"{n_hidden}.kernel"].T
    for i in reversed(range(n_hidden)):
        entry = cache["layers"][i]
        if "ln_xhat" in entry:
            grads[f"{i}.ln_gamma"] = (dh * entry["ln_xhat"]).sum(axis=0)
            grads[f"{i}.ln_beta"] = dh.sum(axis=0)
            dh = _norm_backward(dh, entry["ln_xhat"], entry["ln_inv"],
                                params[f"{i}.ln_gamma"], axis=1)
        if "bn_xhat" in entry:
            grads[f"{i}.bn_gamma"] = (dh * entry["bn_xhat"]).sum(axis=0)
            grads[f"{i}.bn_beta"] = dh.sum(axis=0)
            dh = _norm_backward(dh, entry["bn_xhat"], entry["bn_inv"],
                                params[f"{i}.bn_gamma"], axis=0)
        _, dact = ACTIVATIONS[spec["activations"][i]]
        dzi = dh * dact(entry["z"], entry["a"])
        grads[f"{i}.kernel"] = entry["in"].T @ dzi
        grads[f"{i}.bias"] = dzi.sum(axis=0)
        dh = dzi @ params[f"{i}.kernel"].T
    return grads


# Parameters that batch statistics update instead of the optimizer.
MOVING = ("bn_moving_mean", "bn_moving_variance")


def trainable(name: str) -> bool:
    return not name.endswith(MOVING)


class Adam:
    """Adam with bias correction (Kingma & Ba 2015)."""

    def __init__(self, rate=1e-3, beta1=0.9, beta2=0.999, eps=1e-7):
        self.rate, self.beta1, self.beta2, self.eps = rate, beta1, beta2, eps

    def step(self, params: dict, grads: dict, state: dict) -> None:
        t = state.get("t", 0) + 1
        state["t"] = t
        for name, g in grads.items():
            m = state.setdefault("m." + name, np.zeros_like(g))
            v = state.setdefault("v." + name, np.zeros_like(g))
            m *= self.beta1
            m += (1 - self.beta1) * g
            v *= self.beta2
            v += (1 - self.beta2) * g * g
            mhat = m / (1 - self.beta1 ** t)
            vhat = v / (1 - self.beta2 ** t)
            params[name] = params[name] - self.rate * mhat / (np.sqrt(vhat) + self.eps)


def glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def init_dense(rng, n_in: int, hidden, *, batch_norm=False, layer_norm=False,
               activation="relu", units: int = 1, output: str | None = None
               ) -> tuple[dict, dict]:
    """Fresh dense model: Glorot kernels, zero biases, identity norms.

    It has ``units`` output units with the activation ``output``: a sigmoid for one
    unit and a softmax for several, unless told otherwise.
    """
    params: dict = {}
    width = n_in
    for i, size in enumerate(hidden):
        params[f"{i}.kernel"] = glorot_uniform(rng, width, size)
        params[f"{i}.bias"] = np.zeros(size)
        if batch_norm:
            params[f"{i}.bn_gamma"] = np.ones(size)
            params[f"{i}.bn_beta"] = np.zeros(size)
            params[f"{i}.bn_moving_mean"] = np.zeros(size)
            params[f"{i}.bn_moving_variance"] = np.ones(size)
        if layer_norm:
            params[f"{i}.ln_gamma"] = np.ones(size)
            params[f"{i}.ln_beta"] = np.zeros(size)
        width = size
    params[f"{len(hidden)}.kernel"] = glorot_uniform(rng, width, units)
    params[f"{len(hidden)}.bias"] = np.zeros(units)
    output = output or ("sigmoid" if units == 1 else "softmax")
    spec = {"kind": "dense", "activations": [activation] * len(hidden) + [output]}
    return spec, params


def init_resnet(rng, n_in: int, units: int, drop_rate: float) -> tuple[dict, dict]:
    """Fresh residual model: block of ``units`` hidden units over the input."""
    params = {
        "0.kernel": glorot_uniform(rng, n_in, units), "0.bias": np.zeros(units),
        "1.kernel": glorot_uniform(rng, units, n_in), "1.bias": np.zeros(n_in),
        "1.ln_gamma": np.ones(n_in), "1.ln_beta": np.zeros(n_in),
        "2.kernel": glorot_uniform(rng, n_in, 1), "2.bias": np.zeros(1),
    }
    return {"kind": "resnet", "drop_rate": drop_rate}, params
