"""Vectorised forward and backward pass over a block of packed images.

Used inside ``mapInPandas`` tasks: Spark partitions the images and merges
the per-task results (probabilities, or partial gradient sums that a
``groupBy`` adds up), while each task evaluates its own images as dense
arrays. The arithmetic is the textbook network (dense bias mode):
unpadded stride-1 cross-correlation without kernel flip, ReLU, 2 x 2 max
pooling that drops incomplete blocks, channels-last flattening and dense
layers. Parameters use the coordinate layout of the parameter tables:
kernel ``w[f, i, j, ch]``, dense ``w[u, d]`` (output unit, input unit).

Pooling routes a gradient to the block's largest cell, the lowest
(row, column) on a tie; ReLU passes gradient only where its input was
positive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np


@dataclass
class LayerParams:
    kind: str  # "conv" or "dense"
    name: str
    weight: np.ndarray  # conv: (F, K, K, C); dense: (U, D)
    bias: np.ndarray  # (F,) or (U,)
    relu: bool = True
    present: np.ndarray | None = None  # outputs that have a bias row


def _windows(x: np.ndarray, k: int) -> np.ndarray:
    """(B, H, W, C) -> (B * (H-k+1) * (W-k+1), k * k * C): every window as a row."""
    b, h, w, c = x.shape
    x = np.ascontiguousarray(x)
    shape, steps = (b, h - k + 1, w - k + 1, k, k, c), (*x.strides[:3], *x.strides[1:])
    view = np.lib.stride_tricks.as_strided(x, shape, steps, writeable=False)
    return view.reshape(-1, k * k * c)


def conv_forward(x: np.ndarray, weight: np.ndarray, bias: np.ndarray, windows: np.ndarray | None = None) -> np.ndarray:
    """``windows`` are those of ``x``, if they are known already."""
    f, k, _, c = weight.shape
    b, h, w, _ = x.shape
    out = (_windows(x, k) if windows is None else windows) @ weight.reshape(f, k * k * c).T
    out += bias
    return out.reshape(b, h - k + 1, w - k + 1, f)


def conv_backward(windows: np.ndarray, weight: np.ndarray, grad_out: np.ndarray):
    """Gradients of a convolution: (d weight, d bias), from the ``windows`` of its input."""
    g = grad_out.reshape(-1, len(weight))
    return (g.T @ windows).reshape(weight.shape), g.sum(axis=0)


def conv_input_gradient(weight: np.ndarray, grad_out: np.ndarray, in_shape: tuple) -> np.ndarray:
    """Gradient of a convolution's input."""
    f, k, _, c = weight.shape
    b, oh, ow = grad_out.shape[:3]
    d_rows = (grad_out.reshape(-1, f) @ weight.reshape(f, k * k * c)).reshape(b, oh, ow, k, k, c)
    d_x = np.zeros(in_shape, dtype=grad_out.dtype)
    for i in range(k):
        for j in range(k):
            d_x[:, i : i + oh, j : j + ow, :] += d_rows[:, :, :, i, j, :]
    return d_x


def pool_forward(x: np.ndarray, size: int = 2):
    """Max pool; returns the output and the winning offset of each block."""
    h, w = (length // size * size for length in x.shape[1:3])
    # The cells at the same place of every block, in the order of (row, column).
    places = [x[:, i:h:size, j:w:size] for i in range(size) for j in range(size)]
    out = reduce(np.maximum, places)
    arg = np.full(out.shape, len(places) - 1, dtype=np.int8)
    for place in range(len(places) - 2, -1, -1):  # the first maximum is set last
        arg[places[place] == out] = place
    return out, arg


def pool_backward(grad_out: np.ndarray, arg: np.ndarray, in_shape: tuple, size: int = 2) -> np.ndarray:
    h, w = (length // size * size for length in in_shape[1:3])
    d_x = np.zeros(in_shape, dtype=grad_out.dtype)
    for place in range(size * size):
        d_x[:, place // size : h : size, place % size : w : size] = grad_out * (arg == place)
    return d_x


def forward(images: np.ndarray, layers: list[LayerParams], pool_after: list[bool], keep: bool = False):
    """Logits of (B, H, W, C) images. ``pool_after[i]`` pools after conv i.

    With ``keep`` the intermediate values needed by :func:`backward` are
    returned as well.
    """
    x = images
    tape = []
    flattened = False
    conv_i = 0
    for layer in layers:
        if layer.kind == "conv":
            windows = _windows(x, layer.weight.shape[1])
            pre = conv_forward(x, layer.weight, layer.bias, windows)
            out = np.maximum(pre, 0.0) if layer.relu else pre
            if layer.present is not None:
                out = out * layer.present
            entry = {"kind": "conv", "windows": windows, "shape": x.shape, "pre": pre, "layer": layer}
            x = out
            if pool_after[conv_i]:
                pooled, arg = pool_forward(x)
                entry["pool"] = (arg, x.shape)
                x = pooled
            conv_i += 1
        else:
            if not flattened:
                entry_shape = x.shape
                x = x.reshape(x.shape[0], -1)
                tape.append({"kind": "flatten", "shape": entry_shape})
                flattened = True
            pre = x @ layer.weight.T + layer.bias
            out = np.maximum(pre, 0.0) if layer.relu else pre
            if layer.present is not None:
                out = out * layer.present
            entry = {"kind": "dense", "input": x, "pre": pre, "layer": layer}
            x = out
        if keep:
            tape.append(entry)
    return (x, tape) if keep else x


def softmax_cross_entropy(logits: np.ndarray, labels: np.ndarray):
    """Per-image loss and d loss / d logits (stable)."""
    m = logits.max(axis=1, keepdims=True)
    e = np.exp(logits - m)
    s = e.sum(axis=1, keepdims=True)
    loss = (m[:, 0] + np.log(s[:, 0])) - logits[np.arange(len(labels)), labels]
    grad = e / s
    grad[np.arange(len(labels)), labels] -= 1.0
    return loss, grad


def backward(tape: list, grad_logits: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Gradients of every layer's (weight, bias) from d loss / d logits."""
    grads: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    g = grad_logits
    for entry in reversed(tape):
        if entry["kind"] == "flatten":
            g = g.reshape(entry["shape"])
            continue
        layer = entry["layer"]
        if layer.present is not None:
            g = g * layer.present if entry["kind"] == "dense" or "pool" not in entry else g
        if entry["kind"] == "dense":
            if layer.relu:
                g = g * (entry["pre"] > 0)
            grads[layer.name] = (g.T @ entry["input"], g.sum(axis=0))
            g = g @ layer.weight
        else:
            if "pool" in entry:
                arg, shape = entry["pool"]
                g = pool_backward(g, arg, shape)
                if layer.present is not None:
                    g = g * layer.present
            if layer.relu:
                g = g * (entry["pre"] > 0)
            grads[layer.name] = conv_backward(entry["windows"], layer.weight, g)
            if entry is not tape[0]:  # nothing comes before the first layer
                g = conv_input_gradient(layer.weight, g, entry["shape"])
    return grads
