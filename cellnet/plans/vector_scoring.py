"""Dense-mode scoring of packed images with vectorised tasks.

The relational layers cost one joined row per (stored cell, tap,
filter). For wide networks (the deep network meets up to 576 weights per
cell) that fan-out dominates, so this path packs each image into one
array row and lets every task run the textbook network over its block of
images with NumPy. Spark still does the data work: it partitions the
images, broadcasts the parameters once per executor, and a window turns
logits into probabilities. Results equal the relational dense bias mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellnet.operators import batch_network as bn
from cellnet.operators.image_maps import scattered
from cellnet.plans.model import Conv, Dense, Model, Pool

PIXELS = 28 * 28


def pack_cells(cells: DataFrame, image_ids: DataFrame, shape: tuple[int, int, int] = (28, 28, 1)) -> DataFrame:
    """One row per image of ``image_ids`` with its clean cells gathered as
    ``keys`` (channels-last positions) and ``vals``; null for an image
    without cells. The task that scores the image scatters them into a
    dense array, zero elsewhere.

    At most H*W*C entries are gathered per image, so no group is unbounded.
    """
    h, w, c = shape
    key = ((F.col("dim1") * w + F.col("dim2")) * c + F.col("channel")).cast("int")
    gathered = cells.groupBy("image_index").agg(
        F.collect_list(key).alias("keys"), F.collect_list(F.col("value").cast("double")).alias("vals")
    )
    return with_blank_images(gathered, image_ids)


def with_blank_images(images: DataFrame, image_ids: DataFrame) -> DataFrame:
    """Gathered ``images`` with a row for every image of ``image_ids``; null lists without cells."""
    return image_ids.join(images, "image_index", "left").select("image_index", "keys", "vals")


def model_layers(model: Model) -> tuple[list[bn.LayerParams], list[bool]]:
    """Dense arrays of a model's parameters in architecture order.

    The parameters are bounded by the architecture (at most a few hundred
    thousand numbers) and collected once to be broadcast to the tasks.
    Entries missing from the table are zero; outputs without a bias row
    are masked to zero, as the relational layers leave them out.
    """
    arch = model.architecture
    rows = model.parameters.select("layer_name", "kind", "filter_index", "dim1", "dim2", "channel", "weight").collect()
    by_layer: dict[tuple[str, str], list] = {}
    for r in rows:
        by_layer.setdefault((r.layer_name, r.kind), []).append(r)
    shapes = arch.parameter_shapes()
    layers: list[bn.LayerParams] = []
    pool_after: list[bool] = []
    specs = list(arch.layers)
    for idx, spec in enumerate(specs):
        if isinstance(spec, Conv):
            k, _, c, f = shapes[(spec.name, "kernel")]
            weight = np.zeros((f, k, k, c))
            for r in by_layer.get((spec.name, "kernel"), []):
                if None not in (r.filter_index, r.dim1, r.dim2, r.channel) and 0 <= r.filter_index < f and 0 <= r.dim1 < k and 0 <= r.dim2 < k and 0 <= r.channel < c:
                    weight[r.filter_index, r.dim1, r.dim2, r.channel] = r.weight
            bias, present = _bias(by_layer.get((spec.name, "bias"), []), f)
            layers.append(bn.LayerParams("conv", spec.name, weight, bias, spec.relu, present))
            pool_after.append(idx + 1 < len(specs) and isinstance(specs[idx + 1], Pool))
        elif isinstance(spec, Dense):
            d, u = shapes[(spec.name, "kernel")]
            weight = np.zeros((u, d))
            for r in by_layer.get((spec.name, "kernel"), []):
                if r.filter_index is not None and r.dim1 is not None and 0 <= r.filter_index < u and 0 <= r.dim1 < d:
                    weight[r.filter_index, r.dim1] = r.weight
            bias, present = _bias(by_layer.get((spec.name, "bias"), []), u)
            layers.append(bn.LayerParams("dense", spec.name, weight, bias, spec.relu, present))
    return layers, pool_after


def _bias(rows, n: int):
    bias = np.zeros(n)
    present = np.zeros(n)
    for r in rows:
        if r.filter_index is not None and 0 <= r.filter_index < n:
            bias[r.filter_index] = r.weight
            present[r.filter_index] = 1.0
    return bias, (None if present.all() else present)


#: Images that a task runs through the network at a time; bounds its memory.
IMAGES_AT_A_TIME = 256


def in_slices(blocks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of Arrow blocks in slices of a bounded size."""
    for block in blocks:
        for at in range(0, len(block), IMAGES_AT_A_TIME):
            yield block.iloc[at : at + IMAGES_AT_A_TIME]


def image_block(pdf: pd.DataFrame, shape: tuple[int, int, int] = (28, 28, 1)) -> np.ndarray:
    """(B, H, W, C) array of a pandas block: from dense ``pixels`` (lists,
    or the bytes of doubles), or scattered from sparse ``keys`` / ``vals`` lists."""
    if len(pdf) == 0:
        return np.zeros((0, *shape))
    if "pixels" in pdf.columns:
        if isinstance(pdf["pixels"].iloc[0], (bytes, bytearray)):
            return np.frombuffer(b"".join(pdf["pixels"])).reshape(len(pdf), *shape)
        return np.stack([np.asarray(p, dtype=np.float64) for p in pdf["pixels"]]).reshape(len(pdf), *shape)
    return scattered(pdf, shape)[0]


def score_packed(packed: DataFrame, model: Model) -> DataFrame:
    """Logits ``(image_index, digit, logit)`` of packed images, textbook
    network (dense bias mode), computed per task with NumPy."""
    spark = packed.sparkSession
    layers, pool_after = model_layers(model)
    shared = spark.sparkContext.broadcast((layers, pool_after))
    units = model.architecture.output_units
    shape = model.architecture.input_shape
    present = layers[-1].present

    def run(blocks):
        params, pools = shared.value
        for pdf in in_slices(blocks):
            z = bn.forward(image_block(pdf, shape), params, pools)
            ids = np.repeat(pdf["image_index"].to_numpy(dtype=np.int64), units)
            digits = np.tile(np.arange(units, dtype=np.int32), len(pdf))
            out = pd.DataFrame({"image_index": ids, "digit": digits, "logit": z.reshape(-1)})
            if present is not None:
                out = out[np.tile(present > 0, len(pdf))]
            yield out

    columns = ["image_index", "pixels"] if "pixels" in packed.columns else ["image_index", "keys", "vals"]
    return packed.select(*columns).mapInPandas(run, "image_index long, digit int, logit double")
