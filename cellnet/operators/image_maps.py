"""Layers over the stored cells of whole images.

A feature map of sparse cells needs one joined row per cell, tap and channel.
Here the cells of an image are gathered into one row first, and each task runs
the layers over its images as arrays. The rules are those of the relational
layers: next to the values goes a mask of the cells that are stored, and cells
that are not stored have the channel's background value (zero in sparse mode).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellnet.operators import batch_network as bn

#: Images that a task runs through the layers at a time; bounds its memory.
IMAGES_AT_A_TIME = 256

Maps = tuple[np.ndarray, np.ndarray]
Step = Callable[[np.ndarray, np.ndarray], Maps]


@dataclass(frozen=True)
class Weights:
    """A layer's parameters; ``known`` and ``present`` mark the stored weights and biases."""

    weight: np.ndarray
    known: np.ndarray
    bias: np.ndarray
    present: np.ndarray


def layer_weights(kernel: DataFrame, bias: DataFrame, shape: tuple[int, ...]) -> Weights:
    """Parameters of one layer, whose number the architecture bounds, as arrays.

    ``shape`` is (filters, rows, columns, channels) or (units, inputs).
    """
    names = ["filter_index", "dim1", "dim2", "channel"][: len(shape)]
    weight, known = np.zeros(shape), np.zeros(shape, dtype=bool)
    for *at, value in kernel.select(*names, "weight").collect():
        if all(0 <= place < size for place, size in zip(at, shape)):
            weight[tuple(at)], known[tuple(at)] = value, True
    biases, present = np.zeros(shape[0]), np.zeros(shape[0], dtype=bool)
    for output, value in bias.select("filter_index", "weight").collect():
        if 0 <= output < shape[0]:
            biases[output], present[output] = value, True
    return Weights(weight, known, biases, present)


def _outputs(sums: np.ndarray, met: np.ndarray | None, w: Weights, relu: bool, background: np.ndarray | None) -> Maps:
    if background is None:
        kept = met & w.present & (sums > 0) if relu else met & w.present
        return np.where(kept, sums, 0.0), kept
    out = np.where(w.present, np.maximum(sums, 0.0) if relu else sums, 0.0)
    return out, (out != background) & w.present if relu else np.broadcast_to(w.present, out.shape)


def conv_step(w: Weights, relu: bool, before: np.ndarray | None) -> tuple[Step, np.ndarray | None]:
    """A convolution as a step, and its background; ``before`` is its input's (none in sparse mode)."""
    base, after = _base(w, None if before is None else (w.weight * before).sum(axis=(1, 2, 3)), relu)
    size = w.weight.shape[1]

    def run(values: np.ndarray, stored: np.ndarray) -> Maps:
        sums = bn.conv_forward(values if before is None else values - before, w.weight, base)
        met = None
        if before is None and w.known.all():
            lit, (h, width) = stored.any(axis=3), sums.shape[1:3]
            met = np.zeros((*sums.shape[:3], 1), dtype=bool)
            for i in range(size):
                for j in range(size):
                    met[..., 0] |= lit[:, i : i + h, j : j + width]
        elif before is None:
            met = bn.conv_forward(stored.astype(np.float32), w.known.astype(np.float32), np.float32(0)) > 0
        return _outputs(sums, met, w, relu, after)

    return run, after


def dense_step(w: Weights, relu: bool, before: np.ndarray | None) -> tuple[Step, np.ndarray | None]:
    """A dense layer as a step, and its background."""
    base, after = _base(w, None if before is None else w.weight @ before, relu)

    def run(values: np.ndarray, stored: np.ndarray) -> Maps:
        sums = (values if before is None else values - before) @ w.weight.T + base
        met = stored.astype(np.float32) @ w.known.T.astype(np.float32) > 0 if before is None else None
        return _outputs(sums, met, w, relu, after)

    return run, after


def _base(w: Weights, reached: np.ndarray | None, relu: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """What an output has without any stored input, before and after activation."""
    if reached is None:
        return w.bias, None
    base = w.bias + reached
    return base, np.where(w.present, np.maximum(base, 0.0) if relu else base, 0.0)


def pool_step(size: int, background: np.ndarray | None) -> Step:
    def run(values: np.ndarray, stored: np.ndarray) -> Maps:
        h, w = (length // size * size for length in values.shape[1:3])
        # The cells at the same place of every block.
        places = [(slice(None), slice(i, h, size), slice(j, w, size)) for i in range(size) for j in range(size)]
        if background is None:
            kept = reduce(np.logical_or, (stored[place] for place in places))
            values = np.where(stored, values, -np.inf)
        largest = reduce(np.maximum, (values[place] for place in places))
        return (np.where(kept, largest, 0.0), kept) if background is None else (largest, largest != background)

    return run


def flatten_step(values: np.ndarray, stored: np.ndarray) -> Maps:
    return values.reshape(len(values), -1), stored.reshape(len(stored), -1)


@dataclass(frozen=True)
class ImageMaps:
    """Images with their cells in one row each (image_index, keys, vals), and
    the layers to run on them. ``background`` is that of the last layer,
    ``filled`` what the gathered cells leave out (zero by default)."""

    images: DataFrame
    shape: tuple[int, ...]
    background: np.ndarray | None = None
    steps: tuple[Step, ...] = ()
    filled: np.ndarray | None = None

    def then(self, step: Step, background: np.ndarray | None) -> ImageMaps:
        return replace(self, steps=(*self.steps, step), background=background)

    def with_images(self, image_ids: DataFrame) -> ImageMaps:
        """Exactly the images of ``image_ids``, those without a cell included."""
        return replace(self, images=image_ids.join(self.images, "image_index", "left"))

    def each(self, emit: Callable[..., Iterator[pd.DataFrame]], schema: str) -> DataFrame:
        """Rows that ``emit`` makes of a block of images, from their ids and input maps."""
        shape, filled = self.shape, self.filled

        def run(blocks):
            for block in blocks:
                for at in range(0, len(block), IMAGES_AT_A_TIME):
                    part = block.iloc[at : at + IMAGES_AT_A_TIME]
                    yield from emit(part["image_index"].to_numpy(), *scattered(part, shape, filled))

        return self.images.select("image_index", "keys", "vals").mapInPandas(run, schema)

    def cells(self) -> DataFrame:
        """The last layer's stored cells as coordinate rows."""
        steps = self.steps

        def rows(ids, values, stored):
            for step in steps:
                values, stored = step(values, stored)
            image, *places = np.nonzero(stored)
            names = ["dim1", "dim2", "channel"] if len(places) == 3 else ["dim1"]
            # Blocks of a bounded size, whatever the width of the layer.
            for at in range(0, len(image), 1 << 18):
                part = slice(at, at + (1 << 18))
                columns = {name: place[part].astype(np.int32) for name, place in zip(names, places)}
                value = values[(image[part], *(place[part] for place in places))]
                yield pd.DataFrame({"image_index": ids[image[part]], **columns, "value": value})

        flat = len(self.shape) == 1 or any(step is flatten_step for step in steps)
        return self.each(rows, f"image_index long, dim1 int, {'' if flat else 'dim2 int, channel int, '}value double")


def scattered(block: pd.DataFrame, shape: tuple[int, ...], filled: np.ndarray | None = None) -> Maps:
    """Values and mask of the images' cells, from their channels-last positions.
    Values that an image lists for the same position add up."""
    cells = int(np.prod(shape))
    lists = [(row * cells, keys, vals) for row, (keys, vals) in enumerate(zip(block["keys"], block["vals"])) if keys is not None]
    values, stored = np.zeros(len(block) * cells), np.zeros(len(block) * cells, dtype=bool)
    if lists:
        places = np.concatenate([start + keys.astype(np.int64) for start, keys, _ in lists])
        values = np.bincount(places, np.concatenate([vals for _, _, vals in lists]), len(values))
        stored[places] = True
    values, stored = values.reshape(-1, *shape), stored.reshape(-1, *shape)
    return (values if filled is None else np.where(stored, values, filled)), stored


def one_row_per_image(cells: DataFrame, shape: tuple[int, ...]) -> DataFrame:
    """Cells, at most one per position, gathered by image: image_index, keys, vals."""
    key = F.col("dim1")
    if len(shape) == 3:
        key = (key * shape[1] + F.col("dim2")) * shape[2] + F.col("channel")
    return cells.groupBy("image_index").agg(
        F.collect_list(key.cast("int")).alias("keys"), F.collect_list(F.col("value").cast("double")).alias("vals")
    )
