"""Network layers as joins, grouped aggregates and windows.

Feature maps are frames ``(image_index, dim1, dim2, channel, value)``;
vectors are ``(image_index, dim1, value)`` with ``dim1`` the unit. A
missing row means the layer's background value at that position.

Two bias modes exist:

* ``sparse`` reproduces relational scoring over sparse cells: a bias is
  added only to positions whose window meets a stored input cell, the
  background is always zero, and ReLU deletes non-positive rows.
* ``dense`` is the textbook network: every position gets its bias. It is
  still computed sparsely. Each map carries a per-channel background
  (the value of every position no stored input reaches), derived from the
  parameters alone, and rows are kept only where the value differs from
  it. A convolution then costs the same join and aggregate as in sparse
  mode: ``y = (b + sum(bg * w)) + sum((x - bg) * w)`` over stored ``x``.

Parameter frames are small and joined by broadcast: a prepared model holds
no more rows than its architecture has parameters (see
:mod:`cellnet.plans.model`). Every
grouping key contains ``image_index``, so a plan whose input is
partitioned by image runs every layer without another exchange.

An activation that also has its images' cells in one row each
(:mod:`cellnet.operators.image_maps`) runs through the same layers as arrays,
by the same rules. ``frame`` gives its cells as coordinate rows all the same.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellnet.functions.coords import flat_index, floor_div
from cellnet.operators import image_maps as M

SPARSE = "sparse"
DENSE = "dense"


@dataclass(frozen=True)
class Activation:
    """A layer output: stored rows plus, in dense mode, the background.

    ``background`` is a frame ``(channel, value)`` for maps, or
    ``(dim1, value)`` for vectors; ``None`` means zero everywhere.
    ``shape`` is (H, W, C) for a map and (units,) for a vector.
    """

    frame: DataFrame
    shape: tuple[int, ...]
    background: DataFrame | None = None
    maps: M.ImageMaps | None = None


def gathered(cells: DataFrame, shape: tuple[int, int, int], mode: str = SPARSE) -> Activation:
    """Clean cells, at most one per position, as a layer input with one row per image."""
    return replace(of_images(M.one_row_per_image(cells, shape), shape, mode), frame=cells)


def of_images(images: DataFrame, shape: tuple[int, int, int], mode: str = SPARSE) -> Activation:
    """A layer input from images whose cells are in one row each already."""
    return _of_maps(M.ImageMaps(images, shape, np.zeros(shape[2]) if mode == DENSE else None), shape)


def gathered_again(rows: DataFrame, output: Activation) -> Activation:
    """A layer's output read back from its stored ``rows``, with one row per image.

    The gathered images are persisted for the layers that start from them.
    """
    background = output.maps.background
    images = M.one_row_per_image(rows, output.shape).persist(StorageLevel.DISK_ONLY)
    return Activation(rows, output.shape, output.background, M.ImageMaps(images, output.shape, background, (), background))


def _of_maps(maps: M.ImageMaps, shape: tuple[int, ...]) -> Activation:
    background = None
    if maps.background is not None:
        rows = [(i, float(value)) for i, value in enumerate(maps.background)]
        unit = "channel" if len(shape) == 3 else "dim1"
        background = maps.images.sparkSession.createDataFrame(rows, f"{unit} int, value double")
    return Activation(maps.cells(), shape, background, maps)


def _relu_keep(value: F.Column, bg: F.Column | None) -> tuple[F.Column, F.Column]:
    """ReLU for stored rows: the activated value and the keep predicate.

    Sparse mode deletes rows with value <= 0. Dense mode clamps at zero
    and keeps rows that differ from the (already activated) background.
    """
    if bg is None:
        return value, value > 0
    activated = F.greatest(value, F.lit(0.0))
    return activated, activated != bg


#: Outputs that one aggregate sums at once. Wider layers are summed in blocks of this many.
BLOCK = 16


def _blocks(outputs: int) -> list[str]:
    """The key column of a wide layer's blocks; none if one block holds all outputs."""
    return ["_block"] if outputs > BLOCK else []


def _masks(outputs: int) -> list[str]:
    """Names of the bitmask columns that tell which outputs were met: one per 64 outputs."""
    return [f"_m{i}" for i in range(-(-outputs // 64))]


def _any_met(outputs: int) -> list[F.Column]:
    """Aggregates that merge the bitmasks of a group."""
    return [F.bit_or(m).alias(m) for m in _masks(outputs)]


def _is_met(output: int) -> str:
    """SQL condition: this output was met."""
    return f"(shiftright(_m{output // 64}, {output % 64}) & 1) = 1"


def _weight_rows(kernel: DataFrame, keys: list[str], outputs: int) -> DataFrame:
    """One row per input key (tap and channel, or input unit) holding the
    weight of every output o as column ``_w{o}`` (zero where no row is
    stored) and the outputs that have a stored weight as bitmasks."""
    entries = F.map_from_entries(F.collect_list(F.struct("_f", "_w")))
    masks = [
        F.expr(f"bit_or(CASE WHEN _f DIV 64 = {i} THEN shiftleft(1L, _f % 64) ELSE 0L END)").alias(m)
        for i, m in enumerate(_masks(outputs))
    ]
    grouped = kernel.where(F.col("_f").between(0, outputs - 1)).groupBy(*keys).agg(entries.alias("_wm"), *masks)
    weights = [f"coalesce(element_at(_wm, {o}), CAST(0 AS DOUBLE)) AS _w{o}" for o in range(outputs)]
    return grouped.selectExpr(*keys, *weights, *_masks(outputs))


def _block_rows(kernel: DataFrame, keys: list[str], outputs: int) -> DataFrame:
    """:func:`_weight_rows` of each block of outputs: a row per input key and block."""
    if not _blocks(outputs):
        return _weight_rows(kernel, keys, outputs)
    inside = kernel.where(F.col("_f").between(0, outputs - 1))
    inside = inside.withColumn("_block", floor_div("_f", BLOCK)).withColumn("_f", F.col("_f") % BLOCK)
    return _weight_rows(inside, [*keys, "_block"], BLOCK)


def _spread(agg: DataFrame, keys: list[str], outputs: int, out_col: str, use_mask: bool) -> DataFrame:
    """Rows (keys, out_col, _s) from one aggregated row per key, and block of
    a wide layer, holding the sums ``_s0.._s{n-1}``; outputs never met are
    dropped when ``use_mask``."""
    # One SQL expression per step keeps plan construction to a few calls.
    wide = bool(_blocks(outputs))
    number = [f"CAST(_block * {BLOCK} + {o} AS INT)" if wide else str(o) for o in range(min(outputs, BLOCK))]
    met = [_is_met(o) if use_mask else f"{n} < {outputs}" if wide else "true" for o, n in enumerate(number)]
    cells = ", ".join(
        f"named_struct('{out_col}', {n}, '_s', _s{o}, '_met', {met[o]})" for o, n in enumerate(number)
    )
    rows = agg.selectExpr(*keys, f"explode(array({cells})) AS _o").where("_o._met")
    return rows.selectExpr(*keys, f"_o.{out_col} AS {out_col}", "_o._s AS _s")


def _send_to_windows(frame: DataFrame, kernel_size: int, out_h: int, out_w: int) -> DataFrame:
    """Each stored cell once per tap (i, j), at output position (dim1 - i,
    dim2 - j), cropped to the output shape: image_index, dim1, dim2, _ki,
    _kj, _kc (input channel), value."""
    taps = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(kernel_size) for j in range(kernel_size)]
    )
    return (
        frame.select("image_index", "dim1", "dim2", F.col("channel").alias("_kc"), "value", F.explode(taps).alias("_t"))
        .select(
            "image_index",
            (F.col("dim1") - F.col("_t.i")).alias("dim1"),
            (F.col("dim2") - F.col("_t.j")).alias("dim2"),
            F.col("_t.i").alias("_ki"),
            F.col("_t.j").alias("_kj"),
            "_kc",
            "value",
        )
        .where((F.col("dim1") >= 0) & (F.col("dim1") < out_h) & (F.col("dim2") >= 0) & (F.col("dim2") < out_w))
    )


def conv2d(
    x: Activation,
    kernel: DataFrame,
    bias: DataFrame,
    filters: int,
    kernel_size: int = 3,
    relu: bool = True,
    mode: str = SPARSE,
) -> Activation:
    """Unpadded, stride-1 cross-correlation plus bias, then ReLU.

    ``out[r, c, f] = b[f] + sum(x[r + i, c + j, ch] * w[f, i, j, ch])``
    with no kernel flip, for r in 0..H-K and c in 0..W-K. ``kernel`` has
    columns filter_index, dim1 (tap row), dim2 (tap column), channel
    (input channel), weight; ``bias`` has filter_index, weight. A filter
    without a bias row produces nothing; in sparse mode a filter exists at
    a position only if a stored cell meets one of its stored weights.

    Each stored cell is sent to the K*K output positions whose window holds
    it (its own position minus each tap, cropped to the output shape) and
    joined, on (tap, channel), to one row carrying that tap's weights for
    all filters. One aggregate per output position then sums every
    filter at once, so the join emits K*K rows per cell, not K*K*F. A layer
    of more than ``BLOCK`` filters has a row and an aggregate per block.
    """
    h, w, _ = x.shape
    out_h, out_w = h - kernel_size + 1, w - kernel_size + 1
    if x.maps:
        weights = M.layer_weights(kernel, bias, (filters, kernel_size, kernel_size, x.shape[2]))
        return _of_maps(x.maps.then(*M.conv_step(weights, relu, x.maps.background)), (out_h, out_w, filters))
    dense = mode == DENSE
    k = kernel.select(
        F.col("filter_index").alias("_f"),
        F.col("dim1").alias("_ki"),
        F.col("dim2").alias("_kj"),
        F.col("channel").alias("_kc"),
        F.col("weight").cast("double").alias("_w"),
    )
    b = bias.select(F.col("filter_index").alias("_f"), F.col("weight").cast("double").alias("_b"))
    rows = _block_rows(k, ["_ki", "_kj", "_kc"], filters)
    width = min(filters, BLOCK)

    if dense:
        bg_in = _background_or_zero(x.background, "channel").withColumnRenamed("channel", "_kc")
        kb = k.join(F.broadcast(bg_in), "_kc", "left").withColumn("_bg", F.coalesce("_bg", F.lit(0.0)))
        # Pre-activation of a position that no stored cell reaches.
        base = (
            kb.groupBy("_f")
            .agg(F.sum(F.col("_bg") * F.col("_w")).alias("_s"))
            .join(b, "_f", "right")
            .select("_f", (F.col("_b") + F.coalesce("_s", F.lit(0.0))).alias("_b"))
        )
        rows = rows.join(F.broadcast(bg_in), "_kc", "left").withColumn("_bg", F.coalesce("_bg", F.lit(0.0)))
        contribution = F.col("value") - F.col("_bg")
    else:
        base = b
        contribution = F.col("value")

    joined = _send_to_windows(x.frame, kernel_size, out_h, out_w).join(F.broadcast(rows), ["_ki", "_kj", "_kc"])
    agg = joined.withColumn("_x", contribution).groupBy("image_index", "dim1", "dim2", *_blocks(filters)).agg(
        *[F.expr(f"sum(_x * _w{f}) AS _s{f}") for f in range(width)], *_any_met(width)
    )
    sums = _spread(agg, ["image_index", "dim1", "dim2"], filters, "channel", use_mask=not dense)
    out = sums.join(F.broadcast(base.withColumnRenamed("_f", "channel")), "channel")
    pre = F.col("_s") + F.col("_b")

    shape = (out_h, out_w, filters)
    if not relu:
        frame = out.select("image_index", "dim1", "dim2", "channel", pre.alias("value"))
        background = base.select(F.col("_f").alias("channel"), F.col("_b").alias("value")) if dense else None
        return Activation(frame, shape, background)

    if dense:
        bg_out = base.select(F.col("_f").alias("channel"), F.greatest(F.col("_b"), F.lit(0.0)).alias("value"))
        out = out.join(F.broadcast(bg_out.withColumnRenamed("value", "_bgo")), "channel")
        value, keep = _relu_keep(pre, F.col("_bgo"))
        frame = out.select("image_index", "dim1", "dim2", "channel", value.alias("value"), keep.alias("_keep"))
        frame = frame.where("_keep").drop("_keep")
        return Activation(frame, shape, bg_out)
    frame = out.select("image_index", "dim1", "dim2", "channel", pre.alias("value")).where(F.col("value") > 0)
    return Activation(frame, shape, None)


def max_pool(x: Activation, size: int = 2) -> Activation:
    """Largest value of each whole ``size`` x ``size`` block, per channel.

    Incomplete blocks at the bottom and right edge are dropped first
    (11 -> 5). In sparse mode only stored cells compete, which is right
    for non-negative input such as ReLU output; stored zeros count. In
    dense mode a block with fewer than ``size*size`` stored cells also
    holds the background, so the background competes too. Every channel
    present is pooled, with no cap on the channel number.
    """
    h, w, c = x.shape
    oh, ow = h // size, w // size
    if x.maps:
        return _of_maps(x.maps.then(M.pool_step(size, x.maps.background), x.maps.background), (oh, ow, c))
    cropped = x.frame.where(
        (F.col("dim1") >= 0) & (F.col("dim1") < oh * size) & (F.col("dim2") >= 0) & (F.col("dim2") < ow * size)
    )
    grouped = cropped.groupBy(
        "image_index",
        floor_div("dim1", size).alias("dim1"),
        floor_div("dim2", size).alias("dim2"),
        "channel",
    )
    if x.background is None:
        frame = grouped.agg(F.max("value").alias("value"))
        return Activation(frame, (oh, ow, c), None)
    pooled = grouped.agg(F.max("value").alias("_m"), F.count(F.lit(1)).alias("_n"))
    bg = x.background.select("channel", F.col("value").alias("_bg"))
    pooled = pooled.join(F.broadcast(bg), "channel", "left").withColumn("_bg", F.coalesce("_bg", F.lit(0.0)))
    value = F.when(F.col("_n") < size * size, F.greatest("_m", "_bg")).otherwise(F.col("_m"))
    frame = (
        pooled.select("image_index", "dim1", "dim2", "channel", value.alias("value"), F.col("_bg"))
        .where(F.col("value") != F.col("_bg"))
        .drop("_bg")
    )
    return Activation(frame, (oh, ow, c), x.background)


def flatten(x: Activation) -> Activation:
    """Channels-last vector: index ``(dim1 * W + dim2) * C + channel``."""
    h, w, c = x.shape
    if x.maps:
        background = None if x.maps.background is None else np.tile(x.maps.background, h * w)
        return _of_maps(x.maps.then(M.flatten_step, background), (h * w * c,))
    frame = x.frame.select("image_index", flat_index("dim1", "dim2", "channel", w, c).alias("dim1"), "value")
    background = None
    if x.background is not None:
        spark = x.frame.sparkSession
        units = spark.range(h * w * c).select(
            F.col("id").cast("int").alias("dim1"), (F.col("id") % c).cast("int").alias("channel")
        )
        background = units.join(F.broadcast(x.background), "channel").select("dim1", "value")
    return Activation(frame, (h * w * c,), background)


def dense(
    x: Activation,
    kernel: DataFrame,
    bias: DataFrame,
    units: int,
    relu: bool,
    mode: str = SPARSE,
    image_ids: DataFrame | None = None,
) -> Activation:
    """Vector times matrix plus bias: ``y[u] = b[u] + sum(x[d] * w[u, d])``.

    ``kernel`` has filter_index (output unit), dim1 (input unit) and
    weight. Sparse mode: a unit exists only if some stored input meets a
    stored weight of it, and ReLU (when on) deletes non-positive rows.
    Dense mode: every unit with a bias exists; when ``image_ids`` is given
    (the last layer), every image of that frame gets every unit, even with
    no stored input. Each stored input joins one row holding its weights
    for all units; one aggregate per image sums all units at once.
    """
    if x.maps:
        maps = x.maps if image_ids is None else x.maps.with_images(image_ids)
        weights = M.layer_weights(kernel, bias, (units, x.shape[0]))
        return _of_maps(maps.then(*M.dense_step(weights, relu, maps.background)), (units,))
    k = kernel.select(
        F.col("filter_index").alias("_f"), F.col("dim1").alias("_d"), F.col("weight").cast("double").alias("_w")
    )
    b = bias.select(F.col("filter_index").alias("_u"), F.col("weight").cast("double").alias("_b"))
    rows = _block_rows(k, ["_d"], units)
    dense_mode = mode == DENSE
    if dense_mode:
        bg_in = _background_or_zero(x.background, "dim1").withColumnRenamed("dim1", "_d")
        kb = k.join(F.broadcast(bg_in), "_d", "left").withColumn("_bg", F.coalesce("_bg", F.lit(0.0)))
        base = (
            kb.groupBy(F.col("_f").alias("_u"))
            .agg(F.sum(F.col("_bg") * F.col("_w")).alias("_s"))
            .join(b, "_u", "right")
            .select("_u", (F.col("_b") + F.coalesce("_s", F.lit(0.0))).alias("_b"))
        )
        rows = rows.join(F.broadcast(bg_in), "_d", "left").withColumn("_bg", F.coalesce("_bg", F.lit(0.0)))
        contribution = F.col("value") - F.col("_bg")
    else:
        base = b
        rows = rows.withColumn("_bg", F.lit(0.0))
        contribution = F.col("value")

    width, blocks = min(units, BLOCK), _blocks(units)
    weights = [f"_w{u}" for u in range(width)]
    joined = x.frame.join(F.broadcast(rows), F.col("dim1") == F.col("_d")).select(
        "image_index", *blocks, contribution.alias("_x"), *weights, *_masks(width)
    )
    if dense_mode and image_ids is not None:
        # Every image of the set gets every unit: a zero row per image,
        # merged with the stored inputs in the same aggregate.
        every_block = [F.explode(F.sequence(F.lit(0), F.lit((units - 1) // BLOCK))).alias(b) for b in blocks]
        grid = image_ids.select(
            "image_index",
            *every_block,
            F.lit(0.0).alias("_x"),
            *[F.lit(0.0).alias(w) for w in weights],
            *[F.lit(0).cast("long").alias(m) for m in _masks(width)],
        )
        joined = joined.unionByName(grid)
    agg = joined.groupBy("image_index", *blocks).agg(
        *[F.expr(f"sum(_x * _w{u}) AS _s{u}") for u in range(width)], *_any_met(width)
    )
    sums = _spread(agg, ["image_index"], units, "_u", use_mask=not dense_mode)
    out = sums.join(F.broadcast(base), "_u")
    pre = F.col("_s") + F.col("_b")
    shape = (units,)

    if not relu:
        frame = out.select("image_index", F.col("_u").alias("dim1"), pre.alias("value"))
        background = base.select(F.col("_u").alias("dim1"), F.col("_b").alias("value")) if dense_mode else None
        return Activation(frame, shape, background)
    if dense_mode:
        bg_out = base.select(F.col("_u").alias("dim1"), F.greatest(F.col("_b"), F.lit(0.0)).alias("value"))
        out = out.join(F.broadcast(bg_out.select(F.col("dim1").alias("_u"), F.col("value").alias("_bgo"))), "_u")
        value, keep = _relu_keep(pre, F.col("_bgo"))
        frame = out.select("image_index", F.col("_u").alias("dim1"), value.alias("value"), keep.alias("_keep"))
        return Activation(frame.where("_keep").drop("_keep"), shape, bg_out)
    frame = out.select("image_index", F.col("_u").alias("dim1"), pre.alias("value")).where(F.col("value") > 0)
    return Activation(frame, shape, None)


def relu(frame: DataFrame) -> DataFrame:
    """Delete rows whose value is not positive (zeros included)."""
    return frame.where(F.col("value") > 0)


def bounds_crop(frame: DataFrame, height: int, width: int) -> DataFrame:
    """Keep rows with 0 <= dim1 < height and 0 <= dim2 < width."""
    return frame.where(
        F.col("dim1").isNotNull()
        & F.col("dim2").isNotNull()
        & (F.col("dim1") >= 0)
        & (F.col("dim1") < height)
        & (F.col("dim2") >= 0)
        & (F.col("dim2") < width)
    )


def channel_slice(frame: DataFrame, channel: int, axis: str = "channel") -> DataFrame:
    """Rows of one channel (or one output unit, with ``axis='dim1'``)."""
    return frame.where(F.col(axis) == channel)


def transpose(frame: DataFrame) -> DataFrame:
    """Swap rows and columns of every image; value and channel unchanged."""
    return frame.select(
        "image_index",
        F.col("dim2").alias("dim1"),
        F.col("dim1").alias("dim2"),
        "channel",
        "value",
    )


def softmax(logits: DataFrame, key: str = "image_index", value: str = "value", out: str = "probability") -> DataFrame:
    """Probabilities per ``key``: ``exp(z - max) / sum(exp(z - max))``.

    Subtracting the image's largest logit first means no overflow, even
    for logits in the thousands. The window is partitioned by image, so
    on image-partitioned input it only sorts within partitions.
    """
    w = Window.partitionBy(key)
    shifted = logits.withColumn("_e", F.exp(F.col(value) - F.max(value).over(w)))
    return shifted.withColumn(out, F.col("_e") / F.sum("_e").over(w)).drop("_e")


def softmax_denominator(logits: DataFrame, value: str = "value") -> DataFrame:
    """Unshifted ``sum(exp(z))`` per image, as a stored denominator.

    Overflows to infinity above a logit of about 709, like any double.
    """
    return logits.groupBy("image_index").agg(F.sum(F.exp(F.col(value))).alias("denominator"))


def argmax(
    scores: DataFrame,
    score: str = "probability",
    label: str = "digit",
    ties: str = "all",
) -> DataFrame:
    """Top class per image. ``ties='all'`` keeps every class equal to the
    image's maximum; ``ties='first'`` keeps only the lowest such class."""
    if ties == "all":
        w = Window.partitionBy("image_index")
        return (
            scores.withColumn("_top", F.max(score).over(w))
            .where(F.col(score) == F.col("_top"))
            .select("image_index", label)
        )
    if ties == "first":
        w = Window.partitionBy("image_index").orderBy(F.col(score).desc(), F.col(label).asc())
        return scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("image_index", label)
    raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")


def top_with_score(scores: DataFrame, score: str = "probability", label: str = "digit") -> DataFrame:
    """Top class (ties to the lowest class) and its score, per image."""
    w = Window.partitionBy("image_index").orderBy(F.col(score).desc(), F.col(label).asc())
    return (
        scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("image_index", label, score)
    )


def _background_or_zero(background: DataFrame | None, key: str) -> DataFrame:
    if background is None:
        raise ValueError("dense mode needs the input's background; pass the previous layer's Activation")
    return background.select(key, F.col("value").alias("_bg"))
