"""Scoring: images to class probabilities through a stored network.

The whole pass is one lazy plan. Clean cells are gathered into one row per
image by the one shuffle that moves them; every task runs the layers over its
own images, with the parameters sent along.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.operators import layers as L
from cellnet.operators.cells import batch_filter, clean_cells, gathered_cells, stored_image_ids
from cellnet.plans.model import DEEP, SMALL, Conv, Dense, Flatten, Model, Pool, stored_model
from cellnet.plans.model_store import scoring_weights
from cellnet.session import scoring_partitions
from cellnet.sources import tables


@dataclass(frozen=True)
class Stage:
    """One step of a scoring pass: its label and its output."""

    step: int
    layer: str
    output: L.Activation


def forward_stages(
    cells: DataFrame | L.Activation,
    model: Model,
    mode: str = L.SPARSE,
    image_ids: DataFrame | None = None,
    keep: Callable[[Stage], DataFrame | L.Activation] | None = None,
) -> list[Stage]:
    """Every stage of a pass, from the input cells to the logits.

    ``cells`` are clean cells (image_index, dim1, dim2, channel, value), or an
    input made of them.
    In dense mode ``image_ids`` (one image_index column) lists the images
    that must all get every logit, even those without a stored cell.
    Stage labels: input, then the layer names, with pool_1, pool_2, ...
    for pools and flatten. ``keep`` may store a stage's rows: later stages read
    the rows or the output that it returns.
    """
    arch = model.architecture
    background = None
    if mode == L.DENSE and keep and isinstance(cells, DataFrame):
        spark = cells.sparkSession
        background = spark.createDataFrame([(c, 0.0) for c in range(arch.input_shape[2])], "channel int, value double")
    # Between stored layers cells are rows; otherwise an image stays one row through all layers.
    if isinstance(cells, L.Activation):
        x = cells
    else:
        x = L.Activation(cells, arch.input_shape, background) if keep else L.gathered(cells, arch.input_shape, mode)
    stages = [Stage(0, "input", x)]
    pools = 0
    last = len(arch.layers) - 1
    for i, layer in enumerate(arch.layers):
        if isinstance(layer, Conv):
            x = L.conv2d(
                x,
                model.kernel(layer.name),
                model.bias(layer.name),
                filters=layer.filters,
                kernel_size=layer.kernel_size,
                relu=layer.relu,
                mode=mode,
            )
            label = layer.name
        elif isinstance(layer, Pool):
            x = L.max_pool(x, layer.size)
            pools += 1
            label = f"pool_{pools}"
        elif isinstance(layer, Flatten):
            x = L.flatten(x)
            label = "flatten"
        elif isinstance(layer, Dense):
            ids = image_ids if (i == last and mode == L.DENSE) else None
            x = L.dense(
                x,
                model.kernel(layer.name),
                model.bias(layer.name),
                units=layer.units,
                relu=layer.relu,
                mode=mode,
                image_ids=ids,
            )
            label = layer.name
        else:
            raise TypeError(f"unknown layer {layer!r}")
        if keep:
            kept = keep(Stage(i + 1, label, x))
            x = kept if isinstance(kept, L.Activation) else replace(x, frame=kept)
        stages.append(Stage(i + 1, label, x))
    return stages


def logits(cells: DataFrame | L.Activation, model: Model, mode: str = L.SPARSE, image_ids: DataFrame | None = None) -> DataFrame:
    """Logits ``(image_index, digit, logit)``; no activation on the last layer."""
    out = forward_stages(cells, model, mode, image_ids)[-1].output.frame
    return out.select("image_index", F.col("dim1").alias("digit"), F.col("value").alias("logit"))


def probabilities(logit_frame: DataFrame) -> DataFrame:
    """``(image_index, digit, probability)`` by a stable softmax per image."""
    return L.softmax(logit_frame, value="logit").select("image_index", "digit", "probability")


@dataclass
class ScoringInputs:
    """Clean cells, as rows and as one row per image, the stored image ids and a prepared model."""

    cells: DataFrame
    images: DataFrame
    image_ids: DataFrame
    model: Model

    def first_layer(self, mode: str = L.SPARSE) -> L.Activation:
        """The images as input of a pass."""
        return L.of_images(self.images, self.model.architecture.input_shape, mode)


def load_scoring_inputs(
    spark: SparkSession,
    tables_dir: str,
    model_id: int = 1,
    deep: bool = False,
    id_range: tuple[int, int] | None = None,
) -> ScoringInputs:
    """Read pixel cells and model parameters of ``tables_dir``.

    The model may be a given or a stored one. ``id_range`` (both ends included)
    limits the images; the condition reaches the Parquet scan.
    """
    n = scoring_partitions(spark)
    raw = tables.pixel_cells(spark, tables_dir)
    if id_range:
        raw = batch_filter(raw, *id_range)
    ids = stored_image_ids(raw, n)
    model = stored_model(scoring_weights(spark, tables_dir), model_id, DEEP if deep else SMALL).prepared()
    return ScoringInputs(clean_cells(raw, n), gathered_cells(raw, n), ids, model)


def score(inputs: ScoringInputs, model: Model | None = None, mode: str = L.SPARSE) -> DataFrame:
    """Probabilities of every scored image under ``model`` (default: the
    inputs' model)."""
    m = model or inputs.model
    ids = inputs.image_ids if mode == L.DENSE else None
    return probabilities(logits(inputs.first_layer(mode), m, mode, ids))


def forward_pass(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Score every stored image with a stored small network, sparse mode.

    Columns: image_index, digit, probability.
    """
    return score(load_scoring_inputs(spark, tables_dir, model_id))


def dense_bias_forward_pass(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Score with the textbook network (dense bias mode): every image of
    ``pixel_cells`` gets all ten probabilities."""
    return score(load_scoring_inputs(spark, tables_dir, model_id), mode=L.DENSE)


def predictions(probs: DataFrame, ties: str = "all") -> DataFrame:
    """``(image_index, digit)``: top class per image."""
    return L.argmax(probs, "probability", "digit", ties)


def argmax_predict(spark: SparkSession, tables_dir: str, ties: str = "all") -> DataFrame:
    """Top class of every scored image, every tied class kept by default."""
    return predictions(forward_pass(spark, tables_dir), ties)


def deep_forward_pass(spark: SparkSession, tables_dir: str, model_id: int = 6) -> DataFrame:
    """Score every image of ``pixel_cells`` with an exported deep network
    (three convolutions) in dense bias mode.

    The parameters are the latest complete exports of the model. Images
    are packed into arrays and scored by vectorised tasks; see
    :mod:`cellnet.plans.vector_scoring`.
    """
    from cellnet.plans import ingest, vector_scoring

    n = scoring_partitions(spark)
    raw = tables.pixel_cells(spark, tables_dir)
    params = ingest.exported_parameters(tables.model_exports(spark, tables_dir))
    params = params.where(F.col("model_id") == model_id).drop("model_id")
    model = Model(DEEP, params).prepared()
    packed = vector_scoring.with_blank_images(gathered_cells(raw, n), stored_image_ids(raw, n))
    return probabilities(vector_scoring.score_packed(packed, model))
