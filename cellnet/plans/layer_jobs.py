"""Jobs that expose single layers, reshaping operators and checks.

Each job reads the stored tables of ``tables_dir`` and returns one
layer's rows, so a layer can be inspected, stored or checked on its
own. Layers inside the network come from the same lazy plan that full
scoring builds, cut at the requested stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.operators import checks
from cellnet.operators import layers as L
from cellnet.operators.cells import IMAGE_SHAPE, batch_filter as select_batch, widen
from cellnet.plans.model import prune_filters as drop_filters
from cellnet.plans.model import stored_model
from cellnet.plans.scoring import forward_stages, load_scoring_inputs
from cellnet.schemas import CELL_KEY, FEATURE_DUMPS, PARAMETER_KEY
from cellnet.session import scratch_path, store_root
from cellnet.sources import sinks, tables


def stage_output(spark: SparkSession, tables_dir: str, layer: str, model_id: int = 1) -> DataFrame:
    """Stored rows after ``layer`` (input, conv2d, pool_1, conv2d_1,
    pool_2, flatten, dense, dense_1) of the sparse pass."""
    inputs = load_scoring_inputs(spark, tables_dir, model_id)
    for stage in forward_stages(inputs.first_layer(), inputs.model):
        if stage.layer == layer:
            return stage.output.frame
    raise KeyError(layer)


def conv2d_single_channel(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """First 3 x 3 convolution with bias, crop and ReLU over every stored image."""
    return stage_output(spark, tables_dir, "conv2d", model_id).select(*CELL_KEY, "value")


def conv2d_multi_channel(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Second convolution, summing over all eight input channels."""
    return stage_output(spark, tables_dir, "conv2d_1", model_id).select(*CELL_KEY, "value")


def flatten(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """The second pooled map as a channels-last vector: image_index, dim1, value."""
    return stage_output(spark, tables_dir, "flatten", model_id).select("image_index", "dim1", "value")


def dense_relu(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Hidden units after the first dense layer and ReLU: image_index, unit, value."""
    out = stage_output(spark, tables_dir, "dense", model_id)
    return out.select("image_index", F.col("dim1").alias("unit"), "value")


def dense_logits(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """The ten logits per image, negative values kept: image_index, digit, logit."""
    out = stage_output(spark, tables_dir, "dense_1", model_id)
    return out.select("image_index", F.col("dim1").alias("digit"), F.col("value").alias("logit"))


def channel_slice(spark: SparkSession, tables_dir: str, channel: int = 3) -> DataFrame:
    """One channel of the first convolution's output."""
    return L.channel_slice(conv2d_single_channel(spark, tables_dir), channel)


def _dump_pool(dumps: DataFrame, layer: str, shape: tuple[int, int, int]) -> DataFrame:
    frame = widen(dumps.where(F.col("layer_name") == layer)).select(
        F.col("dump_id").alias("image_index"), "dim1", "dim2", "channel", "value"
    )
    pooled = L.max_pool(L.Activation(frame, shape), 2).frame
    return pooled.select(F.col("image_index").alias("dump_id"), "dim1", "dim2", "channel", "value")


def max_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2 x 2 max pool of stored first-layer feature maps (26 -> 13)."""
    return _dump_pool(tables.feature_dumps(spark, tables_dir), "conv2d", (26, 26, 8))


def max_pool_cropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2 x 2 max pool of stored second-layer maps, dropping the incomplete
    last row and column of blocks (11 -> 5)."""
    return _dump_pool(tables.feature_dumps(spark, tables_dir), "conv2d_1", (11, 11, 4))


def bounds_crop(spark: SparkSession, tables_dir: str, height: int = 26, width: int = 26) -> DataFrame:
    """Distinct raw pixel rows inside a ``height`` x ``width`` output shape."""
    raw = widen(tables.pixel_cells(spark, tables_dir)).distinct()
    return L.bounds_crop(raw, height, width).select(*CELL_KEY, "value")


def batch_filter(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 750) -> DataFrame:
    """Every stored pixel row of images ``lo`` to ``hi`` (inclusive)."""
    return widen(select_batch(tables.pixel_cells(spark, tables_dir), lo, hi)).select(*CELL_KEY, "value")


def image_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean image with rows and columns swapped."""
    inputs = load_scoring_inputs(spark, tables_dir)
    return L.transpose(inputs.cells).select(*CELL_KEY, "value")


def layer_materialize(spark: SparkSession, tables_dir: str, layer: str = "pool_1", model_id: int = 1) -> DataFrame:
    """Store one layer's output as a table and return it as read back.

    The table is replaced on each run, so writing twice leaves one copy;
    the plan that computes it never reads the table it writes.
    """
    frame = stage_output(spark, tables_dir, layer, model_id)
    path = os.path.join(store_root(spark, tables_dir), "layers", f"model={model_id}", layer)
    sinks.write_table(frame, path)
    return spark.read.schema(frame.schema).parquet(path)


def tensor_csv_io(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write feature maps as CSV with a header, one folder per layer, and
    read them back with the declared schema."""
    from cellnet.sources.csv_tensors import read_feature_csv, write_feature_csv

    target = out_dir or scratch_path(spark, "feature-csv")
    write_feature_csv(tables.feature_dumps(spark, tables_dir), target)
    return read_feature_csv(spark, target).select(*[f.name for f in FEATURE_DUMPS.fields])


def value_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored pixel rows whose value breaks the [0, 1] range."""
    return checks.value_range_violations(tables.pixel_cells(spark, tables_dir))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel coordinates stored more than once or with a null part."""
    return checks.key_violations(tables.pixel_cells(spark, tables_dir))


def cell_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image: repeats, reloads, bad values and bad coordinates."""
    return checks.cell_quality(tables.pixel_cells(spark, tables_dir), IMAGE_SHAPE)


def model_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected, present, missing and extra parameters per model layer."""
    return checks.model_completeness(tables.model_weights(spark, tables_dir))


def prune_filters(
    spark: SparkSession, tables_dir: str, model_id: int = 1, layer: str = "conv2d", filters: tuple = (1, 2)
) -> DataFrame:
    """A stored model's parameters without whole filters of ``layer``."""
    model = stored_model(tables.model_weights(spark, tables_dir), model_id)
    return drop_filters(model.parameters, layer, list(filters)).select(*PARAMETER_KEY, "weight")
