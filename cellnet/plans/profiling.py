"""Profiles of a scoring pass: cells per layer and activation statistics.

Used to size partitions (how many rows each layer holds), to spot images
that vanish on the way, and to judge which filters matter. One pass serves
all layers: every task sums up each layer's output for its images, and only
these sums are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.plans.scoring import Stage, forward_stages, load_scoring_inputs


def _stages(spark: SparkSession, tables_dir: str, model_id: int = 1):
    inputs = load_scoring_inputs(spark, tables_dir, model_id)
    return forward_stages(inputs.first_layer(), inputs.model)


def channel_sums(stages: list[Stage]) -> DataFrame:
    """Summed up per block of images: step, channel (null for the whole layer),
    cells, images, max_value, total."""
    maps = stages[-1].output.maps
    steps = maps.steps

    def sums(ids: np.ndarray, values: np.ndarray, stored: np.ndarray):
        rows = []
        for number, step in enumerate([None, *steps]):
            if step:
                values, stored = step(values, stored)
            rows.append((number, None, int(stored.sum()), int(stored.reshape(len(ids), -1).any(axis=1).sum()), None, None))
            if stored.ndim == 4:
                inside = (1, 2)
                largest = np.where(stored, values, -np.inf).max(axis=(0, *inside))
                cells, images = stored.sum(axis=(0, *inside)), stored.any(axis=inside).sum(axis=0)
                total = np.where(stored, values, 0.0).sum(axis=(0, *inside))
                rows += [(number, c, *row) for c, row in enumerate(zip(cells, images, largest, total)) if row[0]]
        block = pd.DataFrame(rows, columns=["step", "channel", "cells", "images", "max_value", "total"])
        yield block.astype({"channel": "Int32", "max_value": "float64", "total": "float64"})

    return maps.each(sums, "step int, channel int, cells long, images long, max_value double, total double")


def layer_sparsity_profile(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """step, layer, cells (stored rows after the stage) and images (with at
    least one row), from the input cells to the logits."""
    stages = _stages(spark, tables_dir, model_id)
    names = spark.createDataFrame([(s.step, s.layer) for s in stages], "step int, layer string")
    counted = channel_sums(stages).where("channel IS NULL").groupBy("step").agg(F.sum("cells").alias("cells"), F.sum("images").alias("images"))
    zero = F.lit(0).cast("long")
    return names.join(F.broadcast(counted), "step", "left").select(
        "step", "layer", F.coalesce("cells", zero).alias("cells"), F.coalesce("images", zero).alias("images")
    )


def _conv_outputs(spark: SparkSession, tables_dir: str, layers: tuple[str, ...]) -> DataFrame:
    frames = []
    for stage in _stages(spark, tables_dir):
        if stage.layer in layers:
            frames.append(stage.output.frame.select(F.lit(stage.layer).alias("layer"), "image_index", "channel", "value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def channel_activation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per convolution layer and channel: cells, images, max_value, mean_value."""
    stages = _stages(spark, tables_dir)
    names = [(s.step, s.layer) for s in stages if s.layer in ("conv2d", "conv2d_1")]
    sums = channel_sums(stages).where("channel IS NOT NULL")
    return sums.join(F.broadcast(spark.createDataFrame(names, "step int, layer string")), "step").groupBy("layer", "channel").agg(
        F.sum("cells").alias("cells"),
        F.sum("images").alias("images"),
        F.max("max_value").alias("max_value"),
        (F.sum("total") / F.sum("cells")).alias("mean_value"),
    )


def activation_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of each first-layer channel,
    with exact cell counts. ``percentile_approx`` keeps a bounded sketch
    per channel and returns stored values, rank error 1/accuracy."""
    acts = _conv_outputs(spark, tables_dir, ("conv2d",))
    return acts.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cells"),
        F.percentile_approx("value", [0.5, 0.99], accuracy).alias("_q"),
    ).select("channel", "cells", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
