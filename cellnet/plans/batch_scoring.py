"""Scoring in batches of image ids.

Predictions are stored batch by batch, each in a partition of its own, so any
batch can be scored again alone. Every stored image has a row, with a null
digit if the model gives it none; a batch without images has no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.operators import layers as L
from cellnet.plans import ingest
from cellnet.plans.scoring import load_scoring_inputs, score
from cellnet.session import store_root
from cellnet.sources import sinks, tables

#: Ids per batch. Each batch is a folder: stores of very many images take larger ones.
BATCH_SIZE = 751

PREDICTIONS = "image_index long, digit int, probability double, batch long"


def batch_of(image_index: str, size: int) -> Column:
    """Number of the batch that holds an id; exact for ids of any size."""
    return F.expr(f"({image_index} - pmod({image_index}, {size}L)) div {size}")


def score_range(
    spark: SparkSession, tables_dir: str, first: int | None = None, last: int | None = None, model_id: int = 1
) -> DataFrame:
    """Score the images with ids from ``first`` to ``last``, by default all:
    image_index, digit (the lowest on a tie), probability.

    Only rows of these ids are read. Images without a prediction have nulls.
    """
    ids = None if first is None else (first, last)
    inputs = load_scoring_inputs(spark, tables_dir, model_id, id_range=ids)
    return inputs.image_ids.join(L.top_with_score(score(inputs)), "image_index", "left")


def _folder(spark: SparkSession, tables_dir: str, model_id: int, size: int) -> str:
    return os.path.join(store_root(spark, tables_dir), "batch_predictions", f"model-{model_id}-size-{size}")


def stored_predictions(spark: SparkSession, tables_dir: str, model_id: int = 1, size: int = BATCH_SIZE) -> DataFrame:
    """Predictions of all batches scored so far."""
    schema = spark.createDataFrame([], PREDICTIONS).schema
    return sinks.read_table_at(spark, _folder(spark, tables_dir, model_id, size), schema)


def score_all_batches(spark: SparkSession, tables_dir: str, model_id: int = 1, size: int = BATCH_SIZE) -> DataFrame:
    """Score and store every batch in one pass over the table."""
    scored = score_range(spark, tables_dir, model_id=model_id).withColumn("batch", batch_of("image_index", size))
    sinks.write_table(scored.repartition("batch"), _folder(spark, tables_dir, model_id, size), ["batch"])
    return stored_predictions(spark, tables_dir, model_id, size)


def score_batch(
    spark: SparkSession, tables_dir: str, batch: int, model_id: int = 1, size: int = BATCH_SIZE
) -> DataFrame:
    """Score one batch again; its predictions are replaced, all others stay."""
    scored = score_range(spark, tables_dir, batch * size, batch * size + size - 1, model_id)
    folder = os.path.join(_folder(spark, tables_dir, model_id, size), f"batch={batch}")
    sinks.write_table(scored.coalesce(1), folder)
    return spark.read.schema(scored.schema).parquet(folder)


def labelled(spark: SparkSession, tables_dir: str, predictions: DataFrame) -> DataFrame:
    """Predictions with the images' current labels, null without one."""
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index", "label")
    return predictions.join(labels, "image_index", "left")


def batch_errors(
    spark: SparkSession, tables_dir: str, batch: int, model_id: int = 1, size: int = BATCH_SIZE
) -> DataFrame:
    """Wrong predictions of a stored batch beside their labels: image_index, digit, label."""
    predictions = stored_predictions(spark, tables_dir, model_id, size).where(F.col("batch") == batch)
    return labelled(spark, tables_dir, predictions).where("digit != label").select("image_index", "digit", "label")


def scoring_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the stored images batch by batch and count each batch's errors.

    One row per batch with an image: batch, first_id, images, predicted,
    labelled (predicted images with a label) and wrong.
    """
    rows = labelled(spark, tables_dir, score_all_batches(spark, tables_dir))
    return rows.groupBy("batch").agg(
        F.min(F.col("batch") * BATCH_SIZE).alias("first_id"),
        F.count(F.lit(1)).alias("images"),
        F.count("digit").alias("predicted"),
        F.count_if(F.col("digit").isNotNull() & F.col("label").isNotNull()).alias("labelled"),
        F.count_if(F.col("digit") != F.col("label")).alias("wrong"),
    )
