"""Incremental scoring: score only what the prediction table lacks.

The prediction table holds one row per image: the top digit (ties to the
lowest), its probability, the capture time of the scan it was computed
from and the version of the model. A run scores the images whose winning
scan is missing from the table or differs from the scan the table used,
and all images if the model's parameters changed. It keeps every other
current row, drops rows of images that no longer have a winning scan,
and replaces the table. Running it again finds nothing to do, so repeated
runs converge to scoring everything at once, and a run stopped midway
can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.operators import layers as L
from cellnet.plans import ingest
from cellnet.plans.model import Model
from cellnet.schemas import PARAMETER_KEY
from cellnet.plans.scoring import probabilities
from cellnet.plans.vector_scoring import score_packed
from cellnet.sources import sinks

PREDICTION_TABLE = "image_index long, digit int, probability double, captured_at timestamp, model_version long"


def model_version(model: Model) -> int:
    """A number that changes with any parameter of the model."""
    digest = F.sum(F.xxhash64(*PARAMETER_KEY, "weight") % 2**40)
    return model.parameters.agg(F.coalesce(digest, F.lit(0))).first()[0]


def stale_or_missing(winners: DataFrame, table: DataFrame, version: int) -> DataFrame:
    """Winning scans whose prediction is absent or was computed from
    another scan or by another version of the model."""
    current = table.where(F.col("model_version") == version).select(
        "image_index", F.col("captured_at").alias("_scored_at"), F.lit(True).alias("_seen")
    )
    joined = winners.join(current, "image_index", "left")
    return joined.where(
        F.col("_seen").isNull() | ~F.col("_scored_at").eqNullSafe(F.col("captured_at"))
    ).drop("_scored_at", "_seen")


def score_scans(scans: DataFrame, model: Model) -> DataFrame:
    """Top digit and probability of winning scans (dense bias mode)."""
    packed = ingest.normalize(scans).select("image_index", F.col("values").alias("pixels"))
    top = L.top_with_score(probabilities(score_packed(packed, model)))
    return top.join(scans.select("image_index", "captured_at"), "image_index").select(
        "image_index", "digit", "probability", "captured_at", F.lit(model_version(model)).cast("long").alias("model_version")
    )


def incremental_score(spark: SparkSession, images: DataFrame, model: Model, table_path: str) -> DataFrame:
    """Bring the prediction table at ``table_path`` up to date with the
    winning scans of ``images`` (raw scans). Returns the table."""
    winners = ingest.winning_scans(images)
    table = sinks.read_table_at(spark, table_path, spark.createDataFrame([], PREDICTION_TABLE).schema)
    todo = stale_or_missing(winners, table, model_version(model))
    fresh = score_scans(todo, model)
    keep = table.join(winners.select("image_index", "captured_at"), ["image_index"], "left_semi").join(
        todo.select("image_index"), "image_index", "left_anti"
    )
    merged = keep.unionByName(fresh)
    return sinks.replace_table(merged, table_path, name="predictions")
