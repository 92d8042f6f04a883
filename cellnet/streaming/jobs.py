"""Streaming ingestion, label upkeep and scoring of digit scans.

Scans and labels are read with Structured Streaming. Each micro-batch is
validated (rejected rows go to a quarantine table) and appended to a log,
one partition per batch. The log is then merged into the table of current
images, labels or predictions by "latest wins" rules that do not depend on
arrival order: a rescan captured later replaces an earlier one even if it arrives
first, late rows count like any other, and repeats change nothing.
Progress is kept in the stream's checkpoint, and a replayed batch replaces
its own partition, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellnet.operators import layers as L
from cellnet.plans import ingest
from cellnet.plans.incremental import model_version
from cellnet.plans.model import SMALL, Model, stored_model
from cellnet.plans.scoring import probabilities
from cellnet.plans.vector_scoring import score_packed
from cellnet.schemas import DIGIT_IMAGES, DIGIT_LABELS
from cellnet.session import store_root
from cellnet.sources import tables
from cellnet.streaming.stores import merged_log, write_batch_partition

SCANS = "image_index long, split string, pixels array<int>, captured_at timestamp, scan long, batch_id long"
PREDICTIONS = "image_index long, scan long, digit int, probability double, batch_id long"
LABELS = "image_index long, label int, labeled_at timestamp, valid boolean, batch_id long"
CAPTURES = "image_index long, split string, captured_at timestamp, batch_id long"

#: Files that one micro-batch takes in.
FILES_PER_BATCH = 100


def _stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType, files: int) -> DataFrame:
    """The files of table ``name`` as a stream, in the order they arrived.

    The table is a file, a folder of part files, or several of either
    whose names start with the table's.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files)
        .parquet(os.path.join(tables_dir, f"{name}*.parquet"))
    )


def _run(rows: DataFrame, root: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Hand all input that is available to ``handler``, batch by batch."""
    query = (
        rows.writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_candidates(scans: DataFrame) -> DataFrame:
    """Per image, every distinct valid scan at its latest captured_at
    (null ranks lowest): one row normally, several on a tie.

    The latest time per image is an aggregate (pre-aggregated map-side)
    and the rows are picked by a semi join on (image, time), so an image
    rescanned very often is never gathered into one task.
    """
    order = F.coalesce(F.unix_micros("captured_at"), F.lit(ingest._NULL_FIRST))
    rows = scans.distinct().withColumn("_o", order)
    top = rows.groupBy("image_index").agg(F.max("_o").alias("_o"))
    return rows.join(top, ["image_index", "_o"], "left_semi").drop("_o")


def winners_of(candidates: DataFrame) -> DataFrame:
    """Images with exactly one candidate scan, i.e. no tie."""
    w = Window.partitionBy("image_index")
    return candidates.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")


def _log_scans(spark: SparkSession, tables_dir: str, root: str, files: int, model: Model | None = None) -> DataFrame:
    """Append the stream's valid scans to a log, with predictions if a
    model is given; returns each image's winning scan."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_partition(ingest.quarantined_scans(batch), os.path.join(root, "scan_quarantine"), batch_id)
        columns = ["image_index", "split", "pixels", "captured_at"]
        valid = (
            ingest.classify_scans(batch)
            .where(F.col("problem").isNull())
            .select(*columns)
            .distinct()
            .withColumn("scan", F.xxhash64(*columns))
        )
        if model is not None:
            write_batch_partition(_scored(valid, model), os.path.join(root, "predictions"), batch_id)
        write_batch_partition(valid, os.path.join(root, "scans"), batch_id)
        batch.unpersist()

    _run(_stream(spark, tables_dir, "digit_images", DIGIT_IMAGES, files), root, append)
    return winners_of(merged_log(spark, os.path.join(root, "scans"), SCANS, latest_candidates))


def _scored(scans: DataFrame, model: Model) -> DataFrame:
    """The prediction of every scan, whether or not it wins in the end."""
    packed = ingest.normalize(scans).select(F.col("scan").alias("image_index"), F.col("values").alias("pixels"))
    top = L.top_with_score(probabilities(score_packed(packed, model))).withColumnRenamed("image_index", "scan")
    return top.join(scans.select("image_index", "scan"), "scan").select("image_index", "scan", "digit", "probability")


def stream_image_ingest(spark: SparkSession, tables_dir: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the scans current from a stream; returns the sparse images
    after the available input has arrived."""
    root = os.path.join(store_root(spark, tables_dir), "scan_log")
    winners = _log_scans(spark, tables_dir, root, files)
    return ingest.to_sparse(ingest.normalize(winners), keep=["split"]).select(
        "image_index", "split", "dim1", "dim2", "channel", "value"
    )


def stream_scoring(
    spark: SparkSession, tables_dir: str, model_id: int = 1, files: int = FILES_PER_BATCH
) -> DataFrame:
    """Score scans as they stream in (dense bias mode), one current
    prediction per image: image_index, digit, probability."""
    return _stream_predictions(spark, tables_dir, model_id, files).select("image_index", "digit", "probability")


def _stream_predictions(spark: SparkSession, tables_dir: str, model_id: int, files: int) -> DataFrame:
    model = stored_model(tables.model_weights(spark, tables_dir), model_id, SMALL).prepared()
    # A model whose weights changed scores every scan anew, into a log of its own.
    log = f"prediction_log_model={model_id}_version={model_version(model)}"
    root = os.path.join(store_root(spark, tables_dir), log)
    winners = _log_scans(spark, tables_dir, root, files, model).select("image_index", "scan", "captured_at")
    # A scan that arrived in two batches was scored twice, with one result.
    scored = merged_log(
        spark, os.path.join(root, "predictions"), PREDICTIONS, lambda rows: rows.dropDuplicates(["image_index", "scan"])
    )
    return winners.join(scored, ["image_index", "scan"])


def stream_window_accuracy(
    spark: SparkSession, tables_dir: str, model_id: int = 1, files: int = FILES_PER_BATCH
) -> DataFrame:
    """Daily accuracy of streamed predictions by UTC day of capture."""
    preds = _stream_predictions(spark, tables_dir, model_id, files).where(F.col("captured_at").isNotNull())
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index", "label")
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / F.lit(86_400_000_000)).cast("int"))
    joined = preds.join(labels, "image_index").withColumn("day", day)
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum((F.col("digit") == F.col("label")).cast("long")).alias("correct"),
    ).select("day", "images", "correct", (F.col("correct") / F.col("images")).alias("accuracy"))


def stream_label_upsert(spark: SparkSession, tables_dir: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the label table current from a stream of label rows.

    The log holds the deciding row of every image, valid or not, so an
    older valid row arriving late cannot revive an image whose newest
    label is invalid.
    """
    root = os.path.join(store_root(spark, tables_dir), "label_log")

    def append(batch: DataFrame, batch_id: int) -> None:
        deciding = ingest.deciding_labels(batch).persist()
        write_batch_partition(deciding.where(~F.col("valid")), os.path.join(root, "label_quarantine"), batch_id)
        write_batch_partition(deciding, os.path.join(root, "labels"), batch_id)
        deciding.unpersist()

    _run(_stream(spark, tables_dir, "digit_labels", DIGIT_LABELS, files), root, append)

    def newest(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct("label", "labeled_at", "valid"), F.col("labeled_at"))
        return rows.groupBy("image_index").agg(row.alias("newest")).select("image_index", "newest.*")

    current = merged_log(spark, os.path.join(root, "labels"), LABELS, newest)
    return current.where("valid").select("image_index", "label", "labeled_at")


def stream_window_counts(spark: SparkSession, tables_dir: str, files: int = FILES_PER_BATCH) -> DataFrame:
    """Valid scans per hourly capture window and split, over a stream with
    late rows.

    Captures are logged however late they are, and repeats count once.
    """
    root = os.path.join(store_root(spark, tables_dir), "capture_log")

    def append(batch: DataFrame, batch_id: int) -> None:
        valid = ingest.classify_scans(batch).where(F.col("problem").isNull() & F.col("captured_at").isNotNull())
        captures = valid.select("image_index", "split", "captured_at").distinct()
        write_batch_partition(captures, os.path.join(root, "captures"), batch_id)

    _run(_stream(spark, tables_dir, "digit_images", DIGIT_IMAGES, files), root, append)
    return (
        merged_log(spark, os.path.join(root, "captures"), CAPTURES, DataFrame.distinct)
        .groupBy(F.window("captured_at", "1 hour"), "split")
        .agg(F.count(F.lit(1)).alias("scans"))
        .select(F.col("window.start").alias("window_start"), "split", "scans")
    )
