"""Evaluation and error reports of a stored model over stored images.

The evaluation set is the current label table restricted to images with
at least one stored pixel row. Images the sparse pass cannot score (no
clean cell, or every hidden unit removed) have no prediction: reports
built from the prediction join leave them out, while the metrics count
them as wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellnet.operators import layers as L
from cellnet.plans import ingest
from cellnet.plans.scoring import ScoringInputs, load_scoring_inputs, logits, predictions, probabilities, score
from cellnet.sources import tables


def evaluation_set(spark: SparkSession, tables_dir: str, inputs: ScoringInputs) -> DataFrame:
    """(image_index, label) of current labels whose image has stored cells."""
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index", "label")
    return labels.join(inputs.image_ids, "image_index", "left_semi")


def _scored(spark: SparkSession, tables_dir: str, model_id: int = 1):
    inputs = load_scoring_inputs(spark, tables_dir, model_id)
    return inputs, score(inputs)


def labelled_predictions(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Evaluation set with the top digit (ties to the lowest) and its
    probability; both null for images without a prediction."""
    inputs, probs = _scored(spark, tables_dir, model_id)
    top = L.top_with_score(probs)
    return evaluation_set(spark, tables_dir, inputs).join(top, "image_index", "left")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled stored images classified correctly: images,
    correct, accuracy."""
    rows = labelled_predictions(spark, tables_dir)
    hit = F.coalesce((F.col("digit") == F.col("label")).cast("long"), F.lit(0))
    return rows.agg(
        F.count(F.lit(1)).alias("images"),
        F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct"),
    ).select(
        "images",
        "correct",
        F.when(F.col("images") > 0, F.col("correct") / F.col("images")).alias("accuracy"),
    )


def per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per true label: label, images, correct, accuracy."""
    rows = labelled_predictions(spark, tables_dir)
    hit = F.coalesce((F.col("digit") == F.col("label")).cast("long"), F.lit(0))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"), F.sum(hit).cast("long").alias("correct")
    ).select("label", "images", "correct", (F.col("correct") / F.col("images")).alias("accuracy"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per (true label, predicted digit); digit null when none."""
    rows = labelled_predictions(spark, tables_dir)
    return rows.groupBy("label", "digit").agg(F.count(F.lit(1)).alias("n"))


def prediction_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per predicted digit; a tied image counts under each tied digit."""
    _, probs = _scored(spark, tables_dir)
    return predictions(probs, "all").groupBy("digit").agg(F.count_distinct("image_index").alias("images"))


def top_confident_errors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` misclassified images with the highest top probability:
    rank, image_index, digit, label, probability."""
    rows = labelled_predictions(spark, tables_dir)
    wrong = rows.where(F.col("digit").isNotNull() & (F.col("digit") != F.col("label")))
    # A global top-k: each partition keeps its own best k, then they merge.
    best = wrong.orderBy(F.col("probability").desc(), F.col("image_index").asc()).limit(k)
    w = Window.orderBy(F.col("probability").desc(), F.col("image_index").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "image_index", "digit", "label", "probability"
    )


def vanished_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled stored images with no logit in the sparse pass, and why:
    'no_clean_cells' or 'no_logits'."""
    inputs = load_scoring_inputs(spark, tables_dir)
    scored = logits(inputs.first_layer(), inputs.model).select("image_index").distinct()
    with_cells = inputs.images.select("image_index").withColumn("_cells", F.lit(True))
    missing = evaluation_set(spark, tables_dir, inputs).join(scored, "image_index", "left_anti")
    return missing.join(with_cells, "image_index", "left").select(
        "image_index",
        "label",
        F.when(F.col("_cells").isNull(), F.lit("no_clean_cells")).otherwise(F.lit("no_logits")).alias("reason"),
    )


def near_tie_predictions(spark: SparkSession, tables_dir: str, threshold: float = 1e-6) -> DataFrame:
    """Images whose two best classes differ by less than ``threshold`` in
    probability: image_index, top_digit, second_digit, gap."""
    _, probs = _scored(spark, tables_dir)
    w = Window.partitionBy("image_index").orderBy(F.col("probability").desc(), F.col("digit").asc())
    ranked = probs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pairs = ranked.groupBy("image_index").agg(
        F.max(F.when(F.col("_r") == 1, F.col("digit"))).alias("top_digit"),
        F.max(F.when(F.col("_r") == 2, F.col("digit"))).alias("second_digit"),
        F.max(F.when(F.col("_r") == 1, F.col("probability"))).alias("_p1"),
        F.max(F.when(F.col("_r") == 2, F.col("probability"))).alias("_p2"),
    )
    return pairs.where(F.col("second_digit").isNotNull()).select(
        "image_index", "top_digit", "second_digit", (F.col("_p1") - F.col("_p2")).alias("gap")
    ).where(F.col("gap") < threshold)


def _dense_losses(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """image_index, label, loss = logsumexp(z) - z[label] in dense bias mode."""
    inputs = load_scoring_inputs(spark, tables_dir, model_id)
    z = logits(inputs.first_layer(L.DENSE), inputs.model, L.DENSE, inputs.image_ids)
    return image_losses(z, evaluation_set(spark, tables_dir, inputs))


def image_losses(logit_frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Stable cross-entropy per labelled image: ``m + ln(sum(exp(z - m))) -
    z[label]`` with ``m`` the image's largest logit."""
    w = Window.partitionBy("image_index")
    z = logit_frame.join(labels, "image_index").withColumn("_m", F.max("logit").over(w))
    return z.groupBy("image_index", "label").agg(
        (
            F.first("_m") + F.log(F.sum(F.exp(F.col("logit") - F.col("_m"))))
            - F.sum(F.when(F.col("digit") == F.col("label"), F.col("logit")).otherwise(F.lit(0.0)))
        ).alias("loss")
    )


def per_image_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy of each labelled stored image: image_index, label, loss."""
    return _dense_losses(spark, tables_dir)


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy over labelled stored images: images, loss."""
    return _dense_losses(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("images"), F.avg("loss").alias("loss")
    )


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per current label."""
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir))
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("images"))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabelled images: versions, first_label and last_label as stored."""
    rows = tables.digit_labels(spark, tables_dir).select("image_index", "label", "labeled_at").distinct()
    per_time = rows.groupBy("image_index", "labeled_at").agg(F.first("label").alias("label"))
    agg = per_time.groupBy("image_index").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("label", "labeled_at").alias("first_label"),
        F.max_by("label", "labeled_at").alias("last_label"),
    )
    return agg.where(F.col("versions") >= 2)


def orphan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labels whose image is in neither image table."""
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index", "label")
    images = (
        tables.digit_images(spark, tables_dir)
        .select("image_index")
        .unionByName(tables.pixel_cells(spark, tables_dir).select("image_index"))
        .distinct()
    )
    return labels.join(images, "image_index", "left_anti")


def unlabeled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored images without a current label, per source table."""
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index")
    scans = ingest.winning_scans(tables.digit_images(spark, tables_dir)).select(
        "image_index", F.lit("digit_images").alias("source")
    )
    cells = (
        tables.pixel_cells(spark, tables_dir)
        .select("image_index")
        .distinct()
        .select("image_index", F.lit("pixel_cells").alias("source"))
    )
    return scans.unionByName(cells).join(labels, "image_index", "left_anti")


def image_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winning scan: split, lit pixels, mean intensity, bounding box."""
    scans = ingest.winning_scans(tables.digit_images(spark, tables_dir))
    pixels = F.col("pixels")
    lit = F.filter(F.sequence(F.lit(0), F.size(pixels) - 1), lambda k: F.element_at(pixels, k + 1) != 0)
    rows = F.transform(lit, lambda k: (k / 28).cast("int"))
    cols = F.transform(lit, lambda k: (k % 28).cast("int"))
    total = F.aggregate(pixels, F.lit(0.0), lambda acc, p: acc + p.cast("double") / F.lit(255.0))
    return scans.select(
        "image_index",
        "split",
        F.size(lit).cast("int").alias("pixels_on"),
        (total / F.lit(784.0)).alias("mean_value"),
        F.array_min(rows).alias("top"),
        F.array_max(rows).alias("bottom"),
        F.array_min(cols).alias("left"),
        F.array_max(cols).alias("right"),
    )


def softmax_denominator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unshifted sum of exp(logit) per scored image."""
    inputs = load_scoring_inputs(spark, tables_dir)
    return L.softmax_denominator(logits(inputs.first_layer(), inputs.model), value="logit")


def confidence_quantiles(spark: SparkSession, tables_dir: str, accuracy_: int = 10000) -> DataFrame:
    """Approximate deciles (p10, p50, p90) of the top probability per
    predicted digit, with exact image counts."""
    _, probs = _scored(spark, tables_dir)
    top = L.top_with_score(probs)
    return top.groupBy("digit").agg(
        F.count(F.lit(1)).alias("images"),
        F.percentile_approx("probability", [0.1, 0.5, 0.9], accuracy_).alias("_q"),
    ).select("digit", "images", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def prediction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every predicted digit (ties kept) of a labelled image beside its
    current label: image_index, digit, label."""
    _, probs = _scored(spark, tables_dir)
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index", "label")
    return predictions(probs, "all").join(labels, "image_index")


def misclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring and error-report job.

    Scores every stored image with model 1, writes the prediction table
    (image_index, digit; ties kept) and the error report (predictions
    that differ from the current label) below the store root, and returns
    the report as read back.
    """
    import os

    from cellnet.session import store_root
    from cellnet.sources import sinks

    root = store_root(spark, tables_dir)
    _, probs = _scored(spark, tables_dir)
    pred_path = os.path.join(root, "predictions", "model=1")
    sinks.write_table(predictions(probs, "all"), pred_path)
    stored = spark.read.schema("image_index long, digit int").parquet(pred_path)
    labels = ingest.current_labels(tables.digit_labels(spark, tables_dir)).select("image_index", "label")
    report = stored.join(labels, "image_index").where(F.col("digit") != F.col("label"))
    report_path = os.path.join(root, "error_report", "model=1")
    sinks.write_table(report, report_path)
    return spark.read.schema("image_index long, digit int, label int").parquet(report_path)


def evaluate_store(
    spark: SparkSession, images: DataFrame, store: DataFrame, labels: DataFrame, model, report_path: str
) -> DataFrame:
    """Accuracy and loss per split of a model over an image store.

    ``images`` lists the images with their split, blank ones included,
    ``store`` holds their sparse cells, ``labels`` the label table. The set
    is every labelled image; each gets ten
    logits in dense bias mode. The metrics are written to
    ``report_path`` and returned as read back.
    """
    from cellnet.plans.vector_scoring import pack_cells, score_packed
    from cellnet.session import scoring_partitions
    from cellnet.sources import sinks

    n = scoring_partitions(spark)
    images = images.select("image_index", "split").join(labels.select("image_index", "label"), "image_index")
    images = images.repartition(n, "image_index")
    cells = store.select("image_index", "dim1", "dim2", "channel", "value")
    z = score_packed(pack_cells(cells, images.select("image_index")), model)
    losses = image_losses(z, images.select("image_index", "label"))
    top = L.argmax(z.withColumnRenamed("logit", "probability"), "probability", "digit", "first")
    per_image = images.join(losses.drop("label"), "image_index").join(top, "image_index", "left")
    report = per_image.groupBy("split").agg(
        F.count(F.lit(1)).alias("images"),
        F.avg(F.coalesce((F.col("digit") == F.col("label")).cast("double"), F.lit(0.0))).alias("accuracy"),
        F.avg("loss").alias("loss"),
    )
    sinks.write_table(report, report_path)
    return spark.read.schema(report.schema).parquet(report_path)


def model_evaluate(spark: SparkSession, tables_dir: str, model_id: int = 1) -> DataFrame:
    """Ingest scans and labels afresh, then report accuracy and loss of a
    stored model per split: split, images, accuracy, loss."""
    import os

    from cellnet.plans.model import stored_model
    from cellnet.session import store_root

    root = store_root(spark, tables_dir)
    scans = tables.digit_images(spark, tables_dir)
    store = ingest.ingest_images(spark, scans, root)
    labels = ingest.ingest_labels(spark, tables.digit_labels(spark, tables_dir), root)
    model = stored_model(tables.model_weights(spark, tables_dir), model_id).prepared()
    report = os.path.join(root, "reports", f"evaluation_model={model_id}")
    return evaluate_store(spark, ingest.winning_scans(scans), store, labels, model, report)
