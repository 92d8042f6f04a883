"""Ingestion: packed scans, labels and exported parameters into the stores.

Every ingest validates its input, writes rejected rows with a reason to a
quarantine table, and replaces its output on rerun, so running a job twice
leaves the same store. Per-key "latest wins" choices are aggregates
(``max_by``) rather than windows: they pre-aggregate map-side, so an id
with a huge number of rows never lands whole in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.functions.coords import column_of, row_of
from cellnet.schemas import PARAMETER_KEY
from cellnet.session import store_root
from cellnet.sources import sinks, tables

SPLITS = ("train", "test")
IMAGE_PIXELS = 28 * 28
IMAGE_WIDTH = 28
LABEL_CLASSES = 10
# Ordering value that ranks a null timestamp below every real one.
_NULL_FIRST = -(2**63)


def normalized_split(col: str = "split") -> F.Column:
    """Split name with surrounding whitespace removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def scan_problem(pixels: int = IMAGE_PIXELS) -> F.Column:
    """Why a scan is rejected, or null for a valid scan."""
    split = normalized_split()
    return (
        F.when(split.isNull() | ~split.isin(*SPLITS), F.lit("bad_split"))
        .when(F.col("pixels").isNull(), F.lit("null_pixels"))
        .when(F.size("pixels") != pixels, F.lit("bad_length"))
        .when(~F.forall("pixels", lambda p: p.isNotNull()), F.lit("null_element"))
        .when(~F.forall("pixels", lambda p: (p >= 0) & (p <= 255)), F.lit("out_of_range"))
    )


def classify_scans(images: DataFrame) -> DataFrame:
    """Scans with a ``problem`` column (null when valid) and the
    normalized split."""
    return images.withColumn("problem", scan_problem()).withColumn("split", normalized_split())


def winning_scans(images: DataFrame) -> DataFrame:
    """One valid scan per image: the latest ``captured_at`` wins.

    Exact repeats count once; a null ``captured_at`` ranks lowest. When
    different valid scans share the latest time the image is left out.
    Columns: image_index, split, pixels, captured_at.
    """
    valid = (
        classify_scans(images)
        .where(F.col("problem").isNull())
        .select("image_index", "split", "pixels", "captured_at")
        .distinct()
    )
    per_time = valid.groupBy("image_index", "captured_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("split").alias("split"),
        F.first("pixels").alias("pixels"),
    )
    order = F.coalesce(F.unix_micros("captured_at"), F.lit(_NULL_FIRST))
    latest = per_time.groupBy("image_index").agg(
        F.max_by(F.struct("_n", "split", "pixels", "captured_at"), order).alias("_w")
    )
    return latest.where(F.col("_w._n") == 1).select(
        "image_index", "_w.split", "_w.pixels", "_w.captured_at"
    )


def normalize(scans: DataFrame, divisor: float = 255.0) -> DataFrame:
    """``values``: every byte divided by ``divisor`` as a double."""
    return scans.withColumn("values", F.transform("pixels", lambda p: p.cast("double") / F.lit(float(divisor))))


def to_sparse(images: DataFrame, values: str = "values", width: int = IMAGE_WIDTH, keep: list[str] | None = None) -> DataFrame:
    """One row per non-zero element of a row-major single-channel image:
    image_index, [keep...], dim1, dim2, channel 0, value."""
    keep = keep or []
    exploded = images.select("image_index", *keep, F.posexplode(values).alias("_k", "value"))
    return exploded.where(F.col("value") != 0).select(
        "image_index",
        *keep,
        row_of(F.col("_k"), width).alias("dim1"),
        column_of(F.col("_k"), width).alias("dim2"),
        F.lit(0).alias("channel"),
        F.col("value").cast("double").alias("value"),
    )


def image_normalize(spark: SparkSession, tables_dir: str, divisor: float = 255.0) -> DataFrame:
    """Each valid winning scan as 784 doubles in [0, 1]: image_index, values."""
    scans = winning_scans(tables.digit_images(spark, tables_dir))
    return normalize(scans, divisor).select("image_index", "values")


def image_to_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate rows of the non-zero pixels of every normalized image."""
    return to_sparse(image_normalize(spark, tables_dir))


def image_store_frame(images: DataFrame) -> DataFrame:
    """The sparse image store of raw scans: image_index, split, dim1,
    dim2, channel, value (pixel / 255)."""
    return to_sparse(normalize(winning_scans(images)), keep=["split"]).select(
        "image_index", "split", "dim1", "dim2", "channel", "value"
    )


def quarantined_scans(images: DataFrame) -> DataFrame:
    """Rejected scans with the reason: image_index, split (as stored),
    captured_at, reason."""
    return (
        images.withColumn("reason", scan_problem())
        .where(F.col("reason").isNotNull())
        .select("image_index", "split", "captured_at", "reason")
    )


def ingest_images(spark: SparkSession, images: DataFrame, store_dir: str) -> DataFrame:
    """Write the image store (partitioned by split) and its quarantine.

    Both tables are replaced on every run, so reruns are idempotent.
    Returns the store as read back.
    """
    sinks.write_table(quarantined_scans(images), os.path.join(store_dir, "scan_quarantine"))
    store = image_store_frame(images)
    path = os.path.join(store_dir, "images")
    sinks.write_table(store, path, ["split"])
    return spark.read.schema(store.schema).parquet(path).select(
        "image_index", "split", "dim1", "dim2", "channel", "value"
    )


def image_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load packed digit scans into the validated sparse image store."""
    store_dir = store_root(spark, tables_dir)
    return ingest_images(spark, tables.digit_images(spark, tables_dir), store_dir)


def image_split_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test images apart, as channel-less rows (split, image_index,
    i, j, value), one folder per split, replaced on rerun."""
    store = image_ingest(spark, tables_dir)
    rows = store.select("split", "image_index", F.col("dim1").alias("i"), F.col("dim2").alias("j"), "value")
    path = os.path.join(store_root(spark, tables_dir), "split_images")
    sinks.write_table(rows, path, ["split"])
    return spark.read.schema(rows.schema).parquet(path).select("split", "image_index", "i", "j", "value")


# ---------------------------------------------------------------- labels


def deciding_labels(labels: DataFrame) -> DataFrame:
    """Per image, the row with the latest ``labeled_at`` (exact repeats
    once): image_index, label, labeled_at, valid."""
    rows = labels.select("image_index", "label", "labeled_at").distinct()
    latest = rows.groupBy("image_index").agg(
        F.max_by(F.struct("label", "labeled_at"), F.col("labeled_at")).alias("_d")
    )
    return latest.select(
        "image_index",
        "_d.label",
        "_d.labeled_at",
        (F.col("_d.label").isNotNull() & F.col("_d.label").between(0, LABEL_CLASSES - 1)).alias("valid"),
    )


def current_labels(labels: DataFrame) -> DataFrame:
    """The label table: image_index, label, labeled_at of every image whose
    deciding label is a digit 0 to 9."""
    return deciding_labels(labels).where("valid").select("image_index", "label", "labeled_at")


def merge_labels(table: DataFrame, deciding: DataFrame) -> DataFrame:
    """Upsert deciding rows into a label table, newest row winning.

    A deciding row newer than the table's row replaces it; an invalid
    newest row removes the image. Merging the same rows again changes
    nothing.
    """
    old = table.select("image_index", "label", "labeled_at", F.lit(True).alias("valid"), F.lit(0).alias("_src"))
    new = deciding.select("image_index", "label", "labeled_at", "valid", F.lit(1).alias("_src"))
    order = F.struct(F.unix_micros("labeled_at"), F.col("_src"))
    merged = old.unionByName(new).groupBy("image_index").agg(
        F.max_by(F.struct("label", "labeled_at", "valid"), order).alias("_d")
    )
    return merged.where("_d.valid").select("image_index", "_d.label", "_d.labeled_at")


def ingest_labels(spark: SparkSession, labels: DataFrame, store_dir: str) -> DataFrame:
    """Quarantine invalid deciding labels and upsert the rest into the
    label table at ``store_dir``. Returns the label table."""
    from cellnet.schemas import DIGIT_LABELS

    deciding = deciding_labels(labels)
    quarantine = deciding.where(~F.col("valid")).select(
        "image_index", "label", "labeled_at", F.lit("label_out_of_range").alias("reason")
    )
    sinks.write_table(quarantine, os.path.join(store_dir, "label_quarantine"))
    path = os.path.join(store_dir, "labels")
    existing = sinks.read_table_at(spark, path, DIGIT_LABELS)
    return sinks.replace_table(merge_labels(existing, deciding), path, name="labels")


def label_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current label of every image into the label table."""
    return ingest_labels(spark, tables.digit_labels(spark, tables_dir), store_root(spark, tables_dir))


def one_hot(labels: DataFrame, classes: int = LABEL_CLASSES) -> DataFrame:
    """image_index, onehot: ``classes`` doubles, 1.0 at the label."""
    return labels.select(
        "image_index",
        F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda c: (c == F.col("label")).cast("double")).alias(
            "onehot"
        ),
    )


def label_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator vector of every current label."""
    return one_hot(current_labels(tables.digit_labels(spark, tables_dir)))


def from_one_hot(vectors: DataFrame, column: str = "onehot") -> DataFrame:
    """Label rows from indicator vectors: each non-zero position is a label.

    Several non-zero entries give several rows; an all-zero vector none.
    """
    exploded = vectors.select("image_index", F.posexplode(column).alias("label", "_v"))
    return exploded.where(F.col("_v") != 0).select("image_index", F.col("label").cast("int").alias("label")).distinct()


# ---------------------------------------------------------------- parameters


def _shape_size(shape: str = "shape") -> F.Column:
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))


def latest_complete_exports(exports: DataFrame) -> DataFrame:
    """Per (model_id, layer_name, param), the export with the latest
    ``exported_at`` among those whose length matches the shape; ties go to
    the larger export_id."""
    valid = exports.where(F.size("values") == _shape_size())
    return valid.groupBy("model_id", "layer_name", "param").agg(
        F.max_by(
            F.struct("export_id", "shape", "values", "exported_at"),
            F.struct("exported_at", "export_id"),
        ).alias("_e")
    ).select("model_id", "layer_name", "param", "_e.export_id", "_e.shape", "_e.values", "_e.exported_at")


def quarantined_exports(exports: DataFrame) -> DataFrame:
    return exports.where(F.size("values") != _shape_size()).select(
        "export_id",
        "model_id",
        "layer_name",
        "param",
        "shape",
        F.size("values").alias("length"),
        "exported_at",
        F.lit("length_mismatch").alias("reason"),
    )


def unpivot_exports(exports: DataFrame) -> DataFrame:
    """Coordinate rows of exported arrays.

    [R][C][I][O] kernels: element n = ((i*C + j)*I + ch)*O + f. [I][O]
    matrices: n = d*O + f. [O] biases: n = f. Unused coordinates are null.
    """
    e = exports.select(
        "model_id",
        "layer_name",
        F.col("param").alias("kind"),
        F.size("shape").alias("_rank"),
        F.element_at("shape", -1).cast("long").alias("_o"),
        F.when(F.size("shape") == 4, F.element_at("shape", 3)).cast("long").alias("_i"),
        F.when(F.size("shape") == 4, F.element_at("shape", 2)).cast("long").alias("_c"),
        F.posexplode("values").alias("_n", "_v"),
    )
    n = F.col("_n").cast("long")
    f = (n % F.col("_o")).cast("int")
    rest = (n / F.col("_o")).cast("long")
    conv = F.col("_rank") == 4
    mat = F.col("_rank") == 2
    dim1 = (
        F.when(conv, (rest / (F.col("_i") * F.col("_c"))).cast("long"))
        .when(mat, rest)
        .cast("int")
    )
    dim2 = F.when(conv, ((rest / F.col("_i")).cast("long") % F.col("_c"))).cast("int")
    channel = F.when(conv, rest % F.col("_i")).cast("int")
    return e.select(
        "model_id",
        "layer_name",
        "kind",
        f.alias("filter_index"),
        dim1.alias("dim1"),
        dim2.alias("dim2"),
        channel.alias("channel"),
        F.col("_v").cast("double").alias("weight"),
    )


def exported_parameters(exports: DataFrame) -> DataFrame:
    """model_export rows: the latest complete export of each array, unpivoted."""
    return unpivot_exports(latest_complete_exports(exports))


def export_models(spark: SparkSession, exports: DataFrame, store_dir: str) -> DataFrame:
    """Quarantine incomplete exports and write the parameter tables,
    partitioned by model and layer. Returns the written rows."""
    sinks.write_table(quarantined_exports(exports), os.path.join(store_dir, "export_quarantine"))
    rows = exported_parameters(exports)
    path = os.path.join(store_dir, "parameters")
    sinks.write_table(rows, path, ["model_id", "layer_name"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def model_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported parameter arrays as coordinate rows per layer."""
    return export_models(spark, tables.model_exports(spark, tables_dir), store_root(spark, tables_dir))


def conv_weights_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported 4-d kernels as (model_id, layer_name, filter_index, dim1, dim2, channel, weight)."""
    exports = latest_complete_exports(tables.model_exports(spark, tables_dir))
    rows = unpivot_exports(exports.where((F.col("param") == "kernel") & (F.size("shape") == 4)))
    return rows.select("model_id", "layer_name", "filter_index", "dim1", "dim2", "channel", "weight")


def dense_weights_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported [in][out] matrices as (model_id, layer_name, filter_index, dim1, weight)."""
    exports = latest_complete_exports(tables.model_exports(spark, tables_dir))
    rows = unpivot_exports(exports.where((F.col("param") == "kernel") & (F.size("shape") == 2)))
    return rows.select("model_id", "layer_name", "filter_index", "dim1", "weight")


def bias_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported bias vectors as (model_id, layer_name, filter_index, weight)."""
    exports = latest_complete_exports(tables.model_exports(spark, tables_dir))
    rows = unpivot_exports(exports.where(F.col("param") == "bias"))
    return rows.select("model_id", "layer_name", "filter_index", "weight")


def upsert(old: DataFrame, new: DataFrame, keys: list[str], value: str = "weight") -> DataFrame:
    """Rows of ``old`` and ``new`` by key, ``new`` winning on a clash.

    Keys compare null-safely (grouping treats nulls as equal). ``new``
    must be unique on ``keys``. One aggregate, pre-aggregated map-side.
    """
    tagged = old.select(*keys, value, F.lit(0).alias("_src")).unionByName(
        new.select(*keys, value, F.lit(1).alias("_src"))
    )
    return tagged.groupBy(*keys).agg(F.max_by(F.col(value), F.col("_src")).alias(value))


def _latest_weight() -> F.Column:
    weight = F.col("weight").cast("double")
    return F.max_by(weight, F.struct(F.col("written_at"), weight)).alias("weight")


def tensor_upsert(spark: SparkSession, tables_dir: str, model_id: int = 4) -> DataFrame:
    """Later parameter writes of a model applied over its first write.

    Old: the rows written at the model's earliest time. New: later rows,
    the latest per key. Result: one row per key, New's weight where New
    has the key.
    """
    weights = tables.model_weights(spark, tables_dir).where(F.col("model_id") == model_id)
    first = weights.agg(F.min("written_at")).scalar()
    tagged = weights.withColumn("_t0", first)
    old = (
        tagged.where(F.col("written_at") == F.col("_t0"))
        .groupBy(*PARAMETER_KEY)
        .agg(_latest_weight())
    )
    new = (
        tagged.where(F.col("written_at") > F.col("_t0"))
        .groupBy(*PARAMETER_KEY)
        .agg(_latest_weight())
    )
    return upsert(old, new, PARAMETER_KEY)


def merge_parameters(weights: DataFrame, exports: DataFrame) -> DataFrame:
    """The stored parameter table with exported parameters merged in.

    Old: per key of every model, the latest model_weights row. New: the
    rows of the latest complete exports. New wins on a clash; keys New
    lacks stay.
    """
    from cellnet.plans.model import latest_parameters

    keys = ["model_id"] + PARAMETER_KEY
    old = latest_parameters(weights)
    new = exported_parameters(exports)
    return upsert(old, new, keys)


def weights_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly exported parameters into the stored parameter table.

    The merged table is written below the store root (replacing any
    earlier merge) and returned as read back.
    """
    exports = tables.model_exports(spark, tables_dir)
    store_dir = store_root(spark, tables_dir)
    sinks.write_table(quarantined_exports(exports), os.path.join(store_dir, "export_quarantine"))
    merged = merge_parameters(tables.model_weights(spark, tables_dir), exports)
    merged = merged.select("model_id", *PARAMETER_KEY, "weight")
    return sinks.replace_table(merged, os.path.join(store_dir, "merged_parameters"), name="parameters")
