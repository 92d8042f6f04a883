"""Declared schemas of the stored tables and of the tensor frames.

Tables are always read with these schemas, never inferred. Reals are
stored as 32-bit floats and widened to doubles as they enter a
computation, because ``float * float`` stays a float in Spark.
"""

from pyspark.sql import types as T

# Packed scans: one row per scan, pixels row-major (row, column, channel).
DIGIT_IMAGES = T.StructType(
    [
        T.StructField("image_index", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("pixels", T.ArrayType(T.IntegerType())),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

# Sparse images as loaded: one row per stored pixel, no key.
PIXEL_CELLS = T.StructType(
    [
        T.StructField("image_index", T.LongType()),
        T.StructField("dim1", T.IntegerType()),
        T.StructField("dim2", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("value", T.FloatType()),
    ]
)

DIGIT_LABELS = T.StructType(
    [
        T.StructField("image_index", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("layer_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("filter_index", T.IntegerType()),
        T.StructField("dim1", T.IntegerType()),
        T.StructField("dim2", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("weight", T.FloatType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

MODEL_EXPORTS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("layer_name", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

FEATURE_DUMPS = T.StructType(
    [
        T.StructField("dump_id", T.LongType()),
        T.StructField("layer_name", T.StringType()),
        T.StructField("dim1", T.IntegerType()),
        T.StructField("dim2", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("value", T.FloatType()),
    ]
)

TABLE_SCHEMAS = {
    "digit_images": DIGIT_IMAGES,
    "pixel_cells": PIXEL_CELLS,
    "digit_labels": DIGIT_LABELS,
    "model_weights": MODEL_WEIGHTS,
    "model_exports": MODEL_EXPORTS,
    "feature_dumps": FEATURE_DUMPS,
}

# Coordinate frames produced by the operators.
FEATURE_MAP = T.StructType(
    [
        T.StructField("image_index", T.LongType()),
        T.StructField("dim1", T.IntegerType()),
        T.StructField("dim2", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

PARAMETER_KEY = ["layer_name", "kind", "filter_index", "dim1", "dim2", "channel"]
CELL_KEY = ["image_index", "dim1", "dim2", "channel"]
