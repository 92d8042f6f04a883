"""Feature maps as CSV files with a header, one folder per layer.

CSV is read back with the declared schema, never an inferred one, so
coordinates stay integers and values come back as the same 32-bit
floats (Spark writes the shortest decimal that round-trips a float).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellnet.schemas import FEATURE_DUMPS


def write_feature_csv(dumps: DataFrame, path: str) -> None:
    """Write feature-map rows under ``path/layer_name=<layer>/``."""
    dumps.write.mode("overwrite").partitionBy("layer_name").option("header", True).csv(path)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rows written by :func:`write_feature_csv`."""
    return spark.read.schema(FEATURE_DUMPS).option("header", True).csv(path)
