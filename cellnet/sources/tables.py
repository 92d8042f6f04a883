"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellnet.schemas import TABLE_SCHEMAS
from cellnet.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``tables_dir`` with its declared schema.

    Filters and projections applied later reach the Parquet scan, so a
    caller that needs two columns reads two columns.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def pixel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pixel_cells")


def digit_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "digit_images")


def digit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "digit_labels")


def model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_weights")


def model_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_exports")


def feature_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_dumps")
