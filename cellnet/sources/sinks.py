"""Writing tables: full replacement, staged when the input reads the target."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellnet.session import scratch_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written Parquet table exists at ``path``: a completed
    write (``_SUCCESS``) or, for tables written partition by partition,
    at least one data partition."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))):
        return True
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name and not name.startswith(("_", ".")):
            return True
    return False


def written_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written tables below ``path``, whose folders are named by number."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    return [int(name) for name in names if name.isdigit() and table_exists(spark, os.path.join(path, name))]


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists. Of several jobs that try at
    once, one succeeds."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.createNewFile(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def read_table_at(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table with its declared schema; an empty frame when
    it has never been written."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (``df`` must not read it)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    name: str = "stage",
) -> DataFrame:
    """Replace the table at ``path`` with ``df``, even when ``df`` reads it.

    The result is first written to a fresh folder below the checkpoint
    root, then copied over the target, so the target is never overwritten
    while the same job is still reading it. Returns the table read back.
    """
    spark = df.sparkSession
    stage = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(df.schema).parquet(stage)
    write_table(staged, path, partition_by)
    remove_own_folder(spark, stage)
    return spark.read.schema(df.schema).parquet(path)
