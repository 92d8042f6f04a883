"""Logs that streaming jobs append to, and the tables they are merged into.

Each micro-batch writes its rows as a partition of its own, so its cost
depends on the batch alone. A replay after a failure replaces that
partition, and nothing else is ever rewritten: a stop at any time loses
no row. Once the available input has arrived, the batches that are new since
the last run are merged into the current table, whatever order their rows
arrived in. Each merge writes a new version of the table; only the newest
complete one counts, and older ones and merged batches are not read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.sources import sinks


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own partition; a replay of the
    same batch replaces them."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def merged_log(
    spark: SparkSession, path: str, ddl: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The table that the log at ``path`` adds up to.

    ``merge`` reduces rows to the ones that count; it must give the same result
    whether rows are merged at once or bit by bit.
    """
    schema = spark.createDataFrame([], ddl).schema
    log = sinks.read_table_at(spark, path, schema)
    last = log.agg(F.max("batch_id")).first()[0]
    rows = log.drop("batch_id")
    if last is None:
        return rows
    versions = sinks.written_versions(spark, f"{path}_current")
    if last not in versions:
        if versions:
            old = spark.read.schema(rows.schema).parquet(os.path.join(f"{path}_current", str(max(versions))))
            rows = old.unionByName(log.where(F.col("batch_id") > max(versions)).drop("batch_id"))
        sinks.write_table(merge(rows), os.path.join(f"{path}_current", str(last)))
    return spark.read.schema(rows.schema).parquet(os.path.join(f"{path}_current", str(last)))
