"""Spark session helpers and shared storage locations.

Jobs that cut lineage or write intermediate tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). A session
that has none gets one only when the caller asks for it explicitly, as
local tests and command-line runs do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "cellnet",
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the cellnet jobs.

    The UI is off, time is UTC and adaptive execution is on. What is not
    given here is left as ``spark-submit`` or Spark's defaults set it.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: intermediate tables must live on
    storage every executor can reach, never on one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "checkpoints and intermediate tables"
            )
        # Local mode runs every executor in this process, so a private
        # folder on this machine is shared by all of them.
        root = tempfile.mkdtemp(prefix="cellnet-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "cellnet", f"{name}-{uuid.uuid4().hex}")


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """Stable folder for the tables a job keeps (image store, label table,
    prediction table) when it runs against ``tables_dir``.

    It lies below the checkpoint root, so reruns of a job find and replace
    the tables of earlier runs.
    """
    normalized = os.path.normpath(tables_dir)
    name = os.path.basename(normalized) or "tables"
    # The digest keeps two table folders with the same name apart.
    digest = hashlib.sha1(normalized.encode()).hexdigest()[:8]
    return os.path.join(checkpoint_root(spark), "cellnet-store", f"{name}-{digest}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scoring_partitions(spark: SparkSession) -> int:
    """Number of image partitions for scoring plans.

    Defaults to ``spark.sql.shuffle.partitions`` so that later shuffles
    keyed by image (labels, image sets) line up with the scoring
    partitioning and need no second exchange. Set
    ``cellnet.scoring.partitions`` to size partitions for very large
    batches.
    """
    value = spark.conf.get("cellnet.scoring.partitions", None)
    if value:
        return int(value)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
