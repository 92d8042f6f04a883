"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.session import scratch_path

#: Learned parts are fitted on documents outside this residue of crc32(doc_id) mod 4.
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out(column: str = "doc_id") -> Column:
    """True for the fold that no model learns from."""
    return F.coalesce(
        F.crc32(F.col(column).cast("string")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False)
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Bytes of text that a Python worker handles before it hands results back.
BYTES_AT_A_TIME = 1 << 20


def in_portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """Runs of texts of about :data:`BYTES_AT_A_TIME` together; null counts as empty.

    Results of a portion can go back to Spark before the next one is read, so
    that a batch of long texts needs little memory.
    """
    portion, size = [], 0
    for text in texts:
        text = text or ""
        if portion and size + len(text) > BYTES_AT_A_TIME:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


#: Rows of ids that may be broadcast; longer lists are joined with a shuffle.
BROADCAST_IDS = 1_000_000


def small_enough(ids: DataFrame) -> DataFrame:
    """Mark a stored table of a few numbers per row for broadcast if it is short."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def unique_ids(documents: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that tells rows apart, and return its name, which no other column has or begins with.

    It holds doc_id, or a number of its own for each row if any doc_id is null or repeats.
    In the latter case the rows are stored with their numbers, so that these stay the same.
    """
    name = "row_id"
    while any(c.lower().startswith(name) for c in documents.columns):
        name += "_"
    counts = documents.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if counts.isEmpty():
        return documents.withColumn(name, F.col("doc_id")), name
    return stored(documents.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
