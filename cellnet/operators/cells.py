"""Cleaning and partitioning of stored pixel cells.

Raw ``pixel_cells`` has no key: images are loaded more than once, a
single image may hold a large share of all rows, and some rows carry
impossible coordinates or values.

Scoring takes the cells gathered by image (:func:`gathered_cells`). Every task
first gathers the rows it reads, so repeats of a hot image never leave it, and
one shuffle moves a compact row per image instead of a row per cell.

As rows (:func:`clean_cells`), exact repeats are removed first (a shuffle keyed
by the whole row, with map-side pre-aggregation, so a hot image is spread over
many tasks), then the distinct rows are hash-partitioned by image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellnet.functions.coords import is_finite_value, within
from cellnet.schemas import CELL_KEY

IMAGE_SHAPE = (28, 28, 1)


def widen(df: DataFrame, column: str = "value") -> DataFrame:
    """Cast a float column to double before any arithmetic."""
    return df.withColumn(column, F.col(column).cast("double"))


def valid_cell(shape: tuple[int, int, int] = IMAGE_SHAPE) -> F.Column:
    """Predicate for a usable stored pixel: coordinates inside the shape
    and a value in (0, 1], not null and not NaN."""
    h, w, c = shape
    return (
        within("dim1", h)
        & within("dim2", w)
        & within("channel", c)
        & is_finite_value("value")
        & (F.col("value") > 0)
        & (F.col("value") <= 1)
    )


def gathered_cells(
    pixel_cells: DataFrame,
    partitions: int,
    shape: tuple[int, int, int] = IMAGE_SHAPE,
) -> DataFrame:
    """The distinct valid pixel rows of each image in one row: image_index,
    keys (channels-last positions) and vals, hash-partitioned by image_index.

    A position is listed once for each different value stored there; these
    values add up, as repeated inserts into an unkeyed table would.
    """
    _, w, c = shape
    key = ((F.col("dim1") * w + F.col("dim2")) * c + F.col("channel")).cast("int")
    cell = F.struct(key.alias("key"), F.col("value").alias("val"))
    images = pixel_cells.where(valid_cell(shape)).groupBy("image_index").agg(F.collect_set(cell).alias("_cells"))
    if partitions != int(pixel_cells.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        images = images.repartition(partitions, "image_index")
    return images.select(
        "image_index", F.col("_cells.key").alias("keys"), F.col("_cells.val").cast("array<double>").alias("vals")
    )


def clean_cells(
    pixel_cells: DataFrame,
    partitions: int,
    shape: tuple[int, int, int] = IMAGE_SHAPE,
) -> DataFrame:
    """Distinct valid pixel rows, summed per cell, partitioned by image.

    Several different values stored at one cell add up, as repeated
    inserts into an unkeyed table would. Output: image_index, dim1,
    dim2, channel, value (double), hash-partitioned by image_index into
    ``partitions`` partitions. Each image holds at most H*W*C rows
    after this step, so partitioning by image is balanced even when one
    image was loaded thousands of times.
    """
    distinct_rows = pixel_cells.select(*CELL_KEY, "value").where(valid_cell(shape)).distinct()
    return (
        distinct_rows.repartition(partitions, "image_index")
        .groupBy(*CELL_KEY)
        .agg(F.sum(F.col("value").cast("double")).alias("value"))
    )


def stored_image_ids(pixel_cells: DataFrame, partitions: int) -> DataFrame:
    """Every image_index with at least one stored row, valid or not,
    partitioned like :func:`clean_cells`."""
    return pixel_cells.select("image_index").distinct().repartition(partitions, "image_index")


def batch_filter(cells: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows of an inclusive image id range; reaches the Parquet scan as a
    pushed filter."""
    return cells.where(F.col("image_index").between(lo, hi))
