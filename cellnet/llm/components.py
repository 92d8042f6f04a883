"""Connected components of links between ids, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellnet.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the smallest id names a component.

    Each round links the larger neighbours of an id, then the smaller ones, to
    the smallest neighbour, until every component is a star around its
    smallest id. Links with a null end and links of an id to itself are ignored.
    """
    smallest = F.min("v").over(Window.partitionBy("u"))
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stored(links.where("u != v").distinct(), "links")
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 2**40)).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.withColumn("m", F.least("u", smallest))
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        smaller = larger.withColumn("m", smallest).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link")
        )
        links = stored(smaller.select("link.u", "link.v").where("u != v").distinct(), "links")
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
