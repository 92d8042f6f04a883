"""Benchmark items inside documents, found by containment of their shingles.

Items are partitioned by size. Each size class fixes how many of an item's
smallest shingle hashes form its signature: more than a document may lack while
still holding the required share of the item. So every document that holds an
item shares a hash with its signature, however long the document is. Such
candidates are verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.llm.documents import read_table, stored, whole_text

WORDS_PER_SHINGLE = 5
CONTAINED_SHARE = 0.8
#: Signature rows that are broadcast at a time; more items are searched in several passes.
BLOCK_ROWS = 500_000


def lower_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(words: Column, length: int | Column = WORDS_PER_SHINGLE) -> Column:
    """Hashes of all runs of ``length`` words; none if there are fewer words."""

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(1), F.size(w) - length + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, length)))

    # As the variable of an outer function, the words are split once, not once per shingle.
    return F.element_at(F.transform(F.array(words), hashes), 1)


def item_shingles(items: DataFrame, share: float) -> DataFrame:
    """One row per item and distinct shingle, with the item's size and signature membership.

    Items of fewer than five words are a single shingle of that length. Items
    without words have none.
    """
    worded = items.select("item_id", lower_words(whole_text()).alias("words")).where("size(words) > 0").distinct()
    sized = worded.withColumn("length", F.least(F.size("words"), F.lit(WORDS_PER_SHINGLE)))
    hashes = F.array_distinct(shingle_hashes(F.col("words"), F.col("length")))
    hashed = sized.select("item_id", "length", F.sort_array(hashes).alias("hashes"))
    size = F.size("hashes")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))  # of the item's size class
    signature = F.least(size, F.floor(largest * (1 - share) + 1e-9) + 1)
    return hashed.select("item_id", "length", size.alias("size"), signature.alias("kept"), F.posexplode("hashes").alias("rank", "hash")).select(
        "item_id", "length", "size", "hash", (F.col("rank") < F.col("kept")).alias("signs")
    )


def contained_items(documents: DataFrame, items: DataFrame, share: float = CONTAINED_SHARE) -> DataFrame:
    """Pairs of doc_id and item_id where the document holds ``share`` of the item's shingles.

    ``containment`` is the share found. Words are compared without case and
    punctuation. Null and empty texts hold nothing and are in nothing. Rows
    that repeat a doc_id count as separate texts, and the best one counts.
    """
    shingles = stored(item_shingles(items, share), "items")
    lengths = sorted(r["length"] for r in shingles.select("length").distinct().collect())
    blocks = -(-shingles.count() // BLOCK_ROWS)
    texts = documents.select("doc_id", whole_text().alias("text"))
    found = None
    for length in lengths:
        for block in range(blocks):
            part = shingles.where(F.col("length") == length)
            if blocks > 1:
                part = part.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block)
            pairs = _search(texts, part.drop("length"), length, share)
            found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        return texts.select("doc_id").join(items.select("item_id"), F.lit(False)).withColumn("containment", F.lit(0.0))
    return found


def _search(texts: DataFrame, shingles: DataFrame, length: int, share: float) -> DataFrame:
    signatures = shingles.where("signs").select("hash").distinct()
    hashed = texts.select("doc_id", shingle_hashes(lower_words(F.col("text")), length).alias("hashes"))
    candidates = (
        hashed.select("doc_id", F.explode("hashes").alias("hash"))
        .join(F.broadcast(signatures), "hash", "left_semi")
        .select("doc_id")
        .distinct()
    )
    held = (
        texts.join(candidates, "doc_id", "left_semi")
        .withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "row", F.array_distinct(shingle_hashes(lower_words(F.col("text")), length)).alias("hashes"))
        .select("doc_id", "row", F.explode("hashes").alias("hash"))
        .join(F.broadcast(shingles.select("item_id", "size", "hash")), "hash")
    )
    containment = F.count(F.lit(1)) / F.first("size")
    return (
        held.groupBy("doc_id", "row", "item_id")
        .agg(containment.alias("containment"))
        .where(F.col("containment") >= share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the largest share found."""
    pairs = contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return pairs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("containment").alias("containment")
    )
