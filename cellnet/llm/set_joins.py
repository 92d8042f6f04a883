"""Similarity join of documents on their word shingles.

Finds every link between documents whose shingle sets have a Jaccard
similarity of at least 0.8, and reports the groups that the links form.

Index. Shingles that only one document has can't be common to two; they are
counted and dropped. The others are sorted from rare to frequent. Similar sets
share one of the first fifth of their shingles, so only these are indexed. An
entry carries its position in the set. Entries are skipped if what follows them is
too short for the required overlap.

Answers. Sets under the same shingle are first compared with one of them only,
the one with the fewest shingles of its own. A set that proves similar takes
over that set's answers: its group. What is left to compare are entries under
the same shingle in different groups, so that copies by the thousand cost one
comparison each, while no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructType
from xxhash import xxh3_64_intdigest

from cellnet.llm.components import connected_components
from cellnet.llm.documents import read_table, small_enough, stored, unique_ids

WORDS_PER_SHINGLE = 5
#: Two sets link if OF * |intersection| >= SHARE * |union|.
SHARE, OF = 4, 5
#: Part of the hash range in which a first pass counts shingles; over a fifth, to exclude most sets.
SAMPLED_SHARE = 0.3
#: Documents whose members a task gathers before it passes them on.
ROWS_AT_A_TIME = 256
#: Odd multiplier that makes hashes depend on the order of what they combine.
ORDER = np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits, one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * ORDER
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of five words.

    Words are what ASCII white space separates, with A-Z in lower case. Fewer
    than five words form one shingle; no words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    length = min(WORDS_PER_SHINGLE, len(words))
    runs = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        runs = mixed(runs * ORDER + hashes[i : len(hashes) - length + 1 + i])
    return np.unique(runs)


@pandas_udf(StructType().add("n_shingles", LongType()).add("content", StringType()))
def set_summary(texts: pd.Series) -> pd.DataFrame:
    """Size and digest of each text's shingle set."""
    sets = [shingle_set(t) for t in texts]
    return pd.DataFrame(
        {"n_shingles": [len(s) for s in sets], "content": [f"{xxh3_64_intdigest(s.tobytes()):x}" for s in sets]}
    )


def set_members(batches: Iterator[pa.RecordBatch], below: int = 2**64 - 1) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, id) of each set's hashes up to ``below``; of equal sets in a task, one is enough."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(at, ROWS_AT_A_TIME)
            ids, sets = [], []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                shingles = shingle_set(text)
                content = xxh3_64_intdigest(shingles.tobytes())
                if content not in seen:
                    seen.add(content)
                    shingles = shingles[: np.searchsorted(shingles, np.uint64(below), side="right")]
                    ids.append(np.full(len(shingles), key, dtype=np.int64))
                    sets.append(shingles.view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(sets)), pa.array(np.concatenate(ids))], ["shingle", "id"]
                )


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose sets are similar."""
    first = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("shared_a"))
    second = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("shared_b"))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return (
        pairs.join(second, "b")
        .join(first, "a")
        .where(common * (SHARE + OF) >= (F.col("size_a") + F.col("size_b")) * SHARE)
        .select("a", "b")
    )


def may_be_similar(a: str, b: str) -> Column:
    """Whether two entries can be the first shingle that similar sets have in common.

    Then all of the required overlap lies from these positions on. ``a`` and
    ``b`` are suffixes of the entries' columns size and position.
    """
    size, position = ((F.col(c + a), F.col(c + b)) for c in ("size", "position"))
    return F.least(*(n - p for n, p in zip(size, position))) * (SHARE + OF) >= (size[0] + size[1]) * SHARE


def sampled_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return set_members(batches, int(SAMPLED_SHARE * 2**64))


def candidates(documents: DataFrame, summary: DataFrame) -> DataFrame:
    """Ids of sets that may have a similar one, judged by the shingles in one part of the hash range.

    A similar set lacks at most a fifth of a set's shingles. So if more than
    that number lie in the part, the others of them must occur elsewhere.
    """
    members = documents.select("id", "text").mapInArrow(sampled_members, "shingle long, id long")
    found = (
        members.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
        .groupBy("id")
        .agg(F.count_if(F.col("sets") == 1).alias("own"))
    )
    lacking = F.floor(F.col("n_shingles") - F.col("n_shingles") * SHARE / OF)
    return (
        summary.where("n_shingles > 0")
        .join(found, "id", "left")
        .where(F.coalesce("own", F.lit(0)) <= lacking)
        .select("id")
    )


def shared_shingles(documents: DataFrame, summary: DataFrame) -> DataFrame:
    """(id, size, own, shared): sets that may have similar ones, without the ``own`` shingles
    that no other set has; the rest are sorted from rare to frequent."""
    ids = small_enough(stored(candidates(documents, summary), "candidates"))
    texts = documents.select("id", "text").join(ids, "id", "left_semi")
    members = texts.mapInArrow(set_members, "shingle long, id long")
    counted = members.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    sorted_members = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    least_partner = F.ceil(F.col("size") * SHARE / OF)
    return (
        counted.where("sets > 1")
        .groupBy("id")
        .agg(F.transform(sorted_members, lambda m: m["shingle"]).alias("shared"))
        .join(summary.select("id", F.col("n_shingles").alias("size")), "id")
        .where(F.size("shared") * (SHARE + OF) >= (F.col("size") + least_partner) * SHARE)
        .select("id", "size", (F.col("size") - F.size("shared")).alias("own"), "shared")
    )


def similar_groups(documents: DataFrame) -> DataFrame:
    """(id, n_shingles, component) of documents with columns id and text; ids are unique.

    ``component`` is the smallest id that links lead to, itself included. Null
    and blank texts have no shingles and no links.
    """
    summary = stored(documents.select("id", set_summary("text").alias("found")).select("id", "found.*"), "sizes")
    same = summary.where("n_shingles > 0").select(
        F.col("id").alias("a"), F.min("id").over(Window.partitionBy("content", "n_shingles")).alias("b")
    )
    sets = stored(shared_shingles(documents, summary), "sets")
    # A similar set has at least four fifths of these, so one of the first fifth is common.
    indexed = F.floor(F.col("size") - F.col("size") * SHARE / OF).cast("int") + 1 - F.col("own")
    entries = stored(
        sets.select("id", "size", "own", F.posexplode(F.slice("shared", 1, F.greatest(indexed, F.lit(0)))).alias("place", "shingle"))
        .select("shingle", "id", "size", "own", (F.col("own") + F.col("place")).alias("position")),
        "entries",
    )
    by_shingle = Window.partitionBy("shingle")
    nearest = (
        entries.withColumn("b", F.min(F.struct(F.col("own") / F.col("size"), "id")).over(by_shingle)["id"])
        .where("id != b")
        .groupBy(F.col("id").alias("a"), "b")
        .agg(F.count(F.lit(1)).alias("shingles"))
        .groupBy("a")
        .agg(F.max_by("b", "shingles").alias("b"))
    )
    links = stored(verified(nearest, sets).unionByName(same.where("a != b")), "links")
    groups = stored(connected_components(links), "groups")

    apart = stored(
        entries.join(small_enough(groups), "id", "left")
        .withColumn("group", F.coalesce("component", "id"))
        .drop("component")
        .withColumn("least", F.min("group").over(by_shingle))
        .withColumn("most", F.max("group").over(by_shingle))
        .where("least != most")
        .drop("least", "most"),
        "apart",
    )
    other = apart.select("shingle", *(F.col(c).alias(f"{c}_b") for c in apart.columns if c != "shingle"))
    pairs = (
        apart.join(other, (apart["shingle"] == other["shingle"]) & (F.col("group") > F.col("group_b")) & may_be_similar("", "_b"))
        .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
    components = connected_components(links.unionByName(verified(pairs, sets)))
    return summary.join(components, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_similar(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of similar ones, and all columns, whatever their names.

    Texts without words are similar to nothing and stay.
    """
    numbered, row = unique_ids(documents)
    groups = similar_groups(numbered.select(F.col(row).alias("id"), "text"))
    others = stored(groups.where("id != component").select(F.col("id").alias(row)), "others")
    return numbered.join(small_enough(others), row, "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of similar documents.

    A group is named by its smallest doc_id. Rows that repeat a doc_id count as documents.
    """
    numbered, row = unique_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    numbered = numbered.withColumnRenamed(row, "id")
    groups = similar_groups(numbered.select("id", "text")).join(numbered.select("id", "doc_id"), "id")
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(names, "component").select("doc_id", "n_shingles", "component_id")
