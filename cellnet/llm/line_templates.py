"""Removal of lines and sentences that follow a template found in many documents.

A part is a line, or a sentence where a line has several, so that a passage is
found inside longer lines too. Parts are sorted into a tree of fixed depth: by
number of tokens, then by their leading tokens and the last one. Within a leaf,
a place keeps the tokens that many parts have there; other tokens are variable
fields. Numbers are always variable.

A template recurs if unrelated documents follow it. Copies of one document don't
make their parts a template: every document that follows it is compared with the
first one, and counts if less than two thirds of their other text is common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.llm.documents import read_table, small_enough, stored, unique_ids, whole_text

#: What ends a sentence inside a line.
SENTENCE_END = r"(?<=[.!?]) "
LEADING_TOKENS = 2
#: Parts of fewer tokens, and templates with fields, recur by chance and need more documents.
TELLING_TOKENS = 6
#: Unrelated documents that make a template, for telling parts and for others.
LEAST_DOCUMENTS, LEAST_DOCUMENTS_BY_CHANCE = 2, 10
#: A template with fields keeps at least this share of its tokens.
FIXED_SHARE = 0.6
#: Smallest hashes of word triples by which documents are compared.
TEXT_MARKS = 128
#: Documents that have this share of the shorter one's other text in common are copies.
COPIED_SHARE = 2 / 3
#: Texts with more parts of their own than one in this many words are no copies. Near copies, with 0.8
#: of their five-word shingles in common, differ in one word of about 45.
WORDS_PER_EDIT = 30
#: Rows of marks that may be broadcast.
BROADCAST_MARKS = 50_000


def numberless(text: Column) -> Column:
    """The text with every number as 0."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[0-9]+", "0")).otherwise(text)


def text_parts(documents: DataFrame) -> DataFrame:
    """(doc, part, leaf, size, words) of every part that isn't blank; ``part`` and ``leaf`` are hashes."""
    split = F.array_distinct(F.split(numberless(F.col("text")), "\n|" + SENTENCE_END))
    parts = documents.select("doc", F.explode(split).alias("words"))
    size = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    leading, last = F.substring_index("words", " ", LEADING_TOKENS), F.substring_index("words", " ", -1)
    return parts.where(F.trim("words") != "").select(
        "doc",
        F.xxhash64("words").alias("part"),
        F.xxhash64(size, leading, last).alias("leaf"),
        size.alias("size"),
        "words",
    )


def templates_with_fields(parts: DataFrame) -> DataFrame:
    """(part, template) of parts that differ from others of their leaf in a few places only."""
    leaves = parts.where(F.col("size") > 3).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("parts"), F.min("part").alias("a"), F.max("part").alias("b")
    )
    crowded = stored(leaves.where((F.col("parts") >= LEAST_DOCUMENTS_BY_CHANCE) & (F.col("a") != F.col("b"))).select("leaf"), "leaves")
    members = parts.join(small_enough(crowded), "leaf", "left_semi").groupBy("leaf", "part", "size").agg(F.first("words").alias("words"))
    tokens = stored(members.select("leaf", "part", "size", F.posexplode(F.split("words", " ")).alias("place", "token")), "tokens")
    common = tokens.groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("parts"))
    common = stored(common.where(F.col("parts") >= LEAST_DOCUMENTS_BY_CHANCE).drop("parts"), "common-tokens")
    kept = tokens.join(small_enough(common), ["leaf", "place", "token"], "left_semi")
    fixed = kept.groupBy("leaf", "part", "size").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("fixed"))
    return fixed.where(F.size("fixed") >= F.col("size") * FIXED_SHARE).select("part", F.xxhash64("leaf", "fixed").alias("template"))


def text_marks(text: Column) -> Column:
    """The text's number of words, and number and smallest hashes of its distinct word triples."""

    def triples(tokens: Column) -> Column:
        hashes = F.transform(tokens, lambda t, i: F.xxhash64(t, F.get(tokens, i + 1), F.get(tokens, i + 2)))
        return F.struct(F.size(tokens).alias("words"), F.array_distinct(hashes).alias("all"))

    def smallest(found: Column) -> Column:
        least = F.slice(F.sort_array(found["all"]), 1, TEXT_MARKS)
        return F.struct(found["words"].alias("words"), F.size(found["all"]).alias("size"), least.alias("least"))

    # As variables of outer functions, the tokens and triples are computed once.
    tokens = F.array(F.split(numberless(text), r"\s+"))
    return F.element_at(F.transform(F.transform(tokens, triples), smallest), 1)


def common_share(marks: Column, others: Column) -> Column:
    """Estimated share of the shorter text's word triples that the other text has too, from their marks."""

    def largest(m: Column) -> Column:
        return F.when(m["size"] > TEXT_MARKS, F.element_at(m["least"], -1))

    shorter = F.when(marks["size"] <= others["size"], marks["least"]).otherwise(others["least"])
    # Up to this hash both texts' marks are complete.
    limit = F.least(largest(marks), largest(others))
    seen = F.when(limit.isNull(), F.size(shorter)).otherwise(F.size(F.filter(shorter, lambda h: h <= limit)))
    return F.size(F.array_intersect(marks["least"], others["least"])) / F.greatest(seen, F.lit(1))


def texts_of_their_own(parts: DataFrame, followed: DataFrame) -> DataFrame:
    """Documents (doc) with more telling parts that no other document has than a copy's edits explain."""
    telling = F.col("size") >= TELLING_TOKENS
    shared = followed.where(telling & (F.col("part") == F.col("template"))).groupBy("doc").agg(F.count(F.lit(1)).alias("shared"))
    counts = parts.groupBy("doc").agg(F.count_if(telling).alias("telling"), F.sum("size").alias("words"))
    own = F.col("telling") - F.coalesce("shared", F.lit(0))
    return counts.join(small_enough(stored(shared, "shared-parts")), "doc", "left").where(own > F.col("words") / WORDS_PER_EDIT).select("doc")


def compared_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``pairs`` (doc, first, shared) with what their texts have in common.

    ``shared`` is the number of words in whole parts that both have; where it says
    more than the estimate, as for a short text inside a long one, it counts. ``excess``
    is by how many words they have more in common than unrelated texts may;
    copies of doc mostly have the same ``key``.
    """
    compared = stored(pairs.select("doc").union(pairs.select("first")).distinct(), "compared")
    marks = documents.join(small_enough(compared), "doc", "left_semi").select("doc", text_marks(F.col("text")).alias("marks"))
    marks = stored(marks, "marks")
    firsts = stored(pairs.select("first").distinct(), "firsts")
    firsts_marks = marks.join(small_enough(firsts), F.col("doc") == F.col("first"), "left_semi")
    firsts_marks = firsts_marks.select(F.col("doc").alias("first"), F.col("marks").alias("others"))
    if firsts.count() <= BROADCAST_MARKS:
        firsts_marks = F.broadcast(firsts_marks)
    words = F.least("marks.words", "others.words")
    share = F.greatest(F.col("shared") / words, common_share(F.col("marks"), F.col("others")))
    return pairs.join(marks, "doc").join(firsts_marks, "first").select(
        "doc", "first", F.get("marks.least", F.lit(0)).alias("key"), ((share - COPIED_SHARE) * words).alias("excess")
    )


def recurring_parts(documents: DataFrame) -> DataFrame:
    """(doc, part) of all parts that follow a recurring template.

    ``documents`` has the columns doc, unique and not null, and text, not null.
    """
    parts = stored(text_parts(documents), "parts")
    telling = F.when(F.col("size") >= TELLING_TOKENS, LEAST_DOCUMENTS).otherwise(LEAST_DOCUMENTS_BY_CHANCE)
    fields = stored(templates_with_fields(parts), "fields")
    followed = parts.select("doc", "part", F.col("part").alias("template"), "size", telling.alias("needed")).unionByName(
        parts.join(small_enough(fields), "part").select("doc", "part", "template", "size", F.lit(LEAST_DOCUMENTS_BY_CHANCE).alias("needed"))
    )
    followers = followed.groupBy("template", "needed").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("documents")
    )
    shared = stored(
        followers.where((F.col("first") != F.col("last")) & (F.col("documents") >= F.col("needed"))).select("template", "first"), "shared"
    )
    followed = stored(followed.join(small_enough(shared), "template"), "followed")
    whole = F.when(F.col("template") == F.col("part"), F.col("size")).otherwise(0)
    pairs = followed.where("doc != first").groupBy("doc", "first").agg(F.sum(whole).alias("shared"))
    own = stored(texts_of_their_own(parts, followed), "own-texts")
    own = small_enough(own.select("doc", F.lit(True).alias("own")))
    pairs = pairs.join(own, "doc", "left").join(own.select(F.col("doc").alias("first"), F.col("own").alias("first_own")), "first", "left")
    pairs = stored(pairs.withColumn("own", F.coalesce("own", "first_own", F.lit(False))).drop("first_own"), "pairs")
    # Texts of their own are copies of none, so they need no comparison.
    compared = compared_pairs(pairs.where("not own").drop("own"), documents).unionByName(
        pairs.where("own").select("doc", "first", F.xxhash64("doc").alias("key"), F.lit(float("-inf")).alias("excess"))
    )
    compared = stored(compared, "compared-pairs")
    recurring = (
        followed.join(small_enough(compared), ["doc", "first"])
        # The template itself is not other text.
        .where(F.col("excess") < F.col("size") * (1 - COPIED_SHARE))
        .groupBy("template", "needed")
        .agg(F.count_distinct("key").alias("others"))
        .where(F.col("others") + 1 >= F.col("needed"))
        .select("template")
    )
    return followed.join(small_enough(stored(recurring, "recurring")), "template", "left_semi").select("doc", "part").distinct()


def without_parts(text: Column, dropped: Column) -> Column:
    """``text`` without the parts whose hashes are in ``dropped``, and how many went; emptied lines go."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.split(line, SENTENCE_END))

    def rest(lines: Column) -> Column:
        kept = F.transform(lines, lambda ps: F.filter(ps, lambda p: ~F.array_contains(dropped, F.xxhash64(numberless(p)))))
        return F.struct(F.size(F.flatten(lines)).alias("parts"), F.filter(kept, lambda ps: F.size(ps) > 0).alias("kept"))

    def joined(found: Column) -> Column:
        text = F.array_join(F.transform(found["kept"], lambda ps: F.array_join(ps, " ")), "\n")
        return F.struct(text.alias("text"), (found["parts"] - F.size(F.flatten(found["kept"]))).alias("n_dropped"))

    # As variables of outer functions, the lines and what is left of them are computed once.
    return F.element_at(F.transform(F.transform(F.array(lines), rest), joined), 1)


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """Drop lines and sentences of ``text`` that follow a recurring template; add ``n_dropped``, their number.

    Other columns stay as they are, whatever their names; an older
    ``n_dropped`` is replaced. Null texts become empty. A document may end up
    empty. Rows that repeat a doc_id, or have none, count as documents.
    """
    numbered, row = unique_ids(documents)
    texts = numbered.select(F.col(row).alias("doc"), whole_text().alias("text"))
    dropped = recurring_parts(texts).groupBy("doc").agg(F.collect_set("part").alias("parts"))
    dropped = stored(dropped.select(F.col("doc").alias(row), F.col("parts").alias(f"{row}_parts")), "dropped")
    hashes = F.col(f"{row}_parts")
    same = F.struct(whole_text().alias("text"), F.lit(0).alias("n_dropped"))
    cleaned = F.when(hashes.isNotNull(), without_parts(whole_text(), hashes)).otherwise(same)
    result = numbered.join(dropped, row, "left").withColumn(f"{row}_cleaned", cleaned)
    return result.select(
        *(F.col(f"{row}_cleaned.text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "n_dropped"),
        F.col(f"{row}_cleaned.n_dropped"),
    )


def documents_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its recurring lines and sentences, and how many it lost."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents)
