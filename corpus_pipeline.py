"""Preparation of a text corpus for training: filter, clean, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellnet.llm import containment, line_templates, quality, sentence_pieces, set_joins
from cellnet.llm.documents import read_table, small_enough, stored, tokenizer_file, whole_text, unique_ids


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the stored labels, rejects."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(whole_text(), model) >= quality.ACCEPTED_SCORE)


def drop_template_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that recur in unrelated documents, and documents of which nothing is left."""
    cleaned = line_templates.drop_recurring_lines(docs)
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cleaned.where("n_dropped = 0 or trim(text) != ''").select(
        *(length if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns)
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return set_joins.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    numbered, row = unique_ids(docs)
    texts = numbered.select(F.col(row).alias("doc_id"), "text")
    pairs = containment.contained_items(texts, read_table(spark, tables_dir, "benchmark"))
    found = stored(pairs.select(F.col("doc_id").alias(row)).distinct(), "contaminated")
    return numbered.join(small_enough(found), row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add token ids, their number, and whether they decode to the document's text."""
    model = tokenizer_file("piece_bpe_32k.model")
    pieces = sentence_pieces.restorable_pieces(whole_text(), model)
    others = [c for c in docs.columns if c != "text"]
    return docs.select(*others, pieces.alias("pieces")).select(
        *others, "pieces.ids", F.size("pieces.ids").cast("long").alias("n_tokens"), "pieces.restored"
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_template_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
