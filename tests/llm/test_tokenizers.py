"""Token counts and sentence pieces equal those of the public libraries."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellnet.llm import sentence_pieces, token_counts
from cellnet.llm.documents import tokenizer_file

PARTS = [
    " ", "  ", "    ", "\n", "\t", " ", "　", "\r\n", "a", "the", "tion", "'s", "'ll", "1", "23", "é",
    "日本", "😀", "<|endoftext|>", "<s>", "</s>", "<0x0A>", "▁", ".", "!!", "_", "\x00", "er",
]


def made_up_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(count)]


def test_counts_equal_the_library(spark, documents):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counter = token_counts.counter(file.read())
    for text in made_up_texts(5000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)
    rows = documents.select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False)) for r in rows]


def test_pieces_equal_the_library(spark, documents):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        table = sentence_pieces.piece_table(file.read())
    for text in made_up_texts(5000) + [" " * n + "x" + " " * n for n in range(40)]:
        ids = library.encode(text, add_eos=True)
        assert table.encode(text) == ids, repr(text)
        assert table.decode(ids) == library.decode(ids), repr(text)
    ids = documents.select("text", sentence_pieces.encode_pieces(F.col("text"), path).alias("ids"))
    for row in ids.withColumn("back", sentence_pieces.decode_pieces(F.col("ids"), path)).collect():
        assert row.back == (row.text or "")


def test_ids_and_restored_texts_come_together(spark, documents):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = documents.union(spark.createDataFrame([(99, "a ▁ b")], "doc_id long, text string"))
    both = rows.select("text", sentence_pieces.restorable_pieces(F.col("text"), path).alias("p"))
    ids = both.withColumn("ids", sentence_pieces.encode_pieces(F.col("text"), path)).collect()
    assert all(r.p.ids == r.ids for r in ids)
    assert [r.text for r in ids if not r.p.restored] == ["a ▁ b"]


def test_vocabulary_folder_can_be_given():
    assert tokenizer_file("x.model", "folder") == os.path.join("folder", "x.model")
