"""Token counts of byte-level BPE vocabularies, without producing token ids.

A text is cut into words as the vocabulary's pre-tokenizer does. Each word
starts as one symbol per byte; a heap holds the ranks of adjacent mergeable
pairs and a linked list the surviving symbols. Every merge removes exactly one
symbol, so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cellnet.llm.documents import read_table, tokenizer_file, whole_text

#: How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    spare = iter(range(256, 512))
    return [
        chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare))
        for b in range(256)
    ]


class WordCounts(dict):
    """Token count of a space and what follows it, by what follows it."""

    def __init__(self, definition: dict):
        super().__init__()
        merges = [
            tuple(m) if isinstance(m, list) else tuple(m.split(" "))
            for m in definition["model"]["merges"]
        ]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        self.words = regex.compile(WORD_PATTERN)
        self.by_word: dict[str, int] = {}
        specials = [t["content"] for t in definition.get("added_tokens", [])]
        longest_first = sorted(specials, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if specials else None

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = count = sum(map(self.count_word, self.words.findall(" " + chunk)))
        return count

    def count_word(self, word: str) -> int:
        count = self.by_word.get(word)
        if count is None:
            if len(self.by_word) >= REMEMBERED_WORDS:
                self.by_word.clear()
            count = self.by_word[word] = self.merged_length(word)
        return count

    def merged_length(self, word: str) -> int:
        text = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        rank_of, size = self.ranks.get, len(text)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = [
            (rank, i, text[i], text[i + 1])
            for i in range(size - 1)
            if (rank := rank_of((text[i], text[i + 1]))) is not None
        ]
        heapq.heapify(heap)
        left_over = size
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= size or text[i] != left or text[j] != right:
                continue  # one side was merged meanwhile
            text[i], text[j] = left + right, ""
            after[i] = k = after[j]
            left_over -= 1
            if k < size:
                before[k] = i
                if (rank := rank_of((text[i], text[k]))) is not None:
                    heapq.heappush(heap, (rank, i, text[i], text[k]))
            h = before[i]
            if h >= 0 and (rank := rank_of((text[h], text[i]))) is not None:
                heapq.heappush(heap, (rank, h, text[h], text[i]))
        return left_over

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count_plain, parts))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        if SPACE_INSIDE_GAP.search(text):
            return sum(map(self.count_word, self.words.findall(text)))
        first, *others = text.split(" ")
        return sum(map(self.count_word, self.words.findall(first))) + sum(
            map(self.__getitem__, others)
        )


#: A space that has white space on both sides, or ends a gap at the end of the text. Any
#: other space starts a word or ends one, so that what lies between spaces counts apart.
SPACE_INSIDE_GAP = regex.compile(r"\s (?:\s|$)")
_COUNTERS: dict[int, WordCounts] = {}


def counter(definition: bytes) -> WordCounts:
    """The worker's counter for a vocabulary, kept between tasks."""
    key = zlib.crc32(definition)
    if key not in _COUNTERS:
        _COUNTERS[key] = WordCounts(json.loads(definition))
    return _COUNTERS[key]


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text`` under a byte-level BPE ``.json`` vocabulary.

    Null and empty texts have 0 tokens.
    """
    with open(vocabulary, "rb") as file:
        definition = file.read()

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(definition)
        for texts in batches:
            yield pd.Series([tokens.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    documents = read_table(spark, tables_dir, "documents")
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")
    return documents.select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        token_count(whole_text(), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
