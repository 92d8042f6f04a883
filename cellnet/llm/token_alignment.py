"""Alignment of the tokens that two vocabularies cut the same text into.

Both token lists are incidence matrices over the bytes of the text: a row per
token with a one at each byte that it covers. The product of one with the
transpose of the other, row by row, links the tokens that overlap and counts
their common bytes. Offsets where tokens of both lists end cut the text into
groups; the product of the token-by-group matrices links the tokens that share
a group.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import sentencepiece_model_pb2

from cellnet.llm.documents import in_portions, read_table, stored, tokenizer_file
from cellnet.llm.token_counts import WORD_PATTERN, byte_symbols


class Incidence(NamedTuple):
    """A 0/1 matrix in compressed rows: row i has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Incidence(starts, rows[order], len(self.starts) - 1)


def product_terms(a: Incidence, b: Incidence) -> np.ndarray:
    """How many terms each one of ``a`` adds to the product a·b."""
    return np.diff(b.starts)[a.columns]


def product(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a·b: rows, columns and values, in order.

    Row i of the product is the sum of the rows of ``b`` that row i of ``a`` names.
    """
    terms = product_terms(a, b)
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), terms)
    before = np.cumsum(terms) - terms
    columns = b.columns[np.arange(len(rows)) + np.repeat(b.starts[a.columns] - before, terms)]
    cells = rows * b.width + columns
    if (cells[1:] < cells[:-1]).any():
        cells.sort()
    first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))[: len(cells)])
    values = np.diff(np.append(first, len(cells)))
    return cells[first] // b.width, cells[first] % b.width, values


def over_bytes(ends: np.ndarray, size: int) -> Incidence:
    """Token-by-byte matrix of tokens that cover ``size`` bytes without gaps."""
    return Incidence(np.concatenate(([0], ends)), np.arange(size), size)


def over_groups(ends: np.ndarray, cuts: np.ndarray) -> Incidence:
    """Token-by-group matrix; ``cuts`` are the ends of the groups."""
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts))


class TokenLists(NamedTuple):
    """Ids of the tokens of several texts, and the byte offsets where they end."""

    ids: np.ndarray
    ends: np.ndarray


class Alignment:
    """Links between two token lists over the same bytes."""

    def __init__(self, a: TokenLists, b: TokenLists):
        self.a, self.b = a, b
        self.size = int(a.ends[-1]) if len(a.ends) else 0
        self.cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        self.a_groups, self.b_groups = over_groups(a.ends, self.cuts), over_groups(b.ends, self.cuts)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of overlapping tokens and the number of bytes they share."""
        return product(over_bytes(self.a.ends, self.size), over_bytes(self.b.ends, self.size).transposed())

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tokens that share a group: the product of the group matrices."""
        return product(self.a_groups, self.b_groups.transposed())[:2]

    def shared_group_links(self) -> np.ndarray:
        """Per token of ``a``, the links that :meth:`shared_groups` would list."""
        return product_terms(self.a_groups, self.b_groups.transposed())

    def listed_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, group by group and those of ``a`` first: ids, and kinds.

        The kind is 0 for a token that another one of the same side follows, 1
        for the last of ``a`` and 2 for the last of ``b`` in a group, plus 3 for ``b``.
        """
        a_group, b_group = self.a_groups.columns, self.b_groups.columns
        a_before = np.cumsum(np.bincount(a_group, minlength=len(self.cuts)))
        b_before = np.concatenate(([0], np.cumsum(np.bincount(b_group, minlength=len(self.cuts)))))
        ids = np.empty(len(a_group) + len(b_group), dtype=np.int64)
        kinds = np.zeros_like(ids)
        at_a = np.arange(len(a_group)) + b_before[a_group]
        at_b = np.arange(len(b_group)) + a_before[b_group]
        ids[at_a], ids[at_b] = self.a.ids, self.b.ids
        kinds[at_a] = np.isin(self.a.ends, self.cuts, assume_unique=True)
        kinds[at_b] = 2 * np.isin(self.b.ends, self.cuts, assume_unique=True)
        return ids, kinds


class ByteTokens:
    """Encodes with a byte-level BPE vocabulary; special strings are plain text.

    Such tokens always spell the text as it was.
    """

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        if content["model"]["type"] != "BPE" or content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies without a normaliser are supported")
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {t["content"] for t in content["added_tokens"]}
        spelling = {i: bytes(map(value.__getitem__, t)) for t, i in content["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=WORD_PATTERN, mergeable_ranks={s: i for i, s in spelling.items()}, special_tokens={}
        )
        self.spelling = [spelling.get(i, b"") for i in range(max(spelling) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t) for t in texts]


class PieceTokens:
    """Encodes with a SentencePiece model that puts a space before every text.

    Texts that the pieces do not spell as they were have none.
    """

    def __init__(self, definition: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(definition)
        if not proto.normalizer_spec.add_dummy_prefix:
            raise ValueError("the model must put a space before a text")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        is_byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.spelling = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == is_byte else p.piece.replace("▁", " ").encode()
            for p in proto.pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        spell = self.spelling.__getitem__
        return [
            ids if b"".join(map(spell, ids)) == b" " + text.encode("utf-8", "replace") else []
            for text, ids in zip(texts, self.processor.encode(texts, num_threads=1))
        ]


_PAIRS: dict[int, tuple[ByteTokens, PieceTokens]] = {}


def encoders(vocabulary: bytes, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """The worker's encoders, kept between tasks."""
    key = zlib.crc32(vocabulary, zlib.crc32(model))
    if key not in _PAIRS:
        _PAIRS[key] = ByteTokens(vocabulary), PieceTokens(model)
    return _PAIRS[key]


class Aligner:
    """Aligns texts, many at a time."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.a, self.b = encoders(vocabulary, model)
        self.lengths = [np.fromiter(map(len, e.spelling), dtype=np.int64) for e in (self.a, self.b)]
        self.pieces = len(self.b.spelling)
        # Every id as text and what follows it in a list of groups.
        ids = range(max(len(self.a.spelling), self.pieces))
        self.numerals = np.array([f"{i}{after}" for after in ",|;" for i in ids], dtype=object)

    def align(self, texts: list[str]) -> tuple[Alignment, np.ndarray, np.ndarray, np.ndarray]:
        """The alignment of all texts one after the other, and where each text
        ends in it: as a byte offset, as a number of tokens of a, and of b."""
        filled = [t for t in texts if t]
        found = zip(self.a.encode(filled), self.b.encode(filled))
        nothing = np.zeros(0, dtype=np.int64), []
        pairs = [next(found) if t else nothing for t in texts]
        a_ids, b_ids = zip(nothing, *((a, b) if b else nothing for a, b in pairs))
        ids = np.concatenate(a_ids).astype(np.int64), np.array(list(chain.from_iterable(b_ids)), dtype=np.int64)
        sides = [TokenLists(i, np.cumsum(lengths[i])) for i, lengths in zip(ids, self.lengths)]
        ends = [np.cumsum(list(map(len, side[1:])), dtype=np.int64) for side in (a_ids, b_ids)]
        sizes = np.concatenate(([0], sides[0].ends))[ends[0]]
        return Alignment(*sides), sizes, *ends

    def rows(self, texts: list[str]) -> pd.DataFrame:
        """What :func:`aligned_tokens` returns for these texts."""
        found, sizes, a_ends, b_ends = self.align(texts)
        i, j, _ = found.overlaps()
        together = found.a.ends[i] == found.b.ends[j]
        pairs = found.a.ids[i[together]] * self.pieces + found.b.ids[j[together]]
        links = np.searchsorted(found.a.ends[i[together]], sizes, side="right")
        groups = np.searchsorted(found.cuts, sizes, side="right")
        shared = np.concatenate(([0], np.cumsum(found.shared_group_links())))[a_ends]
        ids, kinds = found.listed_groups()
        spelled = self.numerals[ids + kinds * (len(self.numerals) // 3)].tolist()
        listed, start = [], 0
        for end in (a_ends + b_ends).tolist():
            listed.append("".join(spelled[start:end])[:-1])
            start = end
        each = lambda totals: np.diff(totals, prepend=0)
        return pd.DataFrame(
            {
                "n_a": each(a_ends),
                "n_b": each(b_ends),
                "n_groups": each(groups),
                "n_overlaps": each(np.searchsorted(found.a.ends[i], sizes, side="right")),
                "n_shared": each(shared),
                "links": pd.Series(np.split(pairs, links[:-1]), dtype=object),
                "groups": listed,
            }
        )


def aligned_tokens(text: Column, vocabulary: str, model: str, digest: bool = False) -> Column:
    """Align the tokens of ``text`` under a byte-level vocabulary (a) and a SentencePiece model (b).

    Returns a struct of

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups;
    * ``n_overlaps``, ``n_shared``: pairs of tokens that overlap, that share a group;
    * ``links``: for each pair whose tokens end together, a's id times the
      number of pieces of the model, plus b's id;
    * ``groups``: ids group by group, such as ``a1,a2|b1;a3|b2,b3``; with
      ``digest`` the SHA-256 of this text.

    Null and empty texts, and those that one of the two does not spell as
    written, have no tokens: zeros, no links and an empty text.
    """
    with open(vocabulary, "rb") as file, open(model, "rb") as other:
        definitions = file.read(), other.read()

    @pandas_udf(
        "n_a long, n_b long, n_groups long, n_overlaps long, n_shared long, links array<long>, groups string"
    )
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*definitions)
        for texts in batches:
            # Each portion goes back on its own: links take more room than the text.
            for portion in in_portions(texts):
                rows = aligner.rows(portion)
                if digest:
                    rows["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in rows["groups"]]
                yield rows

    return align(text)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``aligned``: link, links.

    Of two tokens that end together one ends with the other, so the rows are
    at most as many as the entries of both vocabularies have bytes.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("links"))


def link_support(links: Column, counts: DataFrame, pieces: int) -> Column:
    """Sum the corpus-wide counts of ``links``, and count those that no other
    link of the same piece outnumbers: a struct of n_best and count_sum."""
    table = counts.orderBy("link").toPandas()  # bounded by the vocabularies
    codes, support = (table[c].to_numpy(dtype=np.int64) for c in ("link", "links"))
    most = np.zeros(pieces, dtype=np.int64)
    np.maximum.at(most, codes % pieces, support)
    shared = counts.sparkSession.sparkContext.broadcast((codes, support, support == most[codes % pieces]))

    @pandas_udf("n_best long, count_sum long")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes, support, best = shared.value
        for rows in batches:
            places = [np.searchsorted(codes, r) for r in rows]
            yield pd.DataFrame(
                {
                    "n_best": np.array([best[p].sum() for p in places], dtype=np.int64),
                    "count_sum": np.array([support[p].sum() for p in places], dtype=np.int64),
                }
            )

    return look_up(links)


def document_alignments(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None, model: str | None = None
) -> DataFrame:
    """Align both vocabularies' tokens of every stored document.

    Per document: its tokens, groups and links, how many links are the most
    frequent of their piece in the corpus (n_best), the sum of the links'
    corpus-wide counts (count_sum), and a digest of the groups.
    """
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    model = model or tokenizer_file("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model)).get_piece_size()
    documents = read_table(spark, tables_dir, "documents")
    aligned = stored(
        documents.select("doc_id", aligned_tokens(F.col("text"), vocabulary, model, digest=True).alias("s")).select(
            "doc_id", "s.*"
        ),
        "alignments",
    )
    support = link_support(F.col("links"), link_counts(aligned), pieces)
    return aligned.withColumn("support", support).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.size("links").cast("long").alias("n_links"),
        "support.*",
        F.col("groups").alias("groups_sha256"),
        "n_overlaps",
        "n_shared",
    )
