"""SentencePiece BPE encoding through a table of last pieces, and decoding.

For every prefix of a word, greedy merging ends in one particular last piece.
The table of these pieces is filled from left to right: an automaton reports
all pieces that end at a position, and the longest one that merging would keep
apart from the last piece before it is the entry. Reading the table backwards
from the end of the word gives its pieces.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from sentencepiece import sentencepiece_model_pb2

from cellnet.llm.documents import in_portions, read_table, tokenizer_file, whole_text

SPACE = "▁"
#: Words whose pieces a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Pairs of pieces whose compatibility a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 1_000_000


class PieceTable(dict):
    """Ids of the pieces of one space and what follows it, by what follows it."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
            raise ValueError("only BPE models are supported")
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that normalise text are not supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("models with pieces across words are not supported")
        byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.end_id = proto.trainer_spec.eos_id
        self.dummy_space = proto.normalizer_spec.add_dummy_prefix
        self.spelling = [
            p.piece.replace(SPACE, " ") if p.type == kinds.NORMAL else "" for p in proto.pieces
        ]
        for byte, i in byte_ids.items():
            self.spelling[i] = bytes([byte]).decode("utf-8", "surrogateescape")
        self.steps: dict[str, tuple[list, list] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge_steps(piece) is not None:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def merge_steps(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last symbol of a piece grow while it is merged.

        Two lists of (score of a merge, first symbol after it) and (score, last
        symbol after it); None if merging the piece's characters gives others.
        """
        if piece not in self.steps:
            symbols, first, last = list(piece), [], []
            while len(symbols) > 1:
                joined = [a + b for a, b in zip(symbols, symbols[1:])]
                best = max(joined, key=lambda s: self.scores.get(s, float("-inf")))
                if best not in self.scores:
                    break
                at = joined.index(best)
                symbols[at : at + 2] = [best]
                first.append((self.scores[best], symbols[0]))
                last.append((self.scores[best], symbols[-1]))
            self.steps[piece] = (first, last) if len(symbols) == 1 else None
        return self.steps[piece]

    def kept_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends in these two pieces."""
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.never_joined(left, right)
        return known

    def never_joined(self, left: str, right: str) -> bool:
        lefts, rights = self.merge_steps(left)[1], self.merge_steps(right)[0]
        end, start, i, j = left[0] if len(left) == 1 else left[-1], right[0], 0, 0
        while True:
            across = self.scores.get(end + start)
            next_left = lefts[i][0] if i < len(lefts) else None
            next_right = rights[j][0] if j < len(rights) else None
            # The best score merges first; of equal ones, the leftmost.
            if across is not None and (next_left is None or across > next_left) and (
                next_right is None or across >= next_right
            ):
                return False
            if next_left is not None and (next_right is None or next_left >= next_right):
                end, i = lefts[i][1], i + 1
            elif next_right is not None:
                start, j = rights[j][1], j + 1
            else:
                return True

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.encode_word(SPACE + word)
        return found

    def encode_word(self, word: str) -> list[int]:
        last: list[str | None] = [None] * len(word)
        for end, piece in self.automaton.iter(word):
            if last[end] is None:
                before = end - len(piece)
                # A character that no piece spells stays alone, whatever is beside it.
                if before < 0 or last[before] is None or self.kept_apart(last[before], piece):
                    last[end] = piece
        backwards, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece is None:
                backwards.extend(self.byte_ids[b] for b in reversed(word[end].encode("utf-8", "replace")))
                end -= 1
            else:
                backwards.append(self.ids[piece])
                end -= len(piece)
        return backwards[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text and the end id."""
        if text and self.dummy_space:
            text = " " + text
        ids: list[int] = []
        if "  " in text or SPACE in text or not text.startswith(" "):
            for word in self.words.findall(text.replace(" ", SPACE)):
                ids += self[word[1:]] if word[:1] == SPACE != word[1:2] else self.encode_word(word)
        else:
            for word in text[1:].split(" "):
                ids += self[word]
        ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of the ids: bytes are joined to characters, control ids vanish."""
        text = "".join(map(self.spelling.__getitem__, ids))
        if LONE_BYTES.search(text):
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if self.dummy_space and text.startswith(" ") else text


#: Bytes above 127 that are not yet joined to a character.
LONE_BYTES = re.compile("[\udc80-\udcff]")
_TABLES: dict[int, PieceTable] = {}


def piece_table(model: bytes) -> PieceTable:
    """The worker's table for a model, kept between tasks."""
    key = zlib.crc32(model)
    if key not in _TABLES:
        _TABLES[key] = PieceTable(model)
    return _TABLES[key]


def encode_pieces(text: Column, model: str) -> Column:
    """Ids of ``text``, ending with the end id, as an array; null counts as empty."""
    with open(model, "rb") as file:
        definition = file.read()

    @pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(definition)
        for texts in batches:
            yield pd.Series([table.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of arrays of ids; null and empty arrays give an empty text."""
    with open(model, "rb") as file:
        definition = file.read()

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(definition)
        for arrays in batches:
            yield pd.Series(
                ["" if a is None else table.decode(a.tolist()) for a in arrays], dtype=object
            )

    return decode(ids)


def restorable_pieces(text: Column, model: str) -> Column:
    """Ids of ``text``, ending with the end id, and whether they decode to the
    text: a struct of ``ids`` and ``restored``. Null counts as empty.

    Both come from one worker, which holds the vocabulary once.
    """
    with open(model, "rb") as file:
        definition = file.read()

    @pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = piece_table(definition)
        for texts in batches:
            for portion in in_portions(texts):
                ids = [table.encode(t) for t in portion]
                restored = [table.decode(i) == t for i, t in zip(ids, portion)]
                arrays = pd.Series([np.array(i, dtype=np.int32) for i in ids], dtype=object)
                yield pd.DataFrame({"ids": arrays, "restored": restored})

    return encode(text)


def piece_digests(text: Column, model: str) -> Column:
    """What an encoding and decoding of ``text`` gives, as digests.

    A struct of the number of ids, the SHA-256 of the decimal ids joined by
    spaces and the SHA-256 of the text decoded from the ids. The ids and the
    decoded text stay in the task. Null counts as empty.
    """
    with open(model, "rb") as file:
        definition = file.read()

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = piece_table(definition)
        numerals = [str(i) for i in range(len(table.spelling))]
        for texts in batches:
            rows = []
            for text in texts:
                ids = table.encode(text or "")
                listed = " ".join(map(numerals.__getitem__, ids))
                decoded = table.decode(ids)
                rows.append((len(ids), sha256(listed), sha256(decoded)))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; report the ids and the decoded text as digests."""
    documents = read_table(spark, tables_dir, "documents")
    path = model or tokenizer_file("piece_bpe_32k.model")
    return documents.select("doc_id", piece_digests(whole_text(), path).alias("found")).select(
        "doc_id", "found.*"
    )
