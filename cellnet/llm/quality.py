"""Quality classification by votes of the nearest labelled texts.

A text is described by the shapes of its words, by pairs of neighbouring
shapes and by immediate repetitions. A truncated singular value decomposition
of labelled texts maps these terms to a latent space. Every text is compared
with all labelled vectors, and the closest ones vote, weighted by similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

from cellnet.llm.documents import held_out, read_table, whole_text

#: Labelled texts per class that the model may hold.
TEXTS_PER_CLASS = 1500
SHAPES, PAIRS, DIMENSIONS, NEIGHBOURS = 256, 768, 32, 15
TERMS = SHAPES + PAIRS + 1
#: Texts compared with the labelled vectors at a time.
BLOCK = 512
REMEMBERED_WORDS = 500_000
ACCEPTED_SCORE = 0.7


class WordShapes(dict):
    """Hashed shape by word: letters by case, digits, and other characters as they are."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        shape = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word)
        shape = re.sub(r"(.)\1+", r"\1\1", re.sub(r"\d", "9", shape))
        self[word] = code = zlib.crc32(shape.encode("utf-8", "replace")) % SHAPES
        return code


_SHAPES = WordShapes()


def term_vector(text: str) -> np.ndarray:
    """Square roots of term shares: of unit length, or zero for a text without words."""
    words = text.split()
    if not words:
        return np.zeros(TERMS, dtype=np.float32)
    codes = np.fromiter(map(_SHAPES.__getitem__, words), dtype=np.int64, count=len(words))
    pairs = (codes[:-1] * 31 + codes[1:]) % PAIRS + SHAPES
    counts = np.bincount(np.concatenate([codes, pairs]), minlength=TERMS).astype(np.float32)
    counts[-1] = sum(map(eq, words, words[1:]))
    return np.sqrt(counts / counts.sum())


@dataclass(frozen=True)
class QualityModel:
    """Map to the latent space, and the labelled vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts; 0 for texts without words."""
        if not len(self.labels):
            return np.zeros(len(terms))
        cosines = self.place(terms) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 8 + 1e-12
        votes = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(terms.any(axis=1), votes.astype(np.float64), 0.0).clip(0, 1)


@pandas_udf(ArrayType(FloatType()))
def term_vectors(texts: pd.Series) -> pd.Series:
    return pd.Series([term_vector(t or "") for t in texts], dtype=object)


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most TEXTS_PER_CLASS labelled documents of each class, chosen by a hash.

    ``labels`` has doc_id and quality; other qualities than 0 and 1, and
    documents labelled both ways, are left out. Without labels every text
    scores 0.
    """
    clean = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .select("doc_id", "quality")
    )
    order = F.xxhash64(F.col("doc_id").cast("string"))
    sample = clean.where("quality = 0").orderBy(order).limit(TEXTS_PER_CLASS).union(
        clean.where("quality = 1").orderBy(order).limit(TEXTS_PER_CLASS)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", term_vectors(whole_text()).alias("terms"))
        .groupBy("doc_id", "quality")
        .agg(F.max("terms").alias("terms"))
        .orderBy("doc_id")
        .collect()
    )
    terms = np.array([r["terms"] for r in rows], dtype=np.float32).reshape(-1, TERMS)
    answers = np.array([r["quality"] for r in rows], dtype=np.float32)
    if not len(rows):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), answers)
    _, _, axes = np.linalg.svd(terms, full_matrices=False)
    model = QualityModel(axes[:DIMENSIONS].T.astype(np.float32), terms, answers)
    return QualityModel(model.projection, model.place(terms), answers)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Likelihood, from 0 to 1, that ``text`` is of good quality; 0 for null and blank texts."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [
                model.score(np.stack([term_vector(t or "") for t in texts.iloc[i : i + BLOCK]]))
                for i in range(0, len(texts), BLOCK)
            ]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of the held-out fold are not learned from."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = fit_quality(documents, labels)
    return documents.select(
        "doc_id", held_out().alias("held_out"), quality_score(whole_text(), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))
