"""Hard negatives: rows of other labels that score nearly as high as a positive.

Anchors search all rows for inner products above a threshold. A block of rows
is an inverted index: a list of rows and values for each dimension. It leaves
out the last dimensions of a row where the norm of what is left out is too
small to reach the threshold on its own. Partial scores add up over the lists,
rows whose remaining norms cannot lift them over the threshold are dropped, and
the rest are scored exactly. Thresholds start high and are lowered only until
every window of scores holds enough rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellnet.llm.documents import stored

#: Anchors that are sent to all tasks at a time.
ANCHORS_AT_A_TIME = 16_384
#: Anchors and rows that are multiplied at a time; bounds a task's memory.
ANCHOR_BLOCK, ROW_BLOCK = 256, 8_192
#: Dimensions whose lists are read together.
LISTS_AT_A_TIME = 16
#: The first threshold, and by how much each further one is lower, as shares of the highest possible score.
FIRST_THRESHOLD, STEP = 0.75, 0.25

VECTORS = ["id", "label", "vector"]


class BlockIndex:
    """Inverted lists of a block of rows, for thresholds of at least ``reach`` times an anchor's norm."""

    def __init__(self, vectors: np.ndarray, reach: float):
        squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
        tails = np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))  # norm from a dimension on
        listed = (tails[:, :-1] >= reach).sum(axis=1)
        # Rows with more listed dimensions come first: each list is then a run from the start.
        self.order = np.argsort(-listed, kind="stable")
        self.listed = listed[self.order]
        vectors = vectors[self.order]
        inside = np.arange(vectors.shape[1]) < self.listed[:, None]
        self.lists, self.rest = np.where(inside, vectors, 0.0), np.where(inside, 0.0, vectors)
        self.rest_norm = tails[self.order, self.listed] * (1 + 1e-9)

    def search(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (anchor, row, score) with a score of at least the anchor's threshold."""
        partial = np.zeros((len(anchors), len(self.lists)))
        for first in range(0, anchors.shape[1], LISTS_AT_A_TIME):
            rows = np.searchsorted(-self.listed, -first)
            some = slice(first, first + LISTS_AT_A_TIME)
            partial[:, :rows] += anchors[:, some] @ self.lists[:rows, some].T
        squares = np.cumsum(anchors[:, ::-1] ** 2, axis=1)[:, ::-1]
        tails = np.sqrt(np.hstack([squares, np.zeros((len(anchors), 1))]))
        most = partial + tails[:, self.listed] * self.rest_norm
        # Scores are whole numbers: half a unit covers the rounding of the norms.
        anchor, row = np.nonzero(most > thresholds[:, None] - 0.5)
        score = partial[anchor, row] + np.einsum("ij,ij->i", anchors[anchor], self.rest[row])
        enough = score >= thresholds[anchor]
        return anchor[enough], self.order[row[enough]], score[enough]


class Windows:
    """The best rows found so far in each anchor's windows of scores.

    ``low`` and ``high`` (anchors x windows) bound the scores, both included.
    ``same_label`` says whether rows must have the anchor's label or another.
    Higher scores are better, then smaller ids.
    """

    def __init__(self, ids, labels, vectors, low, high, same_label: bool, most: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.same_label, self.most = low, high, same_label, most
        self.scores = np.full((*low.shape, most), -np.inf)
        self.found = np.full((*low.shape, most), np.iinfo(np.int64).max)
        self.norms = np.sqrt((vectors**2).sum(axis=1))

    def least(self, some: np.ndarray) -> np.ndarray:
        """The lowest score that can still enter each window."""
        return np.maximum(self.low[some], self.scores[some, :, -1])

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search a block of rows, lowering the thresholds until the windows are full."""
        norm = np.sqrt((vectors**2).sum(axis=1)).max(initial=0.0)
        for first in range(0, len(self.ids), ANCHOR_BLOCK):
            some = np.arange(first, min(first + ANCHOR_BLOCK, len(self.ids)))
            some = some[(self.low[some] <= self.high[some]).any(axis=1)]
            highest = np.minimum(self.norms[some] * norm, self.high[some].max(axis=1, initial=-np.inf))
            share = FIRST_THRESHOLD
            while len(some):
                least = self.least(some).min(axis=1)
                last = share < -1  # below the lowest possible score
                thresholds = np.maximum(least, -np.inf if last else np.floor(share * highest))
                reach = np.min(thresholds / np.maximum(self.norms[some], 1e-9))
                anchor, row, score = BlockIndex(vectors, reach).search(self.vectors[some], thresholds)
                self.keep(some[anchor], ids[row], labels[row], score)
                # Done where nothing below the threshold can enter a window any more.
                open_ = (self.least(some) < thresholds[:, None]) & (self.low[some] <= self.high[some])
                more = open_.any(axis=1) & (not last)
                some, highest = some[more], highest[more]
                share -= STEP

    def keep(self, anchor, ids, labels, score) -> None:
        allowed = ((labels == self.labels[anchor]) == self.same_label) & (ids != self.ids[anchor])
        anchor, ids, score = anchor[allowed], ids[allowed], score[allowed]
        for window in range(self.low.shape[1]):
            fits = (score >= self.low[anchor, window]) & (score <= self.high[anchor, window])
            touched = np.unique(anchor[fits])
            if not len(touched):
                continue
            # Rows kept from earlier searches compete again; a row found twice counts once.
            rows = np.concatenate([anchor[fits], np.repeat(touched, self.most)])
            names = np.concatenate([ids[fits], self.found[touched, window].ravel()])
            values = np.concatenate([score[fits], self.scores[touched, window].ravel()])
            order = np.lexsort((names, -values, rows))
            rows, names, values = rows[order], names[order], values[order]
            new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (names[1:] != names[:-1])))
            rows, names, values = rows[new], names[new], values[new]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            best = place < self.most
            self.scores[touched, window], self.found[touched, window] = -np.inf, np.iinfo(np.int64).max
            self.scores[rows[best], window, place[best]] = values[best]
            self.found[rows[best], window, place[best]] = names[best]

    def rows(self) -> pd.DataFrame:
        anchor, window, place = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame(
            {
                "anchor_id": self.ids[anchor],
                "window": window.astype(np.int32),
                "id": self.found[anchor, window, place],
                "score": self.scores[anchor, window, place].astype(np.int64),
            }
        )


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_in_windows(
    rows: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool, most: int
) -> DataFrame:
    """The ``most`` best rows in every window of every anchor: anchor_id, window, place (from 1), id, score.

    Each task searches its own rows and returns at most ``most`` of them per window.
    """
    width = int(rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    parts = anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"], width), low, high
    shared = rows.sparkSession.sparkContext.broadcast(parts)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(*shared.value, same_label, most)
        for batch in batches:
            for first in range(0, len(batch), ROW_BLOCK):
                block = batch.iloc[first : first + ROW_BLOCK]
                windows.add(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"], width))
        yield windows.rows()

    found = rows.select(*VECTORS).mapInPandas(search, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    anchors_at_a_time: int = ANCHORS_AT_A_TIME,
) -> DataFrame:
    """Mine hard negatives for the rows that the SQL condition ``is_anchor`` selects.

    ``rows`` has id, label and vector (an array of whole numbers). The
    positives of an anchor are the best other rows of its label; the hard
    negatives of a positive are the best rows of other labels whose score is
    within ``window`` percent of the positive's. Ties go to smaller ids. A
    positive with a negative score has none.

    Rows with a null id, label or vector take no part; of rows that share an id
    the smallest by label and vector does. Short vectors end in zeros. Scores
    are exact as long as vectors' norms multiply to less than 2**53. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    rows = rows.select(*VECTORS).where("id is not null and label is not null and vector is not null")
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    rows = stored(rows.repartition("id"), "vectors")
    anchors = rows.where(is_anchor)
    portions = -(-anchors.count() // anchors_at_a_time)
    found = [
        negatives_of(rows, anchors.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == p), positives, negatives, window)
        for p in range(portions)
    ]
    empty = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    return reduce(DataFrame.unionByName, found, empty)


def negatives_of(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of a bounded number of anchors."""
    some = anchors.toPandas()
    everything = np.full((len(some), 1), np.inf)
    best = stored(best_in_windows(rows, some, -everything, everything, True, positives), "positives")
    found = best.select("anchor_id", "place", "score").toPandas()
    low, high = np.full((len(some), positives), np.inf), np.full((len(some), positives), -np.inf)
    at = pd.Index(some["id"]).get_indexer(found["anchor_id"]), found["place"].to_numpy() - 1
    scores = found["score"].to_numpy(dtype=np.int64)
    low[at], high[at] = -(-scores * window[0] // 100), scores * window[1] // 100
    mined = best_in_windows(rows, some, low, high, False, negatives)
    pairs = best.select("anchor_id", F.col("id").alias("positive_id"), (F.col("place") - 1).alias("window"), F.col("score").alias("positive_score"))
    return stored(
        mined.join(pairs, ["anchor_id", "window"]).select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ),
        "negatives",
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth row of ``embeddings`` (vec_id, label, embedding).

    Components are scaled to whole numbers (256 to a unit), so that scores do
    not depend on the order of additions. Rows with a null or non-finite
    component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite)
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), "label", vector.alias("vector")), "id % 50 = 0")
