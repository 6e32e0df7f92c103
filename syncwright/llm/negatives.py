"""Hard negatives for contrastive training, by threshold joins over an inverted index.

A hard negative scores close to an anchor's positive, but below it.  Each positive opens a
window of scores, and the best rows of other labels in that window are wanted.  The join
starts at a high threshold and lowers it for anchors whose windows are not full.

For a given threshold, the index of a shard leaves out each row's last dimensions, as long
as their norm alone cannot reach it.  Scores are first summed over the index.  Pairs that
the omitted part cannot lift to the threshold are dropped; the others are completed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.tables import stored
from syncwright.llm.vectors import best, in_shards, matrix, padded, usable

#: Where thresholds lie between the lowest and the highest score that an anchor's windows allow.
THRESHOLDS = (0.3, 0.0)
#: Anchors and rows that are compared at a time, and dimensions summed at a time.
ANCHORS, ROWS, SLAB = 64, 8192, 8


def whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Components as integers, so that scores are exact and ties are real."""
    return np.floor(scale * vectors)


class InvertedIndex:
    """The dimensions of up to ROWS rows that a pair needs to score `least` times the anchor's norm."""

    def __init__(self, vectors: np.ndarray, least: float) -> None:
        rest = np.sqrt(np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1])
        length = (rest >= least).sum(axis=1)
        self.order = np.argsort(-length, kind="stable")
        length = length[self.order]
        omitted = np.arange(vectors.shape[1]) >= length[:, None]
        vectors = vectors[self.order]
        self.first_omitted = int(length.min(initial=vectors.shape[1]))
        self.tail = np.where(omitted, vectors, 0.0)[:, self.first_omitted :]
        self.tail_norm = np.sqrt((self.tail**2).sum(axis=1))
        # The longest rows come first: the postings of a slab are a prefix of the rows.
        head = np.where(omitted, 0.0, vectors)
        self.postings = [(k, head[: int((length > k).sum()), k : k + SLAB]) for k in range(0, vectors.shape[1], SLAB)]

    def join(self, anchors: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of an anchor and a row that score the anchor's threshold or more."""
        partial = np.zeros((len(anchors), len(self.order)))
        for k, values in self.postings:
            partial[:, : len(values)] += anchors[:, k : k + SLAB] @ values.T
        norm = np.sqrt((anchors**2).sum(axis=1))
        anchor, row = np.nonzero(partial + norm[:, None] * self.tail_norm * (1 + 1e-9) >= threshold[:, None])
        score = partial[anchor, row] + np.einsum("ij,ij->i", anchors[anchor, self.first_omitted :], self.tail[row])
        good = score >= threshold[anchor]
        return anchor[good], self.order[row[good]], score[good]


def _search(scale: float, least: float, share: float, longest: float, same_label: bool, most: int):
    def index(rows: pa.Table):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = whole(matrix(rows["vector"].combine_chunks()), scale)
        # Heavy dimensions first, so that little is left for the last ones.
        dimensions = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        vectors = vectors[:, dimensions]
        parts = [InvertedIndex(vectors[k : k + ROWS], least) for k in range(0, len(ids), ROWS)]

        def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(batch), ANCHORS):
                asks = batch.slice(start, ANCHORS)
                own, label = asks["id"].to_numpy(), asks["label"].to_numpy()
                anchors = whole(matrix(asks["vector"]), scale)[:, dimensions]
                low, high = padded(asks["low"], np.inf), padded(asks["high"], -np.inf)
                threshold = thresholds(low, high, np.sqrt((anchors**2).sum(axis=1)) * longest, share)
                kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
                for k, part in enumerate(parts):
                    anchor, row, score = part.join(anchors, threshold)
                    row += k * ROWS
                    good = ((labels[row] == label[anchor]) == same_label) & (ids[row] != own[anchor])
                    anchor, row, score = anchor[good], row[good], score[good]
                    for window in range(low.shape[1]):
                        inside = (low[anchor, window] <= score) & (score <= high[anchor, window])
                        found = anchor[inside] * low.shape[1] + window, ids[row[inside]], score[inside]
                        kept = [np.concatenate(both) for both in zip(kept, found, strict=True)]
                    first = best(kept[0], kept[2], kept[1], most)
                    kept = [x[first] for x in kept]
                anchor, window = np.divmod(kept[0], low.shape[1])
                yield pa.record_batch({"query": own[anchor], "window": window.astype(np.int32), "id": kept[1], "score": kept[2]})
        return find
    return index


def thresholds(low: np.ndarray, high: np.ndarray, highest: np.ndarray, share: float) -> np.ndarray:
    """Each anchor's threshold: that share of the way up from its lowest window to its highest score."""
    floor = low.min(axis=1)
    return floor + share * (np.minimum(high.max(axis=1), highest) - floor)


def best_in_windows(anchors: DataFrame, rows: DataFrame, facts: dict, same_label: bool, most: int, scale: float) -> DataFrame:
    """The `most` best rows in every window of every anchor, of the anchor's label or of others.

    A window that is full at some threshold stays as it is at lower ones, so an anchor is
    done when all its windows are full, or at the last threshold.
    """
    done = []
    for share in THRESHOLDS:
        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2))))
        floor = F.array_min("low")
        least = floor + share * (F.least(F.array_max("high"), norm * facts["longest"]) - floor)
        bound = anchors.agg(F.min(F.try_divide(least, norm))).first()[0]
        search = _search(scale, max(0.0, bound or 0.0) * (1 - 1e-9), share, facts["longest"], same_label, most)
        found = stored(in_shards(rows, anchors, facts["total"], facts["length"] or 0, most, search), "in-windows")
        if share == THRESHOLDS[-1]:
            break
        full = found.groupBy("query", "window").count().where(F.col("count") >= most).groupBy("query").agg(F.count("*").alias("full"))
        state = anchors.join(full, anchors["id"] == full["query"], "left")
        finished = F.coalesce(F.col("full") == F.size("low"), F.lit(False))
        done.append(found.join(state.where(finished).select(F.col("id").alias("query")), "query", "left_semi"))
        anchors = stored(state.where(~finished).select(anchors.columns), "open-anchors")
        if anchors.isEmpty():
            return reduce(DataFrame.unionByName, done)
    return reduce(DataFrame.unionByName, [*done, found])


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: float = 256.0, row_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other
    labels that score within `percent` of that positive: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Scores are inner products of the vectors' components times `scale`, rounded down.  Ties
    go to the smaller id.  A positive below 0 has no negatives.  Left out are rows without a
    label and the vectors that `usable` leaves out.
    """
    columns = [F.col(row_id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")]
    every = stored(usable(rows.where(F.col(label).isNotNull()), row_id, vector).select(columns), "labelled-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2)))
    facts = every.agg(F.count("*").alias("total"), F.max(F.size("vector")).alias("length"),
                      F.coalesce(F.max(F.sqrt(square)), F.lit(0.0)).alias("longest")).first().asDict()
    asked = stored(usable(anchors.where(F.col(label).isNotNull()), row_id, vector)
                   .where(F.size(vector) == (facts["length"] or 0)).select(
                       *columns, F.array(F.lit(0.0)).alias("low"), F.array(F.lit(float("inf"))).alias("high")), "anchors")
    found = best_in_windows(asked, every, facts, True, positives, scale)
    # Positives in order of rank, each with the bounds of its window as whole scores.
    ranked = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    chosen = stored(found.groupBy("query").agg(ranked.alias("positives")), "positives")
    low = F.transform("positives", lambda p: F.ceil(p["score"] * percent[0] / 100).cast("double"))
    high = F.transform("positives", lambda p: F.floor(p["score"] * percent[1] / 100).cast("double"))
    windows = asked.drop("low", "high").join(chosen, asked["id"] == chosen["query"]).select("id", "vector", "label", low.alias("low"), high.alias("high"))
    found = best_in_windows(stored(windows, "windows"), every, facts, False, negatives, scale)
    positive = F.col("positives")[F.col("window")]
    return found.join(chosen, "query").select(
        F.col("query").alias("anchor_id"), positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), positive["score"].cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
