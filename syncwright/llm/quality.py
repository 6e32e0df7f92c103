"""A quality score for documents from their statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.  A ridge
regression on them is fitted from normal equations that Spark sums over the partitions,
and isotonic regression turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from syncwright.llm.tables import read_table, stored
from syncwright.llm.wordhash import SHINGLE_WORDS, gram_hashes, text_bytes, text_slices, word_hashes

#: Labelled documents that the model is fitted on, about.
TRAIN_ROWS = 20_000
FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000

_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!?", ".,;:", "\n", "\"'()[]{}-_/\\@=+~^`"]
_CLASS_OF = np.zeros(256, np.int64)
for _number, _bytes in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_bytes.encode())] = _number
_CLASS_OF[128:] = len(_CLASSES) + 1
STATISTICS = len(_CLASSES) + 1 + 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of bytes, counts, word lengths and repetition."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    kinds = len(_CLASSES) + 2
    row = np.repeat(np.arange(len(texts)), size)
    share = np.bincount(row * kinds + _CLASS_OF[data], minlength=len(texts) * kinds).reshape(-1, kinds)[:, 1:]
    words, starts, first, last = word_hashes(texts, places=True)
    number = np.diff(starts)
    grams = gram_hashes(words, SHINGLE_WORDS)
    length = np.concatenate([[0], np.cumsum(last - first)])
    distinct = np.array([
        (len(np.unique(words[a:b])), len(np.unique(grams[a : max(a, b - SHINGLE_WORDS + 1)])))
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]).reshape(-1, 2)
    some = np.maximum(number, 1)
    return np.column_stack([
        np.sqrt(share / np.maximum(size, 1)[:, None]), np.log1p(number), np.log1p(size),
        (length[starts[1:]] - length[starts[:-1]]) / some, distinct[:, 0] / some,
        distinct[:, 1] / np.maximum(number - SHINGLE_WORDS + 1, 1)])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the random features, and the calibration as steps from score to probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return random_features((stats - self.mean) / self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.edges, self.levels), 0, 1)


def random_features(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.default_rng(6)
    turn = random.normal(size=(STATISTICS, FEATURES)) / WIDTH
    waves = np.cos(np.clip(stats, -8, 8) @ turn + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(stats))])


def isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising levels closest to the labels, for scores in rising order."""
    blocks: list[list[float]] = []  # sum of labels, weight, first score, last score
    for s, y, w in zip(score.tolist(), label.tolist(), weight.tolist(), strict=True):
        blocks.append([y * w, w, s, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, held, _, last = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += held
            blocks[-1][3] = last
    edges = [x for b in blocks for x in b[2:]]
    return np.array(edges), np.repeat([b[0] / b[1] for b in blocks], 2)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole):
            yield pa.record_batch({
                "label": batch["label"], "fold": batch["fold"],
                "stats": pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))})


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().reshape(-1, STATISTICS)


def _normal_sums(mean: np.ndarray, scale: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = random_features((_matrix(batch) - mean) / scale)
            total += waves.T @ np.column_stack([waves, batch["label"].to_numpy()])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})
    return add


def fit(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit the model on texts labelled 0 or 1; rows without a label are left out.

    A fifth of the texts only calibrates.  Without any labels every score is 0.5.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("label")).where("label is not null")
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)).cast("int"))
    sample = stored(rows.mapInArrow(_sampled, "label double, fold int, stats array<double>"), "statistics")
    parts = [f(F.col("stats")[k]).alias(f"{f.__name__}{k}") for f in (F.avg, F.stddev_pop) for k in range(STATISTICS)]
    moments = np.array(sample.agg(*parts).first(), object)
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    moments = moments.astype(float)
    mean, scale = moments[:STATISTICS], np.maximum(moments[STATISTICS:], 1e-6)
    cells = sample.where("fold > 0").mapInArrow(_normal_sums(mean, scale), "cell long, value double")
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()
    sums = cells["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    ridge = np.eye(FEATURES + 1) * max(RIDGE * sums[-1, -2], 1e-6)
    ridge[-1, -1] = 1e-9
    weights = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])
    model = QualityModel(mean, scale, weights, np.array([0.0]), np.array([0.5]))

    @F.arrow_udf(DoubleType())
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(stats.flatten().to_numpy().reshape(-1, STATISTICS)))

    scored = sample.where("fold = 0").select(F.round(raw("stats") * BINS).alias("bin"), "label")
    bins = scored.groupBy("bin").agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if not len(bins):
        return model
    edges, levels = isotonic(bins["bin"].to_numpy() / BINS, bins["label"].to_numpy(), bins["n"].to_numpy())
    return QualityModel(mean, scale, weights, edges, levels)


def quality_of(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The probability that a text would be labelled 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.record_batch({"text": texts}))
        return pa.array(np.concatenate([np.empty(0), *(shared.value.score(statistics(p["text"])) for p in parts)]))

    return score(F.col(text))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out & F.col("quality").isNotNull())
    share = min(1.0, TRAIN_ROWS / max(1, labels.count()))
    # The sample has about TRAIN_ROWS rows at any size, so it may be sent to every task.
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    model = fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
