"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into 128 signs.  Codes are split into 16
parts, each with an index of its own.  Two codes within a Hamming radius must be near in at
least one part, so looking up the parts finds every code within the radius; the vectors of
those are then compared in full.  Every query has the radius at which its neighbours in the
sample lie, as those in the whole table are no farther.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from syncwright.llm.tables import read_table, stored
from syncwright.llm.vectors import best, in_shards, matrix, usable

BITS = 128
PARTS = BITS // 8
#: Vectors that the rotation is learned from and the radii are taken from, about.
SAMPLE_ROWS = 8192
ROTATION_ROUNDS = 30
#: Codes at an angle differ in a binomial number of bits; radii go so many deviations beyond its mean.
RADIUS_MARGIN = 1.5
#: Queries and rows that are compared at a time.
QUERIES, ROWS = 128, 8192

_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Codes:
    """Signs of rotated vectors.

    Vectors get one more component that makes them all as long as the longest, and queries
    a zero there.  The nearest by angle then is the one with the largest inner product.
    """

    rotations: np.ndarray
    longest: float

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of 16 bytes."""
        missing = np.zeros(len(vectors)) if query else np.sqrt(np.clip(self.longest**2 - (vectors**2).sum(axis=1), 0, None))
        return np.packbits(np.column_stack([vectors, missing]) @ self.rotations > 0, axis=1)

    def radius(self, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Bits within which rows lie that score `least` or more with these queries."""
        length = np.sqrt((vectors**2).sum(axis=1)) * self.longest
        share = np.arccos(np.clip(least / np.maximum(length, 1e-300), -1, 1)) / np.pi
        radius = BITS * share + RADIUS_MARGIN * np.sqrt(BITS * share * (1 - share))
        return np.where(np.isfinite(least), np.ceil(radius), BITS).astype(np.int64)


def learn(sample: np.ndarray, longest: float) -> Codes:
    """Rotations whose signs lose little of the sample: turn it, take signs, fit the turn to them."""
    rng = np.random.default_rng(0)
    vectors = np.column_stack([sample, np.sqrt(np.clip(longest**2 - (sample**2).sum(axis=1), 0, None))])
    width = vectors.shape[1]
    rotations = []
    for _ in range(-(-BITS // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(ROTATION_ROUNDS if len(sample) else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turn > 0, 1.0, -1.0))
            turn = left @ right
        rotations.append(turn)
    return Codes(np.concatenate(rotations, axis=1)[:, :BITS], longest)


class PartIndex:
    """Codes of up to ROWS rows, found by any of their parts."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.words = np.ascontiguousarray(codes).view(np.uint64)
        self._near: dict[tuple[int, int], np.ndarray] = {}

    def near(self, part: int, radius: int) -> np.ndarray:
        """For each value of the part, a bit per row whose part is within the radius."""
        if (part, radius) not in self._near:
            self._near[part, radius] = np.packbits(_APART[:, self.codes[:, part]] <= radius, axis=1)
        return self._near[part, radius]

    def within(self, codes: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a row whose codes differ in at most the query's radius.

        If every part differed in more bits than it is searched for, the codes would differ
        in more than the radius, as those limits plus one each add up to the radius plus one.
        """
        found = np.zeros((len(codes), -(-len(self.codes) // 8)), np.uint8)
        share, more = np.divmod(radius + 1, PARTS)
        for part in range(PARTS):
            limit = share - 1 + (part < more)
            for near in np.unique(limit[limit >= 0]).tolist():
                asks = np.flatnonzero(limit == near)
                found[asks] |= self.near(part, near)[codes[asks, part]]
        query, row = np.nonzero(np.unpackbits(found, axis=1, count=len(self.codes)))
        words = np.ascontiguousarray(codes).view(np.uint64)
        apart = sum(np.bitwise_count(words[query, k] ^ self.words[row, k]) for k in range(BITS // 64))
        right = apart <= radius[query]
        return query[right], row[right]


def _search(shared, most: int):
    def index(rows: pa.Table):
        codes = shared.value
        ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"].combine_chunks())
        parts = [PartIndex(codes.of(vectors[k : k + ROWS])) for k in range(0, len(ids), ROWS)]

        def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(batch), QUERIES):
                asks = batch.slice(start, QUERIES)
                own, wanted = asks["id"].to_numpy(), matrix(asks["vector"])
                least = asks["low"].flatten().to_numpy()
                asked, radius = codes.of(wanted, query=True), codes.radius(wanted, least)
                kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
                for k, part in enumerate(parts):
                    query, row = part.within(asked, radius)
                    row += k * ROWS
                    score = np.einsum("ij,ij->i", wanted[query], vectors[row])
                    good = (ids[row] != own[query]) & (score >= least[query])
                    kept = [np.concatenate(both) for both in zip(kept, (query[good], ids[row[good]], score[good]), strict=True)]
                    first = best(kept[0], kept[2], kept[1], most)
                    kept = [x[first] for x in kept]
                yield pa.record_batch({"query": own[kept[0]], "window": np.zeros(len(kept[0]), np.int32), "id": kept[1], "score": kept[2]})
        return find
    return index


def _least_scores(sample, most: int):
    """Give each query the score of its last wanted neighbour in the sample."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = sample.value
        for batch in (whole.slice(k, QUERIES) for whole in batches for k in range(0, len(whole), QUERIES)):
            score = matrix(batch["vector"]) @ vectors.T
            score[batch["id"].to_numpy()[:, None] == ids] = -np.inf
            least = -np.partition(-score, most - 1, axis=1)[:, most - 1] if len(ids) >= most else np.full(len(batch), -np.inf)
            # Sums in another order can differ in their last digits.
            low = least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))
            bounds = pa.ListArray.from_arrays(np.arange(len(low) + 1, dtype=np.int32), low)
            yield pa.RecordBatch.from_arrays([*batch.columns, bounds], [*batch.schema.names, "low"])
    return bound


def nearest(queries: DataFrame, rows: DataFrame, most: int = 20, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `most` rows with the largest inner product for every query: query_id, rank, vec_id, score.

    Both tables have row_id and vector; a query's own id is no neighbour.  Few neighbours are
    missed, and scores are exact.  Queries that find too few are searched for among all
    codes.  Left out are the vectors that `usable` leaves out, and those of zeros only.
    """
    spark = rows.sparkSession
    every = stored(usable(rows, row_id, vector, zero=False).select(
        F.col(row_id).alias("id"), F.col(vector).alias("vector"), F.lit(None).cast("int").alias("label")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = every.agg(F.count("*").alias("total"), F.max(F.size("vector")).alias("length"), F.max(F.sqrt(square)).alias("longest")).first()
    total, length = facts["total"], facts["length"] or 0
    drawn = every.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(max(1, total))) < SAMPLE_ROWS).toArrow()
    held = drawn["id"].to_numpy(), matrix(drawn["vector"].combine_chunks()) if total else np.zeros((0, 1))
    codes = spark.sparkContext.broadcast(learn(held[1], facts["longest"] or 0.0))
    wanted = usable(queries, row_id, vector, zero=False).where(F.size(vector) == length).select(
        F.col(row_id).alias("id"), F.col(vector).alias("vector"), F.lit(None).cast("int").alias("label"))
    bounded = StructType([*wanted.schema.fields, StructField("low", ArrayType(DoubleType()))])
    asked = stored(wanted.mapInArrow(_least_scores(spark.sparkContext.broadcast(held), most), bounded)
                   .withColumn("high", F.lit(None).cast("array<double>")), "queries")
    found = stored(in_shards(every, asked, total, length, most, _search(codes, most)), "neighbours")
    full = found.groupBy("query").count().where(F.col("count") >= most)
    short = asked.join(full, asked["id"] == full["query"], "left_anti").withColumn("low", F.array(F.lit(float("-inf"))))
    short = stored(short.select(asked.columns), "short-queries")
    parts = [found]
    if not short.isEmpty():
        parts = [found.join(short, found["query"] == short["id"], "left_anti"),
                 in_shards(every, short, total, length, most, _search(codes, most))]
    return reduce(DataFrame.unionByName, parts).select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows.where(F.col("vec_id") % 20 == 0), rows)
