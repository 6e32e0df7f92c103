"""Packing tokenised documents into as few fixed-length sequences as possible.

Best fit: the longest pieces come first, and each goes into the smallest gap that holds
it.  Pieces of one length are interchangeable, and so are gaps of one size, so pieces are
range-sorted by length, and the sweeps run over runs: for the next run of pieces, find
the successor among the gap sizes, fill those sequences in order of rank, put the smaller
gaps back, and repeat.  The runs are no more than the sequence has tokens, whatever the
number of documents; each sweep's ranges of ranks are then matched to the rows in place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.tables import read_table, stored
from syncwright.llm.tokens import encoder, gathered
from syncwright.llm.wordhash import text_slices

SEQUENCE = 4096
END = 1


def _pieces(definition, size: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for whole in batches:
            for batch in text_slices(whole):
                ids, starts = encode(batch["text"])
                # Every text's ids with the end token behind them.
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                total = np.diff(starts)
                count = -(-total // size)
                row = np.repeat(np.arange(len(batch)), count)
                piece = gathered(np.arange(int(count.max())), np.zeros(len(count), np.int64), count)
                start = piece * size
                length = np.minimum(size, total[row] - start)
                begin = starts[row] + start
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
                yield pa.record_batch({
                    "id": batch["id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                    "length": length, "ids_crc32": pa.array(crc, pa.int64())})
    return cut


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each length within this partition, which is sorted by length."""
    part = TaskContext.get().partitionId()
    last, seen = None, 0
    for batch in batches:
        length = batch["length"].to_numpy()
        index = np.arange(len(length))
        new = np.ones(len(length), bool)
        new[1:] = length[1:] != length[:-1]
        place = index - np.maximum.accumulate(np.where(new, index, 0))
        if len(length):
            if length[0] == last:
                place[: np.searchsorted(length, last, "right")] += seen
            last, seen = length[-1], int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(place)],
            [*batch.schema.names, "part", "place"])


def sweep(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit placement of counts[length] pieces of each length into sequences of `size`.

    Each row (length, rank, per, sequence, offset) places the pieces of a length from
    `rank` on, until the length's next row: `per` to a sequence, from `sequence` on, the
    first at `offset`.
    """
    placed = []
    gaps: list[int] = []
    free: dict[int, list[tuple[int, int]]] = {}  # gap size: ranges of sequences (first, number)
    opened = 0

    def give_back(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in free:
                insort(gaps, gap)
                free[gap] = []
            free[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(gaps, length)
            if k < len(gaps):
                gap = gaps[k]
                first, number = free[gap].pop()
                if not free[gap]:
                    del free[gap], gaps[k]
            else:
                gap, first, number = size, opened, -(-left // (size // length))
                opened += number
            per = gap // length
            full = min(number, left // per)
            part = left - full * per if full < number else 0
            placed.append((length, rank, per, first, size - gap))
            give_back(gap - per * length, first, full)
            if part:
                give_back(gap - part * length, first + full, 1)
                full += 1
            give_back(gap, first + full, number - full)
            done = min(left, (full - bool(part)) * per + part)
            rank, left = rank + done, left - done
    return placed


def _placed(plan: np.ndarray, bases: dict[tuple[int, int], int]):
    """plan is sorted by length, then rank; bases has each partition's first rank per length."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, part = batch["length"].to_numpy(), batch["part"].to_numpy()
            pairs, which = np.unique(part.astype(np.int64) << 32 | length, return_inverse=True)
            base = np.array([bases[p >> 32, p & 0xFFFFFFFF] for p in pairs.tolist()], np.int64)
            rank = batch["place"].to_numpy() + (base[which] if len(which) else 0)
            row = plan[np.searchsorted(key, (length << 48) + rank, "right") - 1]
            ahead = rank - row[:, 1]
            kept = [batch[c] for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 3] + ahead // row[:, 2]), pa.array(row[:, 4] + ahead % row[:, 2] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return place


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in a sequence: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.

    A document is its ids by the tokenizer definition at path `tokenizer`, without special
    tokens, then end_id; a null text has the end token only.  Only documents longer than
    a sequence are cut.  Repeated rows are packed once each.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    pieces = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        _pieces(definition, size, end_id), "id long, piece int, start long, length long, ids_crc32 long")
    pieces = stored(pieces, "pieces")
    ranked = stored(
        pieces.repartitionByRange("length", "id", "piece").sortWithinPartitions("length", "id", "piece")
        .mapInArrow(_ranked, "id long, piece int, start long, length long, ids_crc32 long, part int, place long"), "ranked")
    counts: dict[int, int] = {}
    bases = {}
    for row in ranked.groupBy("part", "length").count().orderBy("length", "part").collect():
        bases[row["part"], row["length"]] = counts.get(row["length"], 0)
        counts[row["length"]] = counts.get(row["length"], 0) + row["count"]
    plan = np.array(sorted(sweep(counts, size)), np.int64).reshape(-1, 5)
    return ranked.mapInArrow(
        _placed(plan, bases),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the 49k word-level vocabulary."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
