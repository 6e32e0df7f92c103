"""Removal of long passages that occur more than once in a corpus.

Windows of a fixed number of bytes are grouped by their anchor (see `runindex`).  Most
groups hold one text, or exact copies of one.  Groups whose texts differ are put into
run-length Burrows-Wheeler indexes, whose matching statistics tell which windows repeat.
Groups too large for one index are split further, by what lies around the anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from syncwright.llm.runindex import SEED_BYTES, anchored_runs, repeated_starts, seed_hashes
from syncwright.llm.tables import read_table, stored
from syncwright.llm.tokens import gathered
from syncwright.llm.wordhash import mix, range_hashes, text_bytes, text_slices

LENGTH = 200
INDEX_BYTES = 1 << 19

_RUNS = "id long, print long, start int, windows int, anchor long, content long, again boolean"
_STARTS = "anchor long, content long, at int, size int"


def _runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in anchored_runs(batch["text"], length):
                row = pa.array(found.pop("row"))
                start, windows = (found.pop(k).astype(np.int32) for k in ("start", "windows"))
                yield pa.record_batch({"id": batch["id"].take(row), "print": batch["print"].take(row),
                                       "start": start, "windows": windows, **found})
    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted part of each text."""
    for batch in batches:
        for text, parts in zip(batch["text"], batch["parts"], strict=True):
            data, parts = text.as_py().encode(), parts.values
            start, end, windows, anchor, content = (parts.field(k) for k in range(5))
            pieces = [data[a:b] for a, b in zip(start.to_pylist(), end.to_pylist(), strict=True)]
            yield pa.record_batch({"anchor": anchor, "content": content, "windows": windows,
                                   "bytes": pa.array(pieces, pa.binary())})


def _spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edge = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    first = np.flatnonzero(edge == 1)
    return first, np.flatnonzero(edge == -1) - first


def _indexed(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Which windows of the texts repeat among them; rows hold anchor, content, windows, bytes."""
    text = np.frombuffer(b"".join(r[3] + b"\xff" for r in rows), np.uint8)
    begin = np.cumsum([0, *(len(r[3]) + 1 for r in rows[:-1])])
    windows = np.array([r[2] for r in rows])
    valid = np.zeros(len(text) + 1, np.int64)
    valid[begin] += 1
    valid[begin + windows] -= 1
    first, size = _spans(repeated_starts(text, length) & (np.cumsum(valid[:-1]) > 0))
    owner = np.searchsorted(begin, first, "right") - 1
    return pa.record_batch({
        "anchor": np.array([r[0] for r in rows])[owner], "content": np.array([r[1] for r in rows])[owner],
        "at": (first - begin[owner]).astype(np.int32), "size": size.astype(np.int32)})


def _index(length: int):
    """Index a partition sorted by anchor, whole anchors at a time."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        last = None
        for batch in batches:
            for row in zip(*(batch[k].to_pylist() for k in ("anchor", "content", "windows", "bytes")), strict=True):
                if last is not None and row[:2] == last[:2]:
                    continue
                if last is None or row[0] != last[0]:
                    if held > INDEX_BYTES // 2:
                        yield _indexed(rows, length)
                        rows, held = [], 0
                rows.append(row)
                held += len(row[3]) + 1
                last = row
        if rows:
            yield _indexed(rows, length)
    return build


def _narrower(length: int, most: int):
    """Split runs of windows so that each part starts within `most` bytes before its anchor.

    Equal windows have their anchor at the same distance, so they fall into parts with
    equal `core`: a hash of the bytes that all windows of such a part share.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "bytes", 1 << 20):
                data, begin = text_bytes(batch["bytes"])
                anchor, windows = batch["anchor"].to_numpy(), batch["windows"].to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(batch)), np.diff(begin))
                seeds = seed_hashes(np.append(data, np.zeros(SEED_BYTES, np.uint8)))[: len(data)]
                seats = np.flatnonzero(seeds.view(np.int64) == anchor[row])
                start = gathered(np.arange(len(data)), begin[:-1], windows)
                seat = seats[np.searchsorted(seats, start)]
                part, row = (seat - start) // most, row[start]
                new = np.append(True, (seat[1:] != seat[:-1]) | (part[1:] != part[:-1]) | (row[1:] != row[:-1]))
                new = np.flatnonzero(new)
                size = np.diff(np.append(new, len(start)))
                first, seat, part, row = start[new], seat[new], part[new], row[new]
                near = seat - part * most
                # `near` is the last place where a window of the part may start; parts at a
                # run's edge may lack it, but every one of their windows holds the core.
                core = mix(range_hashes(data, near, near - most + 1 + length) + part.astype(np.uint64))
                reach = size + length - 1
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [
                    None, pa.py_buffer(np.append(0, np.cumsum(reach))), pa.py_buffer(gathered(data, first, reach))])
                yield pa.record_batch({
                    "anchor": anchor[row], "content": batch["content"].to_numpy()[row],
                    "at": (batch["at"].to_numpy()[row] + first - begin[row]).astype(np.int32), "windows": size.astype(np.int32),
                    "core": core.view(np.int64), "body": range_hashes(data, first, first + reach).view(np.int64),
                    "bytes": held.cast(pa.binary())})
    return split


#: How far apart the windows of a part may start, step by step; in the last step they are equal.
NARROWING = (32, 6, 1)


def _narrowed(hot: DataFrame, length: int) -> DataFrame:
    """Repeated windows of groups that no single index could hold, by ever narrower groups.

    Each step drops parts that are alone and settles those with an equal.  Where texts of a
    group differ, one of each goes on, which is what lies across a repeated passage's edge.
    """
    rows = hot.select("anchor", "content", F.lit(0).alias("at"), "windows", "bytes")
    found = []
    for most in NARROWING:
        parts = stored(rows.mapInArrow(
            _narrower(length, most),
            "anchor long, content long, at int, windows int, core long, body long, bytes binary"), "narrower")
        bodies = stored(parts.groupBy("core", "body").agg(
            F.count("*").alias("copies"), F.min(F.struct("anchor", "content", "at")).alias("one")), "texts")
        copied = bodies.where("copies > 1").select("core", "body")
        found.append(parts.join(copied, ["core", "body"]).select("anchor", "content", "at", F.col("windows").alias("size")))
        several = bodies.groupBy("core").count().where("count > 1").select("core")
        left = bodies.join(several, "core").select("one.*")
        rows = parts.join(left, ["anchor", "content", "at"]).select("anchor", "content", "at", "windows", "bytes")
    return found[0].union(found[1]).union(found[2])


def repeated_parts(docs: DataFrame, length: int) -> DataFrame:
    """Parts of texts made of repeated windows: id, print, start and end (in bytes).

    docs has id, print (a hash of the text) and text.
    """
    runs = stored(docs.select("id", "print", "text").where(F.octet_length("text") >= length)
                  .mapInArrow(_runs(length), _RUNS), "runs")
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("differ"), F.max("again").alias("twice"))
    anchors = stored(anchors.where("times > 1 or twice").select("anchor", (F.col("differ") | F.col("twice")).alias("mixed")),
                     "anchors")
    repeated = stored(runs.join(anchors, "anchor"), "repeated")
    mixed = repeated.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "print", "start", "windows")).alias("one"))
    mixed = stored(mixed.select("anchor", "content", "copies", "one.*"), "mixed")

    end = F.col("start") + F.col("windows") + (length - 1)
    wanted = mixed.groupBy("id", "print").agg(
        F.collect_list(F.struct("start", end.alias("end"), "windows", "anchor", "content")).alias("parts"))
    texts = docs.join(wanted.withColumnsRenamed({"id": "of", "print": "of_print"}),
                      F.col("id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")))
    bodies = stored(texts.select("text", "parts").mapInArrow(_cut, "anchor long, content long, windows int, bytes binary"), "bodies")
    large = bodies.groupBy("anchor").agg(F.sum(F.length("bytes") + 1).alias("held")).where(F.col("held") > INDEX_BYTES // 2)
    large = stored(large.select("anchor"), "large")
    small = bodies.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "content")
    starts = small.mapInArrow(_index(length), _STARTS)
    hot = bodies.join(large, "anchor").dropDuplicates(["anchor", "content"])
    starts = stored(starts.union(_narrowed(hot, length)), "starts")

    copied = mixed.where("copies > 1").select("anchor", "content", F.lit(0).alias("at"), F.col("windows").alias("size"))
    found = repeated.where("mixed").join(starts.unionByName(copied), ["anchor", "content"])
    parts = found.select("id", "print", (F.col("start") + F.col("at")).alias("start"), "size")
    parts = parts.union(repeated.where("not mixed").select("id", "print", "start", "windows"))
    return parts.select("id", "print", "start", (F.col("start") + F.col("size") + (length - 1)).alias("end"))


_CUT = StructType([
    StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
    StructField("kept_sha256", StringType()), StructField("kept", StringType()),
])


def _remove(with_text: bool):
    @F.arrow_udf(_CUT)
    def remove(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for text, start, end in zip(texts, starts, ends, strict=True):
            data = (text.as_py() or "").encode()
            spans = 0
            if start.is_valid:
                marks = np.zeros(len(data) + 1, np.int64)
                np.add.at(marks, start.values.to_numpy(), 1)
                np.add.at(marks, end.values.to_numpy(), -1)
                gone = np.cumsum(marks[:-1]) > 0
                spans = len(_spans(gone)[0])
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            else:
                kept = data
            out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                        kept.decode(errors="ignore") if with_text else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(),) * 3 + (pa.string(),) * 2, strict=True)]
        return pa.StructArray.from_arrays(columns, _CUT.names)
    # A deterministic function may be copied into every place that uses its result.
    return remove.asNondeterministic()


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   with_text: bool = True) -> DataFrame:
    """docs with a struct `cut`: n_bytes, n_removed, n_spans, kept_sha256 and kept.

    A byte is removed if a string of `length` bytes that covers it also starts anywhere
    else, in any document or the same one.  All occurrences go, overlaps count, and
    strings are judged on the input.  `kept` is the text that remains, without characters
    that lost some of their bytes; it is null unless with_text is set.  A null text
    counts as empty.  Repeated rows are documents of their own.  An existing column
    named cut is replaced.
    """
    keyed = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    parts = repeated_parts(keyed, length).groupBy("id", "print").agg(
        F.collect_list(F.struct("start", "end")).alias("parts"))
    parts = parts.select(F.col("id").alias("_cut_id"), F.col("print").alias("_cut_print"), F.col("parts").alias("_cut_parts"))
    joined = docs.drop("cut").join(
        parts, docs[doc_id].cast("long").eqNullSafe(F.col("_cut_id")) & (F.xxhash64(docs[text]) == F.col("_cut_print")), "left")
    cut = _remove(with_text)(F.col(text), F.col("_cut_parts.start"), F.col("_cut_parts.end"))
    return joined.withColumn("cut", cut).drop("_cut_id", "_cut_print", "_cut_parts")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = remove_repeats(docs, with_text=False)
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
