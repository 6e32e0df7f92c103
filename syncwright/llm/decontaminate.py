"""Documents that contain test items of a benchmark, copied or edited.

Where a document holds enough of an item's word pairs close together, that stretch is
aligned with the item by Smith-Waterman, word by word.  The share of the best possible
alignment score tells copies with changed, missing or added words from passages that only
share a phrase.  How many pairs are enough follows from the score (see `least_pairs`), so
no copy is passed over, however its edits are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from syncwright.llm.tables import read_table, stored
from syncwright.llm.wordhash import gram_hashes, text_bytes, text_slices, word_hashes

SEED_WORDS = 2
#: Shorter items are searched as exact word sequences: an edit leaves too little to tell a copy.
LEAST_WORDS = 8
#: Longer items are compared in passages of this many words, each half over the last.
PASSAGE = 100
SIMILARITY = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 24
TEXT_BITS = 24
_PAIRS = 2048

_WORD_BYTES = np.full(256, 32, np.uint8)
_WORD_BYTES[128:] = np.arange(128, 256)
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _WORD_BYTES[_c] = _WORD_BYTES[ord(chr(_c).upper())] = _c


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes that ignore case and punctuation, and each text's first word."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_WORD_BYTES[data])])
    return word_hashes(plain)


def least_pairs(size: int, similarity: float) -> int:
    """Pairs of neighbouring words that any copy shares with a passage of `size` words.

    With m words matched and x words changed, missing or added, the score is 2m - x, at
    least 2 * similarity * size.  The x edits leave at most x + 1 runs of matched words,
    and so at least m - x - 1 pairs, which is least where m = size.
    """
    return max(1, math.ceil((2 * similarity - 1) * size - 1 - 1e-9))


def longest_copy(size: int, similarity: float) -> int:
    """Words that a copy of a passage of `size` words takes up at most: m + x, as above."""
    return math.ceil((3 - 2 * similarity) * size)


def _passages(similarity: float):
    """Each item's passages: their word hashes, the hashes of their word pairs (or of all
    words of a short item), how many of these a copy shares and how long it may be."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = _words(batch["text"])
            out: dict[str, list] = {"item_id": [], "passage": [], "words": [], "grams": [], "size": [], "shared": [], "reach": []}
            for item, a, b in zip(batch["item_id"].to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if a == b:
                    continue
                size = SEED_WORDS if b - a >= LEAST_WORDS else b - a
                for k, begin in enumerate(range(a, max(a + 1, b - PASSAGE // 2), PASSAGE // 2)):
                    part = words[begin : min(b, begin + PASSAGE)]
                    out["item_id"].append(item)
                    out["passage"].append(k)
                    out["words"].append(part.tobytes())
                    out["grams"].append(gram_hashes(part, size).view(np.int64))
                    out["size"].append(size)
                    out["shared"].append(least_pairs(len(part), similarity) if b - a >= LEAST_WORDS else 1)
                    out["reach"].append(longest_copy(len(part), similarity))
            yield pa.record_batch({
                "item_id": pa.array(out["item_id"], pa.int64()), "passage": pa.array(out["passage"], pa.int32()),
                "words": pa.array(out["words"], pa.binary()), "grams": pa.array(out["grams"], pa.list_(pa.int64())),
                "size": pa.array(out["size"], pa.int32()), "shared": pa.array(out["shared"], pa.int32()), "reach": pa.array(out["reach"], pa.int32())})
    return cut


def _hits(marks, sizes: list[int]):
    """Where documents hold a sequence of one of the sizes that is marked in the filter."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words, starts = _words(batch["text"])
                for size in sizes:
                    grams = gram_hashes(words, size)
                    at = np.flatnonzero(marks.value[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                    row = np.searchsorted(starts, at, "right") - 1
                    whole_gram = at + size <= starts[row + 1]
                    at, row = at[whole_gram], row[whole_gram]
                    yield pa.record_batch({
                        "id": batch["id"].take(pa.array(row)), "print": batch["print"].take(pa.array(row)),
                        "gram": grams[at].view(np.int64), "at": at - starts[row]})
    return find


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of pairs of word sequences, as shares of a perfect match."""
    size = np.array([len(i) for i in items])
    a = np.zeros((int(size.max()), len(items)), np.uint64)
    b = np.ones((max(map(len, texts)), len(items)), np.uint64)
    for k, (item, text) in enumerate(zip(items, texts, strict=True)):
        a[: len(item), k], b[: len(text), k] = item, text
    # Rows of the matrix are item words.  Gaps along a row cost one each, so the best
    # way to reach a cell along it is a running maximum after adding the distance back.
    slope = -GAP * np.arange(len(b) + 1, dtype=np.int16)[:, None]
    above = np.zeros((len(b) + 1, len(items)), np.int16)
    best = np.zeros(len(items), np.int16)
    for word in a:
        here = np.zeros_like(above)
        here[1:] = np.maximum(above[:-1] + np.where(b == word, np.int16(MATCH), np.int16(MISMATCH)), above[1:] + GAP)
        above = np.maximum(np.maximum.accumulate(np.maximum(here, 0) + slope, axis=0) - slope, 0)
        best = np.maximum(best, above.max(axis=0))
    return best / (MATCH * size)


def _begin(item: np.ndarray, text: np.ndarray) -> int:
    """Where in the text the item begins, by the shift that matches most words."""
    at, place = np.nonzero(text[:, None] == item)
    return max(0, int(np.bincount(at - place + len(item)).argmax()) - len(item))


def _aligned(similarity: float):
    """The items that each text's places hold."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words, starts = _words(batch["text"])
                found: list[tuple] = []
                for row, places in enumerate(batch["places"].to_pylist()):
                    text = words[starts[row] : starts[row + 1]]
                    for p in places:
                        item, part = np.frombuffer(p["words"], np.uint64), text[p["begin"] : p["end"]]
                        # The score counts 2 for each word matched, so a copy matches this share of the item's words.
                        if np.isin(item, part).mean() >= similarity - 1e-9:
                            found.append((batch["id"][row].as_py(), p["item_id"], p["begin"], item, part))
                found.sort(key=lambda f: len(f[4]))
                for k in range(0, len(found), _PAIRS):
                    part = found[k : k + _PAIRS]
                    share = align([f[3] for f in part], [f[4] for f in part])
                    held = np.flatnonzero(share >= similarity)
                    part = [part[j] for j in held]
                    yield pa.record_batch({
                        "id": pa.array([f[0] for f in part], pa.int64()), "item_id": pa.array([f[1] for f in part], pa.int64()),
                        "similarity": share[held], "word": pa.array([f[2] + _begin(f[3], f[4]) for f in part], pa.int64())})
    return find


def _marked(rows: DataFrame, column: str):
    """A test that the hashes in the column pass, and few others while these are few.

    Texts that fail it need not be shuffled to a join.  Its size is fixed.
    """
    top = 64 - TEXT_BITS
    slots = rows.select(F.shiftrightunsigned(column, top).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    marks = np.zeros(1 << TEXT_BITS, bool)
    marks[slots] = True
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(marks))

    @F.arrow_udf(BooleanType())
    def likely(hashes: pa.Array) -> pa.Array:
        slot = (hashes.to_numpy().view(np.uint64) >> np.uint64(top)).astype(np.int64)
        return pa.array((shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1)

    return likely


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """Documents with a passage like a benchmark item: doc_id, item_id, similarity and word
    (where the passage begins, about).

    benchmark has item_id and text.  Words are compared without case and ASCII
    punctuation.  Items of fewer than LEAST_WORDS words are found where all their words
    stand unedited.  Null and empty texts match nothing, and repeated rows count once.  Every copy is
    found for a similarity above 0.57; below it, copies may share no two neighbouring words.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _passages(similarity), "item_id long, passage int, words binary, grams array<long>, size int, shared int, reach int")
    items = stored(items.distinct(), "items")
    grams = items.select("item_id", "passage", "size", "shared", "reach", F.posexplode("grams").alias("place", "gram"))
    # The filter has a fixed size; a large benchmark only lets more pairs through to the join.
    slots = grams.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot"), "size").distinct().toArrow()
    marks = np.zeros(1 << FILTER_BITS, bool)
    marks[slots["slot"].to_numpy()] = True
    shared = spark.sparkContext.broadcast(marks)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    hits = stored(docs.mapInArrow(_hits(shared, slots["size"].unique().to_pylist()), "id long, print long, gram long, at long"), "hits")

    # A copy shares at least `shared` of a passage's pairs.  Without the `spare` most common
    # ones, it still shares all but `spare` of that number.
    common = hits.groupBy("gram").count()
    spare = F.floor(F.col("shared") / 2).cast("int")
    rare = grams.join(common, "gram").groupBy("item_id", "passage", "shared", "reach").agg(
        F.array_sort(F.collect_list(F.struct("count", "place", "gram"))).alias("seeds"))
    seeds = stored(
        rare.where(F.size("seeds") >= F.col("shared"))
        .select("item_id", "passage", "reach", (F.col("shared") - spare).alias("needed"),
                F.explode(F.slice("seeds", F.lit(1), F.size("seeds") - spare)).alias("seed"))
        .select("item_id", "passage", "reach", "needed", "seed.gram"), "seeds")
    # Windows of twice the longest copy, each half over the last: one of them holds all of it.
    window = F.floor(F.col("at") / F.col("reach"))
    near = hits.join(seeds, "gram").select(
        "id", "print", "item_id", "passage", "needed", F.explode(F.sequence(F.greatest(window - 1, F.lit(0)), window)).alias("window"))
    near = near.groupBy("id", "print", "item_id", "passage", "needed", "window").count().where("count >= needed")
    begin = F.col("window") * F.col("reach")
    places = near.join(items, ["item_id", "passage"]).select(
        "id", "print", F.struct("item_id", "words", begin.alias("begin"), (begin + 2 * F.col("reach")).alias("end")).alias("place"))
    places = stored(places.groupBy("id", "print").agg(F.collect_list("place").alias("places")), "places")
    joined = docs.where(_marked(places, "print")(F.col("print"))).join(places.withColumnsRenamed({"id": "of", "print": "of_print"}),
                       F.col("id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")))
    scores = joined.select("id", "text", "places").mapInArrow(
        _aligned(similarity), "id long, item_id long, similarity double, word long")
    return scores.groupBy(F.col("id").alias(doc_id), "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("word", F.struct("similarity", -F.col("word"))).alias("word"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
