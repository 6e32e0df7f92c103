"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of slots serves all languages: bit l of a slot belongs to language l's
Bloom filter.  Looking an n-gram up ANDs its slots, which yields every language that
contains it at once.  A text's language is the one that contains most of its n-grams,
after taking off the hits that a filter of its fill gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.tables import read_table
from syncwright.llm.wordhash import mix, text_bytes, text_slices

UNKNOWN = "und"
GRAM = 4
#: Bytes of text whose n-grams are looked up at a time.
PIECE_BYTES = 1 << 18
SLOT_BITS = 20
PROBES = 2
#: Labelled texts per language that the filters are built from, about.
TRAIN_TEXTS = 10_000
#: A language contains an n-gram if this share of its training texts does.
MIN_SHARE = 0.01

# ASCII letters in lower case, other ASCII bytes as a space, the rest as they are.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(c.lower()) if (c := chr(b)).isalpha() else 32 for b in range(128)]


@dataclass(frozen=True)
class LanguageFilters:
    """languages[l] owns bit l % 64 of slots[l // 64]; chance[l] is its false-hit rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """n-grams of the texts' letters as integers, with the row of each, piece by piece."""
    data, offsets = text_bytes(texts)
    for start in range(0, len(data), PIECE_BYTES):
        piece = _PLAIN[data[start : start + PIECE_BYTES + GRAM - 1]]
        row = np.searchsorted(offsets, np.arange(start, start + len(piece)), "right") - 1
        kept = np.ones(len(piece), bool)
        kept[1:] = (piece[1:] != 32) | (piece[:-1] != 32)
        piece, row = piece[kept].astype(np.uint32), row[kept]
        n = max(0, len(piece) - GRAM + 1)
        gram = piece[:n].copy()
        for k in range(1, GRAM):
            gram |= piece[k : k + n] << np.uint32(8 * k)
        whole = row[:n] == row[GRAM - 1 : GRAM - 1 + n]
        yield gram[whole], row[:n][whole]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64))
    return [((h >> np.uint64(k * 32)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(PROBES)]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language number, the n-grams and how many of the batch's texts hold each."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        language = batch["language"].to_numpy()
        pairs = [np.unique((row.astype(np.uint64) << np.uint64(32)) | gram) for gram, row in _grams(batch["text"])]
        pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.uint64)
        owned = (language[(pairs >> np.uint64(32)).astype(np.int64)].astype(np.uint64) << np.uint64(32)) | (
            pairs & np.uint64(0xFFFFFFFF)
        )
        keys, texts = np.unique(owned, return_counts=True)
        yield pa.record_batch({
            "language": (keys >> np.uint64(32)).astype(np.int32),
            "gram": (keys & np.uint64(0xFFFFFFFF)).astype(np.int64),
            "texts": texts.astype(np.int64),
        })


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Build the filters from labelled texts.

    Rows without a label or text are left out.  A language with more than TRAIN_TEXTS
    texts is sampled by a hash of the text.  The driver receives one row per language
    and at most 2**SLOT_BITS slots.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    width = max(1, -(-len(languages) // 64))
    slots = np.zeros((width, 1 << SLOT_BITS), np.uint64)
    if languages:
        number = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])
        share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, TRAIN_TEXTS / counts[name]))])
        sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        sample = sample.select("text", number[F.col("lang")].alias("language"))
        found = sample.mapInArrow(_gram_counts, "language int, gram long, texts long")
        trained = F.create_map(*[F.lit(x) for k, name in enumerate(languages)
                                 for x in (k, float(min(TRAIN_TEXTS, counts[name])))])
        held = (
            found.groupBy("language", "gram").agg(F.sum("texts").alias("texts"))
            .where(F.col("texts") >= F.greatest(F.lit(2.0), MIN_SHARE * trained[F.col("language")]))
        )
        bits = held.mapInArrow(_slot_bits, "word int, slot int, bits long")
        table = bits.groupBy("word", "slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        slots[table["word"].to_numpy(), table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    fill = [np.mean((slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(languages))]
    return LanguageFilters(languages, slots, np.array(fill) ** PROBES)


def _slot_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch["language"].to_numpy()
        bit = np.uint64(1) << (language % 64).astype(np.uint64)
        for slot in _slots(batch["gram"].to_numpy()):
            yield pa.record_batch({
                "word": (language // 64).astype(np.int32), "slot": slot.astype(np.int32), "bits": bit.view(np.int64),
            })


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(filters: LanguageFilters, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text's language and the share of its n-grams which that language contains."""
    hits = np.zeros((len(filters.languages), len(texts)))
    total = np.zeros(len(texts))
    for gram, row in _grams(texts):
        places = _slots(gram)
        total += np.bincount(row, minlength=len(texts))
        for word, table in enumerate(filters.slots):
            holders = table[places[0]]
            for slot in places[1:]:
                holders &= table[slot]
            for k in range(64 * word, min(64 * word + 64, len(filters.languages))):
                hits[k] += np.bincount(row[(holders >> np.uint64(k % 64)) & np.uint64(1) != 0], minlength=len(texts))
    if not filters.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    chance = filters.chance[:, None]
    true = np.clip((hits - chance * total) / np.maximum(1 - chance, 1e-9), 0, None)
    best = true.argmax(axis=0)
    score = np.clip(true.max(axis=0) / np.maximum(total, 1), 0, 1)
    known = np.fromiter((_has_letter(t.as_py()) for t in texts), bool, len(texts))
    names = [filters.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
    return names, np.where(known, score, 0.0)


def language_of(spark: SparkSession, filters: LanguageFilters, text: str = "text") -> Column:
    """A struct of lang_pred and score for each text.

    Texts that are null or have no letter are `und` with score 0.  A text with letters
    but no known n-gram gets the first learned language with score 0.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = identify(shared.value, texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # A deterministic function may be copied into every place that uses its result.
    return predict.asNondeterministic()(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, filters).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
