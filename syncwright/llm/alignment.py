"""How two tokenizers cut the same texts: token groups, links and their agreement.

Tokens of the two tokenizers that share a byte are linked, and linked tokens form groups
that end where both tokenizers end a token.  Every token points to the farthest-right token
that it overlaps.  Doubling those pointers takes each token to the last one of its group in
as many steps as the group's length has binary digits, for all tokens at once.

Neither tokenizer joins a word to the space behind it, so every distinct word of a batch is
encoded and aligned once, and texts are put together from their words' results.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.sharedfiles import open_store
from syncwright.llm.tables import read_table, stored
from syncwright.llm.tokens import gathered
from syncwright.llm.wordhash import text_bytes, text_slices
from syncwright.session import scratch_path

SLICE_BYTES = 8 << 20
#: Distinct words are encoded in joined texts of about this size.
JOINED_BYTES = 1 << 16
#: Workers hold the counts of so many id pairs at once, at 16 bytes each.
TABLE_PAIRS = 1 << 22

#: How the byte-level tokenizer splits a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
_NAMES = [column.split()[0] for column in _RESULT.split(", ")]


@dataclass(frozen=True)
class Vocabulary:
    """encode takes a text that starts with a space; pieces has the bytes of every id."""

    encode: Callable[[str], list[int]]
    pieces: pa.LargeBinaryArray


def byte_level(definition: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON definition.  Special tokens are plain text."""
    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"]
    ids = model["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if split["type"] != "ByteLevel" or split.get("add_prefix_space") or merged != sorted(merged):
        raise ValueError("not a byte-level tokenizer with its ids in the order of merges")
    # Definitions write bytes that are no printable Latin-1 characters as those from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in ids.items()}
    by_id = {i: piece for piece, i in ranks.items()}
    pieces = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(encoding.encode_ordinary, pieces)


def sentence_pieces(model: bytes) -> Vocabulary:
    """A SentencePiece model that puts a space before every text."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(map(processor.id_to_piece, range(processor.vocab_size())))
    ]
    return Vocabulary(lambda text: processor.encode(text[1:], num_threads=1), pa.array(pieces, pa.large_binary()))


@lru_cache(maxsize=1)
def _vocabularies(definition: str, model: bytes) -> tuple[Vocabulary, Vocabulary]:
    return byte_level(definition), sentence_pieces(model)


@dataclass(frozen=True)
class Words:
    """Texts cut before spaces.  Text k has the words number[first[k]:first[k + 1]] of distinct."""

    distinct: pa.LargeStringArray
    number: np.ndarray
    first: np.ndarray


def cut_words(texts: pa.Array) -> Words:
    """Put a space before every text and cut it before each space behind a visible character.

    Texts with white space beyond ASCII stay whole, as the rules for runs of white space
    look across such a cut.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    none = pa.scalar("", pa.large_string())
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), none, pc.binary_join_element_wise(none, texts, pa.scalar(" ", pa.large_string())))
    data, offsets = text_bytes(spaced)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & ~_ASCII_SPACE[data[:-1]]
    cut[offsets[1:] - 1] = False  # a space alone at the end stays with its word
    for k in np.flatnonzero(pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)):
        cut[offsets[k] : offsets[k + 1]] = False
    cut[offsets] = True
    places = np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)
    words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.searchsorted(places, offsets))


def _encoded(vocabulary: Vocabulary, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, each word's first (one more entry than words), and whether the ids give the word back."""
    data, offsets = text_bytes(words)
    alone = _ASCII_SPACE[data[offsets[1:] - 1]] | pc.match_substring_regex(words, _WIDE_SPACE).to_numpy(zero_copy_only=False)
    ids, sizes, right = [], [np.zeros(1, np.int64)], np.ones(len(words), bool)

    def add(a: int, b: int) -> None:
        text = data[offsets[a] : offsets[b]]
        found = np.array(vocabulary.encode(text.tobytes().decode()), np.int64)
        given, ends = text_bytes(vocabulary.pieces.take(pa.array(found)))
        borders = offsets[a : b + 1] - offsets[a]
        if np.array_equal(given, text) and np.isin(borders, ends).all():
            ids.append(found)
            sizes.append(np.diff(np.searchsorted(ends, borders)))
        elif b - a > 1:
            for k in range(a, b):
                add(k, k + 1)
        else:
            right[a] = False
            sizes.append(np.zeros(1, np.int64))

    start = 0
    while start < len(words):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + JOINED_BYTES, "right")) - 1)
        stop = np.flatnonzero(alone[start:end])
        if len(stop):
            end = start + max(1, int(stop[0]))
        add(start, end)
        start = end
    return np.concatenate([np.empty(0, np.int64), *ids]), np.cumsum(np.concatenate(sizes)), right


def group_ends(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either side, the token of side b that ends its group.

    Both sides cover the same bytes; their tokens are given by where they end.
    """
    after_a, after_b = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    last = end_a[after_b] == end_b
    # Tokens of a come first, then those of b.  A token of b that ends a group points to itself.
    own = np.arange(len(end_b)) + len(end_a)
    target = np.concatenate([after_a + len(end_a), np.where(last, own, after_b)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target[: len(end_a)] - len(end_a), target[len(end_a) :] - len(end_a)
        target = farther


@dataclass(frozen=True)
class Alignment:
    """The distinct words' tokens and links.  Word k has the links first_link[k]:first_link[k + 1]."""

    right: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    first_link: np.ndarray
    groups: pa.LargeStringArray


@lru_cache(maxsize=1)
def _id_texts(count: int) -> pa.LargeStringArray:
    return pa.array([f"{i}{mark}" for i in range(count) for mark in ",|;"], pa.large_string())


def _group_texts(ids: list[np.ndarray], group: list[np.ndarray], starts: np.ndarray, count: int) -> pa.LargeStringArray:
    """Every word's groups as a1,a2|b1;a3|b2,b3; with the token numbers `starts` where words begin."""
    total = len(ids[0]) + len(ids[1])
    text = np.empty(total, np.int64)
    ends = [np.searchsorted(g, np.arange(g[-1] + 1 if len(g) else 0), "right") for g in group]
    before = [np.concatenate([[0], ends[1]]), ends[0]]  # tokens of the other side that come first
    for side in (0, 1):
        closing = np.zeros(len(ids[side]), np.int64)
        closing[ends[side] - 1] = side + 1
        text[np.arange(len(ids[side])) + before[side][group[side]]] = 3 * ids[side] + closing
    data, offsets = text_bytes(_id_texts(count).take(pa.array(text)))
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets[starts]), pa.py_buffer(data))


def align(a: Vocabulary, b: Vocabulary, words: pa.LargeStringArray) -> Alignment:
    """Encode every word with both vocabularies and link the tokens that share a byte.

    A word that either side's tokens do not give back has no tokens.
    """
    sides = [_encoded(v, words) for v in (a, b)]
    right = sides[0][2] & sides[1][2]
    ids, starts, ends = [], [], []
    for vocabulary, (found, first, _) in zip((a, b), sides, strict=True):
        size = np.where(right, np.diff(first), 0)
        ids.append(gathered(found, first[:-1], size))
        starts.append(np.concatenate([[0], np.cumsum(size)]))
        ends.append(np.cumsum(pc.binary_length(vocabulary.pieces).to_numpy()[ids[-1]]))
    last = group_ends(*ends)
    closes = np.zeros(len(ids[1]), np.int64)
    closes[last[1]] = 1
    number = np.cumsum(closes) - closes
    first_b = np.searchsorted(ends[1], np.concatenate([[0], ends[0][:-1]])[: len(ends[0])], "right")
    size = np.searchsorted(ends[1], ends[0]) - first_b + 1
    groups = _group_texts(ids, [number[x] for x in last], starts[0] + starts[1], max(len(a.pieces), len(b.pieces)))
    return Alignment(
        right, np.diff(starts[0]), np.diff(starts[1]), np.diff(np.concatenate([[0], np.cumsum(closes)])[starts[1]]),
        np.repeat(ids[0], size), gathered(ids[1], first_b, size), np.concatenate([[0], np.cumsum(size)])[starts[0]], groups)


def _totals(values: np.ndarray, words: Words) -> np.ndarray:
    """Each text's sum of its words' values."""
    return np.diff(np.concatenate([[0], np.cumsum(values[words.number])])[words.first])


def _pair_counts(definition, model):
    """In how many texts each pair of linked ids occurs, as a partial count per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(definition.value, model.value)
        pairs, texts = np.empty(0, np.int64), np.empty(0, np.int64)

        def merged(more: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([texts, times]), len(keys)).astype(np.int64)

        for batch in (part for whole in batches for part in text_slices(whole, most=SLICE_BYTES)):
            words = cut_words(batch["text"])
            found = align(a, b, words.distinct)
            codes, local = np.unique(found.link_a * len(b.pieces) + found.link_b, return_inverse=True)
            row = np.repeat(np.arange(len(batch)), np.diff(words.first))
            right = _totals(~found.right, words) == 0
            held = np.unique((row * len(words.distinct) + words.number)[right[row]])
            row, word = np.divmod(held, max(1, len(words.distinct)))
            size = np.diff(found.first_link)[word]
            linked = np.unique(np.repeat(row, size) * len(codes) + gathered(local, found.first_link[word], size))
            times = np.bincount(linked % max(1, len(codes)), minlength=len(codes))
            pairs, texts = merged(codes[times > 0], times[times > 0])
            if len(pairs) > TABLE_PAIRS:
                yield pa.record_batch({"a": pairs // len(b.pieces), "b": pairs % len(b.pieces), "texts": texts})
                pairs, texts = pairs[:0], texts[:0]
        yield pa.record_batch({"a": pairs // len(b.pieces), "b": pairs % len(b.pieces), "texts": texts})
    return count


def linked_pairs(texts: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Every pair of ids that the tokenizers at these paths link in column `text`: a, b, and
    the number of rows that hold it."""
    shared = texts.sparkSession.sparkContext.broadcast
    count = _pair_counts(shared(Path(byte_tokenizer).read_text()), shared(Path(piece_tokenizer).read_bytes()))
    return texts.select("text").mapInArrow(count, "a long, b long, texts long").groupBy("a", "b").agg(F.sum("texts").alias("texts"))


@lru_cache(maxsize=1)
def _counts(folder: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table's pairs in order, their counts, and which are their first id's most frequent."""
    store, inner = open_store(folder)
    table = pq.read_table(inner, filesystem=store, columns=["a", "b", "texts"])
    a, texts = table["a"].to_numpy(), table["texts"].to_numpy()
    best = np.zeros(int(a.max(initial=-1)) + 1, np.int64)
    np.maximum.at(best, a, texts)
    pairs = a * width + table["b"].to_numpy()
    order = np.argsort(pairs)
    return pairs[order], texts[order], (texts == best[a])[order]


def _measures(definition, model, folder: str, text: Column) -> Column:
    """A struct of _RESULT for each text; links whose pair is not in the folder's table count nothing."""
    @F.arrow_udf(_RESULT)
    def measure(texts: pa.Array) -> pa.Array:
        a, b = _vocabularies(definition.value, model.value)
        pairs, counts, best = _counts(folder, len(b.pieces))
        parts = []
        for batch in text_slices(pa.record_batch({"text": texts}), most=SLICE_BYTES):
            words = cut_words(batch["text"])
            found = align(a, b, words.distinct)
            links = found.link_a * len(b.pieces) + found.link_b
            place = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
            known = pairs[place] == links if len(pairs) else np.zeros(len(links), bool)
            sums = [np.diff(np.concatenate([[0], np.cumsum(np.where(known, x[place] if len(x) else 0, 0))])[found.first_link])
                    for x in (best, counts)]
            right = (_totals(~found.right, words) == 0) & (np.diff(words.first) > 0)
            values = [found.n_a, found.n_b, found.n_groups, np.diff(found.first_link), *sums]
            columns = [pa.array(np.where(right, _totals(v, words), 0)) for v in values]
            data, offsets = text_bytes(found.groups.take(pa.array(words.number)))
            cuts = offsets[words.first].tolist()
            digests = [hashlib.sha256(data[x : y - 1]).hexdigest() if ok else ""
                       for x, y, ok in zip(cuts[:-1], cuts[1:], right.tolist(), strict=True)]
            parts.append(pa.StructArray.from_arrays([*columns, pa.array(digests, pa.string())], _NAMES))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(n, pa.int64()) for n in _NAMES[:-1]] + [(_NAMES[-1], pa.string())]))

    return measure(text)


def aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare how a byte-level tokenizer (a) and a SentencePiece model (b) cut every text.

    Returns doc_id; the numbers of tokens n_a and n_b, of groups and of links; n_best, the
    links whose pair is the most frequent one of its first id; count_sum, the links' counts
    in all; and groups_sha256, the digest of the groups written as a1,a2|b1;a3|b2,b3.  A
    pair's count is the number of rows that hold it.

    Texts that are null or empty, or that either tokenizer's tokens do not give back, have
    no tokens: zeros and an empty digest.  Repeated rows are compared and counted each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counts = stored(linked_pairs(rows, byte_tokenizer, piece_tokenizer), "linked-pairs")
    # Tables of first ids that lie together, each small enough for a worker to hold.
    starts, held = [0], 0
    for row in counts.groupBy("a").count().orderBy("a").toLocalIterator():
        if held and held + row["count"] > TABLE_PAIRS:
            starts.append(row["a"])
            held = 0
        held += row["count"]
    definition = spark.sparkContext.broadcast(Path(byte_tokenizer).read_text())
    model = spark.sparkContext.broadcast(Path(piece_tokenizer).read_bytes())
    found = rows
    for k, (low, high) in enumerate(zip(starts, [*starts[1:], None], strict=True)):
        table = counts.where(F.col("a") >= low) if high is None else counts.where(F.col("a").between(low, high - 1))
        folder = scratch_path(spark, "pair-counts")
        table.write.parquet(folder)
        found = found.withColumn(f"_found{k}", _measures(definition, model, folder, F.col("text")))
    added = {"n_best", "count_sum"}
    return found.select("doc_id", *[
        sum((F.col(f"_found{k}.{name}") for k in range(1, len(starts))), F.col(f"_found0.{name}")).alias(name)
        if name in added else F.col(f"_found0.{name}") for name in _NAMES])


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the 50k byte-level and the 32k SentencePiece vocabularies cut every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return aligned(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                   os.path.join(tokenizers, "piece_bpe_32k.model"))
