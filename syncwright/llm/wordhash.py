"""Hashes of words and word shingles of many texts at once.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D).
Texts arrive as one Arrow string array; every function works on the array's byte
buffer in pieces of about a megabyte, so memory stays small whatever the texts'
lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20
#: Workers keep many numbers per word, so they take texts in small batches.
BATCH_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    return mix(code + np.uint64(1))


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, PIECE_BYTES + 4096), base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each `first` up to before the matching `last`."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * power[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and each text's start (one more entry than
    texts).  Null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `most` bytes of text, one row at least."""
    ends = text_bytes(batch[column])[1]
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at white space or at a text's end."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        if end >= len(data):
            end = len(data)
        else:
            limit = int(offsets[np.searchsorted(offsets, end)])
            step = 4096
            while end < limit:
                space = np.flatnonzero(_SPACE[data[end : min(limit, end + step)]])
                if len(space):
                    end += int(space[0])
                    break
                end = min(limit, end + step)
        yield start, end
        start = end


def word_hashes(texts: pa.Array, lower: bool = True, places: bool = False) -> tuple[np.ndarray, ...]:
    """A 64-bit hash of every word, and each text's first word (one more entry than texts).

    With places, also where each word starts and ends in the texts' joined bytes.
    """
    data, offsets = text_bytes(texts)
    none = np.empty(0, np.int64)
    hashes, begun, ended = [none.view(np.uint64)], [none], [none]
    for start, end in _pieces(data, offsets):
        piece = data[start:end]
        word = np.zeros(len(piece) + 2, bool)
        word[1:-1] = ~_SPACE[piece]
        cuts = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end)] - start
        begins = word[1:-1] & ~word[:-2]
        begins[cuts] = word[cuts + 1]
        ends = word[1:-1] & ~word[2:]
        ends[cuts - 1] = word[cuts]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes.append(range_hashes(piece, first, last, lower))
        begun.append(first + start)
        ended.append(last + start)
    first = np.concatenate(begun)
    found = np.concatenate(hashes), np.searchsorted(first, offsets)
    return (*found, first, np.concatenate(ended)) if places else found


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on, text borders ignored."""
    n = max(0, len(words) - size + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(size):
        grams *= np.uint64(_BASE)
        grams += words[k : k + n]
    return mix(grams)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer words than a shingle has its whole word sequence as the only
    shingle; a text without words has none.
    """
    words, starts = word_hashes(texts)
    grams = gram_hashes(words, size)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        elif b > a:
            yield gram_hashes(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.empty(0, np.uint64)
