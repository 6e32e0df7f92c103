"""Long repeated passages, found with a run-length index of the repetitive text only.

Every window of `length` bytes is filed under its anchor: the smallest hash among its
16-byte strings.  Equal windows have equal anchors, so only texts around anchors that
occur more than once need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from syncwright.llm.wordhash import PIECE_BYTES, mix, range_hashes, text_bytes

SEED_BYTES = 16
MOST_STARTS = 4096


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The extreme of every `width` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return values if span == width else pick(values[: len(values) - (width - span)], values[width - span :])


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED_BYTES bytes from each position on."""
    words = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).copy()
    return mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:])


def anchored_runs(texts: pa.Array, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of neighbouring windows with one anchor: row, start, windows, anchor, content
    (a hash of all bytes the run covers) and again (the anchor occurs twice in the run)."""
    data, offsets = text_bytes(texts)
    width = length - SEED_BYTES + 1
    for begin in range(0, len(data) - length + 1, PIECE_BYTES):
        piece = data[begin : begin + PIECE_BYTES + length - 1]
        seeds = seed_hashes(piece)
        anchor = _extreme(seeds, width, np.minimum)
        start = np.arange(begin, begin + len(anchor))
        row = np.searchsorted(offsets, start, "right") - 1
        whole = start + length <= offsets[row + 1]
        padded = np.zeros(len(anchor) + 2 * (width - 1), np.uint64)
        padded[width - 1 : width - 1 + len(anchor)] = np.where(whole, anchor, 0)
        chosen = np.flatnonzero(_extreme(padded, width, np.maximum) == seeds)
        twin = (seeds[chosen[:-1]] == seeds[chosen[1:]]) & (np.diff(chosen) <= width)
        left, right = chosen[:-1][twin], chosen[1:][twin]

        fresh = np.ones(len(anchor), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(fresh)
        sizes = np.diff(np.append(first, len(anchor)))
        if (sizes > MOST_STARTS).any():
            fresh[np.concatenate([np.arange(a, a + n, MOST_STARTS) for a, n in zip(first, sizes, strict=True)])] = True
            first = np.flatnonzero(fresh)
            sizes = np.diff(np.append(first, len(anchor)))
        first, sizes = first[whole[first]], sizes[whole[first]]
        last = first + sizes - 1
        near = np.searchsorted(left, first)
        again = np.append(right, 1 << 62)[near] < last + width
        yield {
            "row": row[first], "start": start[first] - offsets[row[first]], "windows": sizes,
            "anchor": anchor[first].view(np.int64),
            "content": range_hashes(piece, first, last + length).view(np.int64), "again": again,
        }


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of at most 2**20 - 2 bytes, in order.

    Prefix doubling: ranks by the first h bytes give ranks by 2h.  A rank pair and its
    position fit in one integer, so each step is a plain sort of the open positions.
    """
    n = len(text)
    low = np.uint64(0xFFFFF)
    code = np.zeros(256, np.uint64)
    code[np.unique(text)] = 1
    symbols = int(code.sum())
    code = np.cumsum(code)  # 1.. in byte order; 0 stands for what follows the end
    reach = 5 if symbols > 127 else 6
    bits = np.uint64(8 if symbols > 127 else 7)
    padded = np.append(code[text], np.zeros(reach, np.uint64))
    key = np.zeros(n, np.uint64)
    for k in range(reach):
        key = (key << bits) | padded[k : k + n]
    rank = np.zeros(n + 1, np.int64)
    key = np.sort((key << np.uint64(20)) | np.arange(n, dtype=np.uint64))
    head = np.zeros(n, np.int64)  # of the group that the sorted positions share so far
    while True:
        index = np.arange(len(key))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] >> np.uint64(20)) != (key[:-1] >> np.uint64(20))
        group = np.maximum.accumulate(np.where(new, index, 0))
        outer = np.ones(len(key), bool)
        outer[1:] = head[1:] != head[:-1]
        place = head + group - np.maximum.accumulate(np.where(outer, index, 0))
        position = (key & low).astype(np.int64)
        rank[position] = place + 1
        alone = new & np.append(new[1:], True)
        position = position[~alone]
        if not len(position):
            break
        pair = (rank[position] << 40) | (rank[np.minimum(position + reach, n)] << 20) | position
        key = np.sort(pair.view(np.uint64))
        head = (key >> np.uint64(40)).astype(np.int64) - 1
        reach *= 2
    order = np.empty(n, np.int64)
    order[rank[:n] - 1] = np.arange(n)
    return order


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at a and b share."""
    held = np.append(text, np.zeros(8, np.uint8)).tobytes()
    words = np.ndarray(len(text) + 1, "<u8", held, strides=(1,))
    shared = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    while len(live):
        p, q = a[live] + shared[live], b[live] + shared[live]
        apart = words[p] ^ words[q]
        same = apart == 0
        lowest = np.frexp((apart & (~apart + np.uint64(1))).astype(np.float64))[1] - 1
        shared[live] += np.where(same, 8, lowest // 8)
        live = live[same & (np.maximum(p, q) + 8 < len(text))]
    return np.minimum(shared, len(text) - np.maximum(a, b))


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the `length` bytes from there also start elsewhere.

    The Burrows-Wheeler transform is kept as its runs.  At the head of each run, the
    suffix, its neighbour before it in order and the length of their match are sampled.
    Between samples, in text order, the neighbour moves along and the match shrinks by
    one byte a step, which gives the matching statistics of every position.
    """
    order = _suffix_order(text)
    before = text[order - 1]  # the transform; that of the first suffix is never a match
    heads = np.flatnonzero((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0)) + 1
    place, mate = order[heads], order[heads - 1]
    by_text = np.argsort(place)
    place, mate = place[by_text], mate[by_text]
    matched = _common(text, place, mate)
    until = np.append(place[1:], len(text))
    lone = order[0]  # has no neighbour before it, so a stream stops there
    stops = (place < lone) & (until > lone)
    until[stops] = lone
    steps = np.minimum(until - place, matched - length + 1)
    long = steps > 0
    marks = np.zeros(len(text) + 1, np.int64)
    for start in (place[long], mate[long]):
        np.add.at(marks, start, 1)
        np.add.at(marks, start + steps[long], -1)
    return np.cumsum(marks[:-1]) > 0
