"""Token ids of many texts at once.

Tokenizers that drop white space treat every word alone.  For these, each distinct word
is encoded once per worker and texts are put together from the words' ids.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from syncwright.llm.wordhash import text_bytes, word_hashes

#: A worker that holds more words, at some 40 bytes each, forgets those it met once.
_MOST_WORDS = 600_000


def gathered(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """values[first:first + size] of every pair, joined."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(first - (ends - size), size)]


class TextEncoder:
    """Encodes texts with the tokenizer that a JSON definition describes."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        # Hashes of the words met so far, in order, whether they came again, and where their
        # ids lie in _ids.
        self._words, self._again, self._ids = np.empty(0, np.uint64), np.empty(0, bool), np.empty(0, np.uint32)
        self._first, self._size = np.empty(0, np.int64), np.empty(0, np.int64)
        probe = "One two's\n\n 3 four."
        alone = [i for word in probe.split() for i in self._one(word)]
        self._by_word = alone == self._one(probe)

    def _forget(self) -> None:
        kept = np.flatnonzero(self._again)
        if len(kept) > _MOST_WORDS // 2:
            kept = kept[::2]
        self._ids = gathered(self._ids, self._first[kept], self._size[kept])
        self._words, self._size = self._words[kept], self._size[kept]
        self._first = np.cumsum(self._size) - self._size
        self._again = np.zeros(len(kept), bool)

    def _one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, again: np.ndarray, words: list[str]) -> None:
        ids, sizes = [], []
        for k in range(0, len(words), 2048):  # an encoding takes far more memory than its ids
            found = [e.ids for e in self._tokenizer.encode_batch_fast(words[k : k + 2048], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        size = np.array(sizes, np.int64)
        place = np.searchsorted(self._words, hashes)
        self._first = np.insert(self._first, place, len(self._ids) + np.cumsum(size) - size)
        self._size = np.insert(self._size, place, size)
        self._words = np.insert(self._words, place, hashes)
        self._again = np.insert(self._again, place, again)
        self._ids = np.concatenate([self._ids, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and each text's first (one more entry than texts).
        Null texts have no ids."""
        if not self._by_word:
            found = [self._one(t.as_py() or "") for t in texts]
            starts = np.cumsum([0, *map(len, found)])
            return np.fromiter(chain.from_iterable(found), np.uint32, int(starts[-1])), starts
        words, starts, first, last = word_hashes(texts, lower=False, places=True)
        if len(self._words) > _MOST_WORDS:
            self._forget()
        place = np.searchsorted(self._words, words)
        known = np.append(self._words, np.uint64(0))[place] == words
        self._again[place[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            data = text_bytes(texts)[0].tobytes()
            hashes, example, times = np.unique(words[new], return_index=True, return_counts=True)
            example = new[example]
            self._learn(hashes, times > 1, [data[a:b].decode() for a, b in zip(first[example].tolist(), last[example].tolist(), strict=True)])
            place = np.searchsorted(self._words, words)
        size = self._size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        return gathered(self._ids, self._first[place], size), ends[starts]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """This worker's encoder of the definition."""
    return TextEncoder(definition)
