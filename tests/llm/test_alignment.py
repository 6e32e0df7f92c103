"""Token alignment against a token-by-token model, and group labels of long chains."""

import hashlib
import json
import os
from bisect import bisect_left
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from syncwright.llm import alignment
from tests.llm.corpora import documents, frame


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def one_by_one(texts, paths):
    """Each text's figures, found by looking at every token's byte range."""
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    vocabulary = json.loads(open(paths[0]).read())["model"]["vocab"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    pieces_a = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items()}

    def piece_b(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def spans(ids, piece):
        end, out = 0, []
        for i in ids:
            out.append((i, end, end := end + len(piece(i))))
        return out

    found = []
    for text in texts:
        found.append(None)
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        whole = (" " + text).encode()
        if b"".join(map(pieces_a.get, a)) != whole or b"".join(map(piece_b, b)) != whole:
            continue
        a, b = spans(a, pieces_a.get), spans(b, piece_b)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        held = [([], []) for _ in cuts]
        for k, side in enumerate((a, b)):
            for i, _, e in side:
                held[bisect_left(cuts, e)][k].append(str(i))
        groups = ["|".join(map(",".join, sides)) for sides in held]
        links, low = [], 0
        for i, s, e in a:
            while b[low][2] <= s:
                low += 1
            k = low
            while k < len(b) and b[k][1] < e:
                links.append((i, b[k][0]))
                k += 1
        found[-1] = (len(a), len(b), groups, links)
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (len_a, len_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest())
        for len_a, len_b, groups, links in ((f or (0, 0, None, ())) if f else (0, 0, [], []) for f in found)
    ]


def rows_of(frame):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1, *r[1:]) for r in frame.collect())


# Made-up texts with unusual white space, special tokens, control characters and piece markers.
ODD = ["".join(p) for p in product(["a", " ", "\n", " "], repeat=4)] + [
    "<|endoftext|> <s> x", "it's  two   spaces ", "tab\t\tend\t", "null\x00byte", "▁marker", "a ▁ b", "　wide space",
    "trailing  ", "́ combining", "café \U0001F600\U0001F600", "x\r\n\r\n y", "  ", " ", "don't 'll we've", "1234567 89"]


def test_every_figure_equals_the_token_by_token_model(spark, paths):
    rows = documents() + [(1000 + k, text) for k, text in enumerate(ODD)]
    docs = frame(spark, rows)
    given = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    wanted = one_by_one([t for _, t in given], paths)
    none = hashlib.sha256(b"").hexdigest()
    wanted = [(i if i is not None else -1, *w[:-1], "" if w[-1] == none else w[-1]) for (i, _), w in zip(given, wanted, strict=True)]
    assert rows_of(alignment.aligned(docs, *paths)) == sorted(wanted)


def test_counts_split_over_several_tables_add_up(spark, paths, monkeypatch):
    docs = frame(spark)
    whole = rows_of(alignment.aligned(docs, *paths))
    monkeypatch.setattr(alignment, "TABLE_PAIRS", 300)
    assert rows_of(alignment.aligned(docs, *paths)) == whole


def test_empty_table(spark, paths):
    assert alignment.aligned(frame(spark, []), *paths).count() == 0


def test_pointers_reach_the_end_of_long_groups():
    # Ends never meet until the last byte, so all tokens form one group.
    a, b = np.append(np.arange(2, 20001, 2), 20001), np.append(np.arange(1, 20001, 2), 20001)
    last_a, last_b = alignment.group_ends(a, b)
    assert set(last_a) | set(last_b) == {len(b) - 1}
