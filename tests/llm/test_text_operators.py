"""Duplicates, repeated passages, rules, languages, quality and benchmark copies."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from syncwright.llm import decontaminate, langid, quality, repeats, rules
from tests.llm.corpora import frame, sentence


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("index_bytes", [repeats.INDEX_BYTES, 500])
def test_repeated_passages_match_a_count_of_all_windows(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(repeats, "INDEX_BYTES", index_bytes)
    docs = frame(spark)
    rows = repeats.remove_repeats(docs, length=60).select(
        "text", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256").collect()
    expected = _without_repeats([r["text"] for r in rows], 60)
    assert [tuple(r)[1:] for r in rows] == expected
    assert len(rows) == docs.count()


def test_a_passage_repeated_at_the_distance_of_one_anchor_per_window(spark):
    line = sentence(random.Random(8), 60)[: 200 - 15 - 1] + "\n"
    docs = spark.createDataFrame([(1, line * 3)], "doc_id long, text string")
    row = repeats.remove_repeats(docs).select("cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256").first()
    assert [tuple(row)] == _without_repeats([line * 3], 200)
    assert row["n_removed"] == 555


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times = Counter(grams)
    repeated = {k + j for k, g in enumerate(grams) if times[g] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rule_measurements_match_a_plain_count(spark):
    rows = rules.ledger(frame(spark)).collect()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _measured(r["text"])


def test_ablations_match_judging_again_without_the_rule(spark):
    ledger = rules.ledger(frame(spark))
    bits = [r["failures"] & rules.mask("1") for r in ledger.collect()]
    names = list(rules.RULES)
    for r in rules.ablations(ledger, "1").collect():
        bit = 1 << names.index(r["rule"])
        assert r["failed"] == sum(b & bit != 0 for b in bits)
        assert r["rescued"] == sum(b != 0 and b & ~bit == 0 for b in bits)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrst"}
    rows = [(k, sentence(rng, 40, letters[lang]), lang) for k, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame([*rows, (999, None, "aa"), (998, "text without label", None)], "doc_id long, text string, lang string")
    filters = langid.fit(docs.where("doc_id % 4 <> 2"))
    found = docs.where("doc_id % 4 = 2").select("lang", langid.language_of(spark, filters).alias("f")).select("lang", "f.*").collect()
    right = [r["lang"] == r["lang_pred"] for r in found if r["lang"]]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !?",)], "text string").select(langid.language_of(spark, filters)["lang_pred"])
    assert {r[0] for r in odd.collect()} == {langid.UNKNOWN}


def test_languages_without_any_label(spark):
    filters = langid.fit(spark.createDataFrame([("some text", None)], "text string, lang string"))
    assert spark.createDataFrame([("some text",)], "text string").select(langid.language_of(spark, filters)["lang_pred"]).first()[0] == "und"


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for k in range(600):
        text = sentence(rng, rng.randint(10, 80))
        rows.append((k, text if k % 3 else text.replace(" ", "### "), int(k % 3 > 0)))
    docs = spark.createDataFrame([*rows, (1000, None, 1), (1001, "", None)], "doc_id long, text string, quality int")
    model = quality.fit(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0").select("quality", quality.quality_of(spark, model).alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in found)
    assert np.mean([(r["p"] >= 0.5) == (r["quality"] == 1) for r in found if r["quality"] is not None]) > 0.95


def test_isotonic_levels_rise():
    edges, levels = quality.isotonic(np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert levels.tolist() == [0, 0, 0.5, 0.5, 1, 1]
    assert edges.tolist() == [0, 0, 1, 2, 3, 3]


def _smith_waterman(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1))
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / (2 * len(a))


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(5)
    items = [rng.integers(2, 6, rng.integers(3, 12)).astype(np.uint64) for _ in range(50)]
    texts = [rng.integers(2, 6, rng.integers(0, 20)).astype(np.uint64) for _ in range(50)]
    assert decontaminate.align(items, texts).tolist() == [_smith_waterman(a, b) for a, b in zip(items, texts, strict=True)]


def test_copied_and_edited_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [(k, sentence(rng, 30)) for k in range(20)] + [(90, None), (91, "too short")]
    docs = [(k, sentence(rng, 200)) for k in range(40)]
    expected = set()
    for k in range(10):
        words = items[k][1].upper().split()
        if k % 2:
            words[7], words[19] = "changed", "more words"
            del words[25]
        docs[k] = (k, f"{docs[k][1]} {', '.join(words)} {sentence(rng, 50)}")
        expected.add((k, k))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, docs + [(50, None), (51, "")]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert decontaminate.contaminated(frame(spark, []), benchmark).count() == 0
    assert decontaminate.contaminated(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_edited_copies_are_found_beside_intact_ones(spark):
    rng = random.Random(7)
    items = [sentence(rng, 40).split() for _ in range(6)]
    docs = []
    for item in items:
        scattered = ["changed" if k % 6 == 3 else w for k, w in enumerate(item)]
        apart = [x for k, w in enumerate(item) for x in ((w, "added") if k % 2 else (w,))]
        half = [w if k % 3 else "changed" for k, w in enumerate(item)]
        docs += [[*sentence(rng, rng.randint(0, 90)).split(), *copy, *sentence(rng, 20).split()] for copy in (item, scattered, apart, half)]
    expected = {(d, i): share for d, doc in enumerate(docs) for i, item in enumerate(items)
                if (share := _smith_waterman(item, doc)) >= decontaminate.SIMILARITY}
    assert len(expected) == 18
    found = decontaminate.contaminated(
        spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == expected


def test_short_benchmark_items_are_found_as_exact_sequences(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "Photosynthesis"), (3, "name the seven seas of the world"), (4, "?!"), (5, None)]
    docs = [(1, "quiz: who wrote hamlet"), (2, "who once wrote hamlet"), (3, "on photosynthesis, and who wrote"), (4, "hamlet"),
            (5, "First, name the seven seas of the world."), (6, "name the seven seas of this world")]
    found = decontaminate.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1.0, 1), (3, 2, 1.0, 1), (5, 3, 1.0, 1)}
