"""Vector searches against comparing every pair."""

import math

import numpy as np
import pytest

from syncwright.llm import negatives, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id int, score string"


def vectors(seed=3, count=400, width=12):
    """Made-up vectors: random ones, copies, near copies, and rows that cannot be compared."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(count, width)).astype(np.float32)
    rows[50:90] = rows[7]
    rows[90:130] = rows[7] + 0.001 * rng.normal(size=(40, width))
    found = [(k, v.tolist(), int(k % 4), 0, "x") for k, v in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * width, [nan] * width, [inf] + [1.0] * (width - 1), [1.0], [0.0] * width]
    found += [(1000 + k, v, 1, 0, "x") for k, v in enumerate(odd)]
    return found + [(2000, rows[0].tolist(), None, 0, "x"), (None, rows[0].tolist(), 1, 0, "x")]


def comparable(rows, width=12):
    return {i: np.array(v, float) for i, v, *_ in rows
            if i is not None and v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}


def test_neighbours_are_exact_in_score_and_few_are_missed(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(table.where("vec_id % 5 = 0"), table, most=10).collect()
    held = {i: v for i, v in comparable(rows).items() if v.any()}
    given = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        given.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(given) == {i for i in held if i % 5 == 0}
    caught = 0
    for query, hits in given.items():
        score = {i: float(v @ held[query]) for i, v in held.items() if i != query}
        assert len(hits) == 10 and all(abs(s - score[i]) < 1e-9 for i, s in hits)
        assert hits == sorted(hits, key=lambda h: (-h[1], h[0]))
        last = sorted(score.values(), reverse=True)[9]
        caught += sum(s >= last - 1e-9 for _, s in hits)
    assert caught >= 0.95 * 10 * len(given)


def test_codes_within_a_radius_are_all_found():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 256, (300, 16)).astype(np.uint8)
    codes[100:200] = codes[0] ^ (1 << rng.integers(0, 8, (100, 16))).astype(np.uint8) * (rng.random((100, 16)) < 0.4)
    asked, radius = codes[:60], rng.integers(0, 129, 60)
    query, row = neighbours.PartIndex(codes).within(asked, radius)
    apart = np.bitwise_count(asked[:, None] ^ codes).sum(axis=2, dtype=int)
    assert set(zip(query.tolist(), row.tolist(), strict=True)) == set(map(tuple, np.argwhere(apart <= radius[:, None]).tolist()))


def expected_negatives(rows, positives, most, width):
    held = comparable(rows, width)
    label = {i: lab for i, _, lab, *_ in rows if i in held and lab is not None}
    whole = {i: [math.floor(256 * x) for x in held[i]] for i in label}
    out = []
    for a in (i for i in label if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], v, strict=True)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            inside = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(inside[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [12, 3])
def test_hard_negatives_equal_all_pairs(spark, width):
    rows = vectors(seed=width, width=width)
    if width == 3:  # few labels: windows that never fill
        rows = [(i, v, 0 if lab is not None and i is not None and i % 29 else lab, *rest) for i, v, lab, *rest in rows]
    table = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(table.where("vec_id % 10 = 0"), table)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, 5, 10, width)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(none, none).count() == 0
    assert negatives.hard_negatives(none, none).count() == 0
