"""Undeclared keys, links and renamed columns against searches over all values in plain Python."""

import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from syncwright.operators import discover
from syncwright.plans import jobs
from syncwright.plans.workspace import Workspace
from tests import brute


def plain(v):
    """A value that equals another exactly when Spark says so."""
    if isinstance(v, list):
        return tuple(plain(x) for x in v)
    return "NaN" if v != v else v


def unique_sets(rows, columns):
    """Every smallest column set without nulls or repeats, by trying all sets."""
    usable = [c for c in columns if rows and all(r[c] is not None for r in rows)]
    keys = []
    for size in range(1, len(usable) + 1):
        for names in combinations(usable, size):
            if not any(set(k) <= set(names) for k in keys) and len({tuple(plain(r[c]) for c in names) for r in rows}) == len(rows):
                keys.append(names)
    return {tuple(k) for k in keys}


@pytest.mark.parametrize("first_rows", [20_000, 3])
def test_keys_equal_a_search_over_all_sets(spark, data_root, first_rows, monkeypatch):
    monkeypatch.setattr(discover, "FIRST_ROWS", first_rows)
    ws = Workspace(spark, f"{data_root}/sf0.001")
    names = ["nation", "supplier", "customer", "member_src", "events"]
    found = discover.key_candidates(spark, {n: ws.table(n) for n in names}).collect()
    for name in names:
        wanted = unique_sets(brute.load(ws.path(name)), ws.table(name).columns)
        assert {tuple(r["key_columns"]) for r in found if r["table_name"] == name} == wanted
    assert len(found) == len({(r["table_name"], tuple(r["key_columns"])) for r in found})


@pytest.mark.parametrize("first_rows", [20_000, 2])
def test_keys_of_odd_values(spark, first_rows, monkeypatch):
    monkeypatch.setattr(discover, "FIRST_ROWS", first_rows)
    nan = float("nan")

    def keys(rows, schema):
        return {tuple(k) for k in discover.table_keys(spark.createDataFrame(rows, schema))}

    arrays = [([1], [2], 1), ([1, 2], [], 1), ([1, None], [], 1), ([None, 1], [], 1)]
    assert keys(arrays, "a array<int>, b array<int>, c int") == {("a",)}
    assert keys([(0.0, "a"), (-0.0, "b"), (1.0, "a")], "x double, s string") == {("x", "s")}
    assert keys([(nan, "a"), (nan, "A"), (1.0, "a ")], "x double, s string") == {("s",)}
    assert keys([(1, None), (2, "a")], "k int, s string") == {("k",)}
    assert keys([(1, "a")], "k int, s string") == {("k",), ("s",)}
    assert keys([(1, "a"), (1, "a"), (2, "b")], "k int, s string") == set()
    assert keys([], "k int, s string") == set()


def test_a_key_search_leaves_no_shuffle_files(spark):
    def held():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = held()
    rows = spark.range(2000).selectExpr("id DIV 50 AS a", "id % 50 AS b", "id AS c")
    found = discover.key_candidates(spark, {"t": rows}).collect()
    assert {tuple(r["key_columns"]) for r in found} == {("a", "b"), ("c",)}
    end = time.monotonic() + 10
    while held() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not held() - before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_equal_a_comparison_of_all_values(spark, data_root, folder):
    ws = Workspace(spark, f"{data_root}/{folder}")
    columns = {}
    for table in ws.source_tables():
        rows = brute.load(ws.path(table))
        for f in ws.table(table).schema.fields:
            kind = f.dataType.simpleString()
            if kind in ("int", "bigint", "string"):
                values = [r[f.name] for r in rows]
                columns[table, f.name] = (kind == "string", Counter(v for v in values if v is not None), None in values)
    wanted = set()
    for child, (is_text, values, _) in columns.items():
        for parent, (other, held, has_null) in columns.items():
            if child == parent or is_text != other or not values or has_null or not held or max(held.values()) > 1:
                continue
            shared = len(values.keys() & held.keys())
            if shared / len(values) >= 0.9:
                wanted.add((*child, *parent, shared / len(values), shared / len(held),
                            sum(n for v, n in values.items() if v not in held)))
    found = [tuple(r) for r in jobs.implied_foreign_keys(spark, ws.root).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_renames_equal_pairing_by_hand(spark, data_root, folder):
    ws = Workspace(spark, f"{data_root}/{folder}")
    sides = []
    for table, other in (("member_src", "member_v2"), ("member_v2", "member_src")):
        rows, known = brute.load(ws.path(table)), ws.table(other).columns
        sides.append({f.name: (f.dataType, Counter(r[f.name] for r in rows if r[f.name] is not None))
                      for f in ws.table(table).schema.fields if f.name not in known})
    scores = []
    for s, (old_type, old) in sides[0].items():
        for t, (new_type, new) in sides[1].items():
            if old_type == new_type and old and new:
                scores.append((-sum(min(Fraction(n, old.total()), Fraction(new[v], new.total())) for v, n in old.items()), s, t))
    wanted = set()
    for score, s, t in sorted(scores):
        if -score >= Fraction(1, 2) and s in sides[0] and t in sides[1]:
            wanted.add((s, t, "renamed", float(-score)))
            del sides[0][s], sides[1][t]
    wanted |= {(s, None, "removed", None) for s in sides[0]} | {(None, t, "added", None) for t in sides[1]}
    found = [tuple(r) for r in jobs.renamed_columns(spark, ws.root).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_renames_of_empty_and_tied_columns(spark):
    old = spark.createDataFrame([(1, 1, None), (2, 2, None)], "b int, a int, e string")
    new = spark.createDataFrame([(1, 1, None), (2, 2, None)], "y int, x int, f string")
    assert {tuple(r) for r in discover.renamed_columns(old, new).collect()} == {
        ("a", "x", "renamed", 1.0), ("b", "y", "renamed", 1.0), ("e", None, "removed", None), (None, "f", "added", None)}
    assert {r["change"] for r in discover.renamed_columns(old.limit(0), new).collect()} == {"removed", "added"}
