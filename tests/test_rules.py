import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from syncwright.functions.normalize import canonical_json, double_text, fingerprint
from syncwright.functions.rules import is_generated
from syncwright.operators import graph, impact
from syncwright.operators.columns import constant_default
from syncwright.operators.delta import content_delta
from syncwright.sources import store

ROW_SCHEMA = ("id bigint, created_at timestamp_ntz, name string, price decimal(30,10), "
              "score double, seen timestamp_ntz, attrs string, tags array<string>, blob binary")
CONTENT = ["name", "price", "score", "seen", "attrs", "tags", "blob"]
T0 = dt.datetime(2026, 1, 2, 3, 4, 5, 6)


def _fp(spark, rows, columns=CONTENT, schema=ROW_SCHEMA):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(fingerprint(df, columns, ["attrs"])).collect()]


def _row(**kw):
    base = dict(id=1, created_at=T0, name="a", price=Decimal("1.5"), score=0.1, seen=T0,
                attrs='{"b": 1, "a": [1, 2]}', tags=["x", None], blob=b"\x00\x01")
    base.update(kw)
    return tuple(base[k] for k in ["id", "created_at", "name", "price", "score", "seen", "attrs",
                                   "tags", "blob"])


@pytest.mark.parametrize("change, same", [
    (dict(id=2, created_at=T0 + dt.timedelta(days=1)), True),
    (dict(attrs='{"a":[1,2],  "b":1}'), True),
    (dict(score=0.100000001), True),
    (dict(score=0.10000001), False),
    (dict(seen=T0 + dt.timedelta(microseconds=1)), False),
    (dict(tags=[None, "x"]), False),
    (dict(price=Decimal("1.5000000000")), True),
    (dict(name="A"), False),
    (dict(name="a "), False),
])
def test_row_equality_rule(spark, change, same):
    a, b = _fp(spark, [_row(), _row(**change)])
    assert (a == b) is same


def test_decimals_compare_exactly(spark):
    a, b = _fp(spark, [_row(price=Decimal("1234567890.1234567891")),
                       _row(price=Decimal("1234567890.1234567892"))])
    assert a != b


def test_null_empty_and_null_text_differ(spark):
    fps = _fp(spark, [_row(name=None), _row(name=""), _row(name="null"), _row(name=None)])
    assert fps[0] == fps[3]
    assert len({fps[0], fps[1], fps[2]}) == 3


def test_nan_infinity_and_binary_hash(spark):
    fps = _fp(spark, [_row(score=float("nan")), _row(score=float("nan")),
                      _row(score=float("inf")), _row(score=None), _row(blob=None)])
    assert fps[0] == fps[1]
    assert len({fps[0], fps[2], fps[3]}) == 3
    assert fps[4] != _fp(spark, [_row()])[0]


def test_column_order_does_not_matter_and_missing_column_is_null(spark):
    df = spark.createDataFrame([("a", 1)], "x string, y bigint")
    swapped = df.select("y", "x")
    assert (df.select(fingerprint(df, ["x", "y"])).first()[0]
            == swapped.select(fingerprint(swapped, ["y", "x"])).first()[0])
    with_null = spark.createDataFrame([("a", None)], "x string, z bigint")
    assert (df.select("x").select(fingerprint(df.select("x"), ["x", "z"])).first()[0]
            == with_null.select(fingerprint(with_null, ["x", "z"])).first()[0])


def test_canonical_json_and_doubles(spark):
    # Made-up JSON documents for the test.
    df = spark.createDataFrame([('{"b": {"d": 1, "c": 2}, "a": [2, 1]}',), ("not json",), (None,),
                                ('{"k":1,"k":2}',)], "j string")
    got = [r[0] for r in df.select(canonical_json(F.col("j"))).collect()]
    assert got == ['{"a":[2,1],"b":{"c":2,"d":1}}', "not json", None, '{"k":2}']
    d = spark.createDataFrame([(1.0,), (0.123456785,), (float("nan"),), (1e20,), (-0.0,)],
                              "x double")
    assert [r[0] for r in d.select(double_text(F.col("x"))).collect()] == [
        "1.0", "0.12345679", "NaN", "100000000000000000000.0", "0.0"]


def test_generated_rule(spark):
    rows = [("id", None, "bigint"), ("Updated_On", None, "timestamp"), ("user_id", None, "bigint"),
            ("k", "nextval('s')", "bigint"), ("u", "gen_random_uuid()", "uuid"),
            ("v", "uuid_generate_v4()", "uuid"), ("n", "NOW()", "timestamp"),
            ("s", None, "bigserial"), ("t", None, "text")]
    df = spark.createDataFrame(rows, "column_name string, column_default string, data_type string")
    got = [r[0] for r in df.select(is_generated(F.col("column_name"), F.col("column_default"),
                                                F.col("data_type"))).collect()]
    assert got == [True, True, False, True, False, True, True, True, False]


def test_constant_defaults():
    assert constant_default("'pending'::member_status") == "pending"
    assert constant_default("0") == "0"
    assert constant_default("now()") is None
    assert constant_default(None) is None


def _graph(spark, nodes, edges, kind="string"):
    n = spark.createDataFrame([(x,) for x in nodes], f"node {kind}")
    e = spark.createDataFrame(edges, f"child {kind}, parent {kind}")
    return n, e


SMALL = dict(
    nodes=["a", "b", "c", "d", "e", "f", "s", "x", "y", "z", "w"],
    # chain c -> b -> a; diamond d -> b, d -> e, e -> a; two edges f -> a;
    # self edge s; two-node cycle x <-> y with z below it; w -> unknown.
    edges=[("c", "b"), ("b", "a"), ("d", "b"), ("d", "e"), ("e", "a"), ("f", "a"), ("f", "a"),
           ("s", "s"), ("x", "y"), ("y", "x"), ("z", "x"), ("w", "missing")],
)


def test_levels_on_small_graphs(spark):
    n, e = _graph(spark, SMALL["nodes"], SMALL["edges"])
    got = {r["node"]: r["level"] for r in graph.peel_levels(n, e).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "e": 1, "d": 2, "f": 1, "s": None, "x": None,
                   "y": None, "z": None, "w": 0}


def test_cycles_on_small_graphs(spark):
    n, e = _graph(spark, SMALL["nodes"], SMALL["edges"])
    got = {r["node"]: r["component"] for r in graph.cycle_components(n, e).collect()}
    assert got == {"s": "s", "x": "x", "y": "x"}


def test_chain_levels_and_cycles(spark):
    # 1 <- 2 <- 3 <- ... <- 40 chain, a 3-cycle 50 -> 51 -> 52 -> 50 with 53 below,
    # a self link 60, and 70 pointing at a missing member.
    parents = [(i, i - 1) for i in range(2, 41)] + [(1, None)]
    parents += [(50, 51), (51, 52), (52, 50), (53, 50), (60, 60), (70, 999)]
    p = spark.createDataFrame(parents, "node bigint, parent bigint")
    n = p.select("node")
    levels = {r["node"]: r["level"] for r in graph.chain_levels(n, p).collect()}
    assert levels[1] == 0 and levels[40] == 39 and levels[70] == 0
    assert all(levels[k] is None for k in (50, 51, 52, 53, 60))
    cycles = {r["node"]: r["component"] for r in graph.chain_cycles(n, p).collect()}
    assert cycles == {50: 50, 51: 50, 52: 50, 60: 60}


def _catalog(spark, source_rows, target_rows=None, fk_rows=0, removed=False, retyped=False):
    tables = [(1, "source", "db", "public", "t", "BASE TABLE", source_rows)]
    if target_rows is not None:
        tables.append((2, "target", "db", "migrated", "t", "BASE TABLE", target_rows))
    t = spark.createDataFrame(tables, "table_oid bigint, side string, db_name string, "
                              "schema_name string, table_name string, table_type string, "
                              "live_rows bigint")
    cols = [("source", "t", "a", "integer"), ("target", "t", "a", "text" if retyped else "integer")]
    if removed:
        cols.append(("target", "t", "gone", "integer"))
    c = spark.createDataFrame(cols, "side string, table_name string, column_name string, "
                              "data_type string")
    f = spark.createDataFrame([("source", "t", "p")] * fk_rows,
                              "side string, table_name string, foreign_table_name string")
    return t, c, f


@pytest.mark.parametrize("kw, mode, level, reasons", [
    (dict(source_rows=1_000_000), "full", "low", []),
    (dict(source_rows=1_000_001), "full", "medium", ["large table"]),
    (dict(source_rows=10_000_001), "full", "high", ["large table", "very large table"]),
    (dict(source_rows=5, target_rows=0, removed=True), "full", "medium", ["columns removed"]),
    (dict(source_rows=5, target_rows=0, retyped=True), "full", "low", []),
    (dict(source_rows=5, target_rows=0, retyped=True), "incremental", "high", ["columns retyped"]),
    (dict(source_rows=5, fk_rows=5), "full", "low", []),
    (dict(source_rows=5, fk_rows=6), "full", "medium", ["many foreign keys"]),
    (dict(source_rows=5, fk_rows=6), "incremental", "low", []),
    (dict(source_rows=5, target_rows=1), "full", "high", ["rows deleted"]),
    (dict(source_rows=5, target_rows=1), "incremental", "low", []),
])
def test_risk_thresholds(spark, kw, mode, level, reasons):
    t, c, f = _catalog(spark, **kw)
    r = impact.table_risk_levels(t, c, f, mode).first()
    assert (r["risk_level"], list(r["reasons"])) == (level, reasons)


def test_summary_with_cycle_is_critical(spark):
    t, c, f = _catalog(spark, 60_000_000)
    cyc = spark.createDataFrame([("t", "t")], "node string, component string")
    s = impact.impact_summary(t, c, f, cyc).first()
    assert s["overall_risk"] == "critical" and not s["safe"]
    assert list(s["warnings"]) == ["circular dependencies", "more than 50M rows"]
    s2 = impact.impact_summary(t, c, f, cyc.limit(0)).first()
    assert s2["overall_risk"] == "high" and list(s2["warnings"]) == ["more than 50M rows"]


def test_membership_delta_keeps_all_copies(spark):
    src = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], "v string")
    dst = spark.createDataFrame([("b",)], "v string")
    got = sorted(r["v"] for r in content_delta(src, dst, ["v"]).collect())
    assert got == ["a", "a", "c"]


def test_store_append_and_refused_overwrite(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    assert store.overwrite(df, path) == 2
    assert store.append(spark.createDataFrame([(3,)], "x bigint"), path) == 1
    assert store.append(spark.createDataFrame([], "x bigint"), path) == 0
    current = store.read_table(spark, path, "x bigint")
    assert sorted(r["x"] for r in current.collect()) == [1, 2, 3]
    with pytest.raises(store.StoreError):
        store.overwrite(current, path)
    assert sorted(r["x"] for r in store.read_table(spark, path, "x bigint").collect()) == [1, 2, 3]
    assert store.create_if_absent(spark, path, df.schema) is False
    assert store.create_if_absent(spark, f"{scratch}/ns/new", df.schema) is True
    assert store.read_table(spark, f"{scratch}/ns/new", "x bigint").count() == 0


def test_table_scan_columns(spark, sf01):
    from syncwright.plans import jobs
    assert jobs.table_scan(spark, sf01, ["note", "id"]).columns == ["note", "id"]
    empty = jobs.table_scan(spark, sf01, [])
    assert empty.columns == [] and empty.count() == 0
    with pytest.raises(store.StoreError):
        jobs.table_scan(spark, sf01, ["nope"])


def _sequential_order(nodes, edges):
    """The load order placed one node at a time, for comparison."""
    nodes = set(nodes)
    parents = {n: {p for c, p in edges if c == n and p in nodes} for n in nodes}
    placed, order = set(), []
    while len(order) < len(nodes):
        ready = sorted(n for n in nodes - placed if parents[n] <= placed)
        nxt = ready[:1] if ready else sorted(nodes - placed)
        for n in nxt:
            placed.add(n)
            order.append(n)
    return {n: i + 1 for i, n in enumerate(order)}


@pytest.mark.parametrize("edges", [
    SMALL["edges"],
    # A node that becomes ready mid-way and sorts before other ready nodes.
    [("b", "a"), ("c", "z"), ("y", "a")],
    [("m", "a"), ("b", "m"), ("c", "b"), ("d", "q"), ("q", "p"), ("n", "d")],
])
def test_load_order_matches_sequential_placement(spark, edges):
    names = sorted({x for e in edges for x in e if x != "missing"} | {"k"})
    n, e = _graph(spark, names, edges)
    got = {r["node"]: r["position"] for r in graph.load_order(n, e).collect()}
    assert got == _sequential_order(names, edges)


def test_load_order_takes_as_many_rounds_as_levels(spark):
    """Among 40 ready tables in turn, each lets a smaller one go next; chains of two need two levels."""
    names = [f"{side}{k:02d}" for k in range(40) for side in ("a", "b")]
    edges = [(f"a{k:02d}", f"b{k:02d}") for k in range(40)]
    n, e = _graph(spark, names, edges)
    got = {r["node"]: r["position"] for r in graph.load_order(n, e, max_rounds=3).collect()}
    assert got == _sequential_order(names, edges)


def test_load_order_of_random_graphs(spark):
    rng = random.Random(5)
    for _ in range(4):
        names = [f"t{k:02d}" for k in range(30)]
        rank = rng.sample(names, len(names))
        edges = [(rank[max(i, j)], rank[min(i, j)]) for i, j in (rng.choices(range(30), k=2) for _ in range(35)) if i != j]
        edges += [(rank[20], rank[21]), (rank[21], rank[20])]
        n, e = _graph(spark, names, edges)
        got = {r["node"]: r["position"] for r in graph.load_order(n, e).collect()}
        assert got == _sequential_order(names, edges)
