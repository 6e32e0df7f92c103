"""Store syncs, replica repairs and tenant extracts against row-at-a-time models."""

import glob
import json
from collections import Counter
from pathlib import Path

import pytest

from syncwright.operators import columns as colops
from syncwright.operators import graph
from syncwright.plans import extract, jobs, repair, sync
from syncwright.plans.workspace import Workspace
from syncwright.sources import store
from syncwright.sources.ledger import Ledger
from syncwright.spec import TableSpec
from tests import brute

SPEC = TableSpec("notes", "id bigint, name string, score double, data string", ("id",), ("id",), ("data",))


def files_of(path):
    return {f: Path(f).read_bytes() for f in glob.glob(f"{path}/_load=*/*.parquet")}


def content(df):
    return Counter((r["name"], r["score"], json.dumps(json.loads(r["data"]), sort_keys=True) if r["data"] else None) for r in df.collect())


@pytest.fixture()
def replica(spark, tmp_path):
    """A source with repeated rows, and a replica in three files: the first one is right."""
    source = [(k, f"n{k}", 0.5 * k, '{"a": 1, "b": 2}') for k in range(20)]
    source += [(100 + k, "hot", None, None) for k in range(30)] + [(200, "new", 1.0, None)] * 3
    right = [(1000 + k, f"n{k}", 0.5 * k, '{"b":2,"a":1}') for k in range(10)]
    second = [(2000 + k, "hot", None, None) for k in range(25)] + [(2100, "n10", 5.0, '{"a": 9}')]
    third = [(3000 + k, "hot", None, None) for k in range(12)] + [(3100, "gone", None, None)]
    paths = str(tmp_path / "source.parquet"), str(tmp_path / "notes")
    spark.createDataFrame(source, SPEC.schema).write.parquet(paths[0])
    for rows in (right, second, third):
        store.append(spark.createDataFrame(rows, SPEC.schema).coalesce(1), paths[1])
    return sync.TableJob(SPEC, *paths)


def test_a_repair_leaves_each_content_as_often_as_the_source_has_it(spark, replica):
    before = files_of(replica.target_path)
    kept = {r["id"] for r in store.read_table(spark, replica.target_path, SPEC.schema).where("name like 'n%' and id < 2000").collect()}
    result = repair.repair_table(spark, replica)
    source = store.read_table(spark, replica.source_path, SPEC.schema)
    dest = store.read_table(spark, replica.target_path, SPEC.schema)
    assert content(dest) == content(source)
    assert result == dict(table_name="notes", dest_rows_before=49, rows_deleted=9, rows_inserted=13, dest_rows_after=53)
    assert kept <= {r["id"] for r in dest.collect()}
    after = files_of(replica.target_path)
    assert sum(after.get(f) == data for f, data in before.items()) >= 1
    again = repair.repair_table(spark, replica)
    assert (again["rows_deleted"], again["rows_inserted"], files_of(replica.target_path)) == (0, 0, after)


def test_a_failed_repair_keeps_the_old_table(spark, replica, monkeypatch):
    before = files_of(replica.target_path)
    rename = store._rename

    def fail(session, src, dst):
        if "_staging" in src:
            raise store.StoreError("made up for the test")
        rename(session, src, dst)

    monkeypatch.setattr(store, "_rename", fail)
    with pytest.raises(store.StoreError):
        repair.repair_table(spark, replica)
    assert files_of(replica.target_path) == before


def test_a_missing_replica_is_filled(spark, replica, tmp_path):
    job = sync.TableJob(SPEC, replica.source_path, str(tmp_path / "fresh"))
    assert repair.repair_table(spark, job)["rows_inserted"] == 53


def test_tables_with_the_load_column_are_refused(spark, tmp_path):
    with pytest.raises(store.StoreError):
        store.append(spark.range(2).withColumnRenamed("id", store.LOAD), str(tmp_path / "t"))
    batch = spark.createDataFrame([("b7",)], "batch string")
    store.overwrite(batch, str(tmp_path / "batches"))
    assert spark.read.parquet(str(tmp_path / "batches")).first()["batch"] == "b7"


def test_a_store_sync_needs_no_declarations_and_repeats_nothing(spark, tmp_path):
    names = {"audit_logs": "id bigint, data string, note string", "things": "id bigint, ratio float, parts array<int>"}
    rows = {"audit_logs": [(1, '{"a":1}', "x"), (2, '{"a": 1}', "x"), (3, None, None)],
            "things": [(1, 0.5, [1]), (1, 0.5, [1]), (2, None, None)]}
    columns = spark.createDataFrame(
        [("source", "audit_logs", c, t, t, None) for c, t in (("id", "bigint"), ("data", "jsonb"), ("note", "text"))],
        "side string, table_name string, column_name string, data_type string, udt_name string, column_default string")
    tables = []
    for name, schema in names.items():
        spark.createDataFrame(rows[name], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        tables.append(sync.StoreTable(name, str(tmp_path / f"{name}.parquet"), str(tmp_path / "copy" / name), name))
    assert store.table_names(spark, str(tmp_path)) == sorted(names)
    store.append(spark.createDataFrame([('{ "a" : 1 }', "x")], "data string, note string"), str(tmp_path / "copy" / "audit_logs"))
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def run(given):
        return {r["table_name"]: (r["action"], r["column_names"], r["source_rows"], r["rows_appended"], r["status"])
                for r in sync.sync_store(spark, given, columns, ledger, raise_on_failure=False).collect()}

    missing = sync.StoreTable("lost", str(tmp_path / "lost.parquet"), str(tmp_path / "copy" / "lost"), "lost")
    assert run([missing, *tables]) == {
        "lost": ("create", None, None, 0, "failed"),
        "audit_logs": ("insert", ["data", "note"], 3, 1, "completed"),
        "things": ("create", ["id", "ratio", "parts"], 3, 3, "completed")}
    assert {name: r[3] for name, r in run(tables).items()} == {"audit_logs": 0, "things": 0}
    with pytest.raises(sync.SyncFailed):
        sync.sync_store(spark, [missing], columns, ledger)
    events = store.read_table(spark, str(tmp_path / "ledger"))
    assert events.where("status = 'failed'").count() == 2 and events.count() == 12


def test_declared_columns_of_the_target_are_all_present(spark, sf01):
    target = colops.table_columns(Workspace(spark, sf01).catalog("columns"), "members", "target")
    found = jobs.conform_schema(spark, sf01)
    assert found.columns == [c["column_name"] for c in target] and {"signup_at", "updated_at"} <= set(found.columns)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    cuts, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut(df))
    links = spark.range(10_000).selectExpr("id node", "if(id = 0, null, id - 1) parent")
    found = graph.ancestors(links, spark.createDataFrame([(9999,), (5000,), (77777,)], "node bigint"))
    assert len(cuts) <= 2 * 16
    assert found.count() == 10_000 and found.where("distance <> if(node > 5000, 10000 - node, 5001 - node)").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_an_extract_holds_everyone_a_tenant_links_to(spark, data_root, tmp_path, folder):
    audit, members = (brute.load(f"{data_root}/{folder}/{t}.parquet") for t in ("audit_src", "member_src"))
    parent = {m["member_id"]: m["referred_by"] for m in members}
    rows = [a for a in audit if a["tenant"] == "tn-00001"]
    hops, front = {}, {a["actor_id"] for a in rows} & set(parent)
    while front:
        hops |= dict.fromkeys(front, max(hops.values(), default=0) + 1)
        front = {parent[m] for m in front} & set(parent) - set(hops)
    ws = Workspace(spark, f"{data_root}/{folder}")
    found = extract.tenant_extract(spark, ws.source("audit_logs"), ws.source("members"), "tn-00001", str(tmp_path)).collect()
    assert {r["row_key"]: r["hops"] for r in found if r["table_name"] == "members"} == hops
    assert sorted(r["row_key"] for r in found if r["hops"] == 0) == sorted(a["id"] for a in rows)
    assert store.read_table(spark, f"{tmp_path}/members").count() == len(hops)
    assert store.read_table(spark, f"{tmp_path}/audit_logs").columns == list(audit[0])
