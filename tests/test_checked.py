"""A checked copy against rules applied row by row, and what it leaves behind when it fails."""

from decimal import Decimal

import pytest

from syncwright.plans import jobs
from syncwright.plans.checked import checked_copy
from syncwright.plans.sync import TableJob
from syncwright.plans.workspace import PAIRS, Workspace
from syncwright.sources import store
from syncwright.sources.ledger import Ledger
from syncwright.spec import LEDGER
from tests import brute

KEYS = {"members": ("member_id", "referred_by"), "audit_logs": ("id", "actor_id")}


def broken_rules(row, target, labels):
    found = set()
    for c in target:
        v = row.get(c["column_name"])
        if c["column_name"] not in row:
            continue
        if v is None:
            found |= {"not_null"} if c["is_nullable"] == "NO" else set()
            continue
        if c["character_maximum_length"] is not None and len(str(v)) > c["character_maximum_length"]:
            found.add("max_length")
        if c["data_type"] == "numeric" and c["numeric_precision"] is not None:
            scale = c["numeric_scale"] or 0
            v = Decimal(str(v))
            if abs(v) >= 10 ** (c["numeric_precision"] - scale) or v != round(v, scale):
                found.add("numeric_precision")
        if c["data_type"] == "USER-DEFINED" and v not in labels.get(c["udt_name"], []):
            found.add("enum")
    return found


def rejected_rows(source, rules):
    """Reasons by table and key, adding rejected parents until none is left to add."""
    reasons = {(t, r[KEYS[t][0]]): broken_rules(r, *rules[t]) for t in source for r in source[t]}
    members = {r["member_id"] for r in source["members"]}
    links = [(t, r[KEYS[t][0]], r[KEYS[t][1]]) for t in source for r in source[t] if r[KEYS[t][1]] is not None]
    changed = True
    while changed:
        changed = False
        for table, key, parent in links:
            why = "missing_parent" if parent not in members else "rejected_parent" if reasons["members", parent] else None
            if why and why not in reasons[table, key]:
                reasons[table, key].add(why)
                changed = True
    return {k: sorted(v) for k, v in reasons.items() if v}


def run(spark, root, scratch, members=None):
    ws = Workspace(spark, root)
    copies = {t: TableJob(PAIRS[t].spec, ws.path(PAIRS[t].source), f"{scratch}/migrated/{t}") for t in KEYS}
    if members is not None:
        copies["members"] = TableJob(PAIRS["members"].spec, members, copies["members"].target_path)
    rules = {t: jobs.gate_rules(ws, t) for t in KEYS}
    ledger = Ledger(spark, f"{scratch}/ledger", source_db="db", source_host="host", target_schema="migrated", total_tables=2)
    found = checked_copy(spark, copies["members"], copies["audit_logs"], ("referred_by", "actor_id"),
                         {t: r[0] for t, r in rules.items()}, rules["members"][1], ledger, f"{scratch}/review")
    return found, rules


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_row_is_copied_or_rejected(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    found, rules = run(spark, root, scratch)
    source = {t: brute.load(f"{root}/{PAIRS[t].source}.parquet") for t in KEYS}
    wanted = rejected_rows(source, rules)
    rows = found.collect()
    assert {(r["table_name"], r["row_key"]): r["reasons"] for r in rows} == wanted
    assert len(rows) == len(wanted)
    for table, (key, _) in KEYS.items():
        copied = store.read_table(spark, f"{scratch}/migrated/{table}", PAIRS[table].spec.schema).collect()
        assert sorted(r[key] for r in copied) == sorted(r[key] for r in source[table] if (table, r[key]) not in wanted)
        review = store.read_table(spark, f"{scratch}/review/{table}")
        assert set(PAIRS[table].spec.columns) | {"reasons"} <= set(review.columns)
    events = store.read_table(spark, f"{scratch}/ledger", LEDGER.schema).collect()
    assert sorted((e["table_name"], e["seq"], e["migration_type"]) for e in events) == [
        (t, n, "full_migration") for t in sorted(KEYS) for n in (0, 1)]


def test_referral_chains_and_cycles(spark, data_root, scratch):
    """Made-up members: a chain below a bad status, a cycle of good ones, and one that holds a bad one."""
    root = f"{data_root}/sf0.001"
    good = Workspace(spark, root).source("members").where("status = 'active'").first().asDict()
    parents = {1: None, **{n: n - 1 for n in range(2, 40)}, 50: 51, 51: 52, 52: 50, 60: 61, 61: 60, 62: 60, 70: 70, 71: 71, 80: 999}
    bad = {3, 61, 71}
    rows = [{**good, "member_id": n, "referred_by": p, "status": "no such status" if n in bad else "active"}
            for n, p in parents.items()]
    spark.createDataFrame(rows, PAIRS["members"].spec.schema).write.parquet(f"{scratch}/source")
    found, _ = run(spark, root, scratch, members=f"{scratch}/source")
    reasons = {r["row_key"]: r["reasons"] for r in found.where("table_name = 'members'").collect()}
    assert reasons == {3: ["enum"], **{n: ["rejected_parent"] for n in (*range(4, 40), 60, 62)}, 61: ["enum", "rejected_parent"],
                       71: ["enum", "rejected_parent"], 80: ["missing_parent"]}


def test_a_failed_copy_keeps_both_tables(spark, data_root, scratch, monkeypatch):
    old = spark.createDataFrame([(1,)], "id bigint")
    for table in KEYS:
        store.overwrite(old, f"{scratch}/migrated/{table}")
    rename, done = store._rename, []

    def failing(session, source, target):
        if target.endswith("/migrated/audit_logs") and not done:
            done.append(target)
            raise store.StoreError("made-up failure of the second swap")
        rename(session, source, target)

    monkeypatch.setattr(store, "_rename", failing)
    with pytest.raises(store.StoreError):
        run(spark, f"{data_root}/sf0.001", scratch)
    for table in KEYS:
        assert store.read_table(spark, f"{scratch}/migrated/{table}", "id bigint").collect() == old.collect()
