import os
from collections import Counter, defaultdict

import pytest

from syncwright.plans import jobs

from .brute import AUDIT_KINDS, MEMBER_KINDS, load, row_key

TABLES = {"audit_logs": ("audit_src", "audit_dst", AUDIT_KINDS),
          "members": ("member_src", "member_dst", {k: v for k, v in MEMBER_KINDS.items()})}


def _keys(root, name, kinds):
    return [row_key(r, kinds) for r in load(os.path.join(root, f"{name}.parquet"))]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_content_delta_matches_row_model(spark, root):
    src = _keys(root, "audit_src", AUDIT_KINDS)
    dst = set(_keys(root, "audit_dst", AUDIT_KINDS))
    expected = Counter(k for k in src if k not in dst)
    got_df = jobs.content_delta(spark, root)
    got = Counter(row_key(r.asDict(), AUDIT_KINDS) for r in got_df.collect())
    assert got == expected
    assert got_df.columns == ["tenant", "actor_id", "action", "entity", "entity_key", "payload",
                              "amount", "score", "tags", "is_system", "note", "event_time"]


def test_dest_only_rows_matches_row_model(spark, root):
    src = set(_keys(root, "audit_src", AUDIT_KINDS))
    dst_rows = load(os.path.join(root, "audit_dst.parquet"))
    expected = sorted(r["id"] for r in dst_rows if row_key(r, AUDIT_KINDS) not in src)
    got = sorted(r["id"] for r in jobs.dest_only_rows(spark, root).select("id").collect())
    assert got == expected


def test_delta_counts_and_reconcile(spark, root):
    counts = {r["table_name"]: r.asDict() for r in jobs.delta_counts(spark, root).collect()}
    recon = {r["table_name"]: r.asDict() for r in jobs.content_reconcile(spark, root).collect()}
    for table, (s, d, kinds) in TABLES.items():
        if table == "members":
            kinds = {k: v for k, v in kinds.items()}
        src = _keys(root, s, kinds)
        dst = _keys(root, d, kinds)
        dset, sset = set(dst), set(src)
        assert counts[table]["source_rows"] == len(src)
        assert counts[table]["dest_rows"] == len(dst)
        assert counts[table]["new_rows"] == sum(1 for k in src if k not in dset)
        assert recon[table]["both"] == len(sset & dset)
        assert recon[table]["source_only"] == len(sset - dset)
        assert recon[table]["dest_only"] == len(dset - sset)


def test_duplicate_groups(spark, root):
    rows = load(os.path.join(root, "audit_dst.parquet"))
    groups = {}
    for r in rows:
        groups.setdefault(row_key(r, AUDIT_KINDS), []).append(r["id"])
    expected = sorted(tuple(sorted(v)) for v in groups.values() if len(v) > 1)
    got = sorted(tuple(r["ids"]) for r in jobs.duplicate_content_rows(spark, root).collect())
    assert got == expected


def test_key_delta_and_scan(spark, root):
    src = load(os.path.join(root, "member_src.parquet"))
    dst = load(os.path.join(root, "member_dst.parquet"))
    dkeys = {r["member_id"] for r in dst if r["member_id"] is not None}
    expected = sorted(r["member_id"] for r in src if r["member_id"] not in dkeys)
    out = jobs.key_delta(spark, root)
    assert "signup_at" not in out.columns and "updated_at" not in out.columns
    assert sorted(r["member_id"] for r in out.collect()) == expected
    assert sorted(r["member_id"] for r in jobs.key_scan(spark, root).collect()) == sorted(dkeys)


def test_destination_keys_are_not_broadcast(spark, root):
    plan = jobs.key_delta(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _stale_model(root):
    kinds = MEMBER_KINDS
    src = {r["member_id"]: r for r in load(os.path.join(root, "member_src.parquet"))}
    dst = load(os.path.join(root, "member_dst.parquet"))
    copies = Counter(r["member_id"] for r in dst)
    expected = []
    for r in dst:
        s = src.get(r["member_id"])
        if s is None:
            continue
        changed = sorted(c for c in kinds if c != "member_id"
                         and row_key({c: s[c]}, {c: kinds[c]}) != row_key({c: r[c]}, {c: kinds[c]}))
        if changed:
            expected.append((r["member_id"], tuple(changed), copies[r["member_id"]]))
    return expected


def test_stale_rows(spark, root):
    expected = _stale_model(root)
    got = [(r["member_id"], tuple(r["changed_columns"]), r["dest_copies"])
           for r in jobs.stale_rows(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_replica_drift_summary(spark, root):
    expected = Counter(c for _, changed, _ in _stale_model(root) for c in changed)
    got = {r["column_name"]: r["differing_rows"]
           for r in jobs.replica_drift_summary(spark, root).collect()}
    assert got == dict(expected)


def test_second_sync_finds_nothing(spark, root):
    """Appending the delta to the destination leaves no delta behind."""
    from syncwright.operators.delta import content_delta
    from syncwright.plans.workspace import PAIRS, Workspace

    ws = Workspace(spark, root)
    spec = PAIRS["audit_logs"].spec
    src, dst = ws.source("audit_logs"), ws.dest("audit_logs")
    new = content_delta(src, dst, spec.content_columns, spec.json_columns)
    grown = dst.select(*spec.content_columns).unionByName(new)
    assert content_delta(src, grown, spec.content_columns, spec.json_columns).count() == 0


def test_tenant_breakdown_and_lag(spark, root):
    src_rows = load(os.path.join(root, "audit_src.parquet"))
    dst = set(_keys(root, "audit_dst", AUDIT_KINDS))
    new = [r for r in src_rows if row_key(r, AUDIT_KINDS) not in dst]
    expected = Counter(r["tenant"] for r in new)
    got = {r["tenant"]: r["new_rows"] for r in jobs.tenant_delta_breakdown(spark, root).collect()}
    assert got == dict(expected)
    lag = {r["table_name"]: r for r in jobs.sync_lag(spark, root).collect()}
    assert lag["audit_logs"]["missing_rows"] == len(new)
    if new:
        assert lag["audit_logs"]["newest_missing"] == max(r["event_time"] for r in new)
        assert lag["audit_logs"]["oldest_missing"] == min(r["event_time"] for r in new)
    msrc = load(os.path.join(root, "member_src.parquet"))
    mdst = set(_keys(root, "member_dst", MEMBER_KINDS))
    mnew = [r for r in msrc if row_key(r, MEMBER_KINDS) not in mdst]
    assert lag["members"]["missing_rows"] == len(mnew)
    times = [r["signup_at"] for r in mnew if r["signup_at"] is not None]
    assert lag["members"]["newest_missing"] == (max(times) if times else None)
    assert lag["members"]["oldest_missing"] == (min(times) if times else None)


def test_approx_distinct_rows_within_five_percent(spark, root):
    got = {r["table_name"]: r for r in jobs.approx_distinct_rows(spark, root).collect()}
    assert set(got) == {"audit_src", "audit_dst", "member_src", "member_dst"}
    for src_name, dst_name, kinds in TABLES.values():
        for name in (src_name, dst_name):
            keys = _keys(root, name, kinds)
            assert got[name]["rows"] == len(keys)
            exact = len(set(keys))
            assert abs(got[name]["distinct_estimate"] - exact) <= 0.05 * exact


def test_key_violations_match_row_model(spark, root):
    src = load(os.path.join(root, "member_src.parquet"))
    dst = load(os.path.join(root, "member_dst.parquet"))
    dst_content = {row_key(r, MEMBER_KINDS) for r in dst}
    to_write = [r for r in src if row_key(r, MEMBER_KINDS) not in dst_content]
    dst_n = Counter(r["member_id"] for r in dst if r["member_id"] is not None)
    batch_n = Counter(r["member_id"] for r in to_write if r["member_id"] is not None)
    expected = {(k, "within_dest", n) for k, n in dst_n.items() if n > 1}
    expected |= {(k, "within_batch", n) for k, n in batch_n.items() if n > 1}
    expected |= {(k, "against_dest", n) for k, n in batch_n.items() if k in dst_n}
    got = [(r["member_id"], r["kind"], r["occurrences"])
           for r in jobs.key_violations(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_enum_violations_match_row_model(spark, root):
    columns = load(os.path.join(root, "catalog_columns.parquet"))
    enums = load(os.path.join(root, "catalog_enums.parquet"))
    labels = {}
    for e in enums:
        if e["side"] == "target":
            labels.setdefault(e["enum_name"], []).extend(e["enum_values"] or [])
    expected = Counter()
    for table, source in (("audit_logs", "audit_src"), ("members", "member_src")):
        rows = load(os.path.join(root, f"{source}.parquet"))
        present = set(rows[0]) if rows else set()
        enum_cols = {c["column_name"]: c["udt_name"] for c in columns
                     if c["side"] == "target" and c["table_name"] == table
                     and c["data_type"] == "USER-DEFINED" and c["column_name"] in present}
        for r in rows:
            for name, udt in enum_cols.items():
                v = r[name]
                if v is not None and str(v) not in labels.get(udt, []):
                    expected[(table, name, str(v))] += 1
    got = {(r["table_name"], r["column_name"], r["value"]): r["rows"]
           for r in jobs.enum_violations(spark, root).collect()}
    assert got == dict(expected)


def test_outdated_rows_are_edited_or_deleted(spark, root):
    columns = sorted(AUDIT_KINDS)
    source = {row_key(r, AUDIT_KINDS) for r in load(os.path.join(root, "audit_src.parquet"))}
    partners = defaultdict(set)
    for key in source:
        for i in range(len(columns)):
            partners[i, key[:i] + key[i + 1:]].add(key)
    want = []
    for r in load(os.path.join(root, "audit_dst.parquet")):
        key = row_key(r, AUDIT_KINDS)
        if key not in source:
            changed = [c for i, c in enumerate(columns) if (i, key[:i] + key[i + 1:]) in partners]
            want.append((r["id"], "edited" if changed else "deleted", tuple(changed)))
    got = [(r["id"], r["fate"], tuple(r["changed_columns"]))
           for r in jobs.edited_or_deleted_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {fate for _, fate, _ in want} == {"edited", "deleted"}
