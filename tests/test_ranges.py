"""Differing key ranges against a walk over all key values."""

from collections import Counter, defaultdict

import pytest

from syncwright.operators import ranges
from syncwright.plans import jobs
from tests import brute


def walked(table, source, dest, key, kinds, text):
    held = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((source, dest)):
        for r in rows:
            held[r[key]][side][brute.row_key(r, kinds)] += 1
    found, run = [], []
    for k in [*sorted(held), None]:
        if k is not None and held[k][0] != held[k][1]:
            run.append(k)
        elif run:
            rows = [sum(held[x][side].total() for x in run) for side in (0, 1)]
            found.append((table, text(run[0]), text(run[-1]), len(run), *rows))
            run = []
    return found


@pytest.mark.parametrize("slices", [4096, 3])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_equal_a_walk_over_all_keys(spark, data_root, folder, slices, monkeypatch):
    monkeypatch.setattr(ranges, "SLICES", slices)
    root = f"{data_root}/{folder}"
    tables = {t: brute.load(f"{root}/{t}.parquet") for t in ("audit_src", "audit_dst", "member_src", "member_dst")}
    wanted = walked("audit_logs", tables["audit_src"], tables["audit_dst"], "event_time", brute.AUDIT_KINDS,
                    lambda t: t.isoformat(timespec="microseconds"))
    wanted += walked("members", tables["member_src"], tables["member_dst"], "member_id", brute.MEMBER_KINDS, str)
    assert sorted(map(tuple, jobs.differing_ranges(spark, root).collect())) == sorted(wanted)


def test_equal_and_empty_stores_have_no_ranges(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    assert ranges.differing_ranges("t", rows, rows.orderBy("v"), "k", ["k", "v"]).count() == 0
    assert ranges.differing_ranges("t", rows.limit(0), rows.limit(0), "k", ["k", "v"]).count() == 0
    found = ranges.differing_ranges("t", rows, rows.distinct(), "k", ["k", "v"]).collect()
    assert [tuple(r) for r in found] == [("t", "1", "1", 1, 2, 1)]
