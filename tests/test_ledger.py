import os
from collections import defaultdict

import pytest

from syncwright.plans import jobs

from .brute import load


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _latest_states(root):
    """Each attempt's event with the highest seq, folded one event at a time."""
    latest = {}
    for e in load(os.path.join(root, "migration_runs.parquet")):
        held = latest.get(e["id"])
        if held is None or e["seq"] > held["seq"]:
            latest[e["id"]] = e
    return list(latest.values())


def test_daily_migration_volume_matches_fold(spark, root):
    totals = defaultdict(lambda: [0, 0])
    for a in _latest_states(root):
        if a["status"] != "completed":
            continue
        groups = [(None, None)]
        if a["completed_at"] is not None:
            day = a["completed_at"].date()
            groups += [(day, a["migration_type"]), (day, None)]
        for group in groups:
            totals[group][0] += 1
            totals[group][1] += a["rows_migrated"] or 0
    got = {(r["day"], r["migration_type"]): [r["attempts"], r["rows"]]
           for r in jobs.daily_migration_volume(spark, root).collect()}
    assert got == dict(totals)
