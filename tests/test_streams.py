"""Streams that take in many files at once."""

from collections import Counter

import pytest

from syncwright.session import scratch_path
from syncwright.sources import store
from syncwright.spec import MEMBERS
from syncwright.streaming import sync

#: Made-up members (id, organisation), file by file.
FILES = [[(1, "a"), (2, "b"), (2, "b"), (None, "n")], [(2, "b"), (3, "c"), (None, "n")], [(3, "c"), (3, "d"), (4, "e"), (4, "e")]]


@pytest.mark.parametrize("by_key", [False, True])
def test_a_batch_of_many_files_adds_what_one_file_at_a_time_adds(spark, tmp_path, by_key):
    source = tmp_path / "arrivals"
    for rows in FILES:
        frame = spark.createDataFrame([tuple({"member_id": i, "org_code": o}.get(f.name) for f in MEMBERS.schema.fields) for i, o in rows],
                                      MEMBERS.schema).coalesce(1)
        frame.write.mode("append").parquet(str(source))
    found = []
    for files in (1, None):
        base = scratch_path(spark, "arrivals")
        sync.run_to_end(sync.stream_sync(spark, str(source), MEMBERS, f"{base}/members", f"{base}/checkpoint", by_key=by_key,
                                         max_files_per_trigger=files))
        rows = sync.appended_rows(spark, MEMBERS, f"{base}/members", by_key).collect()
        found.append(Counter((r["member_id"], r["org_code"]) for r in rows))
        loads = {path.rpartition("/")[0] for path, _ in store.data_files(spark, f"{base}/members") if sync.BATCH_PREFIX in path}
        assert len(loads) == (len(FILES) if files else 1)
    assert found[0] == found[1]
    nulls = 2 if by_key else 1
    assert found[1] == Counter({(1, "a"): 1, (2, "b"): 2, (3, "c"): 1, (4, "e"): 2, (None, "n"): nulls} | ({} if by_key else {(3, "d"): 1}))


def test_repeated_keys_are_not_broadcast(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (None, 2)], f"member_id long, {sync.ARRIVAL} int")
    rows.write.parquet(str(tmp_path / "rows"))
    first = sync.first_arrivals(spark.read.parquet(str(tmp_path / "rows")), ["member_id"])
    assert "Broadcast" not in first._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, first.collect())) == Counter([(1, 1), (2, 2), (None, 2)])
