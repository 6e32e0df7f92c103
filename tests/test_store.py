"""Tables as other readers see them, and what a failed or repeated step leaves."""

import pytest

from syncwright.sources import store
from syncwright.spec import AUDIT_LOGS
from syncwright.streaming import sync as stream


def _values(df):
    return sorted(r["x"] for r in df.collect())


def test_every_load_is_visible_to_a_plain_reader(spark, tmp_path):
    path = str(tmp_path / "table")
    store.overwrite(spark.range(5).withColumnRenamed("id", "x"), path)
    assert store.append(spark.range(5, 8).withColumnRenamed("id", "x"), path) == 3
    assert _values(spark.read.parquet(path)) == _values(store.read_table(spark, path, "x bigint")) == list(range(8))


def test_appends_to_a_table_with_files_at_its_top_are_visible(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.range(3).withColumnRenamed("id", "x").write.parquet(path)
    assert store.append(spark.range(3, 5).withColumnRenamed("id", "x"), path) == 2
    assert _values(spark.read.parquet(path)) == list(range(5))


def test_overwriting_the_table_being_read_is_refused_whatever_its_name(spark, tmp_path):
    path = str(tmp_path / "a table")
    store.overwrite(spark.range(3).withColumnRenamed("id", "x"), path)
    with pytest.raises(store.StoreError):
        store.overwrite(store.read_table(spark, path, "x bigint"), path)
    assert _values(spark.read.parquet(path)) == [0, 1, 2]


def test_the_old_table_returns_when_the_swap_fails(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    store.overwrite(spark.range(3).withColumnRenamed("id", "x"), path)
    rename, calls = store._rename, []

    def fail_second(session, src, dst):
        calls.append(src)
        if len(calls) == 2:
            raise store.StoreError("made up for the test")
        rename(session, src, dst)

    monkeypatch.setattr(store, "_rename", fail_second)
    with pytest.raises(store.StoreError):
        store.overwrite(spark.range(9).withColumnRenamed("id", "x"), path)
    assert _values(spark.read.parquet(path)) == [0, 1, 2]


def test_a_stream_with_a_new_checkpoint_appends_its_first_arrivals(spark, tmp_path, sf01):
    rows = spark.read.schema(AUDIT_LOGS.schema).parquet(f"{sf01}/audit_src.parquet").dropDuplicates(["entity_key"]).orderBy("id").limit(20)
    target = str(tmp_path / "target")
    for k, part in enumerate((rows.limit(10), rows)):
        source = str(tmp_path / f"source{k}")
        part.coalesce(1).write.parquet(source)
        stream.run_to_end(stream.stream_sync(spark, source, AUDIT_LOGS, target, str(tmp_path / f"checkpoint{k}")))
    assert store.read_table(spark, target).count() == rows.count()
