"""The index of a destination's digests: what it covers, and what it saves."""

import glob
import shutil

from pyspark.sql import functions as F

from syncwright.plans import digests, repair, sync
from syncwright.sources import store
from syncwright.spec import AUDIT_LOGS, TableSpec
from tests import brute

SPEC = TableSpec("notes", "id bigint, name string", ("id",), ("id",))


def parts(path):
    return set(glob.glob(f"{path}/{digests.FOLDER}/*"))


def missing(spark, path, names):
    source = spark.createDataFrame([(k, n) for k, n in enumerate(names)], SPEC.schema)
    return sorted(r["name"] for r in digests.indexed_delta(source, digests.target_digests(spark, path, SPEC), SPEC).collect())


def test_only_loads_without_an_index_are_hashed(spark, tmp_path):
    path = str(tmp_path / "notes")
    store.append(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], SPEC.schema), path)
    assert missing(spark, path, "abcc") == ["c", "c"]
    first = parts(path)
    assert len(first) == 1 and missing(spark, path, "ab") == [] and parts(path) == first
    store.append(spark.createDataFrame([("c",)], "name string"), path)
    assert missing(spark, path, "abcd") == ["d"]
    assert len(parts(path)) == 2 and first < parts(path)
    assert spark.read.parquet(path).count() == 4


def test_a_lost_or_outdated_index_is_rebuilt(spark, tmp_path):
    path, source = str(tmp_path / "notes"), str(tmp_path / "source")
    store.append(spark.createDataFrame([(1, "a"), (2, "b")], SPEC.schema).coalesce(1), path)
    assert missing(spark, path, "ab") == []
    shutil.rmtree(parts(path).pop())
    assert missing(spark, path, "abc") == ["c"]
    spark.createDataFrame([(5, "b")], SPEC.schema).write.parquet(source)
    repair.repair_table(spark, sync.TableJob(SPEC, source, path))  # "a" is gone from its file
    assert missing(spark, path, "ab") == ["a"]


def test_tables_that_others_filled_and_empty_ones(spark, tmp_path):
    theirs, empty = str(tmp_path / "theirs"), str(tmp_path / "empty")
    spark.createDataFrame([(1, "a")], SPEC.schema).write.parquet(theirs)
    store.create_if_absent(spark, empty, SPEC.schema)
    assert missing(spark, theirs, "ab") == ["b"] and missing(spark, empty, "ab") == ["a", "b"]


def test_audit_rows_equal_the_row_at_a_time_delta(spark, sf01, tmp_path):
    dest = str(tmp_path / "audit_logs")
    store.append(spark.read.schema(AUDIT_LOGS.schema).parquet(f"{sf01}/audit_dst.parquet"), dest)
    source = spark.read.schema(AUDIT_LOGS.schema).parquet(f"{sf01}/audit_src.parquet")
    found = digests.indexed_delta(source, digests.target_digests(spark, dest, AUDIT_LOGS), AUDIT_LOGS)
    held = {brute.row_key(r, brute.AUDIT_KINDS) for r in brute.load(f"{sf01}/audit_dst.parquet")}
    wanted = [k for r in brute.load(f"{sf01}/audit_src.parquet") if (k := brute.row_key(r, brute.AUDIT_KINDS)) not in held]
    assert sorted(map(repr, wanted)) == sorted(repr(brute.row_key(r.asDict(), brute.AUDIT_KINDS)) for r in found.collect())


def test_a_content_with_a_third_of_the_rows_is_split(spark, tmp_path):
    """The join's final plan says that it split a skewed partition.

    Equal rows have their JSON keys in different orders here; Spark judges partitions by
    their compressed size, and rows of equal bytes would take next to none.
    """
    path, spec = str(tmp_path / "notes"), TableSpec("notes", "id bigint, data string", ("id",), ("id",), ("data",))
    keys = F.shuffle(F.array(*[F.lit(f'"key{k * 7919}":{k}') for k in range(16)]))
    hot = F.concat(F.lit("{"), F.concat_ws(",", keys), F.lit("}"))
    rows = spark.range(0, 60_000, 1, 16).select("id", F.when(F.col("id") % 3 == 0, hot).otherwise(F.uuid()).alias("data"))
    store.append(spark.range(20_000).select("id", F.uuid().alias("data")), path)
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        found = digests.indexed_delta(rows, digests.target_digests(spark, path, spec), spec)
        summed = found.agg(F.count("*").alias("rows"), F.sum(F.length("data")))
        assert summed.collect()[0]["rows"] == 60_000
        assert "skew=true" in summed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
