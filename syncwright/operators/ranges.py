"""Key ranges in which a replica differs from its source.

The keys' span is cut into slices.  Both stores sum their rows' digests per slice, and only
slices whose sums differ are looked at key by key, so equal parts cost one pass and a few
numbers.  Sums do not depend on the order of rows or on the files that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.normalize import align_types, content_key, value_text
from ..session import checkpoint_dir

#: The driver sees one row of sums per slice.
SLICES = 4096


def _position(key: Column, dtype: T.DataType) -> Column:
    """The key as a whole number in its own order."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), key)
    return key.cast("bigint")


def _sums() -> list[Column]:
    """What both stores' rows add up to; source rows count up and destination rows down."""
    return [F.sum(F.col(c).cast("decimal(20,0)") * F.col("side")).alias(c) for c in ("low", "high")] + [
        F.count_if(F.col("side") == n).alias(name) for n, name in ((1, "source_rows"), (-1, "dest_rows"))]


def _differ() -> Column:
    return (F.col("low") != 0) | (F.col("high") != 0) | (F.col("source_rows") != F.col("dest_rows"))


def differing_ranges(table_name: str, src: DataFrame, dst: DataFrame, key: str, columns: Sequence[str],
                     json_columns: Sequence[str] = ()) -> DataFrame:
    """The longest runs of neighbouring key values whose contents differ between the stores.

    A value differs unless both stores hold the same contents for it, each equally often.
    key is a whole number or a timestamp without zone; rows without a key are left out.
    Returns table_name, first_key, last_key, key_values, source_rows and dest_rows.
    """
    spark = src.sparkSession
    checkpoint_dir(spark)
    dtype = src.schema[key].dataType
    sides = [df.where(F.col(key).isNotNull()).withColumn("position", _position(F.col(key), dtype)).withColumn("side", F.lit(n))
             for df, n in ((src, 1), (align_types(dst, src.schema), -1))]
    span = sides[0].select("position").unionByName(sides[1].select("position")).agg(F.min("position"), F.max("position")).first()
    start, width = span[0] or 0, ((span[1] or 0) - (span[0] or 0)) // SLICES + 1
    cut = F.floor((F.col("position") - start) / width).cast("int").alias("slice")

    def digests(df: DataFrame) -> DataFrame:
        digest = df.select(cut, "position", "side", content_key(df, columns, json_columns).alias("digest"))
        return digest.select("slice", "position", "side", F.xxhash64("position", "digest").alias("low"),
                             F.xxhash64("digest", "position").alias("high"))

    slices = digests(sides[0]).unionByName(digests(sides[1])).groupBy("slice").agg(*_sums())
    found = {r["slice"]: r["differs"] for r in slices.select("slice", _differ().alias("differs")).collect()}
    # Rows are read again only where a slice differs.
    open_slices = F.broadcast(spark.createDataFrame([(s,) for s, differs in found.items() if differs], "slice int"))
    parts = [digests(df.withColumn("slice", cut).join(open_slices, "slice", "left_semi").drop("slice")) for df in sides]
    keys = parts[0].unionByName(parts[1]).groupBy("slice", "position").agg(*_sums())
    keys = keys.select("slice", "position", "source_rows", "dest_rows", _differ().alias("differs")).checkpoint()
    # All differing keys with the same number of equal ones before them form one run.
    equal = {r["slice"]: r["equal"] for r in keys.groupBy("slice").agg(F.count_if(~F.col("differs")).alias("equal")).collect()}
    before, total = [], 0
    for number in sorted(found):
        before.append((number, total))
        total += equal.get(number, 1)
    earlier = F.count_if(~F.col("differs")).over(Window.partitionBy("slice").orderBy("position"))
    runs = (keys.withColumn("earlier", earlier).where("differs")
            .join(F.broadcast(spark.createDataFrame(before, "slice int, before bigint")), "slice")
            .groupBy(F.col("before") + F.col("earlier"))
            .agg(F.min("position").alias("first"), F.max("position").alias("last"), F.count("*").alias("key_values"),
                 F.sum("source_rows").alias("source_rows"), F.sum("dest_rows").alias("dest_rows")))

    def text(position: str) -> Column:
        if isinstance(dtype, T.TimestampNTZType):
            at = F.timestamp_add("MICROSECOND", F.col(position), F.lit("1970-01-01").cast("timestamp_ntz"))
            return value_text(at, dtype)
        return F.col(position).cast("string")

    return runs.select(F.lit(table_name).alias("table_name"), text("first").alias("first_key"), text("last").alias("last_key"),
                       "key_values", "source_rows", "dest_rows")
