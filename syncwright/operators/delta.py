"""Deltas between a source table and its destination.

Content deltas compare rows by a SHA-256 digest of their canonical content
(see ``functions.normalize``); key deltas compare declared key columns.  The
destination side is always narrowed to distinct digests or keys before the
join, so a join never ships destination rows, and repeated destination rows
collapse in the map-side partial aggregation.  Adaptive execution picks a
broadcast when the narrowed side is measured small.  Otherwise both sides are
shuffled; as the narrowed side comes out of an aggregation, Spark does not
split a key that holds a large share of the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import (align_types, content_key, content_text, fingerprint,
                                   normalized_columns)
from ..session import checkpoint_dir

FP = "_content_key"


def with_content_key(df: DataFrame, columns: Sequence[str], json_columns: Sequence[str] = (),
                     name: str = FP) -> DataFrame:
    """Add the 32-byte content digest of ``columns`` as column ``name``."""
    return df.withColumn(name, content_key(df, columns, json_columns))


def distinct_keys(df: DataFrame, columns: Sequence[str], json_columns: Sequence[str] = ()) -> DataFrame:
    """The distinct content digests of a table, one narrow column."""
    df = df.select(*[c for c in columns if c in df.columns])
    return df.select(content_key(df, columns, json_columns).alias(FP)).distinct()


def content_delta(src: DataFrame, dst: DataFrame, columns: Sequence[str],
                  json_columns: Sequence[str] = ()) -> DataFrame:
    """Source rows whose content equals no destination row.

    Every copy of a new row is kept; a row with any equal destination copy is
    dropped entirely (a membership test, not a multiset difference).  Output
    holds ``columns`` of the source, values unchanged.
    """
    dst = align_types(dst, src.schema)
    keyed = with_content_key(src.select(*columns), columns, json_columns)
    return keyed.join(distinct_keys(dst, columns, json_columns), FP, "left_anti").drop(FP)


def dest_only_rows(src: DataFrame, dst: DataFrame, columns: Sequence[str],
                   json_columns: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Destination rows whose content no longer exists in the source.

    ``keep`` names extra destination columns (an id) to return before the
    content columns.
    """
    src = align_types(src, dst.schema)
    out_cols = list(keep) + [c for c in columns if c not in keep]
    keyed = with_content_key(dst.select(*out_cols), columns, json_columns)
    return keyed.join(distinct_keys(src, columns, json_columns), FP, "left_anti").drop(FP)


def _without_each(df: DataFrame, columns: Sequence[str], json_columns: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, the 128-bit digest ``whole`` of each row's content, and in ``parts`` the
    digest of the content without each column.

    A row's digest is the exclusive or of its columns' digests, so leaving a column
    out takes one more operation, not another pass over the row.
    """
    def hashed(name: str, text: Column) -> Column:
        return F.transform(F.array(text), lambda t: F.struct(
            F.lit(name).alias("column_name"), F.xxhash64(F.lit(1), F.lit(name), t).alias("a"),
            F.xxhash64(F.lit(2), F.lit(name), t).alias("b")))[0]

    texts = normalized_columns(df, columns, json_columns)
    hashes = F.array(*[hashed(name, text) for name, text in zip(columns, texts, strict=True)])

    def xor(x: Column, y: Column) -> list[Column]:
        return [x[k].bitwiseXOR(y[k]).alias(k) for k in ("a", "b")]

    # Lambda variables are evaluated once; columns of a select may be inlined at every use.
    zero = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    digests = F.transform(F.array(hashes), lambda each: F.transform(
        F.array(F.aggregate(each, zero, lambda x, y: F.struct(*xor(x, y)))),
        lambda whole: F.struct(whole.alias("whole"), F.transform(each, lambda x: F.struct(
            x["column_name"].alias("column_name"), *xor(whole, x))).alias("parts")))[0])[0]
    return df.select(*keep, digests.alias("_digests")).select(*keep, "_digests.*")


def edited_or_deleted_rows(src: DataFrame, dst: DataFrame, columns: Sequence[str], id_column: str,
                           json_columns: Sequence[str] = ()) -> DataFrame:
    """Why each outdated destination row has no equal source row.

    'edited' when some source row differs from it in exactly one content column, with
    the sorted names of those columns, else 'deleted'.  Rows meet on the digest of
    their content without that column, and only digests that an outdated row has
    leave the source scan when they are few enough to broadcast.  The outdated rows
    are used twice, so their digests are checkpointed.
    """
    checkpoint_dir(src.sparkSession)
    outdated = _without_each(dest_only_rows(src, dst, columns, json_columns, keep=[id_column]),
                             columns, json_columns, keep=[id_column]).checkpoint()
    wanted = outdated.select("whole", F.explode("parts").alias("part")).distinct()
    present = (_without_each(align_types(src, dst.schema), columns, json_columns)
               .select(F.explode("parts").alias("part"))
               .join(wanted.select("part").distinct(), "part", "left_semi").distinct())
    changes = (wanted.join(present, "part").groupBy("whole")
               .agg(F.sort_array(F.collect_set("part.column_name")).alias("changed_columns")))
    return outdated.join(changes, "whole", "left").select(
        id_column, F.when(F.col("changed_columns").isNull(), "deleted").otherwise("edited").alias("fate"),
        F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))


def key_delta(src: DataFrame, dst: DataFrame, key: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """Source rows whose key appears in no destination row.

    Rows whose key exists but whose values changed are not returned; a null
    key never matches, so such a row is always new.  Keys compress so well that
    Spark takes millions of them for a small table; the sorted join keeps them
    from being broadcast.
    """
    key = list(key)
    if not key:
        raise ValueError("a key delta needs a declared key")
    cond = None
    for k in key:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    keys = dst.select(*key).where(cond).distinct()
    out = src if columns is None else src.select(*columns)
    return out.join(keys.hint("merge"), key, "left_anti")


def key_scan(dst: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct non-null key values of a table."""
    cond = None
    for k in key:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return dst.select(*key).where(cond).distinct()


def row_fingerprints(df: DataFrame, columns: Sequence[str], json_columns: Sequence[str] = (),
                     keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns and the hex content digest of every row."""
    return df.select(*keep, fingerprint(df, columns, json_columns).alias("fingerprint"))


def normalized_rows(df: DataFrame, columns: Sequence[str], json_columns: Sequence[str] = (),
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns unchanged and every other column as canonical text."""
    return df.select(*[F.col(k) for k in keep], *normalized_columns(df, columns, json_columns))


def delta_count_row(table_name: str, src: DataFrame, dst: DataFrame, columns: Sequence[str],
                    json_columns: Sequence[str] = ()) -> DataFrame:
    """One row: source rows, destination rows and new rows by content.

    The three counts come from one aggregation over one plan.  Source rows
    are first counted per digest, a map-side partial aggregate, so repeated
    contents (even one holding a large share of the table) cross the shuffle
    as one count per task.  Those counts are marked new by a left join to the
    destination's distinct digests, on the same partitioning, and unioned with
    the destination rows.
    """
    dst = align_types(dst, src.schema)
    marks = distinct_keys(dst, columns, json_columns).withColumn("_seen", F.lit(True))
    keyed = with_content_key(src.select(*columns), columns, json_columns)
    per_digest = keyed.groupBy(FP).agg(F.count(F.lit(1)).alias("_n"))
    src_part = per_digest.join(marks, FP, "left").select(
        F.col("_n").alias("_src"),
        F.when(F.col("_seen").isNull(), F.col("_n")).otherwise(F.lit(0)).alias("_new"),
        F.lit(0).cast("bigint").alias("_dst"))
    dst_part = dst.select(F.lit(0).cast("bigint").alias("_src"),
                          F.lit(0).cast("bigint").alias("_new"),
                          F.lit(1).cast("bigint").alias("_dst"))
    return (src_part.unionByName(dst_part)
            .agg(F.coalesce(F.sum("_src"), F.lit(0)).alias("source_rows"),
                 F.coalesce(F.sum("_dst"), F.lit(0)).alias("dest_rows"),
                 F.coalesce(F.sum("_new"), F.lit(0)).alias("new_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("source_rows").cast("bigint"), F.col("dest_rows").cast("bigint"),
                    F.col("new_rows").cast("bigint")))


def content_reconcile_row(table_name: str, src: DataFrame, dst: DataFrame,
                          columns: Sequence[str], json_columns: Sequence[str] = ()) -> DataFrame:
    """Distinct contents on both sides, only in the source, only in the destination."""
    dst = align_types(dst, src.schema)
    s = distinct_keys(src, columns, json_columns).withColumn("_s", F.lit(True))
    d = distinct_keys(dst, columns, json_columns).withColumn("_d", F.lit(True))
    return (s.join(d, FP, "full_outer")
            .agg(F.count_if(F.col("_s") & F.col("_d")).alias("both"),
                 F.count_if(F.col("_s") & F.col("_d").isNull()).alias("source_only"),
                 F.count_if(F.col("_s").isNull() & F.col("_d")).alias("dest_only"))
            .select(F.lit(table_name).alias("table_name"),
                    *[F.col(c).cast("bigint") for c in ("both", "source_only", "dest_only")]))


def approx_distinct_tables(tables: Sequence[tuple[str, DataFrame, Sequence[str], Sequence[str]]],
                           lg_config_k: int = 16) -> DataFrame:
    """Exact row count and an HLL sketch estimate of distinct contents per table.

    ``tables`` holds (name, frame, content columns, JSON columns).  All tables
    feed one aggregation grouped by name: each task emits one partial sketch
    per table, so the only shuffle carries a handful of sketches.  The sketch
    (Apache DataSketches HLL, 2^lg_config_k buckets) hashes the canonical row
    text itself, so no SHA-256 is taken.  At the default of 2^16 buckets the
    relative standard error is about 0.4%, so the estimate falls within 5% of
    the true count with overwhelming probability.  Its buffer is one compact
    binary sketch, cheaper to build and merge than a wide register row.
    """
    texts = None
    for name, df, columns, json_columns in tables:
        # A row without text, which no aggregate counts, keeps an empty table in the result.
        part = df.select(F.lit(name).alias("table_name"),
                         content_text(df, columns, json_columns).alias("_text"))
        named = df.sparkSession.range(1).select(F.lit(name).alias("table_name"),
                                                F.lit(None).cast("string").alias("_text"))
        part = part.unionByName(named)
        texts = part if texts is None else texts.unionByName(part)
    return texts.groupBy("table_name").agg(
        F.count("_text").cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_text", lg_config_k)).cast("bigint")
        .alias("distinct_estimate"))


def duplicate_content_groups(df: DataFrame, columns: Sequence[str], id_column: str,
                             json_columns: Sequence[str] = ()) -> DataFrame:
    """Groups of two or more rows with equal content: sorted ids and group size."""
    keyed = df.select(F.col(id_column), content_key(df, columns, json_columns).alias(FP))
    return (keyed.groupBy(FP)
            .agg(F.sort_array(F.collect_list(id_column)).alias("ids"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("ids", F.col("copies").cast("bigint")))


def stale_rows(src: DataFrame, dst: DataFrame, key: Sequence[str], columns: Sequence[str],
               json_columns: Sequence[str] = ()) -> DataFrame:
    """Destination rows whose key is in the source but whose content differs.

    One row per differing destination row with the sorted names of the
    content columns that differ and the number of destination rows holding
    that key.  A destination copy equal to the source is not returned.
    """
    key = list(key)
    dst = align_types(dst, src.schema)
    compare = [c for c in columns if c not in key]
    s_norm = src.select(*[F.col(k) for k in key],
                        *[c.alias(f"_s_{name}") for c, name in
                          zip(normalized_columns(src, compare, json_columns), compare)])
    d_norm = dst.select(*[F.col(k) for k in key],
                        *[c.alias(f"_d_{name}") for c, name in
                          zip(normalized_columns(dst, compare, json_columns), compare)])
    # Copies per key come from a partial aggregate rather than a window, so a key
    # holding a large share of the destination is not sorted in one task.  The
    # source side is one row per key; all three inputs are partitioned by the key
    # once.
    copies = dst.groupBy(*key).agg(F.count(F.lit(1)).alias("dest_copies"))
    joined = s_norm.join(copies, key, "inner").join(d_norm, key, "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_d_{c}")), F.lit(c)) for c in sorted(compare)
    ]))
    return (joined.select(*key, changed.alias("changed_columns"),
                          F.col("dest_copies").cast("bigint"))
            .where(F.size("changed_columns") > 0))


def column_drift(stale: DataFrame) -> DataFrame:
    """Per content column, how many destination rows differ from their source row.

    Takes the output of :func:`stale_rows`.  Each stale row counts once for
    every column it differs in; the count is a partial aggregate.
    """
    return (stale.select(F.explode("changed_columns").alias("column_name"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("differing_rows")))


def row_count(table_name: str, df: DataFrame) -> DataFrame:
    """Exact row count of a table as a one-row frame."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count")


# Reference SQL (DuckDB dialect) for the key-based queries over members.
KEY_DELTA_SQL = """
SELECT member_id, org_code, email, display_name, country, status, referred_by, balance, attrs
FROM member_src s
WHERE NOT EXISTS (SELECT 1 FROM member_dst d WHERE d.member_id = s.member_id)
"""

KEY_SCAN_SQL = """
SELECT DISTINCT member_id FROM member_dst WHERE member_id IS NOT NULL
"""

ROW_COUNTS_SQL = """
SELECT 'audit_src' AS table_name, count(*)::BIGINT AS row_count FROM audit_src
UNION ALL SELECT 'audit_dst', count(*)::BIGINT FROM audit_dst
UNION ALL SELECT 'member_src', count(*)::BIGINT FROM member_src
UNION ALL SELECT 'member_dst', count(*)::BIGINT FROM member_dst
"""
