"""Constraint checks a database would enforce on load.

Parquet rejects nothing, so each declared constraint becomes a job that
returns the offending rows or their counts before anything is written.
Per-table rules (NOT NULL, lengths, precision, enum labels) are evaluated in
one pass over the rows; key and foreign-key checks join narrowed key sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.normalize import decimal_text, double_text


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_violations(dst: DataFrame, to_write: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that a write would duplicate.

    kinds: ``within_dest`` (the destination already holds the key more than
    once; occurrences = its rows there), ``within_batch`` (the rows to write
    hold it more than once) and ``against_dest`` (a row to write has a key the
    destination holds; occurrences = rows to write with that key).
    """
    key = list(key)
    dst_counts = dst.where(_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    batch_counts = to_write.where(_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    within_dest = dst_counts.where(F.col("n") > 1).select(
        *key, F.lit("within_dest").alias("kind"), F.col("n").alias("occurrences"))
    within_batch = batch_counts.where(F.col("n") > 1).select(
        *key, F.lit("within_batch").alias("kind"), F.col("n").alias("occurrences"))
    against = batch_counts.join(dst_counts.select(*key), key, "left_semi").select(
        *key, F.lit("against_dest").alias("kind"), F.col("n").alias("occurrences"))
    return (within_dest.unionByName(within_batch).unionByName(against)
            .withColumn("occurrences", F.col("occurrences").cast("bigint")))


def _numeric_digits(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Digits a value needs before and after the decimal point."""
    if isinstance(dtype, T.DecimalType):
        text = decimal_text(c)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(c.cast("double"))
        text = F.regexp_replace(text, "\\.0$", "")
    else:
        text = c.cast("string")
    text = F.regexp_replace(text, "^-", "")
    int_part = F.regexp_extract(text, "^([0-9]*)", 1)
    frac_part = F.regexp_extract(text, "\\.([0-9]*)$", 1)
    int_digits = F.when(F.regexp_replace(int_part, "^0+", "") == "", F.lit(0)) \
        .otherwise(F.length(F.regexp_replace(int_part, "^0+", "")))
    return int_digits, F.length(frac_part)


def rule_checks(df: DataFrame, target: list[dict]) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every declared rule of the target spec.

    Only target columns the rows carry (by exact name) are checked.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for c in target:
        name = c["column_name"]
        if name not in types:
            continue
        col = F.col(name)
        if c["is_nullable"] == "NO":
            checks.append((name, "not_null", col.isNull()))
        limit = c["character_maximum_length"]
        if limit is not None and isinstance(types[name], T.StringType):
            checks.append((name, "max_length", F.coalesce(F.length(col) > F.lit(limit), F.lit(False))))
        prec = c["numeric_precision"]
        if (c["data_type"] or "").lower() == "numeric" and prec is not None and isinstance(
                types[name], (T.DecimalType, T.DoubleType, T.FloatType, T.IntegerType,
                              T.LongType, T.ShortType, T.ByteType)):
            scale = c["numeric_scale"] or 0
            before, after = _numeric_digits(col, types[name])
            bad = (before > F.lit(prec - scale)) | (after > F.lit(scale))
            if isinstance(types[name], (T.DoubleType, T.FloatType)):
                bad = bad & ~F.isnan(col)
            checks.append((name, "numeric_precision", F.coalesce(bad, F.lit(False))))
    return checks


def column_violations(table_name: str, df: DataFrame, target: list[dict]) -> DataFrame:
    """Rows breaking each NOT NULL, length or precision rule, one pass.

    One row per (column, rule) with more than 0 violating rows.
    """
    checks = rule_checks(df, target)
    schema = "table_name string, column_name string, rule string, violations bigint"
    if not checks:
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(*[F.count_if(v).alias(f"c{i}") for i, (_, _, v) in enumerate(checks)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(r).alias("rule"),
                 F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, (n, r, _) in enumerate(checks)]))
    return (counts.select(stack.alias("v"))
            .select(F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", "v.violations")
            .where(F.col("violations") > 0))


def enum_checks(df: DataFrame, target: list[dict], labels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(column, violated) for every enum-typed target column the rows carry.

    ``labels`` maps an enum name to its labels.  An enum the target lacks has
    no labels, so every non-null value violates it.
    """
    out = []
    for c in target:
        name = c["column_name"]
        if (c["data_type"] or "") != "USER-DEFINED" or name not in df.columns:
            continue
        allowed = labels.get(c["udt_name"], [])
        col = F.col(name).cast("string")
        bad = col.isNotNull() & ~col.isin(allowed) if allowed else col.isNotNull()
        out.append((name, bad))
    return out


def enum_violations(table_name: str, df: DataFrame, target: list[dict],
                    labels: dict[str, list[str]]) -> DataFrame:
    """Rows per (column, value) whose non-null value no enum label equals."""
    schema = "table_name string, column_name string, value string, rows bigint"
    parts = None
    for name, bad in enum_checks(df, target, labels):
        part = df.where(bad).select(F.lit(name).alias("column_name"),
                                    F.col(name).cast("string").alias("value"))
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return df.sparkSession.createDataFrame([], schema)
    return (parts.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def fk_orphans(child: DataFrame, child_table: str, child_key: str, fk_column: str,
               parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null foreign-key value matches no parent key.

    The parent side is narrowed to its distinct keys; a heavily shared parent
    value is handled by adaptive skew splitting of the child side.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    rows = child.where(F.col(fk_column).isNotNull()).select(
        F.col(child_key).alias("child_key"), F.col(fk_column).alias("fk_value"))
    return (rows.join(keys, rows["fk_value"] == keys["_parent_key"], "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.col("child_key").cast("bigint"),
                    F.lit(fk_column).alias("fk_column"), F.col("fk_value").cast("bigint")))


def flag_rows(df: DataFrame, target: list[dict], labels: dict[str, list[str]]) -> DataFrame:
    """Add per-row flags ``_column_bad`` and ``_enum_bad`` for review or gating."""
    col_bad = F.lit(False)
    for _, _, v in rule_checks(df, target):
        col_bad = col_bad | v
    enum_bad = F.lit(False)
    for _, v in enum_checks(df, target, labels):
        enum_bad = enum_bad | v
    return df.withColumn("_column_bad", col_bad).withColumn("_enum_bad", enum_bad)


def validation_row(table_name: str, rows: DataFrame, target: list[dict],
                   labels: dict[str, list[str]], key_clashes: DataFrame | None,
                   orphans: DataFrame | None) -> DataFrame:
    """One gate row: counts per check and whether the table may be written.

    ``key_clashes`` holds key violation rows (distinct keys are counted);
    ``orphans`` holds orphan rows (each counted).
    """
    flagged = flag_rows(rows, target, labels)
    parts = flagged.select(
        F.lit(0).alias("_key"), F.col("_column_bad").cast("int").alias("_col"),
        F.col("_enum_bad").cast("int").alias("_enum"), F.lit(0).alias("_fk"))
    if key_clashes is not None:
        key_cols = [c for c in key_clashes.columns if c not in ("kind", "occurrences")]
        parts = parts.unionByName(key_clashes.select(*key_cols).distinct().select(
            F.lit(1).alias("_key"), F.lit(0).alias("_col"), F.lit(0).alias("_enum"),
            F.lit(0).alias("_fk")))
    if orphans is not None:
        parts = parts.unionByName(orphans.select(
            F.lit(0).alias("_key"), F.lit(0).alias("_col"), F.lit(0).alias("_enum"),
            F.lit(1).alias("_fk")))
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for c, n in (
        ("_key", "key_clashes"), ("_col", "column_violations"), ("_enum", "enum_violations"),
        ("_fk", "fk_orphans"))])
    return totals.select(
        F.lit(table_name).alias("table_name"), "key_clashes", "column_violations",
        "enum_violations", "fk_orphans",
        ((F.col("key_clashes") + F.col("column_violations") + F.col("enum_violations")
          + F.col("fk_orphans")) == 0).alias("passed"))


# Reference SQL (DuckDB dialect) for the orphan check of the two member links.
FK_ORPHANS_SQL = """
SELECT 'audit_src' AS child_table, a.id AS child_key, 'actor_id' AS fk_column,
       a.actor_id AS fk_value
FROM audit_src a
WHERE a.actor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM member_src m WHERE m.member_id = a.actor_id)
UNION ALL
SELECT 'member_src', c.member_id, 'referred_by', c.referred_by
FROM member_src c
WHERE c.referred_by IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM member_src m WHERE m.member_id = c.referred_by)
"""
