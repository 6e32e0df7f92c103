"""Read-only preview of a copy: actions, row figures, schema changes and risk.

All figures come from the catalogs (reported row counts, columns, foreign
keys) plus, where the data is at hand, exact delta counts from the tables
themselves.  Risk levels follow fixed rules and are ranked as integers so the
highest level is a plain ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import risk_name
from ..sources.catalog import base_tables

# Thresholds of the risk rules.
LARGE_TABLE_ROWS = 1_000_000
VERY_LARGE_TABLE_ROWS = 10_000_000
MANY_FOREIGN_KEYS = 5
HUGE_RUN_ROWS = 50_000_000

# Reason texts, in rule order.
REASON_LARGE = "large table"
REASON_VERY_LARGE = "very large table"
REASON_REMOVED = "columns removed"
REASON_RETYPED = "columns retyped"
REASON_MANY_FKS = "many foreign keys"
REASON_DELETES = "rows deleted"

WARN_CYCLES = "circular dependencies"
WARN_HUGE = "more than 50M rows"


def source_tables(tables: DataFrame) -> DataFrame:
    """Source base tables with source and target counts and target presence."""
    s = (base_tables(tables, "source").groupBy("table_name")
         .agg(F.coalesce(F.max("live_rows"), F.lit(0)).cast("bigint").alias("source_rows")))
    t = (base_tables(tables, "target").groupBy("table_name")
         .agg(F.coalesce(F.max("live_rows"), F.lit(0)).cast("bigint").alias("target_rows"))
         .withColumn("in_target", F.lit(True)))
    return (s.join(t, "table_name", "left")
            .select("table_name", "source_rows",
                    F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
                    F.coalesce("in_target", F.lit(False)).alias("in_target")))


def impact_full(tables: DataFrame) -> DataFrame:
    """Per source table: 'create' or 'recreate', rows to insert, delete and net."""
    st = source_tables(tables)
    return st.select(
        "table_name", F.when(F.col("in_target"), "recreate").otherwise("create").alias("action"),
        F.col("source_rows").alias("rows_to_insert"), F.col("target_rows").alias("rows_to_delete"),
        (F.col("source_rows") - F.col("target_rows")).alias("net_change"))


def impact_incremental(tables: DataFrame, exact: DataFrame | None = None) -> DataFrame:
    """Per source table: 'create' or 'insert', the count-based guess of new rows
    and, from ``exact`` (table_name, exact_rows), the measured count."""
    st = source_tables(tables)
    out = st.select(
        "table_name", F.when(F.col("in_target"), "insert").otherwise("create").alias("action"),
        F.greatest(F.lit(0).cast("bigint"), F.col("source_rows") - F.col("target_rows"))
        .alias("guessed_rows"))
    if exact is None:
        return out.withColumn("exact_rows", F.lit(None).cast("bigint"))
    return out.join(exact.select("table_name", F.col("exact_rows").cast("bigint")), "table_name", "left")


def _shared_column_changes(tables: DataFrame, columns: DataFrame) -> DataFrame:
    st = source_tables(tables).where(F.col("in_target")).select("table_name")
    s = (columns.where(F.col("side") == "source").select("table_name", "column_name",
                                                          F.col("data_type").alias("s_type"))
         .distinct().join(st, "table_name", "left_semi").withColumn("_s", F.lit(True)))
    t = (columns.where(F.col("side") == "target").select("table_name", "column_name",
                                                          F.col("data_type").alias("t_type"))
         .distinct().join(st, "table_name", "left_semi").withColumn("_t", F.lit(True)))
    return s.join(t, ["table_name", "column_name"], "full_outer")


def schema_changes(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per shared table: columns to add, remove and retype (sorted arrays)."""
    j = _shared_column_changes(tables, columns)
    out = j.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.when(F.col("_t").isNull(), F.col("column_name"))))
        .alias("columns_to_add"),
        F.sort_array(F.collect_list(F.when(F.col("_s").isNull(), F.col("column_name"))))
        .alias("columns_to_remove"),
        F.sort_array(F.collect_list(F.when(F.col("_s") & F.col("_t")
                                           & ~F.col("s_type").eqNullSafe(F.col("t_type")),
                                           F.col("column_name"))))
        .alias("columns_to_retype"))
    return out.where((F.size("columns_to_add") > 0) | (F.size("columns_to_remove") > 0)
                     | (F.size("columns_to_retype") > 0))


def table_risk(tables: DataFrame, columns: DataFrame, fkeys: DataFrame,
               mode: str = "full") -> DataFrame:
    """Risk level and reasons per source table by the fixed rules.

    Rules, in order: more than 1M source rows (medium), more than 10M (high),
    any target column absent from the source (medium), in incremental mode any
    retyped shared column (high), in full mode more than 5 foreign-key rows
    (medium) and any target row that would be deleted (high).
    """
    if mode not in ("full", "incremental"):
        raise ValueError("mode is 'full' or 'incremental'")
    full = mode == "full"
    st = source_tables(tables)
    j = _shared_column_changes(tables, columns)
    changes = j.groupBy("table_name").agg(
        F.count_if(F.col("_s").isNull()).alias("removed"),
        F.count_if(F.col("_s") & F.col("_t") & ~F.col("s_type").eqNullSafe(F.col("t_type")))
        .alias("retyped"))
    fk_rows = (fkeys.where(F.col("side") == "source").groupBy("table_name")
               .agg(F.count(F.lit(1)).alias("fk_rows")))
    x = (st.join(changes, "table_name", "left").join(fk_rows, "table_name", "left")
         .select("table_name", "source_rows", "target_rows", "in_target",
                 F.coalesce("removed", F.lit(0)).alias("removed"),
                 F.coalesce("retyped", F.lit(0)).alias("retyped"),
                 F.coalesce("fk_rows", F.lit(0)).alias("fk_rows")))
    rules = [
        (F.col("source_rows") > LARGE_TABLE_ROWS, 1, REASON_LARGE),
        (F.col("source_rows") > VERY_LARGE_TABLE_ROWS, 2, REASON_VERY_LARGE),
        (F.col("removed") > 0, 1, REASON_REMOVED),
    ]
    if not full:
        rules.append((F.col("retyped") > 0, 2, REASON_RETYPED))
    if full:
        rules.append((F.col("fk_rows") > MANY_FOREIGN_KEYS, 1, REASON_MANY_FKS))
        rules.append((F.col("target_rows") > 0, 2, REASON_DELETES))
    rank = F.greatest(F.lit(0), *[F.when(cond, F.lit(r)).otherwise(F.lit(0)) for cond, r, _ in rules])
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, _, text in rules]))
    return x.select("table_name", rank.alias("_rank"), reasons.alias("reasons"),
                    "source_rows", "in_target")


def table_risk_levels(tables: DataFrame, columns: DataFrame, fkeys: DataFrame,
                      mode: str = "full") -> DataFrame:
    """``table_risk`` with the level as text: table_name, risk_level, reasons."""
    r = table_risk(tables, columns, fkeys, mode)
    return r.select("table_name", risk_name(F.col("_rank")).alias("risk_level"), "reasons")


def has_cycle(cycles: DataFrame) -> DataFrame:
    """One row with ``cyclic``: whether the cycle frame has any row."""
    return cycles.agg((F.count(F.lit(1)) > 0).alias("cyclic"))


def impact_summary(tables: DataFrame, columns: DataFrame, fkeys: DataFrame,
                   cycles: DataFrame) -> DataFrame:
    """One-row verdict on a full copy.

    ``cycles`` holds the source tables on a foreign-key cycle.  The overall
    risk is the highest table level, critical when any cycle exists and at
    least high above 50M rows in total; the copy is safe when the level is not
    critical and there is no warning.
    """
    r = table_risk(tables, columns, fkeys, "full")
    per = r.agg(
        F.count_if(~F.col("in_target")).cast("bigint").alias("tables_to_create"),
        F.count_if(F.col("in_target")).cast("bigint").alias("tables_to_recreate"),
        F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.max("_rank"), F.lit(0)).alias("_rank"))
    cyc = cycles.agg((F.count(F.lit(1)) > 0).alias("cyclic"))
    # Both sides are single-row aggregates; a keyed join on a constant keeps
    # the plan free of cartesian products.
    j = per.withColumn("_k", F.lit(1)).join(cyc.withColumn("_k", F.lit(1)), "_k").drop("_k")
    huge = F.col("total_rows") > HUGE_RUN_ROWS
    rank = F.when(F.col("cyclic"), F.lit(3)).otherwise(
        F.when(huge, F.greatest(F.col("_rank"), F.lit(2))).otherwise(F.col("_rank")))
    warnings = F.array_compact(F.array(F.when(F.col("cyclic"), F.lit(WARN_CYCLES)),
                                       F.when(huge, F.lit(WARN_HUGE))))
    out = j.select("tables_to_create", "tables_to_recreate", "total_rows",
                   risk_name(rank).alias("overall_risk"), warnings.alias("warnings"))
    return out.withColumn("safe", (F.col("overall_risk") != "critical") & (F.size("warnings") == 0))


def top_risk_tables(tables: DataFrame, columns: DataFrame, fkeys: DataFrame,
                    per_level: int = 10) -> DataFrame:
    """The largest source tables at each level above low in a full copy."""
    r = table_risk(tables, columns, fkeys, "full").where(F.col("_rank") > 0)
    w = Window.partitionBy("_rank").orderBy(F.desc("source_rows"), F.asc("table_name"))
    return (r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_level)
            .select(risk_name(F.col("_rank")).alias("risk_level"), F.col("rank").cast("int"),
                    "table_name", "source_rows"))


# Reference SQL (DuckDB dialect) for the full-copy preview.
IMPACT_FULL_SQL = """
WITH s AS (SELECT table_name, coalesce(max(live_rows), 0) AS rows FROM catalog_tables
           WHERE side = 'source' AND table_type = 'BASE TABLE' AND table_name <> 'migration_runs'
           GROUP BY table_name),
t AS (SELECT table_name, coalesce(max(live_rows), 0) AS rows FROM catalog_tables
      WHERE side = 'target' AND table_type = 'BASE TABLE' AND table_name <> 'migration_runs'
      GROUP BY table_name)
SELECT s.table_name, CASE WHEN t.table_name IS NULL THEN 'create' ELSE 'recreate' END AS action,
       s.rows::BIGINT AS rows_to_insert, coalesce(t.rows, 0)::BIGINT AS rows_to_delete,
       (s.rows - coalesce(t.rows, 0))::BIGINT AS net_change
FROM s LEFT JOIN t ON s.table_name = t.table_name
"""
