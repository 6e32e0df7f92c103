"""The compare and dry-run commands: read-only inspection of a planned copy.

Each command combines the comparison and impact operators into flat
DataFrames; rendering them as text or files is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import risk_name
from ..operators import compare, delta, graph, impact
from ..sources import store
from . import jobs as J
from .workspace import PAIRS, Workspace


def schema_differences(tables: DataFrame, columns: DataFrame, indexes: DataFrame,
                       fkeys: DataFrame, enums: DataFrame) -> dict[str, DataFrame]:
    """Every level of a schema comparison, keyed by level name."""
    return {
        "table_set_diff": compare.table_set_diff(tables),
        "column_diff": compare.column_diff(tables, columns),
        "missing_indexes": compare.missing_indexes(tables, indexes),
        "missing_foreign_keys": compare.missing_foreign_keys(tables, fkeys),
        "enum_diff": compare.enum_diff(enums),
        "table_status": compare.table_status(tables, columns, indexes, fkeys),
        "compare_summary": compare.compare_summary(tables, columns, indexes, fkeys, enums),
    }


def flatten_differences(levels: dict[str, DataFrame]) -> DataFrame:
    """One row per difference: kind, object, detail, difference."""
    s = F.lit(None).cast("string")
    labels = F.concat(F.lit("missing="), F.array_join("missing_labels", ","),
                      F.lit(" extra="), F.array_join("extra_labels", ","))
    parts = [
        levels["table_set_diff"].where(F.col("presence") != "both").select(
            F.lit("table").alias("kind"), F.col("table_name").alias("object"), s.alias("detail"),
            F.col("presence").alias("difference")),
        levels["table_status"].where(F.col("status") != "identical").select(
            F.lit("table").alias("kind"), F.col("table_name").alias("object"), s.alias("detail"),
            F.col("status").alias("difference")),
        levels["column_diff"].select(
            F.lit("column").alias("kind"), F.col("table_name").alias("object"),
            F.col("column_name").alias("detail"), "difference"),
        levels["missing_indexes"].select(
            F.lit("index").alias("kind"), F.col("table_name").alias("object"),
            F.col("indexname").alias("detail"), F.lit("missing_in_dest").alias("difference")),
        levels["missing_foreign_keys"].select(
            F.lit("foreign_key").alias("kind"), F.col("table_name").alias("object"),
            F.col("constraint_name").alias("detail"), F.lit("missing_in_dest").alias("difference")),
        levels["enum_diff"].select(
            F.lit("enum").alias("kind"), F.col("enum_name").alias("object"),
            F.when(F.col("status") == "labels_differ", labels).alias("detail"),
            F.col("status").alias("difference")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_compare(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The compare command over a workspace's catalogs.

    With ``output_dir`` every level and the summary are also written there as
    Parquet tables, one folder each.
    """
    ws = Workspace(spark, root)
    levels = schema_differences(ws.catalog("tables"), ws.catalog("columns"),
                                ws.catalog("indexes"), ws.catalog("fkeys"), ws.catalog("enums"))
    flat = flatten_differences(levels)
    if output_dir:
        for name, df in levels.items():
            store.overwrite(df, f"{output_dir.rstrip('/')}/{name}")
        store.overwrite(flat, f"{output_dir.rstrip('/')}/differences")
    return flat


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a one-row frame's columns to every row, by a constant key."""
    return (left.withColumn("_k", F.lit(1))
            .join(F.broadcast(right.withColumn("_k", F.lit(1))), "_k").drop("_k"))


def dry_run_full(spark: SparkSession, root: str) -> DataFrame:
    """Full-mode preview per source table with load order, cycles and verdict."""
    ws = Workspace(spark, root)
    tables, columns, fkeys = ws.catalog("tables"), ws.catalog("columns"), ws.catalog("fkeys")
    nodes, edges = J._table_graph(ws)
    cycles = graph.cycle_components(nodes, edges)
    levels = graph.peel_levels(nodes, edges).select(F.col("node").alias("table_name"), "level")
    per = (impact.impact_full(tables)
           .join(impact.schema_changes(tables, columns), "table_name", "left")
           .join(impact.table_risk_levels(tables, columns, fkeys, "full"), "table_name", "left")
           .join(levels, "table_name", "left")
           .join(cycles.select(F.col("node").alias("table_name"),
                               F.col("component").alias("cycle")), "table_name", "left"))
    summary = impact.impact_summary(tables, columns, fkeys, cycles).select(
        "overall_risk", "warnings", "safe")
    return _one_row_join(per, summary)


def dry_run_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Incremental-mode preview: actions, guessed and exact new rows, schema
    changes, risk and the overall verdict."""
    ws = Workspace(spark, root)
    tables, columns, fkeys = ws.catalog("tables"), ws.catalog("columns"), ws.catalog("fkeys")
    nodes, edges = J._table_graph(ws)
    cycles = graph.cycle_components(nodes, edges)
    risk = impact.table_risk(tables, columns, fkeys, "incremental")
    per = (impact.impact_incremental(tables, J.exact_new_rows(ws))
           .join(impact.schema_changes(tables, columns), "table_name", "left")
           .join(impact.table_risk_levels(tables, columns, fkeys, "incremental"), "table_name",
                 "left"))
    rank = risk.agg(F.coalesce(F.max("_rank"), F.lit(0)).alias("_rank"),
                    F.coalesce(F.sum("source_rows"), F.lit(0)).alias("_total"))
    cyc = cycles.agg((F.count(F.lit(1)) > 0).alias("_cyclic"))
    verdict = _one_row_join(rank, cyc)
    huge = F.col("_total") > impact.HUGE_RUN_ROWS
    overall = F.when(F.col("_cyclic"), 3).when(huge, F.greatest("_rank", F.lit(2))).otherwise(
        F.col("_rank"))
    warnings = F.array_compact(F.array(F.when(F.col("_cyclic"), F.lit(impact.WARN_CYCLES)),
                                       F.when(huge, F.lit(impact.WARN_HUGE))))
    verdict = verdict.select(risk_name(overall).alias("overall_risk"), warnings.alias("warnings"))
    verdict = verdict.withColumn("safe", (F.col("overall_risk") != "critical")
                                 & (F.size("warnings") == 0))
    return _one_row_join(per, verdict)


def dry_run_table(spark: SparkSession, root: str, table_name: str = "members",
                  mode: str = "delta") -> DataFrame:
    """Preview a copy of one table: action, rows to write and delete, risk."""
    if mode not in ("delta", "recreate"):
        raise ValueError("mode is 'delta' or 'recreate'")
    ws = Workspace(spark, root)
    tables, columns, fkeys = ws.catalog("tables"), ws.catalog("columns"), ws.catalog("fkeys")
    pair = PAIRS[table_name]
    src, dst = ws.source(table_name), ws.dest(table_name)
    if mode == "delta":
        to_write = delta.key_delta(src, dst, pair.spec.key).select(
            F.lit(1).alias("_w"), F.lit(0).alias("_d"))
        counts = to_write
    else:
        counts = src.select(F.lit(1).alias("_w"), F.lit(0).alias("_d")).unionByName(
            dst.select(F.lit(0).alias("_w"), F.lit(1).alias("_d")))
    figures = counts.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("rows_to_write"),
                         F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("rows_to_delete"))
    risk = impact.table_risk_levels(tables, columns, fkeys,
                                    "incremental" if mode == "delta" else "full")
    present = impact.source_tables(tables).where(F.col("table_name") == table_name)
    row = present.join(risk, "table_name", "left").select(
        "table_name",
        F.when(~F.col("in_target"), "create")
        .otherwise("insert" if mode == "delta" else "recreate").alias("action"),
        "risk_level")
    out = _one_row_join(row, figures)
    return out.select("table_name", "action", "rows_to_write", "rows_to_delete", "risk_level")
