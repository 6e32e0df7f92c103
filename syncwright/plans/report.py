"""The report command: ledger history, summaries and sync state as data files.

Each part is written by Spark itself (JSON for the nested summary, CSV for
the flat sheets), so a report of a very large ledger is produced by the
executors; the driver only receives the list of parts written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import compare
from ..operators import ledger as L


def _write(df: DataFrame, path: str, fmt: str) -> int:
    """Write one part and return its row count, observed during the write."""
    obs = Observation(f"report_{uuid.uuid4().hex[:12]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if fmt == "json":
        writer.json(path)
    else:
        writer.option("header", "true").csv(path)
    return int(obs.get.get("rows", 0) or 0)


def report_parts(events: DataFrame, limit: int | None = None) -> dict[str, DataFrame]:
    """The report's parts: history, summary with its table list, per-table figures.

    ``limit`` restricts the history to the newest attempts; totals always
    cover the whole ledger.
    """
    history = L.run_history(events, None, limit) if limit else L.ledger_record(events)
    by_table = L.runs_by_table(events)
    tables = by_table.agg(F.sort_array(F.collect_list(F.struct(
        "table_name", "attempts", "successful", "rows"))).alias("by_table"))
    summary = (L.run_summary(events).withColumn("_k", F.lit(1))
               .join(F.broadcast(tables.withColumn("_k", F.lit(1))), "_k").drop("_k"))
    return {"history": history, "summary": summary, "by_table": by_table,
            "recent": L.recent_runs(events)}


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds no arrays or structs; encode them as JSON text."""
    out = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        out.append(F.to_json(F.col(f.name)).alias(f.name) if name in ("array", "struct", "map")
                   else F.col(f.name))
    return df.select(*out)


def report_sink(spark: SparkSession, events: DataFrame, output_dir: str,
                limit: int | None = None) -> DataFrame:
    """Write history, summary and per-table figures; list what was written."""
    written = []
    for name, df in report_parts(events, limit).items():
        path = f"{output_dir.rstrip('/')}/{name}"
        fmt = "json" if name == "summary" else "csv"
        rows = _write(df if fmt == "json" else _csv_ready(df), path, fmt)
        written.append((name, fmt, path, rows))
    return spark.createDataFrame(written, "part string, format string, path string, rows bigint")


def migration_report(spark: SparkSession, events: DataFrame, tables: DataFrame,
                     output_dir: str, limit: int | None = None) -> DataFrame:
    """The report command: report_sink's parts plus the sync state per table."""
    listed = report_sink(spark, events, output_dir, limit)
    path = f"{output_dir.rstrip('/')}/sync_state"
    rows = _write(compare.sync_state(tables), path, "csv")
    extra = spark.createDataFrame([("sync_state", "csv", path, rows)],
                                  "part string, format string, path string, rows bigint")
    return listed.unionByName(extra)


def read_part(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read back one written part."""
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.option("header", "true").csv(path)

