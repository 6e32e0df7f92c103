"""Copy and sync pipelines: full copy, content sync, recreate, key delta.

Each table is one lazy plan ending in one write: a scan with the declared
schema, the projection, an optional anti-join against the index of the
destination's digests or its keys, and the store's atomic append or staged replace.
Row counts come from observations on the write itself; source and
destination counts are Parquet footer counts taken before the write.  Every
attempt writes a start and a finish event to the ledger.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import checks
from ..operators.columns import declared_specs, drop_auto_columns
from ..operators.delta import key_delta
from ..sources import store
from ..sources.ledger import Ledger
from ..spec import TableSpec
from .digests import indexed_delta, target_digests


class SyncFailed(RuntimeError):
    """At least one table of a run failed; ``results`` holds the per-table rows."""

    def __init__(self, message: str, results: list[dict]):
        super().__init__(message)
        self.results = results


@dataclass(frozen=True)
class TableJob:
    """One table of a run: its spec, where to read it and where to write it."""

    spec: TableSpec
    source_path: str
    target_path: str


def _kept_schema(spec: TableSpec, columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in spec.schema.fields}
    return T.StructType([fields[c] for c in columns])


def _read_source(spark: SparkSession, job: TableJob) -> DataFrame:
    return store.read_table(spark, job.source_path, job.spec.schema)


def _results_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def recreate_table(spark: SparkSession, job: TableJob, ledger: Ledger,
                   exclude_auto_generated: bool = True,
                   migration_type: str = "delete_recreate") -> int:
    """Replace one target table with a fresh copy of the source table.

    The copy is written beside the target and swapped in only on success, so
    a failure leaves the previous table as it was; the failure is recorded in
    the ledger and raised.
    """
    attempt = ledger.start(job.spec.name, migration_type,
                           {"exclude_auto_generated": exclude_auto_generated})
    try:
        df = _read_source(spark, job)
        if exclude_auto_generated:
            df = drop_auto_columns(df, list(job.spec.generated))
        store.ensure_namespace(spark, job.target_path.rstrip("/").rsplit("/", 1)[0])
        rows = store.overwrite(df, job.target_path)
    except Exception as exc:
        ledger.finish(attempt, 0, False, f"{type(exc).__name__}: {exc}")
        raise
    ledger.finish(attempt, rows, True)
    return rows


def full_copy(spark: SparkSession, jobs: list[TableJob], ledger: Ledger,
              exclude_auto_generated: bool = False) -> DataFrame:
    """Copy every source table to the target, replacing what is there.

    A failed table is recorded and the others continue; tables only in the
    target are left alone.  Returns table_name, status, rows_copied.
    """
    results = []
    for job in jobs:
        try:
            rows = recreate_table(spark, job, ledger, exclude_auto_generated, "full_migration")
            results.append(dict(table_name=job.spec.name, status="completed", rows_copied=rows))
        except Exception:
            results.append(dict(table_name=job.spec.name, status="failed", rows_copied=0))
    return _results_frame(spark, results, "table_name string, status string, rows_copied bigint")


def sync_table(spark: SparkSession, job: TableJob, ledger: Ledger) -> dict:
    """Append to one destination the source rows whose content it lacks.

    A missing destination is created without the generated columns.  Returns
    source_rows, dest_rows_before and rows_appended.
    """
    spec = job.spec
    attempt = ledger.start(spec.name, "incremental_sync")
    try:
        content = spec.content_columns
        store.create_if_absent(spark, job.target_path, _kept_schema(spec, content))
        src = _read_source(spark, job)
        source_rows = src.count()
        dest_rows = store.read_table(spark, job.target_path, spec.schema).count()
        new = indexed_delta(src, target_digests(spark, job.target_path, spec), spec)
        appended = store.append(new, job.target_path)
    except Exception as exc:
        ledger.finish(attempt, 0, False, f"{type(exc).__name__}: {exc}")
        raise
    ledger.finish(attempt, appended, True)
    return dict(source_rows=source_rows, dest_rows_before=dest_rows, rows_appended=appended)


def incremental_sync(spark: SparkSession, jobs: list[TableJob], ledger: Ledger,
                     raise_on_failure: bool = True) -> DataFrame:
    """Content sync of every table; the run fails when any table failed.

    Returns table_name, source_rows, dest_rows_before, rows_appended, status.
    With ``raise_on_failure`` a failed table raises ``SyncFailed`` after all
    tables were attempted and recorded.
    """
    results = []
    for job in jobs:
        try:
            r = sync_table(spark, job, ledger)
            results.append(dict(table_name=job.spec.name, status="completed", **r))
        except Exception:
            results.append(dict(table_name=job.spec.name, source_rows=None, dest_rows_before=None,
                                rows_appended=0, status="failed"))
    frame = _results_frame(spark, results, "table_name string, source_rows bigint, "
                           "dest_rows_before bigint, rows_appended bigint, status string")
    if raise_on_failure and any(r["status"] == "failed" for r in results):
        raise SyncFailed("incremental sync failed for some tables", results)
    return frame


@dataclass(frozen=True)
class StoreTable:
    """A table of a source store, where its copy lies, and its name in the catalog."""

    name: str
    source_path: str
    target_path: str
    declared: str


def _sync_store_table(spark: SparkSession, table: StoreTable, spec: TableSpec | None, ledger: Ledger) -> dict:
    action = "insert" if store.exists(spark, table.target_path) else "create"
    attempt = ledger.start(table.declared, "incremental_sync", {"action": action})
    source_rows = None
    try:
        if spec is None:
            raise store.StoreError(f"{table.source_path} cannot be read")
        content = spec.content_columns
        new = store.read_table(spark, table.source_path, spec.schema)
        source_rows = new.count()
        if action == "insert":
            new = indexed_delta(new, target_digests(spark, table.target_path, spec), spec)
        rows = store.append(new.select(*content), table.target_path)
    except Exception as exc:
        ledger.finish(attempt, 0, False, f"{type(exc).__name__}: {exc}")
        return dict(table_name=table.name, action=action, column_names=spec.content_columns if spec else None,
                    source_rows=source_rows, rows_appended=0, status="failed")
    ledger.finish(attempt, rows, True)
    return dict(table_name=table.name, action=action, column_names=content, source_rows=source_rows,
                rows_appended=rows, status="completed")


def sync_store(spark: SparkSession, tables: list[StoreTable], columns: DataFrame, ledger: Ledger,
               at_once: int = 4, raise_on_failure: bool = True) -> DataFrame:
    """Sync every table of a store, with columns as its files and the catalog have them.

    A destination that does not exist is created with all source rows; others gain the
    rows whose content they lack.  ``at_once`` tables are copied at a time, so that small
    ones fill the cores that a large one leaves idle.  Each table gains all its new rows
    or none.  Failed tables are recorded, the others go on, and the run fails at the end.
    Returns table_name, action, column_names, source_rows, rows_appended, status.
    """
    schemas = {}
    for table in tables:
        try:
            schemas[table.declared] = store.table_schema(spark, table.source_path)
        except Exception:
            continue  # recorded as failed when its turn comes
    specs = declared_specs(schemas, columns)
    with ThreadPoolExecutor(at_once) as pool:
        results = list(pool.map(lambda t: _sync_store_table(spark, t, specs.get(t.declared), ledger), tables))
    if raise_on_failure and any(r["status"] == "failed" for r in results):
        raise SyncFailed("the sync failed for some tables", results)
    return _results_frame(spark, results, "table_name string, action string, column_names array<string>, "
                          "source_rows bigint, rows_appended bigint, status string")


def delta_table(spark: SparkSession, job: TableJob, ledger: Ledger) -> dict:
    """Append the source rows whose key the destination lacks.

    The key columns are always kept, even when generated.  A table without a
    declared key is an error, recorded as failed.  Returns rows_appended and
    dest_rows_after.
    """
    spec = job.spec
    attempt = ledger.start(spec.name, "delta_only")
    try:
        if not spec.key:
            raise ValueError(f"table {spec.name} has no declared key")
        kept = spec.delta_columns
        store.create_if_absent(spark, job.target_path, _kept_schema(spec, kept))
        src = _read_source(spark, job)
        dst = store.read_table(spark, job.target_path, spec.schema)
        before = dst.count()
        appended = store.append(key_delta(src, dst, spec.key, kept), job.target_path)
    except Exception as exc:
        ledger.finish(attempt, 0, False, f"{type(exc).__name__}: {exc}")
        raise
    ledger.finish(attempt, appended, True)
    return dict(rows_appended=appended, dest_rows_after=before + appended)


def copy_selected(spark: SparkSession, jobs: list[TableJob], ledger: Ledger,
                  mode: str = "delta") -> DataFrame:
    """Recreate or delta copies of the listed tables, in order, stopping at
    the first failure.  Returns table_name, mode, status, rows_written."""
    if mode not in ("delta", "recreate"):
        raise ValueError("mode is 'delta' or 'recreate'")
    results = []
    for job in jobs:
        try:
            if mode == "delta":
                rows = delta_table(spark, job, ledger)["rows_appended"]
            else:
                rows = recreate_table(spark, job, ledger, True)
            results.append(dict(table_name=job.spec.name, mode=mode, status="completed",
                                rows_written=rows))
        except Exception:
            results.append(dict(table_name=job.spec.name, mode=mode, status="failed",
                                rows_written=0))
            break
    return _results_frame(spark, results,
                          "table_name string, mode string, status string, rows_written bigint")


def create_if_absent(spark: SparkSession, spec: TableSpec, target_path: str) -> DataFrame:
    """Create the namespace and an empty table of the kept columns when absent;
    describe the table after the step: ordinal, column_name, data_type."""
    store.create_if_absent(spark, target_path, _kept_schema(spec, spec.content_columns))
    schema = store.table_schema(spark, target_path)
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


@dataclass(frozen=True)
class Gate:
    """What a table must satisfy before it is written.

    ``target`` is the target's column spec (catalog rows in ordinal order),
    ``labels`` the target's enum labels by enum name, and ``foreign_keys``
    (fk column, parent path, parent key) triples whose parents must exist.
    """

    target: list
    labels: dict
    foreign_keys: tuple = ()


def gated_sync(spark: SparkSession, job: TableJob, ledger: Ledger, gate: Gate,
               review_dir: str) -> dict:
    """Validate a content sync and write it only when every check passes.

    A table that fails is not written: it is recorded as failed in the
    ledger, and its offending rows are kept under ``review_dir/<table>``
    (``column_rules``, ``key_clashes``, ``fk_orphans``) for review.  Returns
    the validation figures and ``status`` ('completed' or 'blocked').
    """
    spec = job.spec
    src = _read_source(spark, job)
    dst = store.read_or_empty(spark, job.target_path, spec.schema)
    to_write = (indexed_delta(src, target_digests(spark, job.target_path, spec), spec)
                if store.exists(spark, job.target_path) else src.select(*spec.content_columns))
    key_is_generated = bool(spec.key) and set(spec.key) <= set(spec.generated)
    clashes = (checks.key_violations(dst, to_write, spec.key)
               if spec.key and not key_is_generated else None)
    orphans = None
    for fk_column, parent_path, parent_key in gate.foreign_keys:
        parent = store.read_table(spark, parent_path).select(parent_key)
        part = checks.fk_orphans(src, spec.name, spec.key[0] if spec.key else fk_column,
                                 fk_column, parent, parent_key)
        orphans = part if orphans is None else orphans.unionByName(part)
    figures = checks.validation_row(spec.name, src, gate.target, gate.labels, clashes,
                                    orphans).first().asDict()
    if figures["passed"]:
        figures.update(sync_table(spark, job, ledger), status="completed")
        return figures
    base = f"{review_dir.rstrip('/')}/{spec.name}"
    flagged = checks.flag_rows(src, gate.target, gate.labels)
    store.overwrite(flagged.where(F.col("_column_bad") | F.col("_enum_bad")), f"{base}/column_rules")
    if clashes is not None:
        store.overwrite(clashes, f"{base}/key_clashes")
    if orphans is not None:
        store.overwrite(orphans, f"{base}/fk_orphans")
    attempt = ledger.start(spec.name, "incremental_sync")
    ledger.finish(attempt, 0, False, "validation failed; offending rows kept for review")
    figures.update(status="blocked", rows_appended=0)
    return figures
