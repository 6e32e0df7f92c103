"""Read-only jobs over a workspace folder, one function of (spark, root) each.

Every job reads the whole of the tables it names and returns a lazy
DataFrame; nothing here writes.  Writing jobs live in ``plans.sync`` and
``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import canonical_json as canonical_json_col
from ..operators import checks, columns as colops, compare, delta, discover, graph, impact, ranges
from ..operators import ledger as ledger_ops
from ..sources import catalog as cat
from ..sources.store import read_table
from .workspace import PAIRS, Workspace

AUDIT, MEMBERS = "audit_logs", "members"


def _content(table: str) -> tuple[list[str], tuple[str, ...]]:
    spec = PAIRS[table].spec
    return spec.content_columns, spec.json_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- deltas

def content_delta(spark: SparkSession, root: str) -> DataFrame:
    """Source audit rows whose canonical content the destination lacks."""
    ws = Workspace(spark, root)
    cols, js = _content(AUDIT)
    return delta.content_delta(ws.source(AUDIT), ws.dest(AUDIT), cols, js)


def key_delta(spark: SparkSession, root: str) -> DataFrame:
    """Source member rows whose key the destination lacks, without generated columns."""
    ws = Workspace(spark, root)
    spec = PAIRS[MEMBERS].spec
    return delta.key_delta(ws.source(MEMBERS), ws.dest(MEMBERS), spec.key, spec.delta_columns)


def delta_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source, destination and new-by-content row counts per table pair."""
    ws = Workspace(spark, root)
    return _union([delta.delta_count_row(t, ws.source(t), ws.dest(t), *_content(t))
                   for t in (AUDIT, MEMBERS)])


def dest_only_rows(spark: SparkSession, root: str) -> DataFrame:
    """Destination audit rows whose content no source row has."""
    ws = Workspace(spark, root)
    cols, js = _content(AUDIT)
    return delta.dest_only_rows(ws.source(AUDIT), ws.dest(AUDIT), cols, js, keep=("id",))


def edited_or_deleted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outdated audit rows of the replica: old versions of edited rows, or deleted at the source."""
    ws = Workspace(spark, root)
    cols, js = _content(AUDIT)
    return delta.edited_or_deleted_rows(ws.source(AUDIT), ws.dest(AUDIT), cols, "id", js)


def stale_rows(spark: SparkSession, root: str) -> DataFrame:
    """Destination member rows whose key exists in the source with other content."""
    ws = Workspace(spark, root)
    spec = PAIRS[MEMBERS].spec
    return delta.stale_rows(ws.source(MEMBERS), ws.dest(MEMBERS), spec.key,
                            spec.content_columns, spec.json_columns)


def replica_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per member content column, how many destination rows differ from the
    source row of the same key: the column-level view of stale rows, to see
    which fields drifted since the replica was loaded."""
    return delta.column_drift(stale_rows(spark, root))


def duplicate_content_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of destination audit rows with identical content."""
    ws = Workspace(spark, root)
    cols, js = _content(AUDIT)
    return delta.duplicate_content_groups(ws.dest(AUDIT), cols, "id", js)


def content_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contents on both sides, only in the source, only in the destination."""
    ws = Workspace(spark, root)
    return _union([delta.content_reconcile_row(t, ws.source(t), ws.dest(t), *_content(t))
                   for t in (AUDIT, MEMBERS)])


def approx_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count and estimated distinct contents of each input table."""
    ws = Workspace(spark, root)
    tables = []
    for t in (AUDIT, MEMBERS):
        pair = PAIRS[t]
        cols, js = _content(t)
        tables.append((pair.source, ws.source(t), cols, js))
        tables.append((pair.dest, ws.dest(t), cols, js))
    return delta.approx_distinct_tables(tables)


def differing_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of event times and member ids in which the replica differs from the source."""
    ws = Workspace(spark, root)
    return _union([ranges.differing_ranges(t, ws.source(t), ws.dest(t), key, *_content(t))
                   for t, key in ((AUDIT, "event_time"), (MEMBERS, "member_id"))])


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of every data table on both sides."""
    ws = Workspace(spark, root)
    frames = []
    for t in (AUDIT, MEMBERS):
        pair = PAIRS[t]
        frames.append(delta.row_count(pair.source, ws.source(t)))
        frames.append(delta.row_count(pair.dest, ws.dest(t)))
    return _union(frames)


def key_scan(spark: SparkSession, root: str) -> DataFrame:
    """Distinct member keys present in the destination."""
    ws = Workspace(spark, root)
    return delta.key_scan(ws.dest(MEMBERS), PAIRS[MEMBERS].spec.key)


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Content digest of every audit row on both sides."""
    ws = Workspace(spark, root)
    cols, js = _content(AUDIT)
    src = delta.row_fingerprints(ws.source(AUDIT), cols, js, keep=("id",))
    dst = delta.row_fingerprints(ws.dest(AUDIT), cols, js, keep=("id",))
    return (src.select(F.lit("source").alias("side"), "id", "fingerprint")
            .unionByName(dst.select(F.lit("target").alias("side"), "id", "fingerprint")))


def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    """Canonical text of each non-generated audit value, keyed by id."""
    ws = Workspace(spark, root)
    cols, js = _content(AUDIT)
    return delta.normalized_rows(ws.source(AUDIT), cols, js, keep=("id",))


def canonical_json(spark: SparkSession, root: str) -> DataFrame:
    """Canonical JSON of audit payloads and member attributes."""
    ws = Workspace(spark, root)
    a = ws.source(AUDIT).select(F.lit(PAIRS[AUDIT].source).alias("table_name"),
                                F.col("id").alias("row_id"),
                                canonical_json_col(F.col("payload")).alias("canonical"))
    m = ws.source(MEMBERS).select(F.lit(PAIRS[MEMBERS].source).alias("table_name"),
                                  F.col("member_id").alias("row_id"),
                                  canonical_json_col(F.col("attrs")).alias("canonical"))
    return a.unionByName(m)


def _new_content_summary(ws: Workspace, t: str, group: list[str], time_column: str) -> DataFrame:
    """Source rows the destination lacks by content, summarised per digest.

    Rows are counted per (digest, ``group``) with their oldest and newest
    ``time_column`` before the anti-join: a partial aggregate, so a content
    repeated across a large share of the table crosses the shuffle as one
    row per task, and the anti-join reuses the digest partitioning.
    """
    spec = PAIRS[t].spec
    cols = spec.content_columns
    keep = list(dict.fromkeys([*cols, *group, time_column]))
    keyed = delta.with_content_key(ws.source(t).select(*keep), cols, spec.json_columns)
    per_digest = keyed.groupBy(delta.FP, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(time_column).alias("_lo"),
        F.max(time_column).alias("_hi"))
    return per_digest.join(delta.distinct_keys(ws.dest(t), cols, spec.json_columns),
                           delta.FP, "left_anti")


def tenant_delta_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """New audit rows by content per tenant: which tenants a sync will touch.

    Counts are partial aggregates per digest and then per tenant, so neither
    a repeated content nor a tenant holding a large share of the rows is
    gathered in one task.
    """
    ws = Workspace(spark, root)
    lacking = _new_content_summary(ws, AUDIT, ["tenant"], "event_time")
    return lacking.groupBy("tenant").agg(F.sum("_n").cast("bigint").alias("new_rows"),
                                         F.min("_lo").alias("oldest_event"),
                                         F.max("_hi").alias("newest_event"))


def sync_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far the replica lags: per table pair, the oldest and newest event
    time among source rows whose content the destination lacks, and how many
    such rows there are (null times when the replica is current)."""
    ws = Workspace(spark, root)
    time_column = {AUDIT: "event_time", MEMBERS: "signup_at"}
    frames = []
    for t in (AUDIT, MEMBERS):
        lacking = _new_content_summary(ws, t, [], time_column[t])
        frames.append(lacking.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("missing_rows"),
            F.min("_lo").alias("oldest_missing"),
            F.max("_hi").alias("newest_missing")).select(
            F.lit(t).alias("table_name"), "missing_rows", "oldest_missing", "newest_missing"))
    return _union(frames)


# ---------------------------------------------------------------- columns

def table_scan(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The named columns of the source audit table, read with its declared schema."""
    ws = Workspace(spark, root)
    pair = PAIRS[AUDIT]
    return read_table(spark, ws.path(pair.source), pair.spec.schema, columns)


def auto_column_flags(spark: SparkSession, root: str) -> DataFrame:
    """Generated flag of every catalog column by the name, default and type rule."""
    return colops.auto_column_flags(Workspace(spark, root).catalog("columns"))


def drop_auto_columns(spark: SparkSession, root: str) -> DataFrame:
    """Source audit rows without the columns the catalog marks as generated."""
    ws = Workspace(spark, root)
    gen = colops.generated_columns(ws.catalog("columns"), AUDIT, "source")
    return colops.drop_auto_columns(ws.source(AUDIT), gen)


def column_type_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Spark type of every declared catalog column."""
    return colops.column_type_mapping(Workspace(spark, root).catalog("columns"))


def prepare_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source audit rows encoded for the target's column list."""
    ws = Workspace(spark, root)
    target = colops.table_columns(ws.catalog("columns"), AUDIT, "target")
    return colops.prepare_rows(ws.source(AUDIT), target)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Source members cast to the target's declared columns."""
    ws = Workspace(spark, root)
    target = colops.table_columns(ws.catalog("columns"), MEMBERS, "target")
    return colops.conform_schema(ws.source(MEMBERS), target, drop_generated=False)


# ---------------------------------------------------------------- undeclared keys, links and names

def _source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    ws = Workspace(spark, root)
    return {name: ws.table(name) for name in ws.source_tables()}


def key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest set of columns that identifies a row, per source table."""
    return discover.key_candidates(spark, _source_tables(spark, root))


def implied_foreign_keys(spark: SparkSession, root: str, min_share: float = 0.9) -> DataFrame:
    """Source columns whose values nearly all occur in a unique column, and the rows that would break the link."""
    return discover.implied_foreign_keys(spark, _source_tables(spark, root), min_share)


def renamed_columns(spark: SparkSession, root: str, min_similarity: float = 0.5) -> DataFrame:
    """Columns that the target's newer release of the members renamed, removed or added."""
    ws = Workspace(spark, root)
    return discover.renamed_columns(ws.table("member_src"), ws.table("member_v2"), min_similarity)


# ---------------------------------------------------------------- checks

def _enum_labels(ws: Workspace, side: str = "target") -> dict[str, list[str]]:
    rows = cat.enum_list(ws.catalog("enums"), side).collect()
    return {r["enum_name"]: list(r["enum_values"] or []) for r in rows}


def _rows_to_write(ws: Workspace, table: str) -> DataFrame:
    cols, js = _content(table)
    return delta.content_delta(ws.source(table), ws.dest(table), cols, js)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Member keys a content sync would duplicate."""
    ws = Workspace(spark, root)
    spec = PAIRS[MEMBERS].spec
    to_write = _rows_to_write(ws, MEMBERS)
    return checks.key_violations(ws.dest(MEMBERS), to_write, spec.key)


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of source values breaking the target's NOT NULL, length or precision rules."""
    ws = Workspace(spark, root)
    cols = ws.catalog("columns")
    return _union([checks.column_violations(t, ws.source(t), colops.table_columns(cols, t, "target"))
                   for t in (AUDIT, MEMBERS)])


def enum_violations(spark: SparkSession, root: str) -> DataFrame:
    """Source values of enum columns that the target's enum does not list."""
    ws = Workspace(spark, root)
    cols = ws.catalog("columns")
    labels = _enum_labels(ws)
    return _union([checks.enum_violations(t, ws.source(t), colops.table_columns(cols, t, "target"),
                                          labels) for t in (AUDIT, MEMBERS)])


def _orphans(ws: Workspace) -> dict[str, DataFrame]:
    members = ws.source(MEMBERS)
    return {
        AUDIT: checks.fk_orphans(ws.source(AUDIT), PAIRS[AUDIT].source, "id", "actor_id",
                                 members, "member_id"),
        MEMBERS: checks.fk_orphans(members, PAIRS[MEMBERS].source, "member_id", "referred_by",
                                   members, "member_id"),
    }


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign-key value matches no member."""
    o = _orphans(Workspace(spark, root))
    return o[AUDIT].unionByName(o[MEMBERS])


def gate_rules(ws: Workspace, table: str) -> tuple[list, dict]:
    """The target's column rules and enum labels that a table must meet."""
    return colops.table_columns(ws.catalog("columns"), table, "target"), _enum_labels(ws)


def preload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per target table: failing rows per check and whether it may be written."""
    ws = Workspace(spark, root)
    cols = ws.catalog("columns")
    labels = _enum_labels(ws)
    orphans = _orphans(ws)
    spec = PAIRS[MEMBERS].spec
    clashes = checks.key_violations(ws.dest(MEMBERS), _rows_to_write(ws, MEMBERS), spec.key)
    return _union([
        checks.validation_row(AUDIT, ws.source(AUDIT), colops.table_columns(cols, AUDIT, "target"),
                              labels, None, orphans[AUDIT]),
        checks.validation_row(MEMBERS, ws.source(MEMBERS),
                              colops.table_columns(cols, MEMBERS, "target"),
                              labels, clashes, orphans[MEMBERS]),
    ])


# ---------------------------------------------------------------- comparison

def table_set_diff(spark: SparkSession, root: str) -> DataFrame:
    """Base tables only in the source, only in the target, or in both."""
    return compare.table_set_diff(Workspace(spark, root).catalog("tables"))


def column_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column differences of tables on both sides."""
    ws = Workspace(spark, root)
    return compare.column_diff(ws.catalog("tables"), ws.catalog("columns"))


def missing_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Source index names the same target table lacks."""
    ws = Workspace(spark, root)
    return compare.missing_indexes(ws.catalog("tables"), ws.catalog("indexes"))


def missing_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Source foreign-key constraint names the same target table lacks."""
    ws = Workspace(spark, root)
    return compare.missing_foreign_keys(ws.catalog("tables"), ws.catalog("fkeys"))


def enum_diff(spark: SparkSession, root: str) -> DataFrame:
    """Enums on one side only, or with missing or extra labels."""
    return compare.enum_diff(Workspace(spark, root).catalog("enums"))


def table_status(spark: SparkSession, root: str, include_row_counts: bool = True) -> DataFrame:
    """Verdict per shared table."""
    ws = Workspace(spark, root)
    return compare.table_status(ws.catalog("tables"), ws.catalog("columns"),
                                ws.catalog("indexes"), ws.catalog("fkeys"), include_row_counts)


def compare_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of a schema comparison."""
    ws = Workspace(spark, root)
    return compare.compare_summary(ws.catalog("tables"), ws.catalog("columns"),
                                   ws.catalog("indexes"), ws.catalog("fkeys"),
                                   ws.catalog("enums"))


def schema_upgrade_plan(spark: SparkSession, root: str) -> DataFrame:
    """The changes that bring the target's schema up to the source's declarations."""
    ws = Workspace(spark, root)
    return compare.schema_upgrade_plan(ws.catalog("tables"), ws.catalog("columns"), ws.catalog("indexes"), ws.catalog("enums"))


def sync_state(spark: SparkSession, root: str) -> DataFrame:
    """Per table across both catalogs: reported counts and sync status."""
    return compare.sync_state(Workspace(spark, root).catalog("tables"))


# ---------------------------------------------------------------- impact

def impact_full(spark: SparkSession, root: str) -> DataFrame:
    """Preview of a full copy per source table."""
    return impact.impact_full(Workspace(spark, root).catalog("tables"))


def exact_new_rows(ws: Workspace) -> DataFrame:
    """Exact new-by-content row counts of the table pairs whose data is present."""
    frames = []
    for t in (AUDIT, MEMBERS):
        cols, js = _content(t)
        frames.append(delta.delta_count_row(t, ws.source(t), ws.dest(t), cols, js)
                      .select("table_name", F.col("new_rows").alias("exact_rows")))
    return _union(frames)


def impact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Preview of an incremental sync per source table, with exact counts where data exists."""
    ws = Workspace(spark, root)
    return impact.impact_incremental(ws.catalog("tables"), exact_new_rows(ws))


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Columns a sync would add, remove or retype per shared table."""
    ws = Workspace(spark, root)
    return impact.schema_changes(ws.catalog("tables"), ws.catalog("columns"))


def table_risk(spark: SparkSession, root: str, mode: str = "full") -> DataFrame:
    """Risk level and reasons per source table."""
    ws = Workspace(spark, root)
    return impact.table_risk_levels(ws.catalog("tables"), ws.catalog("columns"),
                                    ws.catalog("fkeys"), mode)


def impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row verdict on a full copy."""
    ws = Workspace(spark, root)
    return impact.impact_summary(ws.catalog("tables"), ws.catalog("columns"), ws.catalog("fkeys"),
                                 _table_cycles(ws))


def top_risk_tables(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest source tables per risk level above low."""
    ws = Workspace(spark, root)
    return impact.top_risk_tables(ws.catalog("tables"), ws.catalog("columns"), ws.catalog("fkeys"))


# ---------------------------------------------------------------- dependencies

def _table_graph(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    nodes = cat.base_tables(ws.catalog("tables"), "source").select(F.col("table_name").alias("node"))
    edges = ws.catalog("fkeys").where(F.col("side") == "source").select(
        F.col("table_name").alias("child"), F.col("foreign_table_name").alias("parent"))
    return nodes.distinct(), edges


def _table_cycles(ws: Workspace) -> DataFrame:
    nodes, edges = _table_graph(ws)
    return graph.cycle_components(nodes, edges)


def dependency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each source table's distinct parent tables and its foreign-key row count."""
    fk = Workspace(spark, root).catalog("fkeys").where(F.col("side") == "source")
    return fk.groupBy("table_name").agg(
        F.sort_array(F.collect_set("foreign_table_name")).alias("parents"),
        F.count(F.lit(1)).cast("bigint").alias("edge_rows"))


def dependency_levels(spark: SparkSession, root: str) -> DataFrame:
    """Parents-first load level of every source table; null on or below a cycle."""
    nodes, edges = _table_graph(Workspace(spark, root))
    return graph.peel_levels(nodes, edges).select(F.col("node").alias("table_name"), "level")


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Source tables on a foreign-key cycle with their component label."""
    c = _table_cycles(Workspace(spark, root))
    return c.select(F.col("node").alias("table_name"), "component")


def execution_order(spark: SparkSession, root: str) -> DataFrame:
    """The single load order of source tables, parents first, cycle-bound last."""
    nodes, edges = _table_graph(Workspace(spark, root))
    return graph.load_order(nodes, edges).select(F.col("node").alias("table_name"), "position")


def _member_graph(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    m = ws.source(MEMBERS)
    nodes = m.select(F.col("member_id").alias("node")).where(F.col("node").isNotNull())
    parents = m.select(F.col("member_id").alias("node"), F.col("referred_by").alias("parent"))
    return nodes, parents


def row_link_levels(spark: SparkSession, root: str) -> DataFrame:
    """Load level of each member below the member who referred them."""
    nodes, parents = _member_graph(Workspace(spark, root))
    return graph.chain_levels(nodes, parents).select(F.col("node").alias("member_id"), "level")


def row_link_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Members on a referral cycle, labelled by the cycle's smallest member id."""
    nodes, parents = _member_graph(Workspace(spark, root))
    return graph.chain_cycles(nodes, parents).select(F.col("node").alias("member_id"),
                                                      F.col("component").cast("bigint"))


# ---------------------------------------------------------------- catalog lists

def base_table_list(spark: SparkSession, root: str, side: str = "source",
                    schema_name: str | None = None) -> DataFrame:
    """Base tables of one side's schema."""
    return cat.base_table_list(Workspace(spark, root).catalog("tables"), side, schema_name)


def column_list(spark: SparkSession, root: str, side: str = "source") -> DataFrame:
    """Columns of every table of one side with their declared attributes."""
    return cat.column_list(Workspace(spark, root).catalog("columns"), side)


def primary_key_list(spark: SparkSession, root: str, side: str = "source") -> DataFrame:
    """Key column list of each keyed table of one side."""
    return cat.primary_key_list(Workspace(spark, root).catalog("keys"), side)


def foreign_key_list(spark: SparkSession, root: str, side: str = "source") -> DataFrame:
    """Distinct child-to-parent column pairs of one side's foreign keys."""
    return cat.foreign_key_list(Workspace(spark, root).catalog("fkeys"), side)


def index_list(spark: SparkSession, root: str, side: str = "source") -> DataFrame:
    """Non-key indexes of one side."""
    return cat.index_list(Workspace(spark, root).catalog("indexes"), side)


def enum_list(spark: SparkSession, root: str, side: str = "source") -> DataFrame:
    """Enum labels of one side in declared order."""
    return cat.enum_list(Workspace(spark, root).catalog("enums"), side)


# ---------------------------------------------------------------- ledger

def ledger_record(spark: SparkSession, root: str) -> DataFrame:
    """Current record of every attempt."""
    return ledger_ops.ledger_record(Workspace(spark, root).ledger())


def last_successful_run(spark: SparkSession, root: str) -> DataFrame:
    """Latest completed attempt per table and source database."""
    return ledger_ops.last_successful_run(Workspace(spark, root).ledger())


def run_history(spark: SparkSession, root: str, table_name: str | None = None,
                limit: int = 100) -> DataFrame:
    """Newest attempts by start time."""
    return ledger_ops.run_history(Workspace(spark, root).ledger(), table_name, limit)


def incremental_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether each table, source and host may sync incrementally."""
    return ledger_ops.incremental_eligibility(Workspace(spark, root).ledger())


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-ledger totals."""
    return ledger_ops.run_summary(Workspace(spark, root).ledger())


def runs_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-table attempt figures."""
    return ledger_ops.runs_by_table(Workspace(spark, root).ledger())


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest attempts as a report shows them."""
    return ledger_ops.recent_runs(Workspace(spark, root).ledger())


def table_throughput(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Duration and rows per second of every attempt."""
    return ledger_ops.table_throughput(Workspace(spark, root).ledger(), as_of)


def run_progress(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Percent done, time left and tables in copy of every unfinished run."""
    return ledger_ops.run_progress(Workspace(spark, root).ledger(), as_of)


def attempt_progress(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Percent done, speed and time left of every attempt, from what running copies report."""
    ws = Workspace(spark, root)
    return ledger_ops.attempt_progress(ws.ledger(), ws.table("copy_progress"), as_of)


def attempt_overlap(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How many attempts ran at once on each source host at its busiest."""
    return ledger_ops.attempt_overlap(Workspace(spark, root).ledger(), as_of)


def next_run_plan(spark: SparkSession, root: str, source_host: str = "pg-src-01.corp.invalid") -> DataFrame:
    """Mode, retry flag, compared columns and key of every source table's next copy."""
    ws = Workspace(spark, root)
    return ledger_ops.next_run_plan(ws.catalog("tables"), ws.catalog("columns"), ws.catalog("keys"),
                                    ws.ledger(), source_host)


def run_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-run progress, throughput and success rate."""
    return ledger_ops.run_rollup(Workspace(spark, root).ledger())


def metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """Summary across all runs."""
    return ledger_ops.metrics_history(Workspace(spark, root).ledger())


def ledger_scan(spark: SparkSession, root: str, prefix: str = "migrated") -> DataFrame:
    """Ledger events of every target schema starting with ``prefix``."""
    return ledger_ops.ledger_scan(Workspace(spark, root).ledger(), prefix)


def stuck_runs(spark: SparkSession, root: str, as_of=None, threshold_s: int = 3600) -> DataFrame:
    """Unfinished attempts started long ago."""
    return ledger_ops.stuck_runs(Workspace(spark, root).ledger(), as_of, threshold_s)


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per table and error message."""
    return ledger_ops.failure_breakdown(Workspace(spark, root).ledger())


def daily_migration_volume(spark: SparkSession, root: str) -> DataFrame:
    """Completed attempts and rows per day and type, with totals."""
    return ledger_ops.daily_migration_volume(Workspace(spark, root).ledger())


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per migration type."""
    return ledger_ops.duration_quantiles(Workspace(spark, root).ledger())


def throughput_model(spark: SparkSession, root: str) -> DataFrame:
    """Linear duration model per migration type."""
    return ledger_ops.throughput_model(Workspace(spark, root).ledger())
