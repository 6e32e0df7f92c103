"""Queries over the run ledger.

The ledger is append-only: every attempt writes a start event (seq 0) and,
when it ends, a finish event (seq 1).  Events may arrive late or twice, so an
attempt's state is its highest-seq event, found with a ``max_by`` aggregate
that runs partially on the map side.  Latest-per-group queries use ``max_by``
too instead of a sorted window, so a table with most of the attempts does
not end up in one sorting task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import is_generated
from ..sources.catalog import BASE_TABLE

ATTEMPT_COLUMNS = ["table_name", "source_db", "source_host", "migration_type", "started_at",
                   "completed_at", "rows_migrated", "status", "error_message", "metadata",
                   "target_schema", "run_id", "total_tables", "total_rows", "bytes_processed",
                   "recorded_at"]

RECORD_COLUMNS = ["id", "table_name", "source_db", "source_host", "migration_type", "started_at",
                  "completed_at", "rows_migrated", "status", "error_message", "target_schema",
                  "run_id"]


def fold_attempts(events: DataFrame) -> DataFrame:
    """One row per attempt id with the columns of its highest-seq event.

    An attempt with only its start event is 'in_progress' with no completion
    time and no row count.
    """
    cols = [c for c in ATTEMPT_COLUMNS if c in events.columns]
    folded = (events.groupBy("id")
              .agg(F.max_by(F.struct(*cols), "seq").alias("e"), F.max("seq").alias("seq"))
              .select("id", "seq", "e.*"))
    started_only = F.col("seq") == 0
    return (folded
            .withColumn("status", F.when(started_only, F.lit("in_progress")).otherwise(F.col("status")))
            .withColumn("completed_at", F.when(started_only, F.lit(None)).otherwise(F.col("completed_at")))
            .withColumn("rows_migrated", F.when(started_only, F.lit(None))
                        .otherwise(F.col("rows_migrated")).cast("bigint")))


def ledger_record(events: DataFrame) -> DataFrame:
    """Current record of every attempt."""
    return fold_attempts(events).select(*RECORD_COLUMNS)


def _latest_completed(attempts: DataFrame) -> DataFrame:
    done = attempts.where(F.col("status") == "completed")
    return (done.groupBy("table_name", "source_db")
            .agg(F.max_by(F.struct("id", "completed_at", "rows_migrated", "source_host"),
                          F.struct("completed_at", "id")).alias("r"))
            .select("table_name", "source_db", "r.id", "r.completed_at", "r.rows_migrated",
                    "r.source_host"))


def last_successful_run(events: DataFrame) -> DataFrame:
    """Latest completed attempt per (table, source database); ties by larger id."""
    return _latest_completed(fold_attempts(events))


def run_history(events: DataFrame, table_name: str | None = None, limit: int = 100) -> DataFrame:
    """Newest attempts by start time (ties by larger id), optionally for one table."""
    a = fold_attempts(events)
    if table_name is not None:
        a = a.where(F.col("table_name") == table_name)
    top = a.orderBy(F.desc("started_at"), F.desc("id")).limit(limit).select(*RECORD_COLUMNS)
    # The window runs over at most ``limit`` rows.
    w = Window.orderBy(F.desc("started_at"), F.desc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *RECORD_COLUMNS)


def incremental_eligibility(events: DataFrame) -> DataFrame:
    """Per (table, source database, host) seen in the ledger: whether the latest
    success of that table and database came from the same host."""
    a = fold_attempts(events)
    cands = a.select("table_name", "source_db", "source_host").distinct()
    last = _latest_completed(a).select("table_name", "source_db",
                                       F.col("id").alias("_last_id"),
                                       F.col("source_host").alias("_last_host"))
    j = cands.join(last, ["table_name", "source_db"], "left")
    return j.select("table_name", "source_db", "source_host",
                    (F.col("_last_id").isNotNull()
                     & F.col("_last_host").eqNullSafe(F.col("source_host"))).alias("eligible"))


def _completed_rows() -> Column:
    return F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("rows_migrated"))),
                      F.lit(0)).cast("bigint")


def run_summary(events: DataFrame) -> DataFrame:
    """Whole-ledger totals; an empty ledger gives zeros."""
    a = fold_attempts(events)
    return a.agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("successful"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
        _completed_rows().alias("rows"),
        F.count_distinct("table_name").cast("bigint").alias("tables"),
        F.count_distinct("source_db").cast("bigint").alias("sources"))


def runs_by_table(events: DataFrame) -> DataFrame:
    """Per table: attempts, successes, rows migrated and the latest start."""
    a = fold_attempts(events)
    return a.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("successful"),
        _completed_rows().alias("rows"),
        F.max("started_at").alias("last_started"))


def recent_runs(events: DataFrame, limit: int = 10) -> DataFrame:
    """The newest attempts as a report shows them."""
    h = run_history(events, None, limit)
    return h.select(
        "position", "table_name", "status",
        F.coalesce("rows_migrated", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.date_format("completed_at", "yyyy-MM-dd HH:mm"), F.lit("N/A")).alias("completed"))


def _with_as_of(attempts: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Attach column ``_as_of``: the given time, or the latest recorded event."""
    if as_of is not None:
        return attempts.withColumn("_as_of", F.lit(as_of).cast("timestamp_ntz"))
    latest = events.agg(F.max("recorded_at").alias("_as_of")).withColumn("_k", F.lit(1))
    return attempts.withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k").drop("_k")


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def table_throughput(events: DataFrame, as_of=None) -> DataFrame:
    """Per attempt: seconds from start to completion (or to ``as_of`` while
    unfinished) and rows per second, 0 when the duration is not above 0."""
    a = _with_as_of(fold_attempts(events), events, as_of)
    end = F.coalesce(F.col("completed_at"), F.col("_as_of"))
    d = _seconds(F.col("started_at"), end)
    rows = F.coalesce(F.col("rows_migrated"), F.lit(0)).cast("double")
    return a.select("id", d.alias("duration_s"), rows.alias("_rows")).select(
        "id", "duration_s",
        F.when(F.col("duration_s") > 0, F.col("_rows") / F.col("duration_s"))
        .otherwise(F.lit(0.0)).alias("rows_per_s"))


def _rate(numer: Column, denom: Column) -> Column:
    return F.coalesce(F.try_divide(numer.cast("double"), denom.cast("double")), F.lit(0.0))


def run_rollup(events: DataFrame) -> DataFrame:
    """Per run: tables completed and failed, rows, progress, throughput, success rate."""
    a = fold_attempts(events)
    g = a.groupBy("run_id").agg(
        F.max("total_tables").cast("int").alias("total_tables"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("completed"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
        _completed_rows().alias("rows"),
        F.min("started_at").alias("_first"), F.max("completed_at").alias("_last"),
        F.sum("bytes_processed").alias("_bytes"))
    duration = _seconds(F.col("_first"), F.col("_last"))
    g = g.withColumn("duration_s", duration)
    positive = F.col("duration_s").isNotNull() & (F.col("duration_s") > 0)
    return g.select(
        "run_id", "total_tables", "completed", "failed", "rows",
        F.try_divide(F.col("completed").cast("double") * 100.0,
                     F.col("total_tables").cast("double")).alias("percent_done"),
        "duration_s",
        F.when(positive, F.col("rows") / F.col("duration_s")).otherwise(F.lit(0.0)).alias("rows_per_s"),
        F.when(positive & F.col("_bytes").isNotNull(),
               F.col("_bytes") / F.lit(1048576.0) / F.col("duration_s")).alias("mib_per_s"),
        _rate(F.col("completed"), F.col("completed") + F.col("failed")).alias("success_rate"))


def run_progress(events: DataFrame, as_of=None) -> DataFrame:
    """Every run with tables left at ``as_of``: percent done, time left and tables in copy.

    Events recorded after ``as_of`` are ignored.  The time left assumes that the
    remaining tables, failed ones included, take as long as the completed ones did.
    """
    if as_of is not None:
        events = events.where(F.col("recorded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    status = F.col("status")
    runs = fold_attempts(events).groupBy("run_id").agg(
        F.max("total_tables").cast("int").alias("total_tables"),
        F.count_if(status == "completed").alias("completed"),
        F.count_if(status == "failed").alias("failed"),
        _completed_rows().alias("rows"),
        F.min("started_at").alias("_first"),
        F.sort_array(F.collect_set(F.when(status == "in_progress", F.col("table_name")))).alias("active_tables"))
    runs = _with_as_of(runs.where(F.col("completed") + F.col("failed") < F.col("total_tables")), events, as_of)
    done, left = F.col("completed").cast("double"), F.col("total_tables") - F.col("completed")
    return runs.withColumn("elapsed_s", _seconds(F.col("_first"), F.col("_as_of"))).select(
        "run_id", "total_tables", "completed", "failed", "rows",
        (done * 100.0 / F.col("total_tables")).alias("percent_done"), "elapsed_s",
        F.when((done > 0) & (F.col("elapsed_s") > 0), left * F.col("elapsed_s") / done).alias("eta_s"),
        "active_tables")


def attempt_progress(events: DataFrame, reports: DataFrame, as_of=None) -> DataFrame:
    """Percent done, speed and time left of every attempt at ``as_of``, from its latest report.

    Events recorded and reports sent later are ignored.  A completed attempt counts the
    rows it recorded, any other those it last reported.  Without ``as_of``, the latest
    event's time is taken.
    """
    if as_of is not None:
        events = events.where(F.col("recorded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    known = _with_as_of(reports, events, as_of).where(F.col("reported_at") <= F.col("_as_of"))
    latest = known.groupBy(F.col("attempt_id").alias("id")).agg(
        F.max_by(F.struct("rows_processed", "bytes_processed", "total_rows"), "report_no").alias("report"))
    attempts = fold_attempts(events).select("id", "status", "started_at", "completed_at", "rows_migrated")
    joined = _with_as_of(attempts.join(latest, "id", "left"), events, as_of)
    done = F.when(F.col("status") == "completed", F.col("rows_migrated")).otherwise(F.col("report.rows_processed"))
    measured = joined.select(
        "id", "status", F.coalesce(done, F.lit(0)).cast("bigint").alias("rows_done"), F.col("report.total_rows").alias("total_rows"),
        F.col("report.bytes_processed").alias("_bytes"),
        _seconds(F.col("started_at"), F.coalesce("completed_at", "_as_of")).alias("_s"))

    def per_second(amount: Column) -> Column:
        return F.when(F.col("_s") > 0, amount / F.col("_s")).otherwise(F.lit(0.0))

    speeds = measured.withColumns({
        "rows_per_s": per_second(F.col("rows_done").cast("double")),
        "mib_per_s": F.when(F.col("_bytes").isNotNull(), per_second(F.col("_bytes") / F.lit(1048576.0)))})
    open_copy = (F.col("status") == "in_progress") & (F.col("total_rows") > 0) & (F.col("rows_per_s") > 0)
    return speeds.select(
        "id", "status", "rows_done", "total_rows",
        F.when(F.col("total_rows") > 0, 100.0 * F.col("rows_done") / F.col("total_rows")).otherwise(F.lit(0.0)).alias("percent_done"),
        "rows_per_s", "mib_per_s",
        F.when(open_copy, F.greatest(F.lit(0.0), (F.col("total_rows") - F.col("rows_done")) / F.col("rows_per_s"))).alias("eta_s"))


def attempt_overlap(events: DataFrame, as_of=None) -> DataFrame:
    """The most attempts that ran at once on each source host, since when, and for how long.

    An attempt runs from its start up to its end, or ``as_of`` without one.  Starts and
    ends are summed per instant, and each day's instants are ordered on their own: what
    ran at the start of a day comes from the sums of the days before it.
    """
    if as_of is not None:
        events = events.where(F.col("recorded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    ran = _with_as_of(fold_attempts(events), events, as_of).withColumn("_end", F.coalesce("completed_at", "_as_of"))
    ran = ran.where(F.col("started_at") < F.col("_end"))
    # A host of null is one of its own, so it needs a key that joins.
    key = F.concat(F.when(F.col("source_host").isNull(), "-").otherwise("+"), F.coalesce("source_host", F.lit("")))
    ends = ran.select(key.alias("host"), F.explode(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("_end").alias("at"), F.lit(-1).alias("step")))).alias("e")).select("host", "e.*")
    instants = ends.groupBy("host", "at").agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    instants = instants.withColumn("day", F.to_date("at"))
    days = instants.groupBy("host", "day").agg(F.sum("step").alias("change"), F.min("at").alias("first"))
    by_day = Window.partitionBy("host").orderBy("day")
    days = days.select("host", "day", F.lead("first").over(by_day).alias("following"),
                       (F.sum("change").over(by_day) - F.col("change")).alias("carried"))
    in_day = Window.partitionBy("host", "day").orderBy("at")
    levels = instants.withColumns({"level": F.sum("step").over(in_day), "next": F.lead("at").over(in_day)}).join(days, ["host", "day"])
    levels = levels.select("host", "at", "starts", (F.col("level") + F.col("carried")).alias("level"),
                           _seconds(F.col("at"), F.coalesce("next", "following")).alias("seconds"))
    at_level = levels.groupBy("host", "level").agg(F.min("at").alias("since"), F.sum("seconds").alias("seconds"), F.sum("starts").alias("starts"))
    peak = at_level.groupBy("host").agg(F.sum("starts").alias("attempts"), F.max(F.struct("level", "since", "seconds")).alias("peak"))
    return peak.select(
        F.when(F.col("host").startswith("+"), F.substring("host", 2, 1 << 30)).alias("source_host"), "attempts",
        F.col("peak.level").alias("peak"), F.col("peak.since").alias("peak_from"), F.col("peak.seconds").alias("peak_s"))


def next_run_plan(tables: DataFrame, columns: DataFrame, keys: DataFrame, events: DataFrame,
                  source_host: str) -> DataFrame:
    """How to copy each source table next: mode, retry, columns to compare and key.

    A table is synced incrementally when its latest success came from ``source_host``,
    and is a retry when its newest attempt did not complete.
    """
    attempts = fold_attempts(events)
    newest = attempts.groupBy("table_name", "source_db").agg(
        F.max_by("status", F.struct("started_at", "id")).alias("newest"))
    latest = _latest_completed(attempts).select("table_name", "source_db", "source_host")
    past = (newest.join(latest, ["table_name", "source_db"], "left")
            .withColumnRenamed("source_db", "db_name"))
    generated = is_generated(F.col("column_name"), F.col("column_default"), F.col("data_type"))
    compared = columns.where((F.col("side") == "source") & ~generated).groupBy("table_oid").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "column_name")))["column_name"].alias("compare_columns"))
    declared = keys.where(F.col("side") == "source").groupBy("table_oid").agg(
        F.min_by("key_columns", "constraint_name").alias("key_columns"))
    chosen = tables.where((F.col("side") == "source") & (F.col("table_type") == BASE_TABLE))
    return (chosen.select("table_oid", "table_name", "db_name")
            .join(past, ["table_name", "db_name"], "left")
            .join(compared, "table_oid", "left").join(declared, "table_oid", "left")
            .select("table_oid", "table_name",
                    F.when(F.col("source_host") == source_host, "incremental_sync")
                    .otherwise("full_migration").alias("mode"),
                    F.coalesce(F.col("newest") != "completed", F.lit(False)).alias("retry"),
                    F.coalesce("compare_columns", F.array().cast("array<string>")).alias("compare_columns"),
                    "key_columns"))


def metrics_history(events: DataFrame) -> DataFrame:
    """One row over all runs: runs, attempts, outcomes, rows, success rate."""
    a = fold_attempts(events)
    g = a.agg(F.count_distinct("run_id").cast("bigint").alias("runs"),
              F.count(F.lit(1)).cast("bigint").alias("attempts"),
              F.count_if(F.col("status") == "completed").cast("bigint").alias("completed"),
              F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
              F.count_if(F.col("status") == "in_progress").cast("bigint").alias("in_progress"),
              _completed_rows().alias("rows"))
    return g.withColumn("success_rate",
                        _rate(F.col("completed"), F.col("completed") + F.col("failed")))


def stuck_runs(events: DataFrame, as_of=None, threshold_s: int = 3600) -> DataFrame:
    """Unfinished attempts started more than ``threshold_s`` before ``as_of``."""
    a = _with_as_of(fold_attempts(events), events, as_of)
    cutoff = F.col("_as_of") - F.make_dt_interval(secs=F.lit(threshold_s))
    return (a.where((F.col("status") == "in_progress") & (F.col("started_at") < cutoff))
            .select("id", "run_id", "table_name", "started_at",
                    F.floor(_seconds(F.col("started_at"), F.col("_as_of"))).cast("bigint")
                    .alias("age_s")))


def failure_breakdown(events: DataFrame) -> DataFrame:
    """Failed attempts per (table, error message) with the latest failure time."""
    a = fold_attempts(events).where(F.col("status") == "failed")
    return a.groupBy("table_name", "error_message").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.max("completed_at").alias("last_failed_at"))


def daily_migration_volume(events: DataFrame) -> DataFrame:
    """Completed attempts and rows per day and type, with day and grand totals.

    Attempts without a completion time count in the grand total only.
    """
    a = (fold_attempts(events).where(F.col("status") == "completed")
         .withColumn("day", F.to_date("completed_at")))
    totals = a.rollup("day", "migration_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum("rows_migrated"), F.lit(0)).cast("bigint").alias("rows"),
        F.grouping("day").alias("_all_days"))
    return totals.where(F.col("day").isNotNull() | (F.col("_all_days") == 1)).drop("_all_days")


def _finished_durations(events: DataFrame) -> DataFrame:
    a = fold_attempts(events).where(F.col("status").isin("completed", "failed")
                                    & F.col("completed_at").isNotNull()
                                    & (F.col("completed_at") >= F.col("started_at")))
    return a.withColumn("duration", _seconds(F.col("started_at"), F.col("completed_at")))


def duration_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per type.

    ``percentile_approx`` returns an observed duration whose rank is within
    ``attempts / accuracy`` of the exact rank.
    """
    d = _finished_durations(events)
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("migration_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"), q.alias("q")).select(
        "migration_type", "attempts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def throughput_model(events: DataFrame) -> DataFrame:
    """Least-squares line of duration on rows migrated, per migration type."""
    a = fold_attempts(events).where((F.col("status") == "completed")
                                    & F.col("rows_migrated").isNotNull()
                                    & F.col("completed_at").isNotNull()
                                    & (F.col("completed_at") >= F.col("started_at")))
    a = a.select("migration_type", F.col("rows_migrated").cast("double").alias("x"),
                 _seconds(F.col("started_at"), F.col("completed_at")).alias("y"))
    g = a.groupBy("migration_type").agg(
        F.regr_intercept("y", "x").alias("intercept_s"),
        F.regr_slope("y", "x").alias("seconds_per_row"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("x").alias("_distinct_x"))
    return g.where(F.col("_distinct_x") >= 2).select("migration_type", "intercept_s",
                                                     "seconds_per_row", "n")


def ledger_scan(events: DataFrame, prefix: str = "migrated") -> DataFrame:
    """Events of every target schema whose name starts with ``prefix``."""
    return (events.where(F.col("target_schema").startswith(prefix))
            .select("id", "seq", "run_id", "table_name", "status", "target_schema"))


# Reference SQL (DuckDB dialect, tables as views named like the workspace
# tables) stating what the ledger queries return.  Attempts are folded by
# their highest-seq event.
ATTEMPTS_SQL = """
SELECT * EXCLUDE (rn, status, completed_at, rows_migrated),
       CASE WHEN seq = 0 THEN 'in_progress' ELSE status END AS status,
       CASE WHEN seq = 0 THEN NULL ELSE completed_at END AS completed_at,
       CASE WHEN seq = 0 THEN NULL ELSE rows_migrated END AS rows_migrated
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM migration_runs)
WHERE rn = 1
"""

LEDGER_RECORD_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT id, table_name, source_db, source_host, migration_type, started_at, completed_at,
       rows_migrated, status, error_message, target_schema, run_id
FROM a
"""

RUN_SUMMARY_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS successful,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       coalesce(sum(rows_migrated) FILTER (WHERE status = 'completed'), 0)::BIGINT AS rows,
       count(DISTINCT table_name)::BIGINT AS tables,
       count(DISTINCT source_db)::BIGINT AS sources
FROM a
"""

RUNS_BY_TABLE_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT table_name, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS successful,
       coalesce(sum(rows_migrated) FILTER (WHERE status = 'completed'), 0)::BIGINT AS rows,
       max(started_at) AS last_started
FROM a GROUP BY table_name
"""

LAST_SUCCESSFUL_RUN_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, source_db
                                   ORDER BY completed_at DESC NULLS LAST, id DESC) AS k
      FROM a WHERE status = 'completed')
SELECT table_name, source_db, id, completed_at, rows_migrated, source_host FROM r WHERE k = 1
"""

INCREMENTAL_ELIGIBILITY_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
last AS ({LAST_SUCCESSFUL_RUN_SQL}),
c AS (SELECT DISTINCT table_name, source_db, source_host FROM a)
SELECT c.table_name, c.source_db, c.source_host,
       coalesce(last.id IS NOT NULL AND last.source_host IS NOT DISTINCT FROM c.source_host,
                false) AS eligible
FROM c LEFT JOIN last ON c.table_name = last.table_name AND c.source_db = last.source_db
"""

FAILURE_BREAKDOWN_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT table_name, error_message, count(*)::BIGINT AS failures, max(completed_at) AS last_failed_at
FROM a WHERE status = 'failed' GROUP BY table_name, error_message
"""

METRICS_HISTORY_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
g AS (SELECT count(DISTINCT run_id)::BIGINT AS runs, count(*)::BIGINT AS attempts,
             count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
             count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
             count(*) FILTER (WHERE status = 'in_progress')::BIGINT AS in_progress,
             coalesce(sum(rows_migrated) FILTER (WHERE status = 'completed'), 0)::BIGINT AS rows
      FROM a)
SELECT *, CASE WHEN completed + failed = 0 THEN 0.0
               ELSE completed::DOUBLE / (completed + failed) END AS success_rate
FROM g
"""

RECENT_RUNS_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT row_number() OVER (ORDER BY started_at DESC, id DESC)::INTEGER AS position, table_name,
       status, coalesce(rows_migrated, 0)::BIGINT AS rows,
       coalesce(strftime(completed_at, '%Y-%m-%d %H:%M'), 'N/A') AS completed
FROM a ORDER BY started_at DESC, id DESC LIMIT 10
"""

AS_OF_SQL = "(SELECT max(recorded_at) FROM migration_runs)"

TABLE_THROUGHPUT_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
d AS (SELECT id, coalesce(rows_migrated, 0) AS n,
             date_diff('microsecond', started_at, coalesce(completed_at, {AS_OF_SQL})) / 1e6 AS duration_s
      FROM a)
SELECT id, duration_s, CASE WHEN duration_s > 0 THEN n / duration_s ELSE 0.0 END AS rows_per_s FROM d
"""

RUN_ROLLUP_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
g AS (SELECT run_id, max(total_tables) AS total_tables,
             count(*) FILTER (WHERE status = 'completed') AS completed,
             count(*) FILTER (WHERE status = 'failed') AS failed,
             coalesce(sum(rows_migrated) FILTER (WHERE status = 'completed'), 0)::BIGINT AS rows,
             sum(bytes_processed)::DOUBLE AS bytes,
             date_diff('microsecond', min(started_at), max(completed_at)) / 1e6 AS duration_s
      FROM a GROUP BY run_id)
SELECT run_id, total_tables, completed, failed, rows, 100.0 * completed / total_tables AS percent_done,
       duration_s, CASE WHEN duration_s > 0 THEN rows / duration_s ELSE 0.0 END AS rows_per_s,
       CASE WHEN duration_s > 0 THEN bytes / 1048576 / duration_s END AS mib_per_s,
       CASE WHEN completed + failed = 0 THEN 0.0 ELSE completed / (completed + failed) END AS success_rate
FROM g
"""

RUN_PROGRESS_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
g AS (SELECT run_id, max(total_tables) AS total_tables,
             count(*) FILTER (WHERE status = 'completed') AS completed,
             count(*) FILTER (WHERE status = 'failed') AS failed,
             coalesce(sum(rows_migrated) FILTER (WHERE status = 'completed'), 0)::BIGINT AS rows,
             date_diff('microsecond', min(started_at), {AS_OF_SQL}) / 1e6 AS elapsed_s,
             coalesce(list_sort(list(DISTINCT table_name) FILTER (WHERE status = 'in_progress')), []) AS active_tables
      FROM a GROUP BY run_id)
SELECT run_id, total_tables, completed, failed, rows, 100.0 * completed / total_tables AS percent_done, elapsed_s,
       CASE WHEN completed > 0 AND elapsed_s > 0
            THEN (total_tables - completed) * elapsed_s / completed END AS eta_s, active_tables
FROM g WHERE completed + failed < total_tables
"""

STUCK_RUNS_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT id, run_id, table_name, started_at,
       floor(date_diff('microsecond', started_at, {AS_OF_SQL}) / 1e6)::BIGINT AS age_s
FROM a WHERE status = 'in_progress' AND started_at < {AS_OF_SQL} - INTERVAL 1 HOUR
"""

THROUGHPUT_MODEL_SQL = f"""
WITH a AS ({ATTEMPTS_SQL})
SELECT migration_type, regr_intercept(y, x) AS intercept_s, regr_slope(y, x) AS seconds_per_row, count(*) AS n
FROM (SELECT migration_type, rows_migrated::DOUBLE AS x,
             date_diff('microsecond', started_at, completed_at) / 1e6 AS y
      FROM a WHERE status = 'completed' AND rows_migrated IS NOT NULL AND completed_at >= started_at)
GROUP BY migration_type HAVING count(DISTINCT x) >= 2
"""

NEXT_RUN_PLAN_SQL = f"""
WITH a AS ({ATTEMPTS_SQL}),
done AS (SELECT table_name, source_db, source_host,
                row_number() OVER (PARTITION BY table_name, source_db
                                   ORDER BY completed_at DESC NULLS LAST, id DESC) AS k
         FROM a WHERE status = 'completed'),
newest AS (SELECT table_name, source_db, status,
                  row_number() OVER (PARTITION BY table_name, source_db
                                     ORDER BY started_at DESC NULLS LAST, id DESC) AS k FROM a),
c AS (SELECT table_oid, list(column_name ORDER BY ordinal) AS names FROM catalog_columns
      WHERE side = 'source'
        AND lower(column_name) NOT IN ('id', 'created_at', 'updated_at', 'created_on', 'updated_on', 'timestamp')
        AND NOT regexp_matches(lower(coalesce(column_default, '')),
                               'nextval|uuid_generate|now\\(\\)|current_timestamp')
        AND NOT contains(lower(coalesce(data_type, '')), 'serial')
      GROUP BY table_oid)
SELECT t.table_oid, t.table_name,
       CASE WHEN d.source_host = 'pg-src-01.corp.invalid' THEN 'incremental_sync'
            ELSE 'full_migration' END AS mode,
       coalesce(n.status <> 'completed', false) AS retry, coalesce(c.names, []) AS compare_columns, k.key_columns
FROM catalog_tables t
LEFT JOIN done d ON d.k = 1 AND d.table_name = t.table_name AND d.source_db = t.db_name
LEFT JOIN newest n ON n.k = 1 AND n.table_name = t.table_name AND n.source_db = t.db_name
LEFT JOIN c ON c.table_oid = t.table_oid
LEFT JOIN catalog_keys k ON k.table_oid = t.table_oid AND k.side = 'source'
WHERE t.side = 'source' AND t.table_type = 'BASE TABLE'
"""

_FOLDED_SQL = """
WITH latest AS (SELECT max(recorded_at) AS at FROM migration_runs),
attempts AS (
  SELECT DISTINCT ON (id) id, source_host, started_at, CASE WHEN seq = 0 THEN 'in_progress' ELSE status END AS status,
         CASE WHEN seq > 0 THEN completed_at END AS completed_at, CASE WHEN seq > 0 THEN rows_migrated END AS rows_migrated
  FROM migration_runs ORDER BY id, seq DESC)"""

ATTEMPT_PROGRESS_SQL = _FOLDED_SQL + """,
reports AS (
  SELECT DISTINCT ON (attempt_id) * FROM copy_progress, latest WHERE reported_at <= latest.at ORDER BY attempt_id, report_no DESC),
measured AS (
  SELECT a.id, a.status, r.total_rows, r.bytes_processed AS bytes,
         coalesce(CASE WHEN a.status = 'completed' THEN a.rows_migrated ELSE r.rows_processed END, 0) AS rows_done,
         date_diff('microsecond', a.started_at, coalesce(a.completed_at, latest.at)) / 1e6 AS s
  FROM attempts a CROSS JOIN latest LEFT JOIN reports r ON r.attempt_id = a.id),
speeds AS (
  SELECT *, CASE WHEN s > 0 THEN rows_done / s ELSE 0 END AS rows_per_s,
         CASE WHEN bytes IS NULL THEN NULL WHEN s > 0 THEN bytes / 1048576.0 / s ELSE 0 END AS mib_per_s
  FROM measured)
SELECT id, status, rows_done, total_rows, CASE WHEN total_rows > 0 THEN 100.0 * rows_done / total_rows ELSE 0 END AS percent_done,
       rows_per_s, mib_per_s::DOUBLE AS mib_per_s,
       CASE WHEN status = 'in_progress' AND total_rows > 0 AND rows_per_s > 0
            THEN greatest(0, (total_rows - rows_done) / rows_per_s) END AS eta_s
FROM speeds
"""

ATTEMPT_OVERLAP_SQL = _FOLDED_SQL + """,
ran AS (
  SELECT source_host, started_at AS a, coalesce(completed_at, latest.at) AS b FROM attempts, latest
  WHERE started_at < coalesce(completed_at, latest.at)),
steps AS (
  SELECT source_host, t, sum(d) AS d FROM (SELECT source_host, a AS t, 1 AS d FROM ran UNION ALL SELECT source_host, b, -1 FROM ran)
  GROUP BY ALL),
levels AS (
  SELECT source_host, t, sum(d) OVER w AS n, lead(t) OVER w AS u FROM steps WINDOW w AS (PARTITION BY source_host ORDER BY t)),
peaks AS (SELECT source_host, max(n) AS peak FROM levels GROUP BY source_host)
SELECT l.source_host, (SELECT count(*) FROM ran r WHERE r.source_host IS NOT DISTINCT FROM l.source_host) AS attempts,
       p.peak::BIGINT AS peak, min(t) AS peak_from, sum(date_diff('microsecond', t, u)) / 1e6 AS peak_s
FROM levels l JOIN peaks p ON l.source_host IS NOT DISTINCT FROM p.source_host AND l.n = p.peak
GROUP BY l.source_host, p.peak
"""
