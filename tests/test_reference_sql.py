"""Each query with reference SQL returns what DuckDB computes from that SQL."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from syncwright.operators import checks, compare, delta, impact, ledger
from syncwright.plans import jobs
from syncwright.sources import catalog

CASES = {
    "ledger_record": (jobs.ledger_record, ledger.LEDGER_RECORD_SQL),
    "run_summary": (jobs.run_summary, ledger.RUN_SUMMARY_SQL),
    "runs_by_table": (jobs.runs_by_table, ledger.RUNS_BY_TABLE_SQL),
    "last_successful_run": (jobs.last_successful_run, ledger.LAST_SUCCESSFUL_RUN_SQL),
    "incremental_eligibility": (jobs.incremental_eligibility, ledger.INCREMENTAL_ELIGIBILITY_SQL),
    "failure_breakdown": (jobs.failure_breakdown, ledger.FAILURE_BREAKDOWN_SQL),
    "metrics_history": (jobs.metrics_history, ledger.METRICS_HISTORY_SQL),
    "recent_runs": (jobs.recent_runs, ledger.RECENT_RUNS_SQL),
    "base_table_list": (jobs.base_table_list, catalog.BASE_TABLE_LIST_SQL),
    "column_list": (jobs.column_list, catalog.COLUMN_LIST_SQL),
    "primary_key_list": (jobs.primary_key_list, catalog.PRIMARY_KEY_LIST_SQL),
    "foreign_key_list": (jobs.foreign_key_list, catalog.FOREIGN_KEY_LIST_SQL),
    "index_list": (jobs.index_list, catalog.INDEX_LIST_SQL),
    "enum_list": (jobs.enum_list, catalog.ENUM_LIST_SQL),
    "table_set_diff": (jobs.table_set_diff, compare.TABLE_SET_DIFF_SQL),
    "sync_state": (jobs.sync_state, compare.SYNC_STATE_SQL),
    "missing_indexes": (jobs.missing_indexes, compare.MISSING_INDEXES_SQL),
    "missing_foreign_keys": (jobs.missing_foreign_keys, compare.MISSING_FOREIGN_KEYS_SQL),
    "table_status": (jobs.table_status, compare.TABLE_STATUS_SQL),
    "enum_diff": (jobs.enum_diff, compare.ENUM_DIFF_SQL),
    "compare_summary": (jobs.compare_summary, compare.COMPARE_SUMMARY_SQL),
    "table_throughput": (jobs.table_throughput, ledger.TABLE_THROUGHPUT_SQL),
    "run_rollup": (jobs.run_rollup, ledger.RUN_ROLLUP_SQL),
    "run_progress": (jobs.run_progress, ledger.RUN_PROGRESS_SQL),
    "attempt_progress": (jobs.attempt_progress, ledger.ATTEMPT_PROGRESS_SQL),
    "attempt_overlap": (jobs.attempt_overlap, ledger.ATTEMPT_OVERLAP_SQL),
    "schema_upgrade_plan": (jobs.schema_upgrade_plan, compare.SCHEMA_UPGRADE_PLAN_SQL),
    "next_run_plan": (jobs.next_run_plan, ledger.NEXT_RUN_PLAN_SQL),
    "stuck_runs": (jobs.stuck_runs, ledger.STUCK_RUNS_SQL),
    "throughput_model": (jobs.throughput_model, ledger.THROUGHPUT_MODEL_SQL),
    "column_diff": (jobs.column_diff, compare.COLUMN_DIFF_SQL),
    "impact_full": (jobs.impact_full, impact.IMPACT_FULL_SQL),
    "key_delta": (jobs.key_delta, delta.KEY_DELTA_SQL),
    "key_scan": (jobs.key_scan, delta.KEY_SCAN_SQL),
    "row_counts": (jobs.row_counts, delta.ROW_COUNTS_SQL),
    "fk_orphans": (jobs.fk_orphans, checks.FK_ORPHANS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def duck(request, data_root):
    root = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return root, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, name):
    root, con = duck
    job, sql = CASES[name]
    got = job(spark, root)
    want = con.execute(sql)
    assert [d[0] for d in want.description] == got.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
