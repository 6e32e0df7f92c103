"""The run ledger store: append-only events, one start and one finish per attempt.

Events are appended with the store's atomic append, so a crash leaves either
a whole event or none.  The current state of an attempt is folded on read
(``operators.ledger.fold_attempts``), which makes late and repeated events
harmless.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..spec import LEDGER
from .store import append, read_or_empty, read_table

MIGRATION_TYPES = ("full_migration", "incremental_sync", "delete_recreate", "delta_only")

_counter = itertools.count()


def new_attempt_id() -> int:
    """A unique attempt id: microsecond clock, process id and a counter."""
    return (time.time_ns() // 1000) * 1000 + (os.getpid() % 100) * 10 + next(_counter) % 10


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class Ledger:
    """Writes attempt events for one run to a ledger table."""

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None,
                 source_db: str = "source", source_host: str | None = None,
                 target_schema: str | None = None, total_tables: int = 0, total_rows: int = 0):
        self.spark = spark
        self.path = path
        self.run_id = run_id or new_run_id()
        self.source_db = source_db
        self.source_host = source_host
        self.target_schema = target_schema
        self.total_tables = total_tables
        self.total_rows = total_rows
        self._open: dict[int, dict] = {}

    def _write(self, event: dict) -> None:
        row = [event.get(f.name) for f in LEDGER.schema.fields]
        append(self.spark.createDataFrame([row], LEDGER.schema), self.path)

    def start(self, table_name: str, migration_type: str, metadata: dict | None = None) -> int:
        if migration_type not in MIGRATION_TYPES:
            raise ValueError(f"unknown migration type {migration_type}")
        attempt = new_attempt_id()
        now = _now()
        event = dict(id=attempt, seq=0, run_id=self.run_id, table_name=table_name,
                     source_db=self.source_db, source_host=self.source_host,
                     migration_type=migration_type, started_at=now, completed_at=None,
                     rows_migrated=None, status="in_progress", error_message=None,
                     metadata=json.dumps(metadata or {}, sort_keys=True),
                     target_schema=self.target_schema, total_tables=self.total_tables,
                     total_rows=self.total_rows, bytes_processed=None, recorded_at=now)
        self._write(event)
        self._open[attempt] = event
        return attempt

    def finish(self, attempt: int, rows: int, success: bool, error: str | None = None,
               bytes_processed: int | None = None) -> None:
        event = dict(self._open.pop(attempt))
        now = _now()
        event.update(seq=1, completed_at=now, rows_migrated=int(rows) if success else 0,
                     status="completed" if success else "failed",
                     error_message=None if success else (error or "failed"),
                     bytes_processed=bytes_processed, recorded_at=now)
        self._write(event)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's events, empty when no event was written yet."""
    return read_or_empty(spark, path, LEDGER.schema)


def read_ledgers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Several ledgers (one per target schema) read as one table."""
    frames = [read_table(spark, p, LEDGER.schema) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
