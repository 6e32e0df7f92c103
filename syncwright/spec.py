"""Declared table specs.

Parquet keeps neither keys, defaults, enums nor nullability, so what the source
database would declare is carried here: the read schema, the key columns, the
columns the store generates (serial ids, insert timestamps) and the columns
that hold JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T
from pyspark.sql.types import _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    """What a copy needs to know about one table."""

    name: str
    schema_ddl: str
    key: tuple[str, ...] = ()
    generated: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    enum_columns: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return _parse_datatype_string(self.schema_ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def content_columns(self) -> list[str]:
        """Columns that define a row's content: all but the generated ones."""
        gen = set(self.generated)
        return [c for c in self.columns if c not in gen]

    @property
    def delta_columns(self) -> list[str]:
        """Columns a key delta copies: the content columns plus the key."""
        gen = set(self.generated) - set(self.key)
        return [c for c in self.columns if c not in gen]


# The audit log table of the application database.  ``id`` is a serial key,
# ``created_at`` defaults to now() and ``updated_at`` is generated by name.
AUDIT_LOGS = TableSpec(
    name="audit_logs",
    schema_ddl=(
        "id bigint, tenant string, actor_id bigint, action string, entity string, "
        "entity_key string, payload string, amount decimal(20,6), score double, "
        "tags array<string>, is_system boolean, note string, event_time timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    key=("id",),
    generated=("id", "created_at", "updated_at"),
    json_columns=("payload",),
    enum_columns={"action": "audit_action"},
)

# Member accounts.  ``member_id`` is a natural key; ``signup_at`` defaults to
# CURRENT_TIMESTAMP and ``updated_at`` is generated by name.
MEMBERS = TableSpec(
    name="members",
    schema_ddl=(
        "member_id bigint, org_code string, email string, display_name string, "
        "country string, status string, referred_by bigint, balance decimal(12,2), "
        "attrs string, signup_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    key=("member_id",),
    generated=("signup_at", "updated_at"),
    json_columns=("attrs",),
    enum_columns={"status": "member_status"},
)

# The run ledger: one event per row, 0 for an attempt's start and 1 for its end.
LEDGER = TableSpec(
    name="migration_runs",
    schema_ddl=(
        "id bigint, seq int, run_id string, table_name string, source_db string, "
        "source_host string, migration_type string, started_at timestamp_ntz, "
        "completed_at timestamp_ntz, rows_migrated bigint, status string, "
        "error_message string, metadata string, target_schema string, total_tables int, "
        "total_rows bigint, bytes_processed bigint, recorded_at timestamp_ntz"
    ),
    key=("id", "seq"),
    json_columns=("metadata",),
)

SPECS = {s.name: s for s in (AUDIT_LOGS, MEMBERS)}
