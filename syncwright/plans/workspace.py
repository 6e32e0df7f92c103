"""A replication workspace: the tables one sync looks at, in one folder.

A workspace folder holds each table as ``<name>.parquet``:

* table pairs ``<short>_src`` (the source database's copy) and ``<short>_dst``
  (the replica), here ``audit_src``/``audit_dst`` for ``audit_logs`` and
  ``member_src``/``member_dst`` for ``members``;
* both sides' catalogs: ``catalog_tables``, ``catalog_columns``,
  ``catalog_keys``, ``catalog_fkeys``, ``catalog_indexes``, ``catalog_enums``;
* the run ledger ``migration_runs``.

Source and destination tables are read with their declared schemas.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ..operators.columns import declared_specs
from ..session import configure
from ..sources.catalog import base_tables
from ..sources.store import read_table, table_names
from ..spec import AUDIT_LOGS, LEDGER, MEMBERS, TableSpec


@dataclass(frozen=True)
class TablePair:
    spec: TableSpec
    source: str
    dest: str


PAIRS = {
    "audit_logs": TablePair(AUDIT_LOGS, "audit_src", "audit_dst"),
    "members": TablePair(MEMBERS, "member_src", "member_dst"),
}


#: Tables that describe copies, and those of the other side.
NO_SOURCE_TABLES = {"migration_runs", "copy_progress", "audit_dst", "member_dst", "member_v2",
                    "catalog_tables", "catalog_columns", "catalog_keys", "catalog_fkeys", "catalog_indexes", "catalog_enums"}


class Workspace:
    """Named access to the tables of a workspace folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, schema=None) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def source(self, table: str) -> DataFrame:
        pair = PAIRS[table]
        return self.table(pair.source, pair.spec.schema)

    def source_tables(self) -> list[str]:
        """The names of all tables that the source holds, declared or not."""
        return [name for name in table_names(self.spark, self.root) if name not in NO_SOURCE_TABLES]

    def dest(self, table: str) -> DataFrame:
        pair = PAIRS[table]
        return self.table(pair.dest, pair.spec.schema)

    def declared_pairs(self) -> dict[str, TablePair]:
        """The source's base tables that have data here, with the key and columns its catalog declares."""
        listed = {r["table_name"] for r in base_tables(self.catalog("tables"), "source").select("table_name").collect()}
        schemas = {name: pair.spec.schema for name, pair in PAIRS.items() if name in listed}
        specs = declared_specs(schemas, self.catalog("columns"), self.catalog("keys"))
        return {name: replace(PAIRS[name], spec=spec) for name, spec in specs.items()}

    def arrivals(self, name: str) -> str:
        """Glob of the files that make up a table read as a stream.

        New files named ``<name>*.parquet`` dropped into the folder are new
        arrivals of that table.
        """
        return f"{self.root}/{name}*.parquet"

    def catalog(self, kind: str) -> DataFrame:
        return self.table(f"catalog_{kind}")

    def ledger(self) -> DataFrame:
        return self.table("migration_runs", LEDGER.schema)
