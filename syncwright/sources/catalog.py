"""Catalog tables of a store, one side at a time.

A database exposes its tables, columns, keys, foreign keys, indexes and enums
through its information schema; for a Parquet store the same rows come from
the table specs.  Each catalog frame carries a ``side`` column ('source' or
'target'), so both sides can sit in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import TableSpec

BASE_TABLE = "BASE TABLE"
LEDGER_TABLE = "migration_runs"
DEFAULT_SCHEMA = {"source": "public", "target": "migrated"}


def base_tables(tables: DataFrame, side: str | None = None) -> DataFrame:
    """Base tables (no views or foreign tables), without the run ledger."""
    out = tables.where((F.col("table_type") == BASE_TABLE) & (F.col("table_name") != LEDGER_TABLE))
    if side is not None:
        out = out.where(F.col("side") == side)
    return out


def base_table_list(tables: DataFrame, side: str = "source",
                    schema_name: str | None = None) -> DataFrame:
    """Names of one side's base tables in one schema."""
    schema_name = schema_name or DEFAULT_SCHEMA.get(side, "public")
    return (base_tables(tables, side)
            .where(F.col("schema_name") == schema_name)
            .select("table_name").distinct())


def table_exists(tables: DataFrame, table_name: str, side: str = "target",
                 schema_name: str | None = None) -> bool:
    """Existence test for one base table (a small metadata lookup)."""
    found = base_table_list(tables, side, schema_name).where(F.col("table_name") == table_name)
    return not found.isEmpty()


COLUMN_ATTRIBUTES = ["ordinal", "column_name", "data_type", "is_nullable", "column_default",
                     "character_maximum_length", "numeric_precision", "numeric_scale",
                     "udt_name"]


def column_list(columns: DataFrame, side: str = "source") -> DataFrame:
    """Every column of one side with its eight declared attributes."""
    return (columns.where(F.col("side") == side)
            .select("table_name", *COLUMN_ATTRIBUTES).distinct())


def primary_key_list(keys: DataFrame, side: str = "source") -> DataFrame:
    """Key column list per table, composite keys kept whole and in key order."""
    return (keys.where(F.col("side") == side)
            .select("table_name", "key_columns").distinct())


def foreign_key_list(fkeys: DataFrame, side: str = "source") -> DataFrame:
    """Distinct child-to-parent column pairs of every foreign key."""
    return (fkeys.where(F.col("side") == side)
            .select("table_name", "constraint_name", "column_name",
                    "foreign_table_name", "foreign_column_name").distinct())


def index_list(indexes: DataFrame, side: str = "source") -> DataFrame:
    """Index names and definitions, without primary-key indexes."""
    return (indexes.where((F.col("side") == side) & ~F.col("indexname").endswith("_pkey"))
            .select("table_name", "indexname", "indexdef").distinct())


def enum_list(enums: DataFrame, side: str = "source") -> DataFrame:
    """Labels of every enum type in declared order."""
    return enums.where(F.col("side") == side).select("enum_name", "enum_values").distinct()


_CATALOG_TYPE = {
    T.ShortType: "smallint", T.IntegerType: "integer", T.LongType: "bigint",
    T.BooleanType: "boolean", T.StringType: "text", T.FloatType: "real",
    T.DoubleType: "double precision", T.DateType: "date",
    T.TimestampNTZType: "timestamp without time zone",
    T.TimestampType: "timestamp with time zone", T.BinaryType: "bytea",
    T.ArrayType: "ARRAY",
}


def columns_from_spec(spark: SparkSession, spec: TableSpec, side: str = "source") -> DataFrame:
    """Catalog column rows for a Parquet table described by a spec."""
    rows = []
    for i, f in enumerate(spec.schema.fields, start=1):
        if isinstance(f.dataType, T.DecimalType):
            dtype, prec, scale = "numeric", f.dataType.precision, f.dataType.scale
        else:
            dtype, prec, scale = _CATALOG_TYPE.get(type(f.dataType), "text"), None, None
        udt = spec.enum_columns.get(f.name)
        if udt:
            dtype = "USER-DEFINED"
        if f.name in spec.json_columns:
            dtype = "jsonb"
        rows.append((side, spec.name, i, f.name, dtype, udt or dtype, None, prec, scale,
                     "NO" if f.name in spec.key else "YES", None))
    schema = ("side string, table_name string, ordinal int, column_name string, "
              "data_type string, udt_name string, character_maximum_length int, "
              "numeric_precision int, numeric_scale int, is_nullable string, "
              "column_default string")
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB dialect) for the catalog lists of the source side.
BASE_TABLE_LIST_SQL = """
SELECT DISTINCT table_name FROM catalog_tables
WHERE side = 'source' AND schema_name = 'public' AND table_type = 'BASE TABLE'
  AND table_name <> 'migration_runs'
"""

COLUMN_LIST_SQL = """
SELECT DISTINCT table_name, ordinal, column_name, data_type, is_nullable, column_default,
       character_maximum_length, numeric_precision, numeric_scale, udt_name
FROM catalog_columns WHERE side = 'source'
"""

PRIMARY_KEY_LIST_SQL = """
SELECT DISTINCT table_name, key_columns FROM catalog_keys WHERE side = 'source'
"""

FOREIGN_KEY_LIST_SQL = """
SELECT DISTINCT table_name, constraint_name, column_name, foreign_table_name, foreign_column_name
FROM catalog_fkeys WHERE side = 'source'
"""

INDEX_LIST_SQL = """
SELECT DISTINCT table_name, indexname, indexdef FROM catalog_indexes
WHERE side = 'source' AND NOT ends_with(indexname, '_pkey')
"""

ENUM_LIST_SQL = """
SELECT DISTINCT enum_name, enum_values FROM catalog_enums WHERE side = 'source'
"""
