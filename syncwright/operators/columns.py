"""Column-level steps of a copy, driven by the catalog.

The catalog rows of one table are metadata (one row per column), so they are
collected to build a projection; the table's rows themselves never leave the
executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from ..functions.normalize import canonical_json, timestamp_text
from ..functions.rules import is_generated, spark_type
from ..spec import TableSpec

JSON_TYPES = ("json", "jsonb")


def auto_column_flags(columns: DataFrame) -> DataFrame:
    """One row per catalog column with its generated flag."""
    return columns.select(
        "table_oid", "column_name",
        is_generated(F.col("column_name"), F.col("column_default"), F.col("data_type"))
        .alias("generated")).distinct()


def column_type_mapping(columns: DataFrame) -> DataFrame:
    """The Spark type each declared column maps to."""
    return columns.select(
        "table_oid", "column_name",
        spark_type(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale"))
        .alias("spark_type")).distinct()


def table_columns(columns: DataFrame, table_name: str, side: str) -> list[dict]:
    """The catalog rows of one table, in ordinal order (a metadata lookup)."""
    rows = (columns.where((F.col("side") == side) & (F.col("table_name") == table_name))
            .select("ordinal", "column_name", "data_type", "udt_name", "is_nullable",
                    "column_default", "character_maximum_length", "numeric_precision",
                    "numeric_scale",
                    is_generated(F.col("column_name"), F.col("column_default"),
                                 F.col("data_type")).alias("generated"),
                    spark_type(F.col("data_type"), F.col("numeric_precision"),
                               F.col("numeric_scale")).alias("spark_type"))
            .distinct().orderBy("ordinal").collect())
    return [r.asDict() for r in rows]


def declared_specs(schemas: dict[str, StructType], columns: DataFrame, keys: DataFrame | None = None,
                   side: str = "source") -> dict[str, TableSpec]:
    """Specs of tables from the schemas of their files and what the catalog declares.

    The catalog says which columns are generated, hold JSON or an enum, and which are
    the key.  A table it does not list has neither.
    """
    named = (F.col("side") == side) & F.col("table_name").isin(*schemas)
    declared: dict[str, list] = {name: [] for name in schemas}
    generated = is_generated(F.col("column_name"), F.col("column_default"), F.col("data_type"))
    for row in columns.where(named).select("table_name", "column_name", F.lower("data_type").alias("data_type"),
                                           "udt_name", generated.alias("generated")).distinct().collect():
        if row["column_name"] in schemas[row["table_name"]].names:
            declared[row["table_name"]].append(row)
    key = {} if keys is None else {r["table_name"]: tuple(r["key_columns"]) for r in keys.where(named).collect()}
    return {
        name: TableSpec(
            name, schema.simpleString(), key.get(name, ()),
            tuple(c["column_name"] for c in declared[name] if c["generated"]),
            tuple(c["column_name"] for c in declared[name] if c["data_type"] in JSON_TYPES),
            {c["column_name"]: c["udt_name"] for c in declared[name] if c["data_type"] == "user-defined"})
        for name, schema in schemas.items()
    }


def generated_columns(columns: DataFrame, table_name: str, side: str = "source") -> list[str]:
    """Names of the generated columns of one table by the catalog rule."""
    return [c["column_name"] for c in table_columns(columns, table_name, side) if c["generated"]]


def drop_auto_columns(df: DataFrame, generated: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Project the generated columns away, keeping column order and every row.

    Columns in ``keep`` (a declared key) stay even when generated.
    """
    drop = set(generated) - set(keep)
    return df.select(*[c for c in df.columns if c not in drop])


def prepare_rows(df: DataFrame, target: list[dict]) -> DataFrame:
    """Encode rows for a store without JSON or timestamp types.

    Output has the target's columns in target order: JSON as compact text,
    timestamps as ISO text to the microsecond, arrays unchanged, target
    columns the source lacks as null, source-only columns dropped.
    """
    instants = {f.name: f.dataType for f in df.schema.fields}
    types = {name: dtype.typeName() for name, dtype in instants.items()}
    out: list[Column] = []
    for c in target:
        name, dtype = c["column_name"], (c["data_type"] or "").lower()
        if name not in types:
            out.append(F.lit(None).cast(_encoded_type(dtype, c["spark_type"])).alias(name))
            continue
        col = F.col(name)
        if dtype in JSON_TYPES:
            col = canonical_json(col)
        elif types[name] in ("timestamp", "timestamp_ntz"):
            col = timestamp_text(col, instants[name])
        elif dtype.startswith("timestamp"):
            col = timestamp_text(col.cast("timestamp_ntz"), TimestampNTZType())
        elif types[name] == "date":
            col = F.date_format(col, "yyyy-MM-dd")
        out.append(col.alias(name))
    return df.select(*out)


def _encoded_type(data_type: str, spark_name: str | None) -> str:
    if data_type.startswith("timestamp") or data_type == "date" or data_type in JSON_TYPES:
        return "string"
    return spark_name or "string"


_QUOTED = re.compile(r"^'((?:[^']|'')*)'(?:::[\w\s\".]+)?$")
_NUMBER = re.compile(r"^\(?(-?\d+(?:\.\d+)?)\)?(?:::[\w\s\".]+)?$")


def constant_default(default: str | None):
    """The constant a column default names, or None when it is not constant."""
    if default is None:
        return None
    text = default.strip()
    m = _QUOTED.match(text)
    if m:
        return m.group(1).replace("''", "'")
    m = _NUMBER.match(text)
    if m:
        return m.group(1)
    if text.lower() in ("true", "false"):
        return text.lower()
    return None


def conform_schema(df: DataFrame, target: list[dict], drop_generated: bool = True) -> DataFrame:
    """Cast a table to a target column spec.

    Target columns come in ordinal order, each cast to the Spark type of its
    declared data type; values that do not fit become null.  A target column
    the source lacks is filled from its constant default, or null.  Generated
    columns are left to the store unless ``drop_generated`` is false.
    """
    present = set(df.columns)
    out = []
    for c in target:
        if drop_generated and c["generated"]:
            continue
        name, stype = c["column_name"], c["spark_type"] or "string"
        if name in present:
            out.append(F.col(name).try_cast(stype).alias(name))
        else:
            const = constant_default(c["column_default"])
            value = F.lit(None) if const is None else F.lit(const)
            out.append(value.try_cast(stype).alias(name))
    return df.select(*out)
