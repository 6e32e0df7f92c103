"""Fixed rules of a copy: which columns are generated, how catalog types map to
Spark types, and how risk levels rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names that count as generated whatever their type (case-insensitive).
GENERATED_NAMES = ["id", "created_at", "updated_at", "created_on", "updated_on", "timestamp"]

# Fragments of a column default that mark a generated value (case-insensitive).
GENERATED_DEFAULTS = ["nextval", "uuid_generate", "now()", "current_timestamp"]

# Fragment of a data type that marks a generated column.
GENERATED_TYPE = "serial"

# Risk levels from lowest to highest.
RISK_LEVELS = ["low", "medium", "high", "critical"]


def is_generated(column_name: Column, column_default: Column, data_type: Column) -> Column:
    """True when a catalog column is generated by the store.

    A name in GENERATED_NAMES, a default containing one of GENERATED_DEFAULTS
    or a type containing 'serial' marks it.  A null default matches nothing.
    """
    name = F.lower(column_name)
    default = F.lower(F.coalesce(column_default, F.lit("")))
    dtype = F.lower(F.coalesce(data_type, F.lit("")))
    by_default = F.lit(False)
    for fragment in GENERATED_DEFAULTS:
        by_default = by_default | default.contains(fragment)
    return name.isin(GENERATED_NAMES) | by_default | dtype.contains(GENERATED_TYPE)


def spark_type(data_type: Column, precision: Column, scale: Column) -> Column:
    """Spark type name for a catalog data_type (information_schema spelling)."""
    dt = F.lower(data_type)
    numeric = (
        F.when(precision.isNull(), F.lit("decimal(38,18)"))
        .when(precision > 38, F.lit("string"))
        .otherwise(F.format_string("decimal(%d,%d)", precision, F.coalesce(scale, F.lit(0))))
    )
    return (
        F.when(dt == "smallint", "short")
        .when(dt == "integer", "int")
        .when(dt == "bigint", "bigint")
        .when(dt == "boolean", "boolean")
        .when(dt.isin("text", "character varying", "varchar", "character", "char"), "string")
        .when(dt == "real", "float")
        .when(dt == "double precision", "double")
        .when(dt == "numeric", numeric)
        .when(dt == "date", "date")
        .when(dt == "timestamp without time zone", "timestamp_ntz")
        .when(dt == "timestamp with time zone", "timestamp")
        .when(dt.isin("json", "jsonb"), "string")
        .when(dt == "uuid", "string")
        .when(dt == "bytea", "binary")
        .when(dt.isin("time without time zone", "time with time zone", "time"), "string")
        .when(dt == "interval", "interval day to second")
        .when(dt == "array", "array<string>")
        .when(dt == "user-defined", "string")
        .otherwise(F.lit(None).cast("string"))
    )


def risk_rank(level: Column) -> Column:
    """Integer rank of a risk level name."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(RISK_LEVELS))):
        expr = F.when(level == name, F.lit(i)).otherwise(expr)
    return expr


def risk_name(rank: Column) -> Column:
    """Risk level name of an integer rank."""
    return F.element_at(F.array(*[F.lit(x) for x in RISK_LEVELS]), rank.cast("int") + 1)
