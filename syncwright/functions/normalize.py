"""Canonical text of values and rows.

Two rows count as the same row in a sync when their canonical forms match:

* null stays null and equals null;
* doubles and floats are rounded half up to 8 decimals; NaN equals NaN;
* decimals compare by exact value (text without trailing zeros);
* timestamps compare to the microsecond;
* JSON text compares by parsed value: key order and spacing are ignored,
  array order is kept;
* other strings and arrays compare exactly.

Everything here is a built-in Column expression that never leaves the JVM,
except for JSON texts that Spark's variant type cannot hold exactly.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"

# Doubles below this magnitude fit decimal(38,8) once rounded.
_DECIMAL_RANGE = 1e29


# JSON texts with an exponent, a number beyond 38 digits or a character beyond
# U+FFFF: the variant type rounds the numbers and orders such keys differently.
# Escaped control characters go the same way, as the two would write them differently.
_INEXACT_JSON = r"[0-9][eE][-+]?[0-9]|[0-9.]{39}|[\x{10000}-\x{10FFFF}]|\\u([dD][89abAB]|00[01])"


def _number_text(number: Decimal) -> str:
    """A number's plain digits without trailing zeros; far exponents stay exponents."""
    sign, digits, exponent = number.as_tuple()
    text = "".join(map(str, digits)).rstrip("0")
    exponent += len(digits) - len(text)
    if not text:
        return "0"
    if not -400 < exponent < 400:
        return f"{'-' * sign}{text}E{exponent}"
    if exponent >= 0:
        text += "0" * exponent
    else:
        text = text.rjust(1 - exponent, "0")
        text = f"{text[:exponent]}.{text[exponent:]}"
    return "-" * sign + text


def _json_text(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json_text(k)}:{_json_text(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return _number_text(value) if isinstance(value, Decimal) else json.dumps(value, ensure_ascii=False)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def exact_json(text: str) -> str:
    """Canonical JSON of a text with any numbers and keys; other text is kept."""
    try:
        value = json.loads(text, parse_int=Decimal, parse_float=Decimal, parse_constant=_refuse)
        return _json_text(value).encode("utf-8", "surrogatepass").decode("utf-8")
    except (ValueError, RecursionError):
        return text


@F.arrow_udf(T.StringType())
def _exact_json(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else exact_json(t) for t in texts.to_pylist()], pa.string())


def canonical_json(c: Column) -> Column:
    """Compact JSON with object keys sorted at every depth; array order kept.

    Parsing goes through the variant type, whose objects keep their keys in
    sorted order.  Texts it cannot hold exactly are the only ones that are
    parsed in Python.  Text that is not valid JSON is kept as it is.
    """
    inexact = F.when(c.rlike(_INEXACT_JSON), c)
    return F.coalesce(_exact_json(inexact), F.to_json(F.try_parse_json(c)), c)


def timestamp_text(c: Column, dtype: T.DataType) -> Column:
    """ISO text to the microsecond, the same in every session time zone.

    Instants are written in UTC, timestamps without a zone as they stand.
    """
    if isinstance(dtype, T.TimestampType):
        seconds = (F.unix_micros(c).cast("decimal(24,0)") / 1000000).cast("decimal(18,6)")
        c = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    text = F.translate(c.cast("string"), " ", "T")
    # Spark leaves trailing zeros out.
    fraction = F.when(text.contains("."), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))


def double_text(c: Column) -> Column:
    """Half-up rounding to 8 decimals, without exponent, one decimal kept."""
    rounded = c.try_cast("decimal(38,8)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(rounded, "0+$", ""), "\\.$", ".0")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(float("inf")), F.lit("Infinity"))
        .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(F.abs(c) < F.lit(_DECIMAL_RANGE), trimmed)
        .otherwise(F.format_string("%.1f", c))
    )


def decimal_text(c: Column) -> Column:
    """Exact decimal text without trailing fractional zeros."""
    s = c.cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)


def value_text(c: Column, dtype: T.DataType, is_json: bool = False) -> Column:
    """Canonical text of one value of the given type (null stays null)."""
    if isinstance(dtype, T.StringType) or isinstance(dtype, (T.VarcharType, T.CharType)):
        return canonical_json(c) if is_json else c.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, T.DecimalType):
        return decimal_text(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c, dtype)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, DATE_FORMAT)
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, T.ArrayType):
        return F.to_json(F.transform(c, lambda x: _element(x, dtype.elementType)))
    if isinstance(dtype, T.MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.array(
            value_text(e["key"], dtype.keyType), value_text(e["value"], dtype.valueType)))
        return F.to_json(F.array_sort(entries))
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(
            F.struct(*[_element(c[f.name], f.dataType).alias(f.name) for f in fields]),
            {"ignoreNullFields": "false"}))
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    return c.cast("string")


def _element(x: Column, dtype: T.DataType) -> Column:
    """Canonical form of a nested element; strings stay strings inside JSON."""
    if isinstance(dtype, (T.StringType, T.BooleanType, T.IntegerType, T.LongType,
                          T.ShortType, T.ByteType)):
        return x
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.try_parse_json(value_text(x, dtype))
    return value_text(x, dtype)


def normalized_columns(df: DataFrame, columns: Sequence[str],
                       json_columns: Iterable[str] = ()) -> list[Column]:
    """Canonical text of each named column, aliased by its name."""
    json_set = set(json_columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return [value_text(F.col(c), types[c], c in json_set).alias(c) for c in columns]


def _content_text(df: DataFrame, columns: Sequence[str],
                  json_columns: Iterable[str] = ()) -> Column:
    """Unambiguous text of a row: a JSON object of canonical values by name.

    Names are in sorted order and null values are written out, so column
    order does not matter, names do, and a name the frame lacks counts as a
    null value.  JSON string escaping keeps every value's boundaries, and
    every canonical value is evaluated once.
    """
    json_set = set(json_columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for name in sorted(set(columns)):
        if name in types:
            v = value_text(F.col(name), types[name], name in json_set)
        else:
            v = F.lit(None).cast("string")
        fields.append(v.alias(name))
    if not fields:
        return F.lit("{}")
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def content_text(df: DataFrame, columns: Sequence[str],
                 json_columns: Iterable[str] = ()) -> Column:
    """The canonical text a row's digest is taken of (see ``fingerprint``)."""
    return _content_text(df, columns, json_columns)


def fingerprint(df: DataFrame, columns: Sequence[str],
                json_columns: Iterable[str] = ()) -> Column:
    """SHA-256 of the row's canonical content, as 64 lowercase hex digits."""
    return F.sha2(_content_text(df, columns, json_columns), 256)


def content_key(df: DataFrame, columns: Sequence[str],
                json_columns: Iterable[str] = ()) -> Column:
    """The same digest as 32 raw bytes: half the width for joins and shuffles.

    The digest is never null; saying so lets the optimizer drop the null
    filter it would otherwise add below a join, which would hash every row
    a second time.
    """
    return F.coalesce(F.unhex(fingerprint(df, columns, json_columns)), F.lit(b""))


def align_types(df: DataFrame, like: T.StructType) -> DataFrame:
    """Cast the shared columns of ``df`` to the types they have in ``like``."""
    wanted = {f.name: f.dataType for f in like.fields}
    return df.select(*[
        F.col(f.name).cast(wanted[f.name]).alias(f.name)
        if f.name in wanted and wanted[f.name] != f.dataType else F.col(f.name)
        for f in df.schema.fields
    ])
