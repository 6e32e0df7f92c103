"""Keys, links and renamed columns that no catalog declares, found from the values.

Each search reads whole tables but hands the driver only figures per column or per set of
columns.  Values are compared exactly: case, white space and Unicode form count, NaN equals
NaN and 0.0 equals -0.0.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that are searched first, in one task, to rule out most column sets cheaply.
FIRST_ROWS = 20_000

#: Repeated contents looked at per refuted column set and pass over the table.
EXAMPLES = 64

#: Whether Spark removes shuffle files at a query's end instead of when it collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ColumnSet = frozenset[int]


# ---------------------------------------------------------------- keys

def smallest_keys(width: int, agreed: set[ColumnSet]) -> set[ColumnSet]:
    """The smallest column sets that tell apart all pairs of rows seen so far.

    ``agreed`` holds, per such pair, the columns on which the two rows agree.  A key needs a
    column outside each of these sets.
    """
    keys = {frozenset([i]) for i in range(width)}
    for columns in sorted(agreed, key=len, reverse=True):
        outside = set(range(width)) - columns
        right = {k for k in keys if k & outside}
        longer = {k | {c} for k in keys - right for c in outside}
        keys = right | {k for k in longer if not any(r <= k for r in right)}
    return keys


def agreeing_columns(values: np.ndarray) -> set[ColumnSet]:
    """Column sets on which two rows of a small table agree, enough of them to rule out every
    set that is no key of these rows."""
    agreed, confirmed = set(), set()
    while rest := smallest_keys(values.shape[1], agreed) - confirmed:
        for key in rest:
            columns = sorted(key)
            rows = values[np.lexsort(values[:, columns].T)]
            same = rows[1:] == rows[:-1]
            repeated = np.unique(same[same[:, columns].all(axis=1)], axis=0)
            agreed |= {frozenset(np.flatnonzero(r).tolist()) for r in repeated}
            if not len(repeated):
                confirmed.add(key)
    return agreed


def _hashed(column: str, dtype: T.DataType) -> list[Column]:
    """What a hash must take in so that only equal values give equal hashes."""
    c = F.col(f"`{column}`")
    if isinstance(dtype, T.ArrayType):
        # Hashes pass over nulls, and do not see where an array ends.
        return [F.size(c), F.transform(c, lambda x: F.struct(x.isNull(), x))]
    return [F.to_json(c)] if isinstance(dtype, (T.StructType, T.MapType)) else [c]


def _digests(df: DataFrame, names: list[str], seed: int) -> Column:
    """A hash of each of a row's values, in one array."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.array(*[F.xxhash64(F.lit(seed), *_hashed(n, types[n])) for n in names])


def _repeats(df: DataFrame, names: list[str], key: ColumnSet) -> set[ColumnSet]:
    """Columns on which rows agree that have equal values in the key's columns; empty if none have.

    Two hashes of 64 bits stand for the values in the key.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = [part for i in sorted(key) for part in _hashed(names[i], types[names[i]])]
    low, high = (F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in ((1, "low"), (2, "high")))
    counted = df.select(low, high).groupBy("low", "high").count().where("count > 1")
    examples = counted.groupBy(F.pmod("low", F.lit(EXAMPLES)).alias("part")).agg(F.min("low").alias("low")).collect()
    if not examples:
        return set()
    agree = [F.min(F.col("values")[i]) == F.max(F.col("values")[i]) for i in range(len(names))]
    found = (df.select(low, high, _digests(df, names, 1).alias("values")).where(F.col("low").isin([r["low"] for r in examples]))
             .groupBy("low", "high").agg(F.count("*").alias("rows"), F.array(*agree).alias("agree"))
             .where("rows > 1").select("agree").distinct().collect())
    return {frozenset(i for i, same in enumerate(r["agree"]) if same) for r in found}


def _first_agreed(df: DataFrame, names: list[str]) -> set[ColumnSet]:
    """Columns on which some of a table's first rows agree."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        agreed = agreeing_columns(np.stack(pd.concat(batches)["values"]))
        if agreed:
            yield pd.DataFrame({"columns": [sorted(a) for a in agreed]})

    first = df.limit(FIRST_ROWS).select(_digests(df, names, 1).alias("values")).coalesce(1)
    return {frozenset(r["columns"]) for r in first.mapInPandas(search, "columns array<int>").collect()}


def table_keys(df: DataFrame) -> list[list[str]]:
    """Every smallest set of columns without nulls in which no two rows agree.

    The table's first rows rule out most sets.  The rest are checked over all rows, one at a
    time, so that a table with many keys needs no more disk than one with a single key.  Each
    set that fails shows rows that agree on it, and these rule out further sets, until all that
    are left have passed.  A table that is empty or repeats a row has no key.
    """
    filled = df.agg(F.count("*"), *[F.count(f"`{c}`") for c in df.columns]).first()
    names = [c for c, n in zip(df.columns, filled[1:], strict=True) if n == filled[0]]
    if not filled[0] or not names:
        return []
    agreed, confirmed = _first_agreed(df, names), set()
    while rest := smallest_keys(len(names), agreed) - confirmed:
        key = min(rest, key=sorted)
        found = _repeats(df, names, key)
        agreed |= found
        if not found:
            confirmed.add(key)
    return [[names[i] for i in sorted(k)] for k in sorted(smallest_keys(len(names), agreed), key=sorted)]


def key_candidates(spark: SparkSession, tables: dict[str, DataFrame], at_once: int = 4) -> DataFrame:
    """The keys of each table, ``at_once`` tables at a time: table_name, key_columns.

    Meanwhile Spark removes the shuffle files of every query as it ends.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        with ThreadPoolExecutor(at_once) as pool:
            keys = list(pool.map(table_keys, tables.values()))
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.createDataFrame([(name, k) for name, found in zip(tables, keys, strict=True) for k in found],
                                 "table_name string, key_columns array<string>")


# ---------------------------------------------------------------- links

def _short(c: Column) -> Column:
    """A string's bytes, or their SHA-256 if there are 32 or more."""
    return F.when(F.octet_length(c) < 32, c.cast("binary")).otherwise(F.unhex(F.sha2(c, 256)))


def _values(tables: dict[str, DataFrame], kind: type, value) -> tuple[list[tuple[str, str]], DataFrame | None]:
    """The columns of one kind, and a row (number of the column, value) for each of their values."""
    columns, rows = [], None
    for table, df in tables.items():
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, kind)]
        if names:
            cells = F.explode(F.array(*[F.struct(F.lit(len(columns) + i).alias("number"), value(F.col(f"`{n}`")).alias("value"))
                                        for i, n in enumerate(names)]))
            part = df.select(cells.alias("cell")).select("cell.*")
            rows = part if rows is None else rows.unionByName(part)
            columns += [(table, n) for n in names]
    return columns, rows


def _shared(rows: DataFrame) -> tuple[dict[tuple[int, int], tuple[int, int]], set[int]]:
    """For each pair of columns, how many values they share and in how many of the first one's
    rows; and the columns that hold nulls.

    Rows are counted per column and value before the shuffle, so a frequent value is one row
    per task; after it, a value holds at most one entry per column.
    """
    counts = rows.groupBy("value", "number").count()
    held = counts.groupBy("value").agg(F.collect_list(F.struct("number", "count")).alias("held"))
    pairs = (held.select("value", "held", F.explode("held").alias("child"))
             .select("value", "child", F.explode("held.number").alias("parent"))
             .groupBy("child.number", "parent", F.isnull("value").alias("empty"))
             .agg(F.count("*").alias("values"), F.sum("child.count").alias("rows")).collect())
    return ({(r["number"], r["parent"]): (r["values"], r["rows"]) for r in pairs if not r["empty"]},
            {r["number"] for r in pairs if r["empty"]})


def implied_foreign_keys(spark: SparkSession, tables: dict[str, DataFrame], min_share: float = 0.9) -> DataFrame:
    """Columns whose distinct values occur, to at least ``min_share``, in a unique column.

    Compares all columns of whole numbers with each other, and all columns of strings.  A
    parent column holds no null and no value twice.  Returns child_table, child_column,
    parent_table, parent_column, matched_share (of the child's values), parent_share (of the
    parent's values) and orphan_rows (child rows whose value the parent lacks).
    """
    links = []
    for kind, value in ((T.IntegralType, lambda c: c.cast("bigint")), (T.StringType, _short)):
        columns, rows = _values(tables, kind, value)
        shared, nullable = _shared(rows) if columns else ({}, set())
        for (child, parent), (values, matched_rows) in shared.items():
            if child == parent or parent in nullable:
                continue
            (child_values, child_rows), (parent_values, parent_rows) = shared[child, child], shared[parent, parent]
            if parent_values == parent_rows and values / child_values >= min_share:
                links.append((*columns[child], *columns[parent], values / child_values, values / parent_values,
                              child_rows - matched_rows))
    return spark.createDataFrame(links, "child_table string, child_column string, parent_table string, parent_column string, "
                                 "matched_share double, parent_share double, orphan_rows bigint")


# ---------------------------------------------------------------- renamed columns

def _similarities(source: DataFrame, target: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], Fraction]:
    """The common share of values of columns of one type: 1 if every value is as frequent in both."""
    sides = [(df, list(dict.fromkeys(p[side] for p in pairs))) for side, df in enumerate((source, target))]
    filled = [df.agg(*[F.count(f"`{c}`") for c in names]).first() for df, names in sides]
    total = {(side, c): n for side, (_, names) in enumerate(sides) for c, n in zip(names, filled[side], strict=True)}
    pairs = [(s, t) for s, t in pairs if total[0, s] and total[1, t]]
    if not pairs:
        return {}
    number = {column: i for i, column in enumerate(total)}
    cells = [df.select(F.explode(F.array(*[F.struct(F.lit(number[side, c]).alias("number"), F.col(f"`{c}`").alias("value"))
                                           for c in names])).alias("cell")).select("cell.*").where("value IS NOT NULL")
             for side, (df, names) in enumerate(sides)]
    counts = cells[0].unionByName(cells[1]).groupBy("value").agg(
        *[F.count_if(F.col("number") == i).cast("decimal(18,0)").alias(f"n{i}") for i in number.values()])
    # Whole numbers, so that the order of rows cannot change a sum.
    common = counts.agg(*[F.sum(F.least(F.col(f"n{number[0, s]}") * F.lit(total[1, t]).cast("decimal(18,0)"),
                                        F.col(f"n{number[1, t]}") * F.lit(total[0, s]).cast("decimal(18,0)")))
                          for s, t in pairs]).first()
    return {(s, t): Fraction(int(c), total[0, s] * total[1, t]) for (s, t), c in zip(pairs, common, strict=True)}


def renamed_columns(source: DataFrame, target: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """What became of the columns that only one of two releases of a table has.

    The similarity of two columns of the same type is the sum, over all values, of the smaller
    of the value's shares in both.  The most similar two are paired first, each column once,
    down to ``min_similarity``; ties go to the smaller names.  Returns source_column,
    target_column, change ('renamed', 'removed' or 'added') and similarity.
    """
    old, new = ({f.name: f.dataType for f in a.schema.fields if f.name not in b.columns}
                for a, b in ((source, target), (target, source)))
    similar = {(s, t): Fraction(0) for s in old for t in new}
    for dtype in {t.json(): t for t in old.values()}.values():
        same = [(s, t) for s, t in similar if old[s] == dtype and new[t] == dtype]
        if same:
            similar |= _similarities(source, target, same)
    rows = []
    for (s, t), similarity in sorted(similar.items(), key=lambda p: (-p[1], p[0])):
        if s in old and t in new and similarity >= Fraction(str(min_similarity)):
            rows.append((s, t, "renamed", float(similarity)))
            del old[s], new[t]
    rows += [(s, None, "removed", None) for s in old] + [(None, t, "added", None) for t in new]
    return source.sparkSession.createDataFrame(rows, "source_column string, target_column string, change string, similarity double")
