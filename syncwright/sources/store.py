"""Parquet and JDBC stores.

A Parquet table is a folder with one ``_load=<name>`` folder per load, the first
one included, which every Parquet reader takes for a partition: readers that pass no
schema see a column ``_load`` more.  Tables with such a column are refused.  A load is
written to a hidden staging folder and published with one rename, so readers see
all of it or none.  A table that others filled, with files at its top, is appended
to by Spark's own commit instead, as readers would miss either kind beside the
other.  A replacement is written beside the table and swapped in only
after the write succeeded; the replaced version is kept, hidden, for rollback.
Readers always pass the declared schema, so nothing is inferred from files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The partition column that names a row's load to plain readers.
LOAD = "_load"


class StoreError(RuntimeError):
    """A store refused or failed an operation."""


def load_path(table: str, name: str) -> str:
    """The folder of one load; ``name`` may be a pattern."""
    return f"{table.rstrip('/')}/{LOAD}={name}"


def _hpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hpath(spark, path)
    return bool(fs.exists(p))


def _parent_and_name(path: str) -> tuple[str, str]:
    trimmed = path.rstrip("/")
    cut = trimmed.rfind("/")
    return trimmed[:cut], trimmed[cut + 1:]


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    ps, fs = _hpath(spark, src)
    pd, _ = _hpath(spark, dst)
    if not fs.rename(ps, pd):
        raise StoreError(f"rename failed: {src} -> {dst}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    p, fs = _hpath(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema.

    ``columns`` selects and orders columns; an empty list gives an empty frame
    with no columns, and an unknown name raises.  Nested append folders are
    read too (recursive lookup), hidden staging folders never are.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is None:
        return df
    columns = list(columns)
    if not columns:
        return df.select().limit(0)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise StoreError(f"unknown columns {missing} in {path}")
    return df.select(*columns)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table, or an empty frame of that schema when the table is absent.

    Only absence gives no rows; any other failure is raised.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema)


def _plain(spark: SparkSession, path) -> str:
    """A path without scheme or encoding, to compare with others."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path)).toUri().getPath().rstrip("/")


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether the frame scans the table at ``path``, from its scans' root paths."""
    target = _plain(df.sparkSession, path)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for k in range(leaves.size()):
        leaf = leaves.apply(k)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        if leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            continue
        roots = leaf.relation().location().rootPaths()
        for i in range(roots.size()):
            root = roots.apply(i).toUri().getPath().rstrip("/")
            if f"{root}/".startswith(f"{target}/") or f"{target}/".startswith(f"{root}/"):
                return True
    return False


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    if LOAD in df.columns:
        raise StoreError(f"a stored table cannot have a column {LOAD}")
    observation = Observation(f"rows_{uuid.uuid4().hex[:16]}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def append(df: DataFrame, path: str, name: str | None = None) -> int:
    """Append rows to the table at ``path`` and return how many were written.

    The count comes from an observation on the write itself, and a failed write
    leaves the table as it was.  ``name`` fixes the load's name (it must not
    exist yet), which lets a replayed streaming batch recognise its own append.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:16]
    table = path.rstrip("/")
    observed, observation = _counted(df)
    if glob_exists(spark, f"{table}/*.parquet"):
        observed.write.mode("append").parquet(path)
        return int(observation.get.get("rows", 0) or 0)
    final = load_path(table, name or token)
    if name is not None and exists(spark, final):
        raise StoreError(f"{final} was already appended")
    staging = f"{table}/_staging-{token}"
    try:
        observed.write.mode("errorifexists").parquet(staging)
    except Exception:
        _remove_own(spark, staging)
        raise
    rows = int(observation.get.get("rows", 0) or 0)
    _rename(spark, staging, final)
    return rows


def overwrite(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written."""
    return overwrite_all([(df, path)])[0]


def overwrite_all(tables: Sequence[tuple[DataFrame, str]]) -> list[int]:
    """Replace several tables, all or none, and return the rows written to each.

    The new versions are written to hidden sibling folders first and swapped in
    only when every write succeeded; if a swap fails, the previous versions are put
    back.  Those stay, hidden, beside the tables.  Writing a frame onto a
    table it reads is refused.
    """
    for df, path in tables:
        if _reads_from(df, path):
            raise StoreError(f"refusing to overwrite {path} with rows read from it")
    spark = tables[0][0].sparkSession
    token = uuid.uuid4().hex[:16]
    staged, rows, moves = [], [], []
    try:
        for df, path in tables:
            parent, name = _parent_and_name(path)
            observed, observation = _counted(df)
            staged.append((path, f"{parent}/_{name}.staging-{token}", f"{parent}/_{name}.replaced-{token}"))
            observed.write.mode("errorifexists").parquet(load_path(staged[-1][1], token))
            rows.append(int(observation.get.get("rows", 0) or 0))
    except Exception:
        for _, staging, _ in staged:
            _remove_own(spark, staging)
        raise
    try:
        for path, staging, replaced in staged:
            for old, new in ((path, replaced), (staging, path)):
                if exists(spark, old):
                    _rename(spark, old, new)
                    moves.append((old, new))
    except Exception:
        for old, new in reversed(moves):
            _rename(spark, new, old)
        raise
    return rows


def publish(df: DataFrame, path: str) -> None:
    """Write a folder that others see whole or not at all."""
    spark = df.sparkSession
    parent, name = _parent_and_name(path)
    staging = f"{parent}/_{name}.staging-{uuid.uuid4().hex[:16]}"
    try:
        df.write.mode("errorifexists").parquet(staging)
    except Exception:
        _remove_own(spark, staging)
        raise
    _rename(spark, staging, path)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """A table's files, as readers see them, with their sizes."""
    root, fs = _hpath(spark, path)
    found, listed = [], fs.listFiles(root, True)
    base = fs.makeQualified(root).toString().rstrip("/")
    while listed.hasNext():
        file = listed.next()
        name = file.getPath().toString()
        folders = name.removeprefix(base).strip("/").split("/")
        if not any(f.startswith(".") or (f.startswith("_") and "=" not in f) for f in folders):
            found.append((name, file.getLen()))
    return found


def replace_files(df: DataFrame, path: str, files: Sequence[str]) -> int:
    """Put ``df`` in the place of some of a table's files and return the rows written.

    The other files stay as they are.  The new rows are written to a hidden folder
    first.  Then the old files move to another one, where they stay for rollback, and
    the new rows take their place; if that fails, the old files are put back.  A reader
    that lists the table between those moves misses the rows of the files replaced.
    """
    spark = df.sparkSession
    table, token = path.rstrip("/"), uuid.uuid4().hex[:16]
    staging, aside = f"{table}/_staging-{token}", f"{table}/_replaced-{token}"
    observed, observation = _counted(df)
    try:
        observed.write.mode("errorifexists").parquet(staging)
    except Exception:
        _remove_own(spark, staging)
        raise
    rows = int(observation.get.get("rows", 0) or 0)
    ensure_namespace(spark, aside)
    moved: list[tuple[str, str]] = []
    try:
        for k, file in enumerate(files):
            held = f"{aside}/{k:06d}.parquet"
            _rename(spark, file, held)
            moved.append((file, held))
        _rename(spark, staging, load_path(table, token))
    except Exception:
        for file, held in moved:
            _rename(spark, held, file)
        _remove_own(spark, staging)
        raise
    return rows


def ensure_namespace(spark: SparkSession, namespace_path: str) -> None:
    """Create a namespace folder if it is absent."""
    p, fs = _hpath(spark, namespace_path)
    if not fs.exists(p):
        fs.mkdirs(p)


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True if created.

    An existing table is never altered, whatever its columns.
    """
    parent, _ = _parent_and_name(path)
    ensure_namespace(spark, parent)
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(load_path(path, "created"))
    return True


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob pattern."""
    p, fs = _hpath(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables that a folder holds as ``<name>.parquet``."""
    p, fs = _hpath(spark, f"{root.rstrip('/')}/*.parquet")
    return sorted(f.getPath().getName().removesuffix(".parquet") for f in fs.globStatus(p) or [])


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema stored in the table's files (used to describe an existing table)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path).schema


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a JDBC table, split into ``num_partitions`` range reads when bounds are given.

    Without bounds a JDBC read is a single task, so large tables should always
    be read with a numeric partition column and its bounds.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000, num_partitions: int | None = None) -> int:
    """Append rows to a JDBC table in batches; returns the rows written.

    ``num_partitions`` caps the number of concurrent connections.
    """
    observation = Observation(f"jdbc_{uuid.uuid4().hex[:12]}")
    out = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if num_partitions:
        out = out.coalesce(num_partitions)
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.mode("append").jdbc(url, table, properties=props)
    return int(observation.get.get("rows", 0) or 0)
