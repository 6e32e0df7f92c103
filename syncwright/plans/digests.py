"""An index of the contents that a destination holds.

Beside a table lies, for each load, a folder with the distinct digests of its rows.  A sync
reads those 32 bytes a row instead of the rows, and hashes only loads that have no index
yet.  An index part is named for the files it covers and for the columns compared.  A load
that changed, or whose part was lost, therefore has none and gets a new one; parts of loads
that are gone are not read.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.delta import FP, distinct_keys, with_content_key
from ..sources import store
from ..spec import TableSpec

FOLDER = "_digests"


def _part_name(spec: TableSpec, files: list[tuple[str, int]]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    compared = [(c, fields[c], c in spec.json_columns) for c in sorted(spec.content_columns)]
    return hashlib.sha256(repr((compared, sorted(files))).encode()).hexdigest()[:32]


def target_digests(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The digests of all rows in the table at ``path``; loads without an index get one first.

    A digest occurs once per load that holds it.
    """
    loads = defaultdict(list)
    for file, size in store.data_files(spark, path):
        loads[file.rpartition("/")[0]].append((file, size))
    parts = []
    for files in loads.values():
        part = f"{path.rstrip('/')}/{FOLDER}/{_part_name(spec, files)}"
        if not store.exists(spark, part):
            rows = spark.read.schema(spec.schema).parquet(*[file for file, _ in files])
            store.publish(distinct_keys(rows, spec.content_columns, spec.json_columns), part)
        parts.append(part)
    schema = f"{FP} binary"
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def keyed_delta(source: DataFrame, digests: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Source rows whose content has none of the digests: the ``keep`` columns, the content
    columns and the row's own digest.

    The digests come straight from files, so Spark can split a content that takes up a large
    part of the shuffled source over several tasks.
    """
    keyed = with_content_key(source.select(*keep, *spec.content_columns), spec.content_columns, spec.json_columns)
    return keyed.join(digests, FP, "left_anti")


def indexed_delta(source: DataFrame, digests: DataFrame, spec: TableSpec) -> DataFrame:
    """Source rows whose content has none of the digests, in the content columns."""
    return keyed_delta(source, digests, spec).drop(FP)
