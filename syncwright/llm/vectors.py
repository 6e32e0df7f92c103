"""Searching many query vectors in many rows, shard by shard.

Rows are dealt to shards by a hash of their id, so a common vector or label does not load
one shard.  A task holds one shard's rows and lets the queries pass by in batches.  Each
shard returns its best rows for every query; the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A shard has about so many vector components, at 8 bytes each.
SHARD_VALUES = 1 << 22
#: Small tables are cut into so many shards, to use all cores.
LEAST_SHARDS = 16

FOUND = "query long, window int, id long, score double"


def usable(rows: DataFrame, row_id: str, vector: str, zero: bool = True) -> DataFrame:
    """The rows whose vectors can be compared, as id, vector and the other columns given.

    Left out are vectors that are null or empty, hold a null or non-finite component, or
    have another length than most; without `zero` also those of zeros only.
    """
    value = F.col(vector)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col(row_id).isNotNull() & (F.size(value) > 0) & ~bad
    if not zero:
        fit &= F.exists(value, lambda x: x != 0)
    kept = rows.where(fit)
    common = kept.groupBy(F.size(value).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return kept.where(F.size(value) == (common["length"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, one per row, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def padded(column: pa.Array, fill: float) -> np.ndarray:
    """The numbers of a list column, one list per row, filled up to the longest."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    held = np.arange(size.max(initial=1)) < size[:, None]
    found = np.full(held.shape, fill)
    found[held] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def best(key: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the `most` highest scores of every key, best first; ties go to smaller ids."""
    order = np.lexsort((ids, -score, key))
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    place = np.arange(len(key))
    return order[place - np.maximum.accumulate(np.where(new, place, 0)) < most]


def in_shards(rows: DataFrame, queries: DataFrame, total: int, length: int, most: int,
              index: Callable[[pa.Table], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]]) -> DataFrame:
    """The `most` best rows of every query and window, as FOUND and their rank from 1.

    Both tables have id, vector and label, queries also the arrays low and high, which bound
    the scores of each window.  index takes a shard's rows and returns the search in them.
    `total` rows have vectors of `length` components.
    """
    shards = max(LEAST_SHARDS, -(-total * length // SHARD_VALUES))
    bounds = [F.lit(None).cast("array<double>").alias(name) for name in ("low", "high")]
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"),
                        "id", "vector", "label", *bounds)
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
                           "id", "vector", "label", "low", "high")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, find = [], None
        for batch in batches:
            own = len(batch) - (batch["asks"].true_count or 0)
            if own:
                held.append(batch.slice(0, own))
            if own < len(batch) and held:
                find = find or index(pa.Table.from_batches(held).combine_chunks())
                yield from find(batch.slice(own))

    found = (dealt.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("asks")
             .mapInArrow(search, FOUND))
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
