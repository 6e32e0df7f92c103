"""Continuous sync: keep a destination current as source files arrive.

The source folder is read as a file stream with the declared schema.  Each
micro-batch is anti-joined against the destination as it is at that moment
(reopened per batch) and the new rows are appended as a load named after the
stream's id and the batch, as batch numbers start again with each checkpoint.
Every file is an arrival of its own, and a batch takes in all that have come
since the last one: of rows that several of its files hold, only those of the
first file are added, as if the files had been applied one after another.  The
destination itself is the sync's state, so

* identical rows arriving in different files are added once;
* a batch replayed after a crash finds its folder already published and
  adds nothing;
* a restart resumes from the checkpoint with the next unprocessed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.delta import FP, key_delta
from ..plans.digests import keyed_delta, target_digests
from ..sources import store
from ..sources.ledger import Ledger
from ..spec import TableSpec

BATCH_PREFIX = "stream-"

#: When a row's file came, and its path, in the order in which a file stream takes files.
ARRIVAL = "_arrival"


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name that only this batch of this stream has; the checkpoint keeps the stream's id."""
    kept = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()
    return f"{BATCH_PREFIX}{kept['id']}-{batch_id:012d}"


def first_arrivals(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows without those whose key an earlier arrival among them holds.

    Rows of one arrival that share a key all stay, and so do rows with a null in the key.
    As many keys may be repeated as there are rows, so they are not broadcast.
    """
    repeated = (rows.groupBy(*key).agg(F.min(ARRIVAL).alias("_first"), F.max(ARRIVAL).alias("_last"))
                .where("_first < _last").drop("_last"))
    return rows.join(repeated.hint("merge"), list(key), "left").where(F.col("_first").isNull() | (F.col(ARRIVAL) == F.col("_first"))).drop("_first")


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, name: str, spec: TableSpec,
                 target_path: str, by_key: bool, ledger: Ledger | None) -> None:
    if store.exists(spark, store.load_path(target_path, name)):
        return
    attempt = ledger.start(spec.name, "delta_only" if by_key else "incremental_sync",
                           {"batch_id": batch_id}) if ledger else None
    try:
        if by_key:
            dst = store.read_table(spark, target_path, spec.schema)
            new, key, kept = key_delta(batch, dst, spec.key, [ARRIVAL, *spec.delta_columns]), spec.key, spec.delta_columns
        else:
            new, key, kept = keyed_delta(batch, target_digests(spark, target_path, spec), spec, [ARRIVAL]), [FP], spec.content_columns
        new.persist()  # read twice
        try:
            rows = store.append(first_arrivals(new, key).select(*kept), target_path, name)
        finally:
            new.unpersist()
    except Exception as exc:
        if ledger:
            ledger.finish(attempt, 0, False, f"{type(exc).__name__}: {exc}")
        raise
    if ledger:
        ledger.finish(attempt, rows, True)


def stream_sync(spark: SparkSession, source_dir: str, spec: TableSpec, target_path: str,
                checkpoint: str, ledger: Ledger | None = None, by_key: bool = False,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the sync stream and return the StreamingQuery.

    ``by_key`` appends rows whose key the destination lacks instead of rows
    whose content it lacks.  With ``available_now`` the query processes what
    has arrived and stops; otherwise it keeps running.  ``max_files_per_trigger``
    makes batches smaller but does not change what is appended.
    """
    if by_key and not spec.key:
        raise ValueError(f"table {spec.name} has no declared key")
    kept = spec.delta_columns if by_key else spec.content_columns
    fields = {f.name: f for f in spec.schema.fields}
    store.create_if_absent(spark, target_path, T.StructType([fields[c] for c in kept]))
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).select(
        "*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(ARRIVAL))

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        _apply_batch(spark, batch, batch_id, name, spec, target_path, by_key, ledger)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_rows(spark: SparkSession, spec: TableSpec, target_path: str,
                  by_key: bool = False) -> DataFrame:
    """The rows the sync stream has appended to the destination so far."""
    kept = spec.delta_columns if by_key else spec.content_columns
    pattern = store.load_path(target_path, f"{BATCH_PREFIX}*")
    if not store.glob_exists(spark, pattern):
        return spark.createDataFrame([], spec.schema).select(*kept)
    return store.read_table(spark, pattern, spec.schema).select(*kept)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

