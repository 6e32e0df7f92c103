"""Live attempt status from a streamed ledger.

Events are grouped by attempt id in a streaming aggregation whose state per
attempt is its best event so far (``max_by`` on seq), kept in the state store
and restored from the checkpoint after a stop.  In update mode every micro-
batch emits the attempts it changed; they are appended to a status changelog,
and the current status is the changelog folded by highest seq, so late
finishes replace starts and repeated or late start events change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import store
from ..spec import LEDGER
from .sync import BATCH_PREFIX, batch_name

STATUS_SCHEMA = ("id long, seq int, run_id string, table_name string, status string, "
                 "started_us long, completed_us long, rows_migrated long, total_tables int")
_COLUMNS = [c.strip().split(" ")[0] for c in STATUS_SCHEMA.split(",")]


def _events_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(LEDGER.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)
    return events.select(
        F.col("id"), F.col("seq"), "run_id", "table_name", "status",
        F.unix_micros(F.col("started_at").cast("timestamp")).alias("started_us"),
        F.unix_micros(F.col("completed_at").cast("timestamp")).alias("completed_us"),
        "rows_migrated", "total_tables")


def ledger_status_stream(spark: SparkSession, source_dir: str, status_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the status stream; returns the StreamingQuery.

    Each micro-batch's changed attempts are appended to ``status_path`` as a load
    named after the stream and the batch, so a replayed batch adds nothing.
    """
    events = _events_stream(spark, source_dir, max_files_per_trigger)
    cols = [c for c in _COLUMNS if c != "id"]
    changes = (events.groupBy("id").agg(F.max_by(F.struct(*cols), "seq").alias("s"))
               .select("id", "s.*"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        if store.exists(spark, store.load_path(status_path, name)):
            # The state store only commits a batch whose rows are read.
            batch.write.format("noop").mode("overwrite").save()
            return
        store.append(batch, status_path, name)

    store.ensure_namespace(spark, status_path)
    writer = (changes.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_status(spark: SparkSession, status_path: str) -> DataFrame:
    """Current status of every attempt: the changelog folded by highest seq."""
    pattern = store.load_path(status_path, f"{BATCH_PREFIX}*")
    if not store.glob_exists(spark, pattern):
        log = spark.createDataFrame([], STATUS_SCHEMA)
    else:
        log = store.read_table(spark, pattern, STATUS_SCHEMA)
    cols = [c for c in _COLUMNS if c != "id"]
    folded = log.groupBy("id").agg(F.max_by(F.struct(*cols), "seq").alias("s")).select("id", "s.*")
    return folded.select(
        "id", "run_id", "table_name", "status",
        F.timestamp_micros(F.col("started_us")).cast("timestamp_ntz").alias("started_at"),
        F.timestamp_micros(F.col("completed_us")).cast("timestamp_ntz").alias("completed_at"),
        F.col("rows_migrated").cast("bigint"), "total_tables")


def run_metrics(status: DataFrame) -> DataFrame:
    """Per run: total tables, completed and failed attempts, rows, success rate."""
    g = status.groupBy("run_id").agg(
        F.max("total_tables").cast("int").alias("total_tables"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("completed"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("rows_migrated"))),
                   F.lit(0)).cast("bigint").alias("rows"))
    rate = F.coalesce(F.try_divide(F.col("completed").cast("double"),
                                   (F.col("completed") + F.col("failed")).cast("double")),
                      F.lit(0.0))
    return g.withColumn("success_rate", rate)
