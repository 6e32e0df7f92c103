"""Bringing a drifted replica back in line with its source.

A sync only adds rows.  A repair also removes what the source no longer has.  Rows are
matched by how often each content occurs on both sides, so equal rows need no key.  Only
files that hold surplus rows are written anew; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.delta import FP, with_content_key
from ..session import checkpoint_dir
from ..sources import store
from .sync import TableJob

PLACE = ["_file", "_row"]


def _placed(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def surplus_rows(placed: DataFrame, excess: DataFrame) -> DataFrame:
    """Which rows to delete, by file and row number.

    placed has the digest and place of every destination row, excess the digests that occur
    `excess` times too often.  That number is dealt to the files in order, and each file
    gives up its first rows.  A content that many rows share is thus never ordered as a
    whole: a group is a content's files, or its rows in one file.
    """
    files = placed.join(excess, FP).groupBy(FP, "excess", "_file").agg(F.count(F.lit(1)).alias("here"))
    earlier = Window.partitionBy(FP).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("excess") - F.coalesce(F.sum("here").over(earlier), F.lit(0))
    shares = files.select(FP, "_file", F.least("here", left).alias("share")).where("share > 0")
    order = F.row_number().over(Window.partitionBy(FP, "_file").orderBy("_row"))
    return placed.join(shares, [FP, "_file"]).withColumn("_order", order).where(F.col("_order") <= F.col("share")).select(*PLACE)


def repair_table(spark: SparkSession, job: TableJob) -> dict:
    """Make the destination hold every content exactly as often as the source.

    Surplus rows go, whichever of equal ones, and missing ones are added without generated
    columns, which are the store's to fill.  Rows that are right keep all their values.
    The old table stays if anything fails.  Returns table_name, dest_rows_before,
    rows_deleted, rows_inserted and dest_rows_after.
    """
    checkpoint_dir(spark)
    spec = job.spec
    content, schema = spec.content_columns, spec.schema
    store.create_if_absent(spark, job.target_path, schema)
    source = with_content_key(store.read_table(spark, job.source_path, schema).select(*content), content, spec.json_columns)
    dest = _placed(store.read_table(spark, job.target_path, schema))
    # The destination's digests are used three times and hashed once.
    placed = with_content_key(dest, content, spec.json_columns).select(FP, *PLACE).checkpoint()
    counts = (source.select(FP, F.lit(1).alias("_n")).unionByName(placed.select(FP, F.lit(-1).alias("_n")))
              .groupBy(FP).agg(F.sum("_n").alias("missing")).where("missing <> 0").checkpoint())
    doomed = surplus_rows(placed, counts.where("missing < 0").select(FP, (-F.col("missing")).alias("excess"))).checkpoint()
    figures = counts.agg(F.sum(F.greatest("missing", F.lit(0))).alias("inserted"),
                         F.sum(F.greatest(-F.col("missing"), F.lit(0))).alias("deleted")).first()
    inserted, deleted, before = figures["inserted"] or 0, figures["deleted"] or 0, placed.count()
    if inserted or deleted:
        files = [r["_file"] for r in doomed.select("_file").distinct().collect()]
        # Copies of a missing content are equal in all columns written, so one row stands for them.
        lacking = counts.where("missing > 0")
        rows = (source.join(lacking, FP).groupBy(FP, "missing").agg(F.any_value(F.struct(*content)).alias("_row"))
                .select(F.explode(F.array_repeat("_row", F.col("missing").cast("int"))).alias("_row")).select("_row.*"))
        if files:
            kept = _placed(spark.read.schema(schema).parquet(*files)).join(doomed, PLACE, "left_anti").select(*schema.names)
            rows = kept.unionByName(rows, allowMissingColumns=True)
        store.replace_files(rows, job.target_path, files)
    return dict(table_name=spec.name, dest_rows_before=before, rows_deleted=deleted, rows_inserted=inserted,
                dest_rows_after=before - deleted + inserted)
