"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the one before it kept.
`run` writes every stage's result to the cluster's shared folder before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm import decontaminate, langid, neardup, packing, repeats
from syncwright.llm.tables import read_table, stored

#: A text is in a language if it contains this share of the text's n-grams.
LEAST_LANGUAGE_SCORE = 0.3
#: Spark's batches for Python go by rows otherwise, whatever the texts' lengths.
BATCH_BYTES = 4 << 20
#: Shorter benchmark items, such as "yes", stand in many documents that never saw the benchmark.
LEAST_ITEM_WORDS = 4
#: With fewer n-grams, a text in a known language can miss that share by chance.
LEAST_LANGUAGE_GRAMS = 10


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach; fill in missing labels.

    Texts with letters but too few n-grams to judge stay as they are, and so do all
    documents if none has a label.  Texts without a letter go.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    filters = langid.fit(docs)
    if not filters.languages:
        return docs
    found = docs.withColumn("_found", langid.language_of(spark, filters))
    known = F.col("_found.score") >= LEAST_LANGUAGE_SCORE
    letters = F.trim(F.regexp_replace("text", r"[\x00-@\[-`{-\x7F]+", " "))
    short = F.octet_length(letters) < LEAST_LANGUAGE_GRAMS + langid.GRAM - 1
    kept = found.where((F.col("_found.lang_pred") != langid.UNKNOWN) & (known | short))
    return kept.withColumn("lang", F.coalesce("lang", F.when(known, F.col("_found.lang_pred")))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its shingles: that with the smallest id.

    Every row has a number of its own here, as ids can be missing or occur twice.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = neardup.near_duplicates(rows, percent=80, doc_id="_row").select(F.col("id").alias("_row"), "component_id")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur again; documents made of them only go."""
    cut = repeats.remove_repeats(docs)
    changed = F.col("cut.n_removed") > 0
    left = cut.where(~changed | F.col("cut.kept").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumns({
        "text": F.when(changed, F.col("cut.kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length("cut.kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType),
    }).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark of LEAST_ITEM_WORDS words or more."""
    items = read_table(spark, folder, "benchmark").where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= LEAST_ITEM_WORDS)
    leaks = decontaminate.contaminated(docs, items).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
