"""Flat token files without an index, and the documents found in them again.

A file holds little-endian token ids, with an end-of-document id behind each document and
nothing else.  To count a document's tokens, blocks of the files are searched for that id
in parallel.  A document may begin blocks earlier, so the last separator before each block
and the number of documents so far are carried along the blocks with a prefix scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.sharedfiles import open_store, read_range
from syncwright.llm.tables import read_table, stored
from syncwright.llm.tokens import encoder
from syncwright.llm.wordhash import text_slices
from syncwright.session import scratch_path

BLOCK_TOKENS = 4 << 20
TYPES = {2: "<u2", 4: "<u4"}


def _write(definition, folder: str, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{uuid.uuid4().hex}.tokens"  # a retried task writes a new file
        store, inner = open_store(name)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        encode = encoder(definition.value).encode
        number = 0
        with store.open_output_stream(inner, compression=None) as file:
            for whole in batches:
                for batch in text_slices(whole):
                    ids, starts = encode(batch["text"])
                    if (ids == end_id).any() or ids.max(initial=0) >= 256**width:
                        raise ValueError(f"a text gives the end id {end_id} or an id of more than {width} bytes")
                    data = np.insert(ids, starts[1:], end_id).astype(TYPES[width])
                    file.write(data.tobytes())
                    yield pa.record_batch({
                        "id": batch["id"], "file": pa.array([name] * len(batch)),
                        "ordinal": np.arange(number, number + len(batch))})
                    number += len(batch)
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write one token file per partition; returns which document (id) is at which place
    (file, ordinal).

    `width` is the bytes per id.  end_id must be one that no text gives, such as an unused
    one.  A null text is an empty document.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(_write(definition, folder, end_id, width), "id long, file string, ordinal long"), "places")


def _sizes(width: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [open_store(f) for f in batch["file"].to_pylist()]
            sizes = [store.get_file_info(inner).size // width for store, inner in found]
            yield pa.record_batch({"file": batch["file"], "tokens": pa.array(sizes, pa.int64())})
    return measure


def _separators(end_id: int, width: int, block_tokens: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), strict=True):
                start = block * block_tokens
                ids = np.frombuffer(read_range(file, start * width, block_tokens * width), TYPES[width])
                at = np.flatnonzero(ids == end_id) + start
                yield pa.record_batch({
                    "file": pa.array([file] * len(at), pa.string()), "block": np.full(len(at), block, np.int64),
                    "nth": np.arange(len(at)), "at": at, "before": pa.array(np.append(-1, at[:-1])[: len(at)], pa.int64())})
    return search


def count_tokens(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of token files (column `file`): file, ordinal, start and n_tokens.

    The separator does not count.  Tokens behind a file's last separator are a document
    of their own.  An empty file has no documents.
    """
    sizes = stored(files.select("file").distinct().mapInArrow(_sizes(width), "file string, tokens long"), "sizes")
    blocks = sizes.where("tokens > 0").select(
        "file", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    blocks = blocks.repartition("file", "block")
    found = stored(blocks.mapInArrow(_separators(end_id, width, block_tokens),
                                     "file string, block long, nth long, at long, before long"), "separators")
    summary = found.groupBy("file", "block").agg(F.max("at").alias("last"), F.count("*").alias("number"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carry"),
                             F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("documents"))
    before = F.when(F.col("nth") == 0, F.col("carry")).otherwise(F.col("before"))
    # Separators, a row per document, take little room in files but much in memory, so only blocks are broadcast.
    ended = found.join(F.broadcast(carried), ["file", "block"]).select(
        "file", (F.col("documents") + F.col("nth")).alias("ordinal"), (before + 1).alias("start"),
        (F.col("at") - before - 1).alias("n_tokens"))
    totals = summary.groupBy("file").agg(F.max("last").alias("last"), F.sum("number").alias("documents"))
    start = F.coalesce(F.col("last") + 1, F.lit(0))
    tails = sizes.join(totals, "file", "left").where(start < F.col("tokens")).select(
        "file", F.coalesce("documents", F.lit(0)).alias("ordinal"), start.alias("start"), (F.col("tokens") - start).alias("n_tokens"))
    return ended.union(tails)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end_id = 0xFFFF  # the vocabulary has fewer ids
    places = write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"), tokenizer, end_id)
    counts = count_tokens(places, end_id)
    # The places of millions of documents fill a few megabytes of files, by which Spark would broadcast them.
    return places.join(counts.hint("merge"), ["file", "ordinal"]).select(F.col("id").alias("doc_id"), "n_tokens", "start")
