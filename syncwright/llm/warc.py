"""WARC archives of web pages with a two-level capture index.

Pages are sorted by their URL with the host reversed, so that a site's pages lie
together.  Each task writes one archive file and an index file of compressed blocks of
sorted index lines.  The directory, a small table, has one row per block.  A lookup
searches the directory, then the block, and reads only the records it needs.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from syncwright.llm.sharedfiles import open_store, read_range
from syncwright.llm.tables import read_table, stored
from syncwright.session import scratch_path

BLOCK_LINES = 1000
BLOCK_BYTES = 8 << 20
#: Pages carry no capture time, so every record has this one.
DATE = "1970-01-01T00:00:00Z"
_URI = "/:?&=%#@!$'()*+,;[]~"

_DIRECTORY = "first_key string, last_key string, archive string, index string, offset long, length long"
_RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """A URL's sort key: its host with the labels reversed, then port, path and query.

    A null URL has an empty key; one that cannot be parsed is its own key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url or "", safe="/:?&=%#@")
    query = f"?{parts.query}" if parts.query else ""
    return quote(f"{host}{port}){parts.path or '/'}{query}" if host else parts.path + query, safe="/:?&=%,)")


@F.arrow_udf(StringType())
def _url_keys(urls: pa.Array) -> pa.Array:
    return pa.array([url_key(u.as_py()) for u in urls], pa.string())


def _record(page: dict) -> tuple[bytes, str, str]:
    """A compressed WARC record, its type and its payload digest."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if page["refers_to"] is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x-page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {DATE}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=_URI)}")
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:x-page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)  # one gzip member per record
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush(), kind, digest


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name of its own per attempt: a failed task leaves a file that no directory row names.
        name = f"{folder}/{uuid.uuid4().hex}"
        store, inner = open_store(name)
        blocks: list[tuple] = []
        lines: list[str] = []
        place = index_place = block_start = 0
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        # Records are compressed one by one, so the streams themselves must not be.
        with (store.open_output_stream(f"{inner}.warc.gz", compression=None) as archive,
              store.open_output_stream(f"{inner}.idx", compression=None) as index):
            def close() -> None:
                nonlocal index_place, block_start
                if lines:
                    packed = zlib.compress("\n".join(lines).encode())
                    index.write(packed)
                    first, last = (lines[k].split(" ", 1)[0] for k in (0, -1))
                    blocks.append((first, last, f"{name}.warc.gz", f"{name}.idx", index_place, len(packed)))
                    index_place += len(packed)
                    lines.clear()
                block_start = place

            for batch in batches:
                for k in range(len(batch)):
                    page = batch.slice(k, 1).to_pylist()[0]
                    record, kind, digest = _record(page)
                    archive.write(record)
                    lines.append(f"{page['key']} {page['page_id']} {kind} {digest} {place} {len(record)}")
                    place += len(record)
                    if len(lines) >= BLOCK_LINES or place - block_start >= BLOCK_BYTES:
                        close()
            close()
        columns = [pa.array(c) for c in zip(*blocks, strict=True)]
        if blocks:
            yield pa.record_batch(columns, ["first_key", "last_key", "archive", "index", "offset", "length"])
    return write


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record; a revisit has no payload of its own."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    page, target = (fields.get(name, "").rpartition(":")[2].rstrip(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
        "refers_to": int(target) if target else None, "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _index_lines(block: dict) -> list[list[str]]:
    held = zlib.decompress(read_range(block["index"], block["offset"], block["length"]))
    return [line.split(" ") for line in held.decode().split("\n")]


def _read(keys: list[str] | None, with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for block in batch.to_pylist():
                lines = _index_lines(block)
                if keys is not None:
                    order = [line[0] for line in lines]
                    found = []
                    for key in keys:
                        k = bisect_left(order, key)
                        while k < len(order) and order[k] == key:
                            found.append(lines[k])
                            k += 1
                    lines = found
                if not lines:
                    continue
                places = [(int(line[4]), int(line[5])) for line in lines]
                start = places[0][0]
                held = read_range(block["archive"], start, places[-1][0] + places[-1][1] - start)
                rows = [parse_record(held[a - start : a - start + n]) for a, n in places]
                if not with_payload:
                    rows = [row | {"payload": None} for row in rows]
                yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write one WARC record per row (page_id, url, html) and return the block directory.

    Of pages with equal payloads of at least `least_revisit_bytes`, the one with the
    smallest page_id is stored as a response and the others refer to it.  A null html is
    an empty payload.  Rows that repeat a page_id with the same payload are stored alike.
    A page without an id is stored as a response.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(body.cast("binary")).alias("digest"))
    shared = pages.where(F.octet_length(body) >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    marked = pages.join(stored(shared, "shared"), "digest", "left").select(
        _url_keys("url").alias("key"), "page_id", "url", "html",
        F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))
    ordered = marked.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(_write(folder), _DIRECTORY), "directory")


def read_archives(directory: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record that the directory's blocks list."""
    return directory.mapInArrow(_read(None, with_payload), _RECORDS)


def look_up(directory: DataFrame, urls: list[str]) -> DataFrame:
    """The records of the given URLs: only blocks whose key range holds one are read."""
    keys = sorted({url_key(u) for u in urls})
    wanted = F.lit(False)
    for key in keys:
        wanted = wanted | F.lit(key).between(F.col("first_key"), F.col("last_key"))
    return directory.where(wanted).mapInArrow(_read(keys, True), _RECORDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the shared folder and list the records read back."""
    directory = write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    blocks = directory.repartition(spark.sparkContext.defaultParallelism * 4, "archive", "offset")
    return read_archives(blocks, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
