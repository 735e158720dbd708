"""WARC archives in which a repeated payload is stored once.

Headers are shuffled by payload digest to find each payload's original; the
other records become revisits that refer to it, and name its page and size, so
that reading needs no join.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this size are stored again instead of referred to.
MIN_REVISIT_BYTES = 1000

# Compressed records are written in pieces of this size, or of one record if it
# is larger, and a file holds at most so many pieces that one task can read it.
_PIECE_BYTES = 4 << 20
PIECES_PER_FILE = 64

# Payload that a task hands on at once when reading.
_BATCH_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, target_uri string, "
    "payload_digest string, refers_to string, refers_to_page string, payload_bytes bigint, payload binary"
)


def _record_id(page_id: Column, digest: Column) -> Column:
    """A stable urn:uuid of a page's record."""
    name = F.md5(F.concat_ws("/", F.coalesce(page_id.cast("string"), F.lit("-")), digest))
    cuts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(name.substr(a, n) for a, n in cuts)), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a null.  Line breaks in a value are
    percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def find_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload another page stores: ``page_id``, ``digest`` and the
    ``original`` page, the one with the largest id among equal payloads.

    ``pages`` has ``page_id``, ``digest`` and ``payload``.  Only headers are
    shuffled, and reduced per digest before they are.  Repeated rows are merged
    before the join, so that Spark can split the headers of a very common
    payload.
    """
    headers = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest").distinct()
    originals = (
        headers.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return headers.join(originals, "digest").where("NOT page_id <=> original")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as gzip members of their own, joined to pieces of a file."""

    def piece() -> pa.RecordBatch:
        # The text writer ends each piece with a zero byte, which is the last one
        # of a member's size.  After 16 MB or more, an empty member follows.
        data = b"".join(members if members[-1][-1] == 0 else [*members, gzip.compress(b"", mtime=0)])
        return pa.RecordBatch.from_pydict({"piece": pa.array([data[:-1]], pa.binary())})

    members, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            member = gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            if members and size + len(member) > _PIECE_BYTES:
                yield piece()
                members, size = [], 0
            members.append(member)
            size += len(member)
    if members:
        yield piece()


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``)
    to files in the new folder ``path``, each record a gzip member of its own.

    The payload is ``html`` in UTF-8, empty if null.  Of equal payloads of at
    least ``min_bytes`` the page with the largest id is stored as response and
    the others as revisits of it.  Rows that repeat a page's id and payload get
    the same kind of record.  A null url leaves out the target URI.  Other
    columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest")
    )
    revisits = find_revisits(pages, min_bytes).withColumnsRenamed({"page_id": "own", "digest": "same"})
    joined = pages.join(revisits, F.expr("page_id <=> own AND digest = same"), "left")
    revisit = F.col("same").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    original = F.when(revisit, _record_id(F.col("original"), F.col("digest")))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _header("WARC-Date", F.lit(now)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", original),
        _header("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        _header("Page-ID", F.col("page_id")),
        _header("Refers-To-Page-ID", F.when(revisit, F.col("original"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r\n"),
    )
    pieces = joined.select(record.cast("binary").alias("record")).mapInArrow(_compress, "piece binary")
    (
        pieces.select(F.col("piece").cast("string"))
        .write.option("compression", "none")
        .option("lineSep", "\0")
        .option("maxRecordsPerFile", PIECES_PER_FILE)
        .text(path)
    )


def _records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        block = archive.read(int(headers["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        yield {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "page_id": headers.get("page-id"),
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": headers.get("warc-refers-to"),
            "refers_to_page": headers.get("refers-to-page-id"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload": payload if headers["warc-type"] == "response" else None,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in a folder that ``write_archives`` wrote, one row each, with
    the HTTP payload of responses (null for revisits) and its size.  Revisits
    have the record and the page of the response that they refer to."""
    other = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
    schema = pa.schema([(name, other.get(name, pa.string())) for name in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for record in _records(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, _RECORD_SCHEMA)
