"""WARC archives of web pages: written with one gzip member per record, read in sequence.

Archives are written by executors into a shared folder, and a manifest (a
Parquet table written once all archives exist) names them.  A task that is run
again writes new files; only those that the manifest names are ever read.

Defined results:

* a missing payload is an empty one; a missing URI gives ``urn:missing``;
* equal payloads of at least ``min_revisit_bytes`` are stored once, with the
  smallest page id; other ids refer to it.  Rows that repeat both the smallest
  id and the payload are all stored; rows without an id refer to that id, too;
  if no row of the group has an id, each is stored;
* an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.session import new_work_dir

READ_BYTES = 1 << 16
ARCHIVE_BYTES = 256 << 20
ID_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "page_id long, uri string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, verified boolean, payload binary"
)


def with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to rows of (page_id, uri, payload).

    Payloads are shuffled by page, never by digest, so that thousands of equal
    pages are spread over all tasks; only ids and digests meet by digest.
    """
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.filter(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = (
        large.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
        .filter("pages > 1 AND refers_to IS NOT NULL")
        .drop("pages")
    )
    revisits = (
        large.join(first, "digest")
        .filter("page_id IS NULL OR page_id <> refers_to")
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to")
        .distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest"))
    return pages.join(revisits, same, "left").drop("revisit_id", "revisit_digest")


def record_bytes(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: WARC headers, then an HTTP response.  A revisit keeps only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(uri or 'urn:missing', safe=':/?#[]@!$&()*+,;=%~-._' + chr(39), errors='replace')}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 100, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write rows of (page_id long, uri string, payload binary) as archives below ``folder``.

    ``folder`` must be new and reachable from all executors; the manifest is its
    subfolder ``manifest`` with the columns archive, records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(root, recursive=True)
        name, stream, records = "", None, 0
        for batch in batches:
            for page_id, uri, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    name, records = f"{uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                stream.write(member.compress(record_bytes(page_id, uri, payload, digest, refers_to, date)) + member.flush())
                records += 1
                if stream.tell() >= archive_bytes:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    rows = with_revisits(pages.select("page_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")), min_revisit_bytes)
    rows.select("page_id", "uri", "payload", "digest", "refers_to").mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, each decompressed piece by piece."""
    data = stream.read(READ_BYTES)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _headers(block: bytes, start: int) -> tuple[dict[str, str], int]:
    """Header fields after a first line at ``start``, and where the body begins."""
    end = block.index(b"\r\n\r\n", start)
    fields = (line.split(": ", 1) for line in block[start:end].decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, value in fields}, end + 4


def _page_id(value: str | None) -> int | None:
    return int(value) if value and (value := value.strip("<>").removeprefix(ID_PREFIX)) else None


def parse_record(record: bytes) -> tuple:
    """One row of ``RECORDS``.  A wrong length is an error; a wrong digest clears ``verified``."""
    warc, start = _headers(record, 0)
    length = int(warc["content-length"])
    if len(record) != start + length + 4 or not record.endswith(b"\r\n\r\n"):
        raise ValueError(f"record {warc.get('warc-record-id')} doesn't have the length that it states")
    block = record[start : start + length]
    http, body = _headers(block, 0)
    stated = warc["warc-payload-digest"].removeprefix("sha256:")
    verified = hashlib.sha256(block).hexdigest() == warc["warc-block-digest"].removeprefix("sha256:")
    payload = None
    if warc["warc-type"] == "response":
        payload = block[body:]
        verified = verified and hashlib.sha256(payload).hexdigest() == stated and len(payload) == int(http["content-length"])
    return (
        _page_id(warc["warc-record-id"]), warc["warc-target-uri"], int(http["content-length"]), stated,
        warc["warc-type"], _page_id(warc.get("warc-refers-to")), verified, payload,
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Rows of ``RECORDS`` from the archives that the manifest names, one task for each archive.

    A revisit has no payload of its own.  Without ``payloads`` they are checked but not returned.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    names = ["page_id", "uri", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        for batch in batches:
            for name, records in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size, seen = [], 0, 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in members(stream):
                        row = parse_record(member)
                        rows.append(row if payloads else (*row[:-1], None))
                        size, seen = size + len(member) * payloads, seen + 1
                        if len(rows) >= 10_000 or size >= 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                            rows, size = [], 0
                if seen != records:
                    raise ValueError(f"{name} holds {seen} records, not {records}")
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    return manifest.select("archive", "records").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each record holds."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = new_work_dir(spark, "warc")
    # the table doesn't say when a page was fetched, and a fixed date keeps the archives reproducible
    write_archives(pages.select("page_id", F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")), folder, "1970-01-01T00:00:00Z")
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri", "verified"
    )
