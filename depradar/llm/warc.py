"""WARC archives as tables: pages are written as records, and records are read as rows of bounded size.

Archives are ``.warc.gz`` files with one gzip member for each record. A record is
read as chunks: rows of record, chunk number and a piece of the payload, with
the length and SHA-1 digest of the payload up to there. So no payload is ever
held as a whole, and the last chunk tells the digest of all of it.

Archives are opened with pyarrow's file systems (local or mounted folders, HDFS,
S3, Google and Azure storage). Every task attempt writes files of its own, and
only files of attempts that Spark accepted are listed in the table of spans that
``write_archives`` returns; a lost executor leaves files that nobody reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import staged

CHUNK_BYTES = 1 << 20
SPAN_BYTES = 32 << 20
"""Compressed bytes of consecutive records that one task reads."""
ARCHIVE_BYTES = 1 << 30
MAX_TASKS = 100_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPANS = "path string, start long, stop long"
_CHUNKS = (
    "record_id string, record_type string, url string, page_id long, refers_to long, declared_digest string, "
    "declared_bytes long, chunk_no long, data binary, payload_bytes long, payload_digest string, is_last boolean"
)
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _one_line(url: str | None) -> str | None:
    """A header value can't hold line breaks."""
    return url and "".join(url.splitlines())


def _write_record(out: BinaryIO, row: dict, payload: pa.Buffer | None, date: str) -> int:
    """Write one record as a gzip member of its own and return its compressed length."""
    size = payload.size if payload else 0
    digest = _digest(bytes.fromhex(row["sha1"]))
    revisit = row["refers_to"] is not None
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
    record = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(row["refers_to"], digest) if revisit else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
    })
    packer = zlib.compressobj(wbits=31)
    written = out.write(packer.compress(record + http))
    for at in range(0, 0 if revisit else size, CHUNK_BYTES):
        written += out.write(packer.compress(payload.slice(at, min(CHUNK_BYTES, size - at))))
    return written + out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def payload_sha1(html: Column) -> Column:
    """Hex SHA-1 of a text in UTF-8; NULL counts as empty."""
    return F.sha1(F.coalesce(html, F.lit("")).cast("binary"))


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of every page with ``sha1`` and the page whose equal payload it revisits.

    Of pages with equal payloads the one with the smallest ``page_id`` keeps it and has a
    NULL ``refers_to``; so do repeated rows of that page, payloads under ``min_bytes``, and
    pages with equal payloads none of which has an id. Payloads are compared by digest.
    """
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", payload_sha1(F.col("html")).alias("sha1"))
    long_enough = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_bytes
    keys = hashed.filter(long_enough).groupBy("sha1", "page_id").count()
    firsts = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = keys.drop("count").join(firsts, "sha1").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    # Page ids are in the key, so that pages with one very common payload are spread.
    revisits = revisits.select(F.col("sha1").alias("_sha1"), F.col("page_id").alias("_page"), "refers_to")
    same = (F.col("sha1") == F.col("_sha1")) & F.col("page_id").eqNullSafe(F.col("_page"))
    return hashed.join(revisits, same, "left").drop("_sha1", "_page")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``with_revisits`` under ``folder``; returns the spans of the archives.

    A revisit holds no payload, but its HTTP header tells the length. ``date`` is the
    capture time of all records. The table of spans (path, first byte, end) is stored
    before it is returned, so archives are written once.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        out, path, start, at = None, "", 0, 0
        spans: list[tuple[str, int, int]] = []
        for batch in batches:
            payloads = batch.column("html").cast(pa.binary())
            heads = batch.drop_columns(["html"])
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path, start, at = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0, 0
                at += _write_record(out, heads.slice(i, 1).to_pylist()[0], payloads[i].as_buffer(), date)
                if at - start >= SPAN_BYTES:
                    spans.append((path, start, at))
                    start = at
                if at >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
            if at > start:
                spans.append((path, start, at))
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "start", "stop"), s)) for s in spans], _arrow_schema(_SPANS))

    _make_folder(spark, folder)
    return staged(spark, pages.select("page_id", "url", "html", "sha1", "refers_to").mapInArrow(write, _SPANS), "archive_spans")


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _fields(source: BinaryIO) -> dict[str, str]:
    """Header lines up to an empty one, with names in lower case."""
    found: dict[str, str] = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def record_chunks(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of an unpacked archive as chunks, at least one for each record.

    The payload of an HTTP response is what follows its HTTP header, that of other
    records their whole content. A record that ends too early raises an error.
    """
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        record = _fields(source)
        left = int(record["content-length"])
        http: dict[str, str] = {}
        if record.get("content-type", "").startswith("application/http"):
            content = _Counted(source)
            content.readline()
            http = _fields(content)
            left -= content.count
        head = {
            "record_id": record.get("warc-record-id"),
            "record_type": record.get("warc-type"),
            "url": record.get("warc-target-uri"),
            "page_id": int(record["page-id"]) if "page-id" in record else None,
            "refers_to": int(record["refers-to-page-id"]) if "refers-to-page-id" in record else None,
            "declared_digest": record.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "declared_bytes": int(http["content-length"]) if http.get("content-length", "").isdigit() else None,
        }
        sha1, size, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = source.read(min(chunk_bytes, left))
            if len(data) < min(chunk_bytes, left):
                raise EOFError(f"record {head['record_id']} is cut off")
            sha1.update(data)
            size += len(data)
            left -= len(data)
            yield {**head, "chunk_no": number, "data": data, "payload_bytes": size, "payload_digest": _digest(sha1.digest()), "is_last": not left}
            number += 1


class _Counted:
    """Counts the bytes of the lines read."""

    def __init__(self, source: BinaryIO):
        self.source, self.count = source, 0

    def readline(self) -> bytes:
        line = self.source.readline()
        self.count += len(line)
        return line


def read_archives(spans: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records of the archives in ``spans`` as rows of one chunk each.

    ``spans`` has ``path``, ``start`` and ``stop``, each at a record's start; a NULL
    ``stop`` is the end of the file. Archives may be gzipped or plain. For
    each chunk, ``payload_bytes`` and ``payload_digest`` cover the payload up to its end.
    """
    schema = _arrow_schema(_CHUNKS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(span["path"]) if ":" in span["path"] else (fs.LocalFileSystem(), span["path"])
            with store.open_input_file(path) as archive:
                start = span["start"] or 0
                stop = archive.size() if span["stop"] is None else span["stop"]
                packed = archive.read_at(2, start) == b"\x1f\x8b"
                piece = io.BufferedReader(archive.get_stream(start, stop - start), 1 << 18)
                rows, held = [], 0
                for chunk in record_chunks(io.BufferedReader(gzip.GzipFile(fileobj=piece), 1 << 18) if packed else piece, chunk_bytes):
                    rows.append(chunk)
                    held += len(chunk["data"]) + 512
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # Spans are tiny rows with much work behind them, so their number decides on tasks, not their size.
    tasks = max(1, min(spans.count(), MAX_TASKS))
    return spans.select("path", "start", "stop").repartition(tasks).mapInArrow(read, _CHUNKS)
