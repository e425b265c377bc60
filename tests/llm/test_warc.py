"""Archives are written and read back; payloads, digests and revisits must survive, on small made-up pages."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from depradar.llm import warc


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


PAGES = [
    (7, "https://a.example/x", "<p>same</p>", "n"),
    (3, None, "<p>same</p>", "n"),
    (3, None, "<p>same</p>", "n"),
    (None, "https://a.example/y\r\nWARC-Type: metadata", "<p>same</p>", "n"),
    (9, "https://a.example/ä", None, None),
    (10, "", "", "n"),
    (11, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\nä\r\n\r\n", "n"),
    (12, "u", "<i>\U0001f600</i>\n" * 400_000, "n"),
    (None, "u", "only without id", "n"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, sha1 string").repartition(3)


def test_records_read_back_as_written(spark, pages, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives"))
    spans = warc.write_archives(spark, warc.with_revisits(pages), folder)
    chunks = warc.read_archives(spans, chunk_bytes=1 << 16)
    rows = sorted(chunks.collect(), key=lambda r: (r.record_id, r.chunk_no))
    assert max(len(r.data) for r in rows) <= 1 << 16
    got = []
    for last in (r for r in rows if r.is_last):
        payload = b"".join(bytes(r.data) for r in rows if r.record_id == last.record_id and r.record_type == "response" and r.page_id == last.page_id)
        if last.record_type == "response":
            assert last.payload_digest == last.declared_digest and last.payload_bytes == last.declared_bytes
        got.append((last.page_id, last.record_type, last.refers_to, last.declared_bytes, last.declared_digest, None if last.page_id == 3 else sha1(payload)))
    want = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        revisit = {7: 3, None: 3, 10: 9}.get(page_id) if html != "only without id" else None
        seen = None if page_id == 3 else sha1(b"" if revisit is not None else data)
        want.append((page_id, "revisit" if revisit is not None else "response", revisit, len(data), sha1(data), seen))
    assert sorted(got, key=str) == sorted(want, key=str)
    growing = [r for r in rows if r.page_id == 12]
    data = PAGES[7][2].encode()
    assert len(growing) > 50 and [r.chunk_no for r in growing] == list(range(len(growing)))
    assert all(r.payload_digest == sha1(data[: r.payload_bytes]) for r in growing)


def test_short_payloads_are_never_revisits(pages):
    found = warc.with_revisits(pages, min_bytes=1)
    assert {r.page_id for r in found.filter("refers_to is not null").collect()} == {7, None}
    assert found.count() == len(PAGES)


def test_files_of_failed_attempts_are_not_read(spark, pages, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    spans = warc.write_archives(spark, warc.with_revisits(pages), str(folder))
    (folder / "left-behind.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nhalf a rec"))
    assert warc.read_archives(spans).filter("is_last").count() == len(PAGES)


def test_other_records_and_plain_files(spark, tmp_path):
    content = b"software: test\r\n"
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(content), content)
    path = tmp_path / "plain.warc"
    path.write_bytes(record * 2)
    spans = spark.createDataFrame([(str(path), None, None), (str(path), len(record), None)], "path string, start long, stop long")
    rows = warc.read_archives(spans).collect()
    assert [(r.record_type, r.payload_bytes, bytes(r.data)) for r in rows] == [("warcinfo", len(content), content)] * 3
    with pytest.raises(EOFError):
        list(warc.record_chunks(io.BytesIO(record[:-8])))
    with pytest.raises(ValueError):
        list(warc.record_chunks(io.BytesIO(b"<html>")))


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    spans = warc.write_archives(spark, warc.with_revisits(empty), str(tmp_path))
    assert warc.read_archives(spans).filter(F.col("is_last")).collect() == []
