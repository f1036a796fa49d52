import gzip
import io

import pyarrow as pa
import pytest

from demandlens.llm.warc import archive_pages, read_records
from demandlens.session import scratch_path

LONG = "<p>" + "text é " * 40


def test_pages_come_back_and_copies_refer_to_the_first(spark):
    rows = [(4, "http://a/4", LONG), (2, "http://a/2\n", LONG), (3, None, LONG), (5, "http://a/5", "short"),
            (6, "http://a/6", "short"), (7, "http://a/7", None), (None, "http://a/", LONG), (8, "http://b/8", "é" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    archive_pages(pages, folder)
    found = spark.read.format("warc").load(folder)
    got = {r.record_id: r for r in found.collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        record = got[f"urn:page:{'' if page_id is None else page_id}"]
        revisit = html == LONG and page_id != 2
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("urn:page:2" if revisit else None)
        assert record.payload_bytes == len((html or "").encode())
        assert record.payload == (None if revisit else (html or "").encode())
    some = found.where("record_type = 'response' and target_uri like 'http://b/%'")
    assert [r.record_id for r in some.collect()] == ["urn:page:8"]
    assert found.where("record_type in ('revisit')").count() == 3
    archive_pages(pages.limit(0), folder)
    assert spark.read.format("warc").load(folder).count() == len(rows)


def test_foreign_archives_with_and_without_compression(spark):
    record = lambda kind, body: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                                 + body + b"\r\n\r\n")
    records = [record("warcinfo", b"software: none\r\n\r\n"), record("resource", b"x" * 100_000), record("metadata", b"")]
    plain, packed = b"".join(records), b"".join(map(gzip.compress, records))
    for data in (plain, packed, gzip.compress(plain)):
        file = pa.PythonFile(io.BytesIO(data), mode="r")
        assert [(h["warc-type"], len(b)) for h, b in read_records(file, lambda h: True)] == [
            ("warcinfo", 18), ("resource", 100_000), ("metadata", 0)]
        file = pa.PythonFile(io.BytesIO(data), mode="r")
        assert [h["warc-type"] for h, _ in read_records(file, lambda h: h["warc-type"] == "metadata")] == ["metadata"]
        # Made-up damage: the end of the file is missing.
        for wanted in (lambda h: True, lambda h: h["warc-type"] == "metadata"):
            file = pa.PythonFile(io.BytesIO(data[:len(data) // 2]), mode="r")
            with pytest.raises(EOFError):
                list(read_records(file, wanted))
