"""Web archives (WARC) as a Spark data source, and pages archived without repeats.

After ``register(spark)``, ``spark.read.format("warc").load(folder)`` reads
archives, plain or compressed record by record or as a whole.  A record's headers are read
first.  Conditions on its type, address, id or digest are checked there, and the
payload of an unwanted record is skipped.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)

SCHEMA = """record_id string, record_type string, target_uri string, date string, payload_digest string,
    payload_bytes long, refers_to string, payload binary"""
#: The columns that come from a record header of the archive format.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads shorter than this are always stored.
SHARED_BYTES = 100

_CHUNK = 1 << 16
_BATCH_BYTES = 1 << 23
_END = b"\r\n\r\n"


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        pa.fs.LocalFileSystem(), path)


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _member_length(head: bytes) -> int | None:
    """The length of a compressed record, if its gzip header tells it (field ``sl``)."""
    if len(head) < 24 or not head[3] & 4 or head[12:16] != b"sl\x08\x00":
        return None
    return struct.unpack("<I", head[16:20])[0]


class _Bytes:
    """The content of an archive file: plain, compressed record by record, or as a whole."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.packed = file.read(2) == b"\x1f\x8b"
        self.jump(0)

    def jump(self, offset: int) -> None:
        self.file.seek(offset)
        self.text, self.inflate, self.length, self.reached = b"", None, None, offset

    def more(self) -> bool:
        """Read on into ``text``; false at the end of the file."""
        if self.packed and (self.inflate is None or self.inflate.eof):
            raw = self.inflate.unused_data if self.inflate else b""
            if len(raw) < 24:  # the header of a member
                raw += self._read()
            if not raw.strip(b"\0"):
                return False
            self.inflate, self.length = zlib.decompressobj(31), _member_length(raw)
            self.text += self.inflate.decompress(raw)
            return True
        raw = self._read()
        if self.packed and not raw:
            raise EOFError("the archive ends within a compressed record")
        self.text += self.inflate.decompress(raw) if self.packed else raw
        return bool(raw)

    def _read(self) -> bytes:
        raw = self.file.read(_CHUNK)
        self.reached += len(raw)
        return raw

    def next_record(self) -> int | None:
        """Pass over line ends; the offset of a compressed member if one begins here."""
        self.text = self.text.lstrip(b"\r\n")
        while not self.text and self.inflate and not self.inflate.eof:
            self.more()
            self.text = self.text.lstrip(b"\r\n")
        begins = self.packed and not self.text
        return self.reached - (len(self.inflate.unused_data) if self.inflate else 0) if begins else None

    def head(self) -> bytes | None:
        """A record's header, or None at the end of the file."""
        while _END not in self.text:
            if not self.more():
                if self.text.strip():
                    raise EOFError("the archive ends within a record's header")
                return None
            self.text = self.text.lstrip(b"\r\n")
        head, _, self.text = self.text.partition(_END)
        return head

    def take(self, size: int, keep: bool) -> bytes:
        """The next ``size`` bytes, or none of them if they are only to be passed over."""
        if not self.packed and not keep and size > len(self.text):
            end = self.reached + size - len(self.text)
            if end > self.file.size():
                raise EOFError("the archive ends within a record")
            self.jump(end)
            return b""
        parts, have = [self.text], len(self.text)
        while have < size:
            self.text = b""
            if not self.more():
                raise EOFError("the archive ends within a record")
            have += len(self.text)
            if keep:
                parts.append(self.text)
        last = self.text
        self.text = last[len(last) - (have - size):] if have > size else b""
        return b"".join(parts)[:size] if keep else b""


def read_records(file: pa.NativeFile, wanted: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict, bytes]]:
    """The headers and block of every wanted record of an archive file.

    An archive that ends within a record raises ``EOFError`` after its whole records.
    """
    data = _Bytes(file)
    while True:
        begins = data.next_record()
        head = data.head()
        if head is None:
            return
        headers = _headers(head)
        take = wanted(headers)
        if not take and begins is not None and data.length:
            data.jump(begins + data.length)
            continue
        block = data.take(int(headers.get("content-length", 0)), take)
        if take:
            yield headers, block


def _row(headers: dict[str, str], block: bytes) -> dict:
    row = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    payload, length = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(_END)
        length = int(_headers(head).get("content-length", len(payload)))
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
    return row | {"payload_bytes": length, "payload": None if row["record_type"] == "revisit" else payload}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One task per archive file; see the module for what is skipped."""

    def __init__(self, path: str):
        self.path = path
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = ".".join(getattr(f, "attribute", ()))
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.filters.append((column, "in", (f.value,)))
            elif isinstance(f, In):
                self.filters.append((column, "in", tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.filters.append((column, "starts", (f.value,)))
            else:
                yield f

    def _wanted(self, headers: dict[str, str]) -> bool:
        if not self.filters:
            return True
        row = _row(headers, b"")
        return all(row[c] is not None and (row[c] in values if kind == "in" else row[c].startswith(values))
                   for c, kind, values in self.filters)

    def partitions(self) -> list[ArchiveFile]:
        system, path = _open(self.path)
        if system.get_file_info(path).type == pa.fs.FileType.File:
            return [ArchiveFile(self.path)]
        found = [x for x in system.get_file_info(pa.fs.FileSelector(path)) if x.type == pa.fs.FileType.File]
        lists = [x.path for x in found if x.base_name.startswith("_committed-")]
        if lists:
            names = [n for x in lists for n in json.loads(system.open_input_stream(x).read())]
        else:
            names = [x.base_name for x in found if x.base_name.endswith((".warc", ".warc.gz"))]
        return [ArchiveFile(f"{self.path.rstrip('/')}/{n}") for n in sorted(names)]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        system, path = _open(partition.path)
        kinds = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "date",
                                                      "payload_digest")]
                          + [("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])
        rows, held = [], 0
        with system.open_input_file(path) as file:
            for headers, block in read_records(file, self._wanted):
                rows.append(_row(headers, block))
                held += len(block) + 500
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """One compressed archive per task.

    The names of the finished files are committed together, so the leftovers of
    failed or repeated tasks are never read.
    """

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(_packed(_record(row, self.date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_committed-{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([m.name for m in messages if m]).encode())


def _record(row: dict, date: str) -> bytes:
    """A response record, or without a payload of its own a revisit record."""
    line = lambda value: " ".join((value or "").split())
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"")
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
            f"WARC-Date: {row['date'] or date}", f"WARC-Target-URI: {line(row['target_uri'])}",
            f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if row["record_type"] == "revisit":
        head += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + _END + block + _END


def _packed(record: bytes) -> bytes:
    """A gzip member that tells its own length, so that readers can skip it."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    extra = struct.pack("<HccHII", 12, b"s", b"l", 8, 24 + len(body) + 8, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


class WarcDataSource(DataSource):
    """Format ``warc``: reads and appends web archives in the folder ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; name a new folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let it receive conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as archives into the folder ``path``.

    Every row becomes a record with the id ``urn:page:<page_id>``.  Of pages with
    the same payload of at least ``SHARED_BYTES`` bytes, that with the smallest id
    is stored and the others refer to it; if several rows have that id, each is
    stored.  A null html is an empty payload; a page without an id never stands for
    others unless none of them has one.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    (rows.join(shared, "digest", "left").select(
        urn("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.col("digest").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisit, urn("first")).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))
