"""Write web pages as WARC archives, and read WARC archives as a Spark data source.

``read_warc`` reads a folder of ``.warc`` and ``.warc.gz`` files, one partition per file. Filters on the
record type and other headers are decided from the headers, which are parsed first; the payload of a record
that isn't wanted is never decoded. Archives written here note each compressed record's length in its
gzip header, so that such records are skipped without even being inflated.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith

from nestflow.config import new_run_folder
from nestflow.llm.tables import read, save

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, "
          "http_length long, intact boolean, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
CHUNK = 1 << 16
GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
LENGTH_FIELD = b"sl\x04\0"           # gzip extra field that holds the member's whole length


def opened(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder, given as a URI or a local path, and the folder's path in it."""
    return pafs.FileSystem.from_uri(folder) if re.match(r"\w+:", folder) else (pafs.LocalFileSystem(), folder)


def base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member whose header tells its length."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    length = len(GZIP_WITH_EXTRA) + 2 + len(LENGTH_FIELD) + 4 + len(body) + 8
    return b"".join((GZIP_WITH_EXTRA, struct.pack("<H", len(LENGTH_FIELD) + 4), LENGTH_FIELD, struct.pack("<I", length),
                     body, struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)))


def record(record_id: str, uri: str | None, payload: bytes, payload_digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, date: str) -> int:
    """Write ``record_id, uri, payload, sha1, refers_to`` rows (``sha1`` of the payload, in hexadecimal) to ``folder``; returns the number of records.

    Each task writes one file under a name of its own and renames it when it is whole, so a task that is
    run again replaces its file. Every payload is compressed alone.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = opened(folder)
        context, n = TaskContext.get(), 0
        name = f"{at}/part-{context.partitionId():06d}.warc.gz"
        files.create_dir(at, recursive=True)
        unfinished = f"{name}.{context.taskAttemptId()}"
        with files.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(gzip_member(record(row["record_id"], row["uri"], row["payload"], base32(bytes.fromhex(row["sha1"])),
                                                 row["refers_to"], date)))
                    n += 1
        files.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"n": [n]})

    rows = pages.select("record_id", "uri", "payload", "sha1", "refers_to")
    return rows.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


class Member:
    """The record that starts at ``offset``: its first bytes at once, the rest only when asked for."""

    def __init__(self, file, offset: int):
        self.file, self.offset, self.fed = file, offset, offset
        start = self._raw()
        self.empty, self.length = not start, None
        self.unpack = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        if self.unpack and start[3:4] == b"\x04" and start[12:16] == LENGTH_FIELD:
            self.length = struct.unpack("<I", start[16:20])[0]
        self.data = self.unpack.decompress(start) if self.unpack else start

    def _raw(self) -> bytes:
        self.file.seek(self.fed)
        chunk = self.file.read(CHUNK)
        self.fed += len(chunk)
        return chunk

    def more(self) -> bytes:
        if self.unpack and self.unpack.eof:
            return b""
        chunk = self._raw()
        return self.unpack.decompress(chunk) if self.unpack and chunk else chunk

    def header(self) -> tuple[dict[str, str], int]:
        """The record's headers by lower-case name, and where its block begins."""
        while (end := self.data.find(b"\r\n\r\n")) < 0 and (chunk := self.more()):
            self.data += chunk
        if end < 0 or not self.data.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {self.offset}")
        return parse_headers(self.data[:end]), end + 4

    def block(self, start: int, length: int) -> bytes:
        parts, size = [self.data], len(self.data)
        while size < start + length and (chunk := self.more()):
            parts.append(chunk)
            size += len(chunk)
        return b"".join(parts)[start:start + length]

    def next_offset(self, start: int, length: int) -> int:
        if not self.unpack:
            return self.offset + start + length + 4
        if self.length:
            return self.offset + self.length
        while not self.unpack.eof and self.more():
            pass
        return self.fed - len(self.unpack.unused_data)


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: str):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], type(f).__name__, f.value))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        def holds(value, kind, given):
            if value is None:
                return False
            return value.startswith(given) if kind == "StringStartsWith" else value in given if kind == "In" else value == given
        return all(holds(row[column], kind, given) for column, kind, given in self.tests)

    def partitions(self):
        files, at = opened(self.path)
        found = files.get_file_info(pafs.FileSelector(at, allow_not_found=True))
        return [InputPartition(x.path) for x in sorted(found, key=lambda x: -x.size) if x.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition):
        if partition is None or partition.value is None:
            return
        with opened(self.path)[0].open_input_file(partition.value) as file:
            offset = 0
            while not (member := Member(file, offset)).empty:
                headers, start = member.header()
                length = int(headers.get("content-length", 0))
                row = {column: headers.get(name) for column, name in HEADERS.items()}
                row["record_id"], row["refers_to"] = (x and x.strip("<>") for x in (row["record_id"], row["refers_to"]))
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if self.wanted(row):
                    yield tuple(row.values()) + self._content(member, headers, start, length, row)
                offset = member.next_offset(start, length)

    def _content(self, member, headers, start, length, row) -> tuple:
        """Length of the HTTP body, whether the payload fits its digest, and the payload if it is asked for."""
        if self.payload == "skip" and row["record_type"] != "revisit":
            return None, None, None
        block = member.block(start, length)
        http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in headers.get("content-type", "") else (b"", b"", block)
        size = parse_headers(http).get("content-length")
        if row["record_type"] == "revisit":
            return size and int(size), None, None
        return (int(size) if size else len(payload), row["payload_digest"] and base32(hashlib.sha1(payload).digest()) == row["payload_digest"],
                payload if self.payload == "keep" else None)


class WarcSource(DataSource):
    """Options: ``path``, a folder; ``payload``: ``keep`` it, only ``check`` it against its digest, or ``skip`` it."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "keep"))


def read_warc(spark: SparkSession, folder: str, payload: str = "keep") -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", payload).load(folder)


def archive_pages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> int:
    """Archive ``page_id, url, html`` rows; pages with the same payload become revisits of the one with the smallest id.

    The payload is the html in UTF-8; null counts as empty. Page ids must be unique.
    """
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    repeated = save(texts.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "repeated-payloads")
    urn = F.lit("urn:page:")
    rows = texts.join(repeated, "sha1", "left").select(
        F.concat(urn, "page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "utf-8").alias("payload"),
        "sha1", F.when(F.col("first") != F.col("page_id"), F.concat(urn, "first")).alias("refers_to"))
    return write_warc(rows, folder, date)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages archived and read back: payload size and digest, and which pages only repeat another."""
    folder = new_run_folder(spark, "warc")
    archive_pages(read(spark, root, "pages"), folder)
    page = F.substring_index
    return read_warc(spark, folder, payload="check").select(
        page("record_id", ":", -1).cast("long").alias("page_id"), F.col("http_length").alias("payload_bytes"), "payload_digest",
        "record_type", page("refers_to", ":", -1).cast("long").alias("refers_to"), "intact")
