"""WARC archives as a Spark data source, and writing pages with revisit records.

Archives are gzip files with one member per record.  Each member's header names
its own length in an extra field, so a reader that a filter on record headers
turns away, or that does not want payloads, jumps to the next record after
inflating the first few hundred bytes.  Members without that field and plain
files are read through.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from hustings.session import run_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "payload_length long, refers_to string, payload binary"
)
_HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length", "refers_to": "WARC-Refers-To",
}
#: Each write leaves one list of its files; readers follow all of them.
_LIST = re.compile(r"_archives-[0-9a-f]+\.json")
_ROLL = 64 << 20
_READ = 1 << 16


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace("file:/", "file:///", 1))


def encode_record(row: Row, level: int = 1) -> bytes:
    """One record as a gzip member whose extra field holds the member's length."""
    payload = row.payload or b""
    names = {k: str(row[k]).replace("\r", "").replace("\n", "") for k in _HEADERS if row[k] is not None}
    lines = [f"{_HEADERS[k]}: {v}" for k, v in names.items()]
    if row.record_type == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(payload)}"]).encode() + b"\r\n\r\n"
    body = head + payload + b"\r\n\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    # A flush after the headers lets them be inflated without the payload.
    data = packer.compress(head) + packer.flush(zlib.Z_SYNC_FLUSH) + packer.compress(body[len(head):]) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, 10 + 2 + 12 + len(data) + 8, len(body) & 0xFFFFFFFF)
    start = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra
    return start + data + struct.pack("<II", zlib.crc32(body), len(body) & 0xFFFFFFFF)


def _parsed(head: bytes) -> dict[str, str]:
    pairs = (x.split(":", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in x)
    return {k.strip().lower(): v.strip() for k, v in pairs}


class _Stream:
    """Bytes of a record from a file position on, inflated if the file is compressed."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)
        first = file.read(24)
        self.packed = first[:2] == b"\x1f\x8b"
        self.member = 0
        if self.packed and len(first) == 24 and first[3] & 4 and first[12:14] == b"sl":
            self.member = struct.unpack("<I", first[16:20])[0]
        self.inflate = zlib.decompressobj(31) if self.packed else None
        file.seek(at)

    def more(self) -> bool:
        if self.packed and self.inflate.eof:
            return False
        # Headers come first, so the first read is short.
        part = self.file.read(_READ if self.data else 1024)
        self.data += self.inflate.decompress(part) if self.packed else part
        return bool(part)

    def until(self, size: int) -> None:
        while len(self.data) < size and self.more():
            pass

    def end(self, size: int) -> int:
        """The file position after a record of ``size`` bytes."""
        if self.member:
            return self.at + self.member
        if not self.packed:
            return self.at + size
        while not self.inflate.eof:
            self.data = b"."
            if not self.more():
                break
        return self.file.tell() - len(self.inflate.unused_data)


def read_records(file, wanted: dict[str, set], payload: bool) -> Iterator[dict]:
    """Records of an open file whose headers have one of the ``wanted`` values; payloads only if asked for."""
    at, size = 0, file.size()
    while at < size:
        record = _Stream(file, at)
        while (stop := record.data.find(b"\r\n\r\n")) < 0 and record.more():
            pass
        if stop < 0:
            raise ValueError(f"no record at byte {at}")
        head = _parsed(record.data[:stop])
        length, begin = int(head.get("content-length", 0)), stop + 4
        row = {k: head.get(name.lower()) for k, name in _HEADERS.items()}
        if row["payload_length"] is not None or row["record_type"] != "revisit":
            row["payload_length"] = int(row["payload_length"] or length)
        if all(row[k] in values for k, values in wanted.items()):
            if payload:
                record.until(begin + length)
                row["payload"] = record.data[begin : begin + length]
            yield row
        at = record.end(begin + length + 4)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per archive; equality filters on headers are applied before payloads are touched."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.wanted = path, schema, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            known = isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS
            if not known or f.attribute[0] == "payload_length":
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            before = self.wanted.get(f.attribute[0])
            self.wanted[f.attribute[0]] = values if before is None else before & values

    def partitions(self) -> list[ArchiveFile]:
        system, path = _located(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(path)]
        found = system.get_file_info(fs.FileSelector(path))
        lists = sorted(x.base_name for x in found if _LIST.fullmatch(x.base_name))
        names = []
        for written in lists:
            with system.open_input_stream(f"{path}/{written}") as f:
                names += json.loads(f.read())
        if not lists:
            names = sorted(x.base_name for x in found if x.base_name.endswith((".warc", ".warc.gz")))
        return [ArchiveFile(f"{path}/{n}") for n in names]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if not isinstance(partition, ArchiveFile):
            return
        system, _ = _located(self.path)
        names = self.schema.names
        with system.open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted, "payload" in names):
                yield tuple(row.get(n) for n in names)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Files of about 64 MB; only those of committed tasks enter the write's list, which readers follow."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator[Row]) -> Written:
        system, path = _located(self.path)
        system.create_dir(path, recursive=True)
        names, file, size = [], None, 0
        for row in rows:
            if file is None or size > _ROLL:
                if file:
                    file.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                # The file is compressed here already.
                file, size = system.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
            size += file.write(encode_record(row)) or 0
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _located(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_archives-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema without ``payload`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filters handed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: every five digits make four."""
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per page; pages that repeat a payload become revisits.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that with the
    smallest page_id keeps the payload and the others refer to it.  A null html
    is an empty payload.  Repeated rows of one page_id all keep the payload, and a
    page_id with several payloads gives a record for each.  Pages without page_id
    revisit others but are never referred to.
    """
    register(pages.sparkSession)
    content = F.coalesce("html", F.lit("")).cast("binary")
    found = pages.select("page_id", F.col("url").alias("target_uri"), content.alias("payload"), F.sha1(content).alias("_sha"))
    # Only keys meet here; the payload stays where it was read until its page is known to repeat another.
    first = found.groupBy("_sha").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeats = found.select("page_id", "_sha").join(first, "_sha").where("not page_id <=> _first").select(
        F.col("page_id").alias("_page"), F.col("_sha").alias("_same"), "_first"
    ).distinct()
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    marked = found.join(repeats, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_sha") == F.col("_same")), "left").withColumn(
        "_first", F.when(long_enough, F.col("_first"))
    )

    revisit = F.col("_first").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    marked.select(
        name(F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit("1970-01-01T00:00:00Z").alias("date"), F.concat(F.lit("sha1:"), _base32(F.col("_sha"))).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"), name(F.col("_first")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive file or folder, with or without their payloads."""
    register(spark)
    schema = SCHEMA if payload else SCHEMA.removesuffix(", payload binary")
    return spark.read.format("warc").schema(schema).load(path)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page of the source folder and list the records read back."""
    path = run_dir(spark, "archives")
    archive_pages(spark.read.parquet(f"{source}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, path, payload=False).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"),
    )
