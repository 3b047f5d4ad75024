"""WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` known. Reading plans one task for each group of files.
A task parses the headers of a record first. Filters on them are pushed down, and a payload
is decoded only if its record is wanted and the schema has the column ``payload``.

Files end in ``.warc`` or ``.warc.gz``, in which each record is a gzip member. Members written here
state their own length in the gzip header, so that a reader jumps over what it need not decode.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from fleetloom.llm.bloom import ask, repeats_filter
from fleetloom.operators.scratch import write_scratch
from fleetloom.session import checkpoint_dir, read_table

#: Equal payloads of so many bytes are stored once.
LEAST_REVISIT_BYTES = 1000
#: Files are closed at this size, and small ones are read together up to it.
FILE_BYTES = 128 << 20
#: Payloads that are handed on at once, about.
BATCH_BYTES = 4 << 20
BATCH_RECORDS = 4096

SCHEMA = "record_type string, record_id string, target_uri string, payload_digest string, payload_bytes long, refers_to string, headers map<string,string>, payload binary"
_ARROW = {"payload_bytes": pa.int64(), "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
_FILTERED = {"record_type", "record_id", "target_uri", "payload_digest", "refers_to"}
_HEADER_END = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A subfield of the gzip header: two letters, the size of the value, and the length of the member.
_MEMBER_HEAD = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0ML\x08\0"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the folder that a path or URI names."""
    if path.startswith("file:/"):
        path = "/" + path[6:].lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _bare(uri: str | None) -> str | None:
    return uri.removeprefix("<").removesuffix(">") if uri else None


class _Records:
    """The bytes of a file, unpacked only as far as they are asked for."""

    def __init__(self, file: BinaryIO, packed: bool):
        self.file, self.packed = file, packed
        self.raw, self.data, self.unzip, self.next = b"", b"", None, None

    def _more(self) -> bool:
        if len(self.raw) < 32:
            self.raw += self.file.read(1 << 16)
        if not self.raw:
            return False
        if not self.packed:
            self.data, self.raw = self.data + self.raw, b""
            return True
        if self.unzip is None:
            self.unzip = zlib.decompressobj(31)
            own = self.raw.startswith(_MEMBER_HEAD)
            self.next = self.file.tell() - len(self.raw) + struct.unpack_from("<Q", self.raw, len(_MEMBER_HEAD))[0] if own else None
        self.data += self.unzip.decompress(self.raw, 1 << 16)
        if self.unzip.eof:
            self.raw, self.unzip = self.unzip.unused_data, None
        else:
            self.raw = self.unzip.unconsumed_tail
        return True

    def begin(self) -> bool:
        """Pass over the line ends between records; false at the end of the file."""
        while not (rest := self.data.lstrip(b"\r\n")):
            self.data = b""
            if not self._more():
                return False
        self.data = rest
        return True

    def head(self, most: int | None = None) -> bytes | None:
        """Everything up to the next empty line; nothing if it is not within ``most`` bytes."""
        while (at := self.data.find(_HEADER_END, 0, most)) < 0:
            if (most is not None and len(self.data) >= most) or not self._more():
                return None
        found, self.data = self.data[:at], self.data[at + 4 :]
        return found

    def take(self, size: int) -> bytes:
        parts, missing = [], size
        while missing > len(self.data):
            parts.append(self.data)
            missing, self.data = missing - len(self.data), b""
            if not self._more():
                raise EOFError("a record ends before its length")
        parts.append(self.data[:missing])
        self.data = self.data[missing:]
        return b"".join(parts)

    def skip(self, size: int) -> None:
        """Pass over the rest of a record, without unpacking it where its member says how long it is."""
        if self.unzip is None or self.next is None:
            while size > len(self.data):
                size, self.data = size - len(self.data), b""
                if not self._more():
                    raise EOFError("a record ends before its length")
            self.data = self.data[size:]
            return
        ahead = self.next - self.file.tell()
        if ahead > 0:
            self.file.seek(self.next)
        self.raw, self.data, self.unzip = self.raw[ahead:] if ahead < 0 else b"", b"", None


def _matches(record: dict, test: Filter) -> bool:
    value = record[test.attribute[0]]
    if isinstance(test, (IsNull, IsNotNull)):
        return (value is None) == isinstance(test, IsNull)
    if isinstance(test, StringStartsWith):
        return value is not None and value.startswith(test.value)
    return value in test.value if isinstance(test, In) else value == test.value


def read_records(file: BinaryIO, packed: bool, tests: Iterable[Filter] = (), payloads: bool = True) -> Iterator[dict]:
    """The records of one file that pass all tests, as they are read."""
    source = _Records(file, packed)
    while source.begin():
        if (head := source.head()) is None:
            raise EOFError("a record ends within its headers")
        headers = _headers(head)
        left = int(headers["content-length"])
        digest = headers.get("warc-payload-digest", "")
        record = {
            "record_type": headers.get("warc-type"),
            "record_id": _bare(headers.get("warc-record-id")),
            "target_uri": _bare(headers.get("warc-target-uri")),
            "payload_digest": digest.removeprefix("sha1:") or None,
            "refers_to": _bare(headers.get("warc-refers-to")),
            "headers": headers,
            "payload": None,
        }
        if not all(_matches(record, t) for t in tests):
            source.skip(left)
            continue
        http = {}
        if headers.get("content-type", "").startswith("application/http") and (block := source.head(left)) is not None:
            http, left = _headers(block), left - len(block) - 4
        stored = record["record_type"] != "revisit"
        record["payload_bytes"] = left if stored else int(http["content-length"]) if "content-length" in http else None
        if payloads and stored:
            record["payload"] = source.take(left)
        else:
            source.skip(left)
        yield record


@dataclass
class _Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            known = isinstance(test, (EqualTo, EqualNullSafe, In, IsNull, IsNotNull, StringStartsWith))
            if known and len(test.attribute) == 1 and test.attribute[0] in _FILTERED:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[_Files]:
        files, folder = open_folder(self.path)
        found = [f for f in files.get_file_info(fs.FileSelector(folder, recursive=True)) if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and "/_" not in f.path[len(folder) :]]
        groups, size = [], FILE_BYTES
        for file in sorted(found, key=lambda f: f.path):
            if size + file.size > FILE_BYTES:
                groups.append(_Files([]))
                size = 0
            groups[-1].names.append(file.path)
            size += file.size
        return groups or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(self.path)
        schema = pa.schema([(c, _ARROW.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for name in partition.names:
            with files.open_input_file(name) as file:
                for record in read_records(file, name.endswith(".gz"), self.tests, "payload" in self.columns):
                    rows.append({c: list(record[c].items()) if c == "headers" else record[c] for c in self.columns})
                    size += len(record["payload"] or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def pack_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member that states its length."""
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in {**headers, "Content-Length": str(len(block))}.items() if value is not None)
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + _HEADER_END
    pack = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = pack.compress(record) + pack.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return _MEMBER_HEAD + struct.pack("<Q", len(_MEMBER_HEAD) + 8 + len(packed) + len(end)) + packed + end


def page_record(row: dict, date: str) -> bytes:
    """A fetched page as a ``response``, or as a ``revisit`` of the record that has its payload."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit else len(payload)
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row.get('record_id') or uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Payload-Digest": f"sha1:{row.get('payload_digest') or sha1(payload).hexdigest()}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return pack_record(headers, http if revisit else http + payload)


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write into a folder of this write alone; its files appear when all tasks have ended."""

    def __init__(self, path: str):
        self.path, self.staging = path, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, folder = open_folder(self.path)
        files.create_dir(f"{folder}/{self.staging}", recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, out, size = [], None, 0
        for batch in iterator:
            for at in range(batch.num_rows):
                if out is None or size >= FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(f"{folder}/{self.staging}/{names[-1]}", compression=None), 0
                    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
                    out.write(pack_record(about, b"format: WARC File Format 1.1\r\n"))
                record = page_record(batch.slice(at, 1).to_pylist()[0], date)
                out.write(record)
                size += len(record)
        if out:
            out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = open_folder(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.move(f"{folder}/{self.staging}/{name}", f"{folder}/{name}")
        self._clear(files, folder)

    def abort(self, messages: list[_Written | None]) -> None:
        self._clear(*open_folder(self.path))

    def _clear(self, files: fs.FileSystem, folder: str) -> None:
        if files.get_file_info(f"{folder}/{self.staging}").type != fs.FileType.NotFound:
            files.delete_dir(f"{folder}/{self.staging}")


class WarcSource(DataSource):
    """Format ``warc``: ``load(folder)`` reads, mode ``append`` adds files to a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """The records to write for ``page_id``, ``url`` and ``html``; a null page is empty.

    Of equal payloads of ``least_bytes`` or more, the one of the largest id is the response, also if
    several rows have that id, and the others revisit it. A null id is never the one that others
    revisit. Pages that a Bloom filter tells apart are written from where they are read.
    """
    html = F.coalesce("html", F.lit(""))
    given = pages.select(
        "page_id",
        F.col("url").alias("target_uri"),
        html.cast("binary").alias("payload"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.when(F.octet_length(html) >= least_bytes, F.xxhash64(html)).alias("h"),
    )
    asked = ask(given, "h", repeats_filter(given, "h"), "maybe")
    again = asked.where("maybe").withColumn("bytes_key", F.sha2("payload", 256))
    # Written, so that Spark can split a payload that has very many copies over several tasks.
    firsts = write_scratch(again.groupBy("bytes_key").agg(F.max("page_id").alias("first_id")), "payloads")
    every = asked.where("NOT maybe").withColumn("first_id", F.lit(None).cast("long")).unionByName(again.join(firsts, "bytes_key").drop("bytes_key"))
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return every.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        "target_uri",
        F.sha1("payload").alias("payload_digest"),
        "payload_bytes",
        F.when(revisit, F.concat(F.lit("urn:page:"), "first_id")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archive(records: DataFrame, folder: str) -> None:
    """Add records to the archives of a folder that all executors share."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """The records of a folder's archives; without ``payload`` among the columns none is decoded."""
    register(spark)
    return spark.read.format("warc").schema(columns).load(folder)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, and say of each what the archives hold of it.

    Sizes and digests of responses come from the payloads that are read back, those of revisits from their headers.
    """
    folder = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(page_records(read_table(spark, base_dir, "pages")), folder)
    responses = read_archive(spark, folder, "record_type string, record_id string, refers_to string, payload binary").where("record_type = 'response'")
    revisits = read_archive(spark, folder, "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long").where("record_type = 'revisit'")
    found = responses.select("*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")).drop("payload").unionByName(revisits)
    page = {c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    return found.select(page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"))
