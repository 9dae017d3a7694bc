"""Web archives (WARC files) as a Spark data source that reads and writes.

    register_warc(spark)
    spark.read.format("warc").load(folder)

Reading plans one task for each file.  Filters on ``record_type``,
``record_id`` and ``target_uri`` are decided from a record's headers, and
the block of a record that they do not let through is skipped, not read.  The option ``payload=false``
skips every payload.

Writing takes the columns of ``SCHEMA``.  Each task writes files of at most
``max_file_bytes`` under hidden names; only the files of successful tasks
are renamed when the job commits, so a repeated task leaves nothing double.
Files are reached through Arrow's file systems (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
HEADER_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri"}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def header_lines(fields: dict[str, str | None]) -> bytes:
    """Header lines in order, without those that have no value; line ends inside values are escaped."""
    lines = [f"{k}: {v}\r\n" for k, raw in fields.items() if raw is not None for v in [raw.replace("\r", "%0D").replace("\n", "%0A")]]
    return "".join(lines).encode()


def record_bytes(row, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers of the page, but not its payload."""
    payload = bytes(row.payload) if row.payload is not None else b""
    revisit = row.record_type == "revisit"
    length = row.payload_length if row.payload_length is not None else len(payload)
    http = b"HTTP/1.1 200 OK\r\n" + header_lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(length)}) + b"\r\n"
    block = http if revisit else http + payload
    digest = row.payload_digest and "sha1:" + base64.b32encode(bytes.fromhex(row.payload_digest)).decode()
    head = header_lines(
        {
            "WARC-Type": row.record_type,
            "WARC-Record-ID": f"<{row.record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": row.target_uri,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "WARC-Refers-To": row.refers_to and f"<{row.refers_to}>",
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        }
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def read_headers(f: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while (line := f.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(f: io.BufferedReader, wanted, with_payload: bool) -> Iterator[tuple]:
    """Rows of SCHEMA for records whose headers ``wanted`` accepts."""
    while version := f.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = read_headers(f)
        end = f.tell() + int(head["content-length"])
        for name in ("warc-record-id", "warc-refers-to"):
            if name in head:
                head[name] = head[name].strip("<>")
        if wanted(head):
            length = payload = None
            if "application/http" in head.get("content-type", ""):
                f.readline()
                http = read_headers(f)
                length = int(http.get("content-length", end - f.tell()))
            if with_payload:
                payload = f.read(end - f.tell())
            algorithm, _, digest = head.get("warc-payload-digest", "").partition(":")
            yield (
                head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-refers-to"),
                base64.b32decode(digest).hex() if algorithm == "sha1" else None, length, payload,
            )
        f.seek(end)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.accepted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            header = HEADER_COLUMNS.get(".".join(f.attribute)) if isinstance(f, EqualTo | In) else None
            if header is None:
                yield f
            else:
                self.accepted.append((header, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))

    def partitions(self) -> Sequence[InputPartition]:
        store, path = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [InputPartition(i.path) for i in found if i.is_file and i.base_name.endswith(".warc") and i.base_name[0] not in "._"]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = file_system(self.path)
        with store.open_input_file(partition.value) as raw, io.BufferedReader(raw, 1 << 18) as f:
            yield from read_records(f, lambda head: all(head.get(h) in values for h, values in self.accepted), self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.limit = int(options.get("max_file_bytes", 1 << 30))
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator) -> Written:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        files: list[str] = []
        out, size = None, 0
        for row in iterator:
            if out is None or size >= self.limit:
                if out:
                    out.close()
                files.append(f"{uuid.uuid4().hex}.warc")
                out, size = store.open_output_stream(f"{path}/.{files[-1]}"), 0
            data = record_bytes(row, self.date)
            out.write(data)
            size += len(data)
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        for name in (n for m in messages if m for n in m.files):
            store.move(f"{path}/.{name}", f"{path}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = file_system(self.path)
        for name in (n for m in messages if m for n in m.files):
            store.delete_file(f"{path}/.{name}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format "warc" known to the session, with its filters decided while reading."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
