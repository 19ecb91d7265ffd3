"""WARC archives as a Spark data source.

``read_archives`` and ``write_archives`` work on a folder of ``.warc`` or
``.warc.gz`` files.  The reader plans tasks by file size and parses a record's
headers first.  Filters on header columns are applied there; the payload of a
record that they drop, or that the caller does not ask for, is skipped.  In
compressed archives that have the optional skip lengths (the ``sl`` field of a
gzip header), as those written here do, it is not even read.

Paths are local paths or URIs that Arrow can open (s3://, gs://, hdfs://).
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

#: Columns of a record, in order.  ``headers`` has all header fields by lower-case name.
SCHEMA = (
    "record_id string, record_type string, record_date string, target_uri string, refers_to string, payload_digest string, "
    "payload_type string, payload_bytes bigint, payload binary, headers map<string,string>"
)
_ARROW = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "record_date", "target_uri", "refers_to", "payload_digest", "payload_type")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("headers", pa.map_(pa.string(), pa.string()))]
)
#: Header fields behind the columns that filters can be tested on before a payload is read.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "record_date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Files of up to so many bytes are read by one task; larger files have a task each.
TASK_BYTES = 128 << 20
#: A writing task starts a new file when one has so many bytes.
FILE_BYTES = 256 << 20
_HEAD = 8192
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2000


def _open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


# ---- records -------------------------------------------------------------


def _field_lines(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name, after a first line that is not one; folded lines are joined."""
    fields: dict[str, str] = {}
    name = None
    for line in block.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """HTTP header fields and body of a block."""
    end = block.find(b"\r\n\r\n")
    return (_field_lines(block[:end]), block[end + 4 :]) if end >= 0 else (_field_lines(block), b"")


class _Member:
    """One gzip member, decompressed as far as it is asked for."""

    def __init__(self, f: io.BufferedReader, start: int):
        self.f, self.start, self.length = f, start, None
        f.seek(start)
        head = f.read(12)
        extra = f.read(struct.unpack("<H", head[10:12])[0]) if len(head) == 12 and head[3] & 4 else b""
        while len(extra) >= 4:
            size = struct.unpack("<H", extra[2:4])[0]
            if extra[:2] == b"sl" and size == 8:
                self.length = struct.unpack("<I", extra[4:8])[0]
            extra = extra[4 + size :]
        f.seek(start)
        self.inflate, self.fed = zlib.decompressobj(31), 0

    def read(self, n: int) -> bytes:
        """Up to ``n`` more bytes; fewer only at the end."""
        out = []
        while n > 0 and not self.inflate.eof:
            data = self.inflate.unconsumed_tail
            if not data:
                data = self.f.read(min(1 << 16, self.length - self.fed) if self.length else 1 << 16)
                self.fed += len(data)
                if not data:
                    raise EOFError(f"record at byte {self.start} is cut short")
            out.append(self.inflate.decompress(data, n))
            n -= len(out[-1])
        return b"".join(out)

    def end(self) -> int:
        """Where the next member starts."""
        while self.length is None and not self.inflate.eof:
            self.read(1 << 20)
        return self.start + (self.length if self.length is not None else self.fed - len(self.inflate.unused_data))


class _Plain:
    """The same for an uncompressed record, whose end is known from its headers."""

    def __init__(self, f: io.BufferedReader, start: int):
        self.f, self.past = f, start
        f.seek(start)
        self.read = f.read

    def end(self) -> int:
        return self.past


def archive_records(f: io.BufferedReader, compressed: bool, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[tuple[dict, bytes | None]]:
    """Header fields and block of the records that are ``wanted`` by their headers.

    The block is None without ``with_payload``, except that of a revisit, which has no payload.
    """
    start = 0
    while True:
        f.seek(start)
        if not f.peek(1):
            return
        record = (_Member if compressed else _Plain)(f, start)
        head = record.read(_HEAD)
        while (split := head.find(b"\r\n\r\n")) < 0:
            more = record.read(_HEAD)
            if not more:
                raise ValueError(f"no WARC record at byte {start}")
            head += more
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {start}")
        headers = _field_lines(head[:split])
        size = int(headers["content-length"])
        if not compressed:
            record.past = start + split + 4 + size + 4
        block = None
        keep = wanted(headers)
        if keep and (with_payload or headers.get("warc-type") == "revisit"):
            block = head[split + 4 : split + 4 + size]
            block += record.read(size - len(block))
            if len(block) < size:
                raise EOFError(f"record at byte {start} is cut short")
        start = record.end()
        if keep:
            yield headers, block


def record_bytes(row: dict, date: str) -> bytes:
    """A record with the columns of ``SCHEMA``; ``headers`` is not written.

    Responses and revisits hold an HTTP answer.  A revisit has its header only,
    with the length of the payload that it leaves out.  A null payload is empty.
    """
    payload = row["payload"] or b""
    block = payload
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"] or f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": row["record_date"] or date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Payload-Digest": row["payload_digest"],
    }
    kind = row["payload_type"] or "application/octet-stream"
    if row["record_type"] in ("response", "revisit"):
        revisit = row["record_type"] == "revisit"
        size = row["payload_bytes"] if revisit and row["payload_bytes"] is not None else len(payload)
        block = f"HTTP/1.1 200 OK\r\nContent-Type: {_header_value(kind)}\r\nContent-Length: {size}\r\n\r\n".encode() + (b"" if revisit else payload)
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD if revisit else None
        kind = "application/http; msgtype=response"
    fields |= {"Content-Type": kind, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {_header_value(v)}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _header_value(value: str) -> str:
    """Control characters would end a header line, so they are percent-encoded."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in value) if not value.isprintable() else value


def gzip_member(data: bytes, level: int = 6) -> bytes:
    """Compress one record, with its lengths in the header so that readers can skip it."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    total = 24 + len(body) + 8
    if max(total, len(data)) >> 32:
        head = b"\x1f\x8b\x08\x00" + bytes(5) + b"\xff"
    else:
        head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, total, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


# ---- reading -------------------------------------------------------------


def _test(f: ds.Filter) -> Callable[[dict], bool] | None:
    """The filter as a test of header fields; None if it needs more than them."""
    if isinstance(f, ds.Not):
        # null-safe comparison aside, a missing field is neither equal nor different
        inner = _test(f.child)
        if inner is None:
            return None
        name = FIELDS[f.child.attribute[0]]
        return (lambda h: not inner(h)) if isinstance(f.child, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)) else (lambda h: name in h and not inner(h))
    name = FIELDS.get(f.attribute[0]) if len(getattr(f, "attribute", ())) == 1 else None
    if name is None:
        return None
    if isinstance(f, (ds.IsNull, ds.IsNotNull)):
        return lambda h: (name in h) == isinstance(f, ds.IsNotNull)
    if isinstance(f, ds.EqualNullSafe):
        return lambda h: h.get(name) == f.value
    if isinstance(f, ds.EqualTo):
        return lambda h: name in h and h[name] == f.value
    if isinstance(f, ds.In):
        return lambda h: name in h and h[name] in f.value
    if isinstance(f, ds.StringStartsWith):
        return lambda h: name in h and h[name].startswith(f.value)
    if isinstance(f, ds.StringEndsWith):
        return lambda h: name in h and h[name].endswith(f.value)
    if isinstance(f, ds.StringContains):
        return lambda h: name in h and f.value in h[name]
    return None


@dataclass
class ArchiveFiles(ds.InputPartition):
    """The files that one task reads."""

    paths: list[str]


class ArchiveReader(ds.DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.filters = path, with_payload, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for f in filters:
            if _test(f) is None:
                yield f
            else:
                self.filters.append(f)

    def partitions(self) -> Sequence[ArchiveFiles]:
        fs, root = _open_folder(self.path)
        found = fs.get_file_info(root)
        files = [found] if found.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(root, recursive=True))
        hidden = lambda p: any(x[:1] in "._" for x in p[len(root) :].strip("/").split("/") if x)
        files = [f for f in files if f.type == pafs.FileType.File and f.path.endswith((".warc", ".warc.gz")) and not hidden(f.path)]
        tasks: list[ArchiveFiles] = []
        room = 0
        for f in sorted(files, key=lambda f: (-f.size, f.path)):
            if f.size > room:
                tasks.append(ArchiveFiles([]))
                room = TASK_BYTES
            tasks[-1].paths.append(f.path)
            room -= f.size
        return tasks or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        fs, _ = _open_folder(self.path)
        tests = [_test(f) for f in self.filters]
        held: list[dict] = []
        size = 0
        for path in partition.paths:
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as f:
                try:
                    for headers, block in archive_records(f, path.endswith(".gz"), lambda h: all(t(h) for t in tests), self.with_payload):
                        held.append(self._row(headers, block))
                        size += len(block or b"")
                        if size >= _BATCH_BYTES or len(held) >= _BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(held, _ARROW)
                            held, size = [], 0
                except (ValueError, EOFError, KeyError, zlib.error) as exc:
                    raise ValueError(f"{path}: {exc}") from exc
        yield pa.RecordBatch.from_pylist(held, _ARROW)

    def _row(self, headers: dict, block: bytes | None) -> dict:
        row = {c: headers.get(h) for c, h in FIELDS.items()} | {"headers": list(headers.items())}
        row["payload_type"], row["payload_bytes"] = headers.get("content-type"), int(headers["content-length"])
        if (row["payload_type"] or "").startswith("application/http"):
            row["payload_type"] = row["payload_bytes"] = None
            if block is not None:
                http, block = _split_http(block)
                row["payload_type"], length = http.get("content-type"), http.get("content-length", "")
                row["payload_bytes"] = len(block) if row["record_type"] != "revisit" else int(length) if length.isdigit() else None
        row["payload"] = block if row["record_type"] != "revisit" else None
        return row


# ---- writing -------------------------------------------------------------


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Names of the finished files of a task."""

    names: list[str]


class ArchiveWriter(ds.DataSourceArrowWriter):
    """Tasks write hidden files; all get their names once every task has succeeded."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        fs, root = _open_folder(self.path)
        fs.create_dir(root, recursive=True)
        names: list[str] = []
        out, size = None, 0
        try:
            for batch in iterator:
                for row in (r for i in range(0, batch.num_rows, 64) for r in batch.slice(i, 64).to_pylist()):
                    if out is None:
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = fs.open_output_stream(f"{root}/.{names[-1]}", compression=None)
                        info = {"record_type": "warcinfo", "payload_type": "application/warc-fields", "payload": b"format: WARC File Format 1.1\r\n"}
                        size = out.write(gzip_member(record_bytes(dict.fromkeys(_ARROW.names) | info, self.date)))
                    size += out.write(gzip_member(record_bytes(row, self.date)))
                    if size >= FILE_BYTES:
                        out.close()
                        out = None
        finally:
            if out is not None:
                out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = _open_folder(self.path)
        for message in messages:
            for name in message.names if message else []:
                fs.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Hidden files of a failed run stay unseen by readers."""


class ArchiveSource(ds.DataSource):
    """``spark.read.format("warc")``; the option ``payload`` is "false" if only headers are wanted."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; choose a new one or mode 'append'")
        return ArchiveWriter(self.options["path"], datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))


def _register(spark: SparkSession) -> None:
    spark.dataSource.register(ArchiveSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives below ``path`` (or of one file), with the columns of ``SCHEMA``.

    ``payload`` and ``payload_bytes`` are those of the HTTP body where the record
    has one.  Both are null for an HTTP answer read without payloads.  An empty
    folder gives no rows; a damaged record ends the job with its file and place.
    """
    _register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Add compressed archives with these records to ``path``.

    Columns of ``SCHEMA`` that ``records`` lacks are null, others are left out.
    Records without an id get one, records without a date that of the run.
    """
    spark = records.sparkSession
    _register(spark)
    wanted = spark.createDataFrame([], SCHEMA)
    found = {c.lower() for c in records.columns}
    columns = [f"cast({f.name if f.name in found else 'null'} as {f.dataType.simpleString()}) as {f.name}" for f in wanted.schema]
    records.selectExpr(*columns).write.format("warc").mode("append").save(path)
