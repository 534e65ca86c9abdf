"""Web archives (WARC 1.1, one gzip member per record): writer and splittable reader.

Archives live in shared storage that ``pyarrow.fs`` can open (local or
mounted folders, HDFS, S3, GCS).  A path without a scheme lies on the cluster's
default file system, as for Spark's own readers.  Writing tasks name their own files, and
only files of tasks that succeeded are listed, so a lost executor leaves no
half-written archive behind in the result.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.config import work_dir
from incidentlens.llm.storage import save

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
PIECE_BYTES = 1 << 14
VERSION = b"WARC/"
DAMAGED = "damaged"
MAX_TASKS = 20_000
FILES = "path string, length long"
RECORDS = (
    "path string, position long, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark finds it under."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def _open(path: str):
    """The file system and the name there of a qualified path."""
    from pyarrow import fs

    return (fs.LocalFileSystem(), "/" + path[5:].lstrip("/")) if path.startswith("file:") else fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes, digest: str) -> bytes:
    """One response or revisit record.  A revisit keeps the HTTP header, with
    the full payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:record:{quote(record_id, safe='')}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.insert(3, "WARC-Target-URI: " + quote(uri, safe="%/:?#[]@!$&'()*+,;=~-._"))
    if refers_to:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:record:{quote(refers_to, safe='')}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Archives every row of ``pages`` under ``folder``; returns ``path, length`` of the files.

    Of the rows with equal payloads, the one with the largest id is stored as
    a response and the others as revisits that refer to it.  A null payload
    is archived as an empty one and a null url leaves its header out.  Rows
    that repeat an id are archived one by one.  Other columns are ignored.
    """
    folder = _qualified(pages.sparkSession, folder)
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    # Payloads that occur once need no lookup, so only the repeated ones are kept for the join.
    repeated = save(
        rows.groupBy("sha1").agg(F.max("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads"
    )
    rows = rows.join(repeated, "sha1", "left").select(
        F.col("id").cast("string"), "url", "payload", F.when(F.col("first_id") != F.col("id"), F.col("first_id").cast("string")).alias("refers_to")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        out, length = None, 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "refers_to", "payload"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = member.compress(_record(*row, payload_digest(row[3]))) + member.flush()
                out.write(data)
                length += len(data)
        if out is not None:
            out.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_pydict({"path": [name], "length": [length]}, pa.schema([("path", pa.string()), ("length", pa.int64())]))

    return save(rows.mapInArrow(archive, FILES), "archives")


class _Window:
    """Bytes of a file from ``start`` on, read ahead in blocks."""

    def __init__(self, file, start: int):
        self.file, self.base, self.at, self.data = file, start, 0, b""

    @property
    def start(self) -> int:
        return self.base + self.at

    def piece(self, offset: int) -> bytes:
        """Some bytes from ``start + offset`` on; none at the end of the file."""
        if self.at + offset >= len(self.data):
            self.file.seek(self.base + len(self.data))
            self.data = self.data[self.at :] + self.file.read(READ_BYTES)
            self.base, self.at = self.base + self.at, 0
        return self.data[self.at + offset : self.at + offset + PIECE_BYTES]


def _member(window: _Window, header_only: bool) -> tuple[bytes, int] | None:
    """The record in the gzip member at the window's start and its compressed
    size, or None when these bytes don't decode to a record."""
    inflate, record, used = zlib.decompressobj(31), bytearray(), 0
    while not inflate.eof:
        piece = window.piece(used)
        if not piece:
            return None
        try:
            record += inflate.decompress(piece)
        except zlib.error:
            return None
        used += len(piece) - len(inflate.unused_data)
        if not record.startswith(VERSION[: len(record)]):
            return None
        if header_only and b"\r\n\r\n" in record:
            break
    return (bytes(record), used) if b"\r\n\r\n" in record else None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records_in_range(path: str, start: int, end: int, skip_damaged: bool = False) -> Iterator[tuple]:
    """Records of the archive whose gzip member starts in ``[start, end)``.

    Any three bytes of a compressed member can look like the gzip magic, so a
    candidate counts only when it decodes to a record header.  From the first
    true member on, each next one starts where the last one ended.  Bytes there
    that hold no readable record are an error, or with ``skip_damaged`` a
    record of type ``damaged``, after which the next candidate is looked for.
    """
    store, name = _open(path)
    with store.open_input_file(name) as file:
        window, aligned = _Window(file, start), start == 0
        while window.start < end and (piece := window.piece(0)):
            if not aligned:
                found = piece.find(MAGIC)
                if found < 0:
                    # The magic may begin in the last bytes of this piece.
                    window.at += max(1, len(piece) - len(MAGIC) + 1)
                elif found > 0:
                    window.at += found
                elif _member(window, header_only=True) is None:
                    window.at += 1
                else:
                    aligned = True
                continue
            member = _member(window, header_only=False)
            if member is None and skip_damaged:
                yield window.start, {"warc-type": DAMAGED}, b""
                window.at, aligned = window.at + 1, False
                continue
            if member is None:
                raise ValueError(f"{path}: no readable record at byte {window.start}")
            head, _, rest = member[0].partition(b"\r\n\r\n")
            yield window.start, _fields(head), rest
            window.at += member[1]


def _row(path: str, position: int, fields: dict[str, str], rest: bytes, with_payload: bool) -> tuple:
    if fields.get("warc-type") == DAMAGED:
        return (path, position, None, DAMAGED, *[None] * 5)
    block = rest[: int(fields.get("content-length", 0))]
    # Only captured HTTP messages have a header of their own before the payload.
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").partition(":")[2] if revisit else payload_digest(payload)
    size = int(_fields(http).get("content-length", 0)) if revisit else len(payload)
    return (
        path, position, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
        fields.get("warc-refers-to"), digest, size, payload if with_payload and not revisit else None,
    )


def read_warc(files: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES, skip_damaged: bool = False) -> DataFrame:
    """Every record of the archives in ``files`` (``path, length``), one row each.

    Tasks read byte ranges of ``split_bytes``, so one large archive is read by
    many.  Digest and size of a response are taken from the payload read;
    those of a revisit, whose payload is null, from its headers.  A record that
    can't be read stops the job; with ``skip_damaged`` it gives a row of type
    ``damaged`` with its position instead.
    """
    root = _qualified(files.sparkSession, "/").rstrip("/")
    path = F.when(F.col("path").startswith("/"), F.concat(F.lit(root), "path")).otherwise(F.col("path")).alias("path")
    ranges = files.where("length > 0").select(path, F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    names = [f.split(" ")[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))

        def flush(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows, size = [], 0
                for record in records_in_range(path, start, start + split_bytes, skip_damaged):
                    rows.append(_row(path, *record, with_payload))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size > 8 << 20:
                        yield flush(rows)
                        rows, size = [], 0
                if rows:
                    yield flush(rows)

    tasks = min(MAX_TASKS, max(1, ranges.count()))
    return ranges.repartition(tasks).mapInArrow(read, RECORDS)


def warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of the archives in a folder, without reading them."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


def _number(record_id: str) -> Column:
    return F.regexp_extract(record_id, "<urn:record:(.*)>", 1).cast("long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page and reads the archives back: one row per page with
    its payload's size and digest, and for a page whose content another page
    holds too, the page that it refers to."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    files = write_warc(pages, work_dir(spark, "warc"), "page_id", "url", "html")
    return read_warc(files, with_payload=False).select(
        _number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _number("refers_to").alias("refers_to")
    )
