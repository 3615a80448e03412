"""Web pages written to WARC archives, and a reader that splits archives into byte ranges.

Every record is a gzip member of its own, so a reader can start at any member.
A task looks for the gzip signature in its range, takes a place for a record
only if a WARC header unpacks there, and owns the records that start in its
range, wherever they end. Pages with equal content are stored once; the others
refer to that record.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_table, saved
from pitlane.session import new_work_dir

# Shorter payloads are stored each time.
MIN_SHARED_BYTES = 100
SPLIT_BYTES = 8 << 20
SIGNATURE = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1"
URI_CHARACTERS = "%:/?#[]@!$&'()*+,;=~"
_STEP = 1 << 16

RECORDS = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
    " refers_to long, payload binary"
)


def record_member(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None
) -> bytes:
    """A response record, or a revisit of page ``refers_to`` without the payload, as a gzip member."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    body = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe=URI_CHARACTERS)
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
    return gzip.compress(VERSION + b"\r\n" + head + b"\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        # Each attempt has a file of its own; only those of successful ones are listed.
        uri = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        size, out = 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    system, path = fs.FileSystem.from_uri(uri)
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(path, compression=None)
                size += out.write(record_member(*row))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri], "size": [size]})

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_shared_bytes: int = MIN_SHARED_BYTES,
) -> DataFrame:
    """Writes one record per row of ``pages`` to archives in ``folder`` and lists these (archive, size).

    Of equal payloads of at least ``min_shared_bytes`` the one with the smallest
    id is stored, and the others revisit it. A null payload is empty. Repeated
    rows of the stored page are stored each time, as are pages without an id.
    A payload of any length is one record.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    shared = (
        rows.where((F.octet_length("payload") >= min_shared_bytes) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("stored"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    refers_to = F.when(F.col("stored") != F.col("id"), F.col("stored"))
    records = rows.join(shared, "digest", "left").select("id", "url", "payload", "digest", refers_to)
    return saved(records.mapInArrow(_write(folder), "archive string, size long"), "archive-list")


class Member:
    """A gzip member at ``start`` of ``data``, a piece of ``file`` that begins at ``offset``."""

    def __init__(self, file: pa.NativeFile, data: memoryview, offset: int, start: int):
        self.file, self.data, self.offset, self.at = file, data, offset, start
        self.unpacker = zlib.decompressobj(31)
        self.end = start

    def _next(self) -> bytes:
        """More packed bytes, from the file once the piece is used up."""
        piece = self.data[self.at:self.at + _STEP] or self.file.read_at(_STEP, self.offset + self.at)
        self.at += len(piece)
        return piece

    def read(self) -> bytes | None:
        """The unpacked record; None if no whole WARC record begins here."""
        record, genuine = bytearray(), False
        try:
            while not self.unpacker.eof:
                piece = self._next()
                if not piece:
                    return None
                record += self.unpacker.decompress(piece)
                if not genuine and len(record) >= len(VERSION):
                    genuine = record.startswith(VERSION)
                    if not genuine:
                        return None
        except zlib.error:
            return None
        self.end = self.at - len(self.unpacker.unused_data)
        return bytes(record) if genuine else None


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive that start in the byte range."""
    data = memoryview(file.read_at(end - start + len(SIGNATURE) - 1, start))
    whole = data.obj if isinstance(data.obj, bytes) else bytes(data)
    at = whole.find(SIGNATURE)
    while 0 <= at < end - start:
        member = Member(file, data, start, at)
        record = member.read()
        if record is not None:
            yield record
        at = whole.find(SIGNATURE, at + 1 if record is None else member.end)


def parse_record(record: bytes) -> dict:
    """A record as a row of ``RECORDS``; the payload of a revisit is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(headers["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    stored = headers["WARC-Type"] == "response"
    page, refers_to = (
        name[len("<urn:page:"):-1] for name in (headers["WARC-Record-ID"], headers.get("WARC-Refers-To", ""))
    )
    return {
        "page_id": int(page) if page else None,
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        # The HTTP headers of a revisit still give the full length.
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored
        else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": int(refers_to) if refers_to else None,
        "payload": payload if stored else None,
    }


_RECORDS_ARROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ("payload", pa.binary()),
])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            system, path = fs.FileSystem.from_uri(split["archive"])
            with system.open_input_file(path) as file:
                rows = []
                for record in records_in(file, split["start"], split["end"]):
                    rows.append(parse_record(record))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives listed as (archive, size), read in ranges of ``split_bytes``."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.where("size > 0").select("archive", "size", starts.alias("start"))
    end = F.least(F.col("start") + split_bytes, F.col("size"))
    ranges = splits.select("archive", "start", end.alias("end"))
    # Rows that name ranges are tiny: without a number, Spark would put them all into one task.
    tasks = archives.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1
    return ranges.repartition(int(tasks)).mapInArrow(_read, RECORDS)


def web_archive_job(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all pages to archives in ``folder`` (by default a new one) and reads them back."""
    folder = folder or new_work_dir(spark, "web-archives")
    archives = write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
