"""Web archives: writing pages as gzipped WARC records and reading the archives back in parallel.

Every record is its own gzip member, so an archive can be entered at any record. A reading task is
given a byte range. It looks for the gzip magic inside the range, decompresses the start of each
candidate to see whether a WARC header follows, and reads every record that starts in its range, even
where that record ends beyond it. Each record thus belongs to exactly one task.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import CHUNK_BYTES, written
from airledger.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: Bytes of an archive that one reading task is given.
RANGE_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_FILES = "path string, bytes long"
RECORDS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record_name(page_id: int) -> str:
    """The record's WARC id, which a revisit of its payload can name without seeing it."""
    return f"<urn:page:{page_id}>"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, uncompressed. A revisit keeps the response's headers and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + "".join(url.split()),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_name(refers_to)}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Writes one archive per task under ``folder``; returns each archive's ``path`` and ``bytes``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to`` (the page whose record holds
    the same payload; null for a response). A repeated task writes a new file; only the file of the
    attempt that counts is named in the result.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        size = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    payload = (html.as_py() or "").encode()
                    record = _record(page_id.as_py(), url.as_py() or "", payload, refers_to.as_py(), date)
                    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                    size += out.write(packer.compress(record)) + out.write(packer.flush())
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, _FILES)


def _member(archive: pa.NativeFile, start: int, held: bytes) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``start``, and where it ends; None if none does.

    ``held`` is what was already read from there. A candidate is given up as soon as its first
    decompressed bytes are no WARC header.
    """
    unpack, parts, size, read = zlib.decompressobj(31), [], 0, start
    chunk = held
    while True:
        if not chunk:
            archive.seek(read)
            chunk = archive.read(_READ_BYTES)
            if not chunk:
                return None
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error:
            return None
        read += len(chunk)
        size += len(parts[-1])
        if len(parts) > 1 and len(parts[0]) < len(VERSION):
            parts = [b"".join(parts)]
        if len(parts[0]) >= len(VERSION) and not parts[0].startswith(VERSION):
            return None
        if unpack.eof:
            record = b"".join(parts)
            return (record, read - len(unpack.unused_data)) if record.startswith(VERSION) else None
        chunk = b""


def records_in_range(archive: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that start at a byte from ``start`` up to, not including, ``end``."""
    at, buffer, base = start, b"", start
    while at < end:
        if at - base >= len(buffer) - len(MAGIC):
            archive.seek(at)
            base, buffer = at, archive.read(min(_READ_BYTES, end - at + len(MAGIC) - 1))
            if len(buffer) < len(MAGIC):
                return
        found = buffer.find(MAGIC, at - base)
        if found < 0:
            at = max(at + 1, base + len(buffer) - len(MAGIC) + 1)
            continue
        at = base + found
        if at >= end:
            return
        if member := _member(archive, at, buffer[found:]):
            yield member[0]
            at = member[1]
        else:
            at += 1


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's WARC headers, by lower-case name, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in lines}
    return headers, rest[: int(headers["content-length"])]


def _row(record: bytes) -> tuple:
    headers, block = parse_record(record)
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    kind = headers.get("warc-type", "")
    revisit = kind == "revisit"
    return (
        headers["warc-record-id"],
        kind,
        headers.get("warc-refers-to"),
        headers.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        int(lengths[0]) if revisit and lengths else len(payload),
        None if revisit else payload,
    )


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives, read by as many tasks as their bytes need.

    ``files`` has ``path`` and ``bytes``. Returns ``record_id``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` of the full payload (of a response: as read; of a
    revisit: as its headers say) and ``payload`` (null for a revisit).
    """
    starts = F.explode(F.expr(f"sequence(0L, bytes - 1, {int(range_bytes)}L)"))
    ranges = files.where("bytes > 0").select("path", "bytes", starts.alias("start"))
    # The rows are tiny and their work is not: a stated number of partitions keeps them apart.
    ranges = ranges.repartition(max(1, ranges.count()))
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _open(path)
                rows, held = [], 0
                with store.open_input_file(name) as archive:
                    for record in records_in_range(archive, start, min(size, start + range_bytes)):
                        rows.append(_row(record))
                        held += len(record)
                        if held > CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return ranges.mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None, revisit_bytes: int = 0) -> DataFrame:
    """Writes every page as a WARC record and returns the archives' ``path`` and ``bytes``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest id is
    written in full and the others revisit it. A null html is an empty payload. Rows that repeat an
    id are written in full each.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    repeats = (F.col("page_id") != F.col("first_id")) & (F.octet_length("html") >= revisit_bytes)
    roles = rows.join(first, "sha1").withColumn("refers_to", F.when(repeats, F.col("first_id")))
    return written(write_archives(roles, folder), "warc-files")


def archived_pages(files: DataFrame) -> DataFrame:
    """One row per archived page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``."""
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:([0-9-]+)>$', 1) AS long)")
    return read_archives(files).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
