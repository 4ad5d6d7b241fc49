"""WARC archives: one gzip member a record, repeated payloads as revisits, and a reader that salvages.

The reader checks every record. Where a check fails it searches for the next
gzip member or version line that starts a valid record, goes on from there and
logs the bytes between as a gap, so one damaged record costs no other.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamworks.llm.batches import byte_slices
from streamworks.llm.scratch import Scratch

_VERSION, _BREAK, _END = b"WARC/1.", b"\r\n", b"\r\n\r\n"
_MEMBER = b"\x1f\x8b\x08"
#: How a valid record may begin; a version line opens a line.
_OPENING = re.compile(rb"\x1f\x8b\x08|(?<=\r\n)WARC/1\.")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http;msgtype=response"
_STEP = 1 << 13
_WINDOW = 1 << 22
_LONGEST_HEADER = 1 << 16

RECORD = pa.schema([
    ("file", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
_RECORD_DDL = ("file string, place long, size long, type string, record_id string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary, problem string")


def with_revisits(pages: DataFrame, scratch: Scratch, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", least: int = 100) -> DataFrame:
    """``(id, url, payload, digest, first_id)`` of every page; null payloads are empty.

    ``first_id`` is the smallest id that has the same payload, where that is not
    the page's own id and the payload has ``least`` bytes or more, else null. Only
    payloads that repeat are joined: one short row for each of them.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.length("payload") >= least).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(scratch.save(firsts), "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("first_id") < F.col("id"), F.col("first_id")).alias("first_id"))


def write_archives(records: DataFrame, folder: str, scratch: Scratch, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write the rows of :func:`with_revisits` to ``folder``; returns ``(path, records)`` of each archive.

    A task begins a new archive after ``archive_bytes``. Each attempt of a task
    writes files of its own, and only those of the attempts that counted are
    listed, so a lost executor leaves no record out and none twice. Record ids
    are URIs ending in the row's id; a row without an id has one ending in ``:``.
    """
    captured = f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        name = out = None
        held = count = 0
        for batch in batches:
            for part in byte_slices(batch, "payload"):
                for row in part.to_pylist():
                    if out is None:
                        name, held, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.compress(_record(row, captured), 6, mtime=0)
                    out.write(member)
                    held, count = held + len(member), count + 1
                    if held >= archive_bytes:
                        out.close()
                        out = None
                        yield _listing(f"{folder}/{name}", count)
        if out is not None:
            out.close()
            yield _listing(f"{folder}/{name}", count)

    named = records.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("first_id").cast("string"))
    return scratch.save(named.mapInArrow(write, "path string, records long"))


def _listing(path: str, count: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"path": path, "records": count}])


def _file_system(path: str):
    """The file system of a folder or file that Spark names, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", path).replace("s3a://", "s3://", 1))


def _record(row: dict[str, Any], captured: str) -> bytes:
    """A response with its payload, or a revisit with the header alone."""
    revisit = row["first_id"] is not None
    answer = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
              f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
    block = answer if revisit else answer + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{row['id'] or ''}>",
        "WARC-Date": captured,
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", row["url"]),
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:record:{row['first_id']}>" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": _HTTP,
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"".join((b"WARC/1.1\r\n", header.encode(), _BREAK, block, _END))


class Damaged(Exception):
    """A record that fails a check."""


class _Archive:
    """Random access to a file through a window of a few megabytes."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._window = 0, b""

    def read(self, at: int, count: int) -> bytes:
        """``count`` bytes from ``at`` on, fewer at the end of the file."""
        if not self._start <= at <= at + count <= self._start + len(self._window):
            self._file.seek(min(at, self.size))
            self._start, self._window = at, self._file.read(max(count, _WINDOW))
        return self._window[at - self._start:at - self._start + count]


class Found(NamedTuple):
    """A record's header fields, names in lower case, its block and the bytes it takes in the archive."""

    fields: dict[str, str]
    block: bytes
    size: int


def _header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Fields, their end and the block's length of a record that starts with ``data``."""
    end = data.find(_END, 0, _LONGEST_HEADER)
    if not data.startswith(_VERSION) or end < 0:
        raise Damaged("no record header")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    return fields, end + len(_END), int(fields["content-length"])


def _record_at(archive: _Archive, at: int) -> Found:
    """The checked record that starts at ``at``, in a gzip member of its own or as it is."""
    start = archive.read(at, len(_VERSION))
    if start.startswith(_MEMBER):
        data, size = _member_at(archive, at)
        fields, opens, length = _header(data)
        closing = data[opens + length:]
    else:
        fields, opens, length = _header(archive.read(at, _LONGEST_HEADER) if start == _VERSION else start)
        size = opens + length + len(_END)
        if at + size > archive.size:
            raise Damaged("cut off")
        data = archive.read(at, size)
        closing = data[opens + length:]
    if closing != _END:
        raise Damaged("wrong content length")
    found = Found(fields, data[opens:opens + length], size)
    _check_digest(found)
    return found


def _member_at(archive: _Archive, at: int) -> tuple[bytes, int]:
    """The content of a gzip member and its size in the archive."""
    unpack, out, place = zlib.decompressobj(31), [], at
    while not unpack.eof:
        data = archive.read(place, _STEP)
        if not data:
            raise Damaged("cut off")
        try:
            out.append(unpack.decompress(data))
        except zlib.error as error:
            raise Damaged("damaged gzip member") from error
        if place == at and not out[0].startswith(_VERSION[:len(out[0])]):
            raise Damaged("no record header")
        place += len(data)
    return b"".join(out), place - len(unpack.unused_data) - at


def _payload(found: Found) -> bytes:
    """The block without its HTTP header."""
    if not found.fields.get("content-type", "").startswith("application/http"):
        return found.block
    return found.block.partition(_END)[2]


def _check_digest(found: Found) -> None:
    algorithm, _, stated = found.fields.get("warc-payload-digest", "").partition(":")
    if found.fields.get("warc-type") == "revisit" or algorithm.lower() not in ("sha1", "sha256"):
        return
    digest = hashlib.new(algorithm.lower(), _payload(found)).digest()
    if stated.lower() != digest.hex() and stated.upper() != base64.b32encode(digest).decode():
        raise Damaged("wrong payload digest")


def salvage(archive: _Archive) -> Iterator[tuple[int, int, Found | str]]:
    """``(place, size, record)`` of every valid record and ``(place, size, problem)`` of the gaps between them."""
    at, gap, problem = 0, None, ""
    while at < archive.size:
        try:
            found = _record_at(archive, at)
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            at = _next_opening(archive, at + 1)
            continue
        if gap is not None:
            yield gap, at - gap, problem
            gap = None
        yield at, found.size, found
        at += found.size
    if gap is not None:
        yield gap, archive.size - gap, problem


def _next_opening(archive: _Archive, at: int) -> int:
    """Where a record may begin next, from ``at`` on; the file's size if nowhere."""
    behind, longest = 2, len(_VERSION)  # a version line is known by the two bytes before it
    at = max(at - behind, 0)
    while at < archive.size:
        data = archive.read(at, _WINDOW)
        match = _OPENING.search(data, behind)
        if match:
            return at + match.start()
        if at + len(data) >= archive.size:
            break
        at += len(data) - behind - longest
    return archive.size


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives in ``files.path``, plain or gzipped by record.

    Each archive is streamed through one task. A record has its place and size
    in the archive, type, ids, digest (SHA-256 in lower-case hexadecimal digits
    as computed, for a revisit as stated), the full payload's length and, with
    ``payloads``, the payload. A gap has its place, size and ``problem``, which is
    null for records.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = _file_system(path)
                with system.open_input_file(place) as file:
                    yield from _batches(_row(path, payloads, *part) for part in salvage(_Archive(file)))

    count = files.count()
    return files.select("path").repartition(max(count, 1)).mapInArrow(read, _RECORD_DDL)


def _row(path: str, payloads: bool, place: int, size: int, found: Found | str) -> dict[str, Any]:
    row: dict[str, Any] = {"file": path, "place": place, "size": size}
    if isinstance(found, str):
        return row | {"problem": found}
    fields, payload = found.fields, _payload(found)
    row |= {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if row["type"] == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", found.block)
        return row | {"payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                      "payload_bytes": int(length[1]) if length else None}
    return row | {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload),
                  "payload": payload if payloads else None}


def _batches(rows: Iterable[dict[str, Any]], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("payload") or b"")
        if size > limit:
            yield pa.RecordBatch.from_pylist(held, RECORD)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, RECORD)
