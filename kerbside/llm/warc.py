"""WARC archives of web pages: a writer that stores each payload once, and a reader that salvages damaged files.

The reader checks every record (compression, header, lengths, digest).  Where a check
fails it searches for the next place at which a whole record can be read again - a gzip
member, or a version line in an uncompressed file - and reports the bytes between as a
quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import stored
from kerbside.session import scratch_path

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/[01]\.\d+\r\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: int | None, url: str | None, payload: bytes, revisits: int | None, at: str, digest: str) -> bytes:
    """One record as a gzip member: the page's HTTP response, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    header = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page is None else page}>",
        "WARC-Date": at,
        "WARC-Target-URI": re.sub(r"\s", "", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if revisits is None else f"<{PAGE}{revisits}>",
        "WARC-Profile": None if revisits is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    pack = zlib.compressobj(wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) to gzipped archives in ``folder``; return their paths.

    Of the pages with the same payload of at least ``least_bytes`` bytes, the one with
    the smallest id is stored as a response and the others as revisits of it.  A null
    html is an empty payload; repeated rows are stored as often as they come.  Each
    task writes a file of its own for each attempt, and only the files of attempts that
    succeeded are returned.  ``folder`` must be shared by all executors.
    """
    html = F.coalesce(pages["html"], F.lit(""))
    digest = F.sha1(html).alias("digest")
    firsts = pages.select("page_id", digest, F.octet_length(html).alias("bytes")).where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    again = (
        pages.select("page_id", digest)
        .join(firsts.where("copies > 1"), "digest")
        .where("page_id > first")
        .select("page_id", "digest", "first")
        .distinct()
    )
    rows = pages.select("page_id", "url", html.alias("html"), digest).join(again, ["page_id", "digest"], "left")
    at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path, count = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz", 0
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in batch.select(["page_id", "url", "html", "first"]).to_pylist():
                    payload = row["html"].encode()
                    out.write(record_bytes(row["page_id"], row["url"], payload, row["first"], at, payload_digest(payload)))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


@dataclass
class Found:
    """A record, or with ``gap`` the reason why these bytes were passed over."""

    offset: int
    length: int
    header: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    gap: str | None = None

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if self.block.startswith(b"HTTP/") else self.block


class _Window:
    """Reads of any place in a file, through one buffered block."""

    def __init__(self, source: BinaryIO, size: int, block: int = 1 << 20) -> None:
        self.source, self.size, self.block, self.start, self.data = source, size, block, 0, b""

    def read(self, at: int, most: int) -> bytes:
        if not (self.start <= at and at + most <= self.start + len(self.data)):
            self.source.seek(at)
            self.start, self.data = at, self.source.read(max(most, self.block))
        return self.data[at - self.start : at - self.start + most]


class Damaged(ValueError):
    pass


def _member(window: _Window, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and its length in the file."""
    unpack, out, fed = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        piece = window.read(at + fed, 1 << 16)
        if not piece:
            raise Damaged("truncated member")
        try:
            out.append(unpack.decompress(piece))
        except zlib.error as error:
            raise Damaged("broken member") from error
        if not VERSION.match(out[0][:10]) and len(out[0]) >= 10:
            raise Damaged("no version line")
        fed += len(piece)
    return b"".join(out), fed - len(unpack.unused_data)


def _parsed(text: bytes) -> tuple[dict[str, str], int, int]:
    """Header of the record that ``text`` starts with, and the start and length of its block."""
    line = VERSION.match(text)
    end = text.find(b"\r\n\r\n")
    if not line or end < 0:
        raise Damaged("no version line" if not line else "broken header")
    header = {}
    for entry in text[line.end() : end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = entry.partition(":")
        if not colon:
            raise Damaged("broken header")
        header[name.strip().lower()] = value.strip()
    if not header.get("content-length", "").isdigit():
        raise Damaged("no length")
    return header, end + 4, int(header["content-length"])


def _record(window: _Window, at: int) -> Found:
    """The record at ``at``, with all checks passed."""
    if window.read(at, 3) == MEMBER:
        text, length = _member(window, at)
        header, start, size = _parsed(text)
        if len(text) != start + size + 4:
            raise Damaged("wrong length")
    else:
        head = window.read(at, 1 << 16)
        header, start, size = _parsed(head)
        length = start + size + 4
        if at + length > window.size:  # not to be read, whatever a damaged header says
            raise Damaged("wrong length")
        text = window.read(at, length)
    if text[start + size :] != b"\r\n\r\n":
        raise Damaged("wrong length")
    found = Found(at, length, header, text[start : start + size])
    digest = header.get("warc-payload-digest", "")
    if header.get("warc-type") != "revisit" and digest.startswith("sha1:") and digest[5:] != payload_digest(found.payload):
        raise Damaged("wrong digest")
    return found


def _next_start(window: _Window, at: int, size: int) -> int:
    """The next place from ``at`` on where a member or a version line may begin, or the end."""
    while at < size:
        data = window.read(at, 1 << 16)
        places = [data.find(MEMBER), *(m.start() for m in [VERSION.search(data)] if m)]
        if places := [p for p in places if p >= 0]:
            return at + min(places)
        at += max(1, len(data) - 9)  # either mark may begin in one read and end in the next
    return size


def salvage(source: BinaryIO, size: int) -> Iterator[Found]:
    """All readable records of an archive in order, and a gap for each run of bytes between that holds none."""
    window, at, lost, why = _Window(source, size), 0, None, ""
    while at < size:
        try:
            found = _record(window, at)
        except Damaged as error:
            if lost is None:
                lost, why = at, str(error)
            at = _next_start(window, at + 1, size)
            continue
        if lost is not None:
            yield Found(lost, at - lost, gap=why)
            lost = None
        yield found
        at += found.length
    if lost is not None:
        yield Found(lost, size - lost, gap=why)


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the archives named in ``path``, one row each.

    Records have their type, ids, URL, the length and digest of the full payload (that
    of a revisit is told by its header) and, if asked for, the payload.  Gaps have
    ``gap``, the reason, and their place alone.  An empty archive gives no row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for found in salvage(source, source.size()):
                        rows.append(row_of(path, found))
                        held += len(found.block) + 500
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    def row_of(path: str, found: Found) -> dict:
        row = {"path": path, "offset": found.offset, "length": found.length, "gap": found.gap}
        if found.gap is not None:
            return row
        header = found.header
        again = header.get("warc-type") == "revisit"
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", found.block) if again else None
        return row | {
            "record_type": header.get("warc-type"),
            "record_id": header.get("warc-record-id", "").strip("<>"),
            "refers_to": header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None,
            "url": header.get("warc-target-uri"),
            "payload_bytes": (int(told[1]) if told else None) if again else len(found.payload),
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") if again else payload_digest(found.payload),
            "payload": found.payload if with_payload and not again else None,
        }

    texts = ["path", "gap", "record_type", "record_id", "refers_to", "url", "payload_digest"]
    numbers = ["offset", "length", "payload_bytes"]
    kinds = pa.schema([*[(n, pa.string()) for n in texts], *[(n, pa.int64()) for n in numbers], ("payload", pa.binary())])
    schema = ", ".join([*[f"{n} string" for n in texts], *[f"{n} long" for n in numbers], "payload binary"])
    return paths.select("path").repartition(max(1, paths.count()), "path").mapInArrow(read, schema)


def archive_catalogue(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and list them as the archives tell when read back."""
    archives = write_archives(pages, scratch_path(pages.sparkSession, "warc"))
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return (
        read_archives(archives, with_payload=False)
        .where("gap is null")
        .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )
