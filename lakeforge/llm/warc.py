"""Web pages as WARC archives, and reading archives in parallel without an index.

Writing: a page is a response record whose payload is its HTML.  Of pages with equal
payloads only the one with the largest page_id holds it; the others are revisit records that refer to it.

Reading: a file is cut into ranges, and each range's task looks for the mark that opens a record.  The
mark may also stand inside a payload, so every candidate only claims a successor: the offset
after the length its header names.  Pointer jumping from the start of the file, first inside the ranges, then
over them, keeps the candidates that the chain of real records reaches.  A second
pass reads the records from the first real one of each range.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.tables import written
from lakeforge.session import fresh_path

MARK = b"WARC/1.0\r\n"
FILE_BYTES = 1 << 28
RANGE_BYTES = 1 << 23
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, date: str, payload: bytes, first: int | None) -> bytes:
    """One record; ``first`` is the page that a revisit refers to.  HTTP headers keep the payload's full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    head = [f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%-._~' + chr(39))}")
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return MARK + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` under ``folder`` and returns the list ``(name, size)`` of its archives.

    Payloads under ``least_bytes`` are never revisits.  A null html is an empty payload.  Only
    files of tasks that succeeded are listed.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, size = None, "", 0
        for batch in batches:
            for page_id, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first"))):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc", 0
                    out = store.open_output_stream(f"{root}/{name}", buffer_size=1 << 20)
                data = record(page_id.as_py(), url.as_py(), date, html.as_py(), first.as_py())
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})

    html = F.coalesce(F.col("html"), F.lit(""))
    shared = written(
        pages.where(F.octet_length(html) >= least_bytes).groupBy(F.sha1(html).alias("payload"))
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("pages")).where("pages > 1")
        .select("payload", "largest"), "shared-payloads")
    revisit = F.when((F.octet_length("html") >= least_bytes) & ~F.col("largest").eqNullSafe(F.col("page_id")), F.col("largest"))
    rows = (pages.select("page_id", "url", html.alias("html")).join(shared, F.sha1("html") == F.col("payload"), "left")
            .select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("binary").alias("html"),
                    revisit.cast("long").alias("first")))
    return written(rows.mapInArrow(run, "name string, size long"), "archive-list")


def _header(file: io.BufferedReader, offset: int) -> tuple[dict[bytes, bytes], int] | None:
    """The header fields of the record at an offset and where its block begins; None if there is no whole header."""
    file.seek(offset + len(MARK))
    fields = {}
    while (line := file.readline()) not in (b"\r\n", b""):
        name, colon, value = line.partition(b":")
        if not colon or not line.endswith(b"\r\n"):
            return None
        fields[name.lower()] = value.strip()
    return (fields, file.tell()) if line and fields.get(b"content-length", b"").isdigit() else None


def _open(store: fs.FileSystem, path: str) -> io.BufferedReader:
    return io.BufferedReader(store.open_input_file(path), 1 << 20)


def _candidates(folder: str):
    """Per candidate of a range: its offset and where its chain leaves the range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, end in zip(*(batch.column(c).to_pylist() for c in ("name", "start", "end"))):
                with _open(store, f"{root}/{name}") as file:
                    file.seek(start)
                    marks = [start + m.start() for m in re.finditer(re.escape(MARK), file.read(end - start + len(MARK) - 1))]
                    found = [(at, header) for at in marks if (header := _header(file, at))]
                offsets = np.array([at for at, _ in found], dtype=np.int64)
                jump = np.array([at + int(h[b"content-length"]) + 4 for _, (h, at) in found], dtype=np.int64)
                while True:  # each round doubles the stretch that a candidate has jumped
                    place = np.minimum(np.searchsorted(offsets, jump), max(0, len(offsets) - 1))
                    inside = offsets[place] == jump if len(offsets) else np.zeros(0, dtype=bool)
                    if not inside.any():
                        break
                    jump = np.where(inside, jump[place], jump)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(offsets), pa.array(jump)],
                                                 ["name", "offset", "next"])

    return run


def record_starts(archives: DataFrame, folder: str) -> DataFrame:
    """``(name, offset, end)``: the first real record of each range of each archive, and the range's end."""
    ranges = (archives.where("size > 0")
              .select("name", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(RANGE_BYTES))).alias("start"))
              .select("name", "start", F.least(F.col("start") + RANGE_BYTES, "size").alias("end")))
    jumps = written(_spread(ranges).mapInArrow(_candidates(folder), "name string, offset long, next long"), "record-candidates")
    reached = jumps.where("offset = 0").select("name", "offset")
    known = 0
    while True:
        ahead = reached.join(jumps, ["name", "offset"]).select("name", F.col("next").alias("offset"))
        reached = written(reached.unionByName(ahead.join(jumps, ["name", "offset"], "left_semi")).distinct(), "record-starts")
        if (count := reached.count()) == known:
            break
        known = count
        further = jumps.select("name", F.col("offset").alias("next"), F.col("next").alias("further"))
        jumps = written(jumps.join(further, ["name", "next"], "left")
                        .select("name", "offset", F.coalesce("further", "next").alias("next")), "record-jumps")
    end = (F.floor(F.col("offset") / RANGE_BYTES) + 1) * RANGE_BYTES
    return reached.select("name", "offset", end.cast("long").alias("end"))


def _spread(rows: DataFrame) -> DataFrame:
    """A few rows of much work each, dealt one to a task."""
    rows = written(rows, "archive-ranges")
    return rows.repartition(max(1, rows.count()))


def _records(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        number = re.compile(rb"<urn:page:(-?\d+)>")
        for batch in batches:
            for name, at, end in zip(*(batch.column(c).to_pylist() for c in ("name", "offset", "end"))):
                rows = []
                with _open(store, f"{root}/{name}") as file:
                    while at < end and (header := _header(file, at)):
                        fields, begin = header
                        block = file.read(int(fields[b"content-length"]))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields[b"warc-type"].decode()
                        own, first = (number.match(fields.get(f, b"")) for f in (b"warc-record-id", b"warc-refers-to"))
                        revisit = kind == "revisit"
                        rows.append((own and int(own[1]),
                                     int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
                                     fields[b"warc-payload-digest"].decode()[5:] if revisit else digest(payload),
                                     kind, first and int(first[1])))
                        at = begin + len(block) + 4
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                                                 [c.split()[0] for c in RECORD.split(", ")])

    return run


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives.  Lengths and digests of responses come from the payload itself."""
    return _spread(record_starts(archives, folder)).mapInArrow(_records(folder), RECORD)


def archived_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` to archives in the session's shared folder and returns the records read back from them."""
    folder = fresh_path(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, date, least_bytes), folder)
