"""Web archives: WARC records in ZIP packages, written by tasks and read back by byte ranges.

A package holds one WARC file of separately compressed records and an index of
where each stands, both stored in the ZIP file as they are. A reader finds them
through the directory at the end of the file, in its 64-bit form for large
packages, and fetches records straight from where they lie; nothing is
unpacked. Files are opened by URI, so packages can lie on any store that
pyarrow knows.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import posixpath
import string
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import FREQUENT_KEYS, saved, small_side

#: Shortest payload, in bytes, that a later copy refers to instead of holding it again.
REVISIT_BYTES = 1_000
#: Records in a package, whose index a task holds in memory.
PACKAGE_RECORDS = 100_000
#: Bytes of neighbouring records fetched at once, and those read by a task.
SPAN_BYTES, TASK_BYTES = 8 << 20, 128 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PACKAGE = "path string, bytes bigint"
SPAN = "path string, start bigint, lengths array<bigint>"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


# Records

def record_bytes(record_id: str, kind: str, url: str | None, refers_to: str | None, digest: str, payload: bytes, date: str) -> bytes:
    """One WARC record of a web page; a revisit names the length of its payload but leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": url and quote(url, safe=string.punctuation),
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD if kind == "revisit" else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed_record(data: bytes) -> dict:
    """The columns of RECORD from the bytes of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    size = int(_fields(http).get("content-length", len(payload))) if kind == "revisit" else len(payload)
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind, "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": size, "payload": None if kind == "revisit" else payload,
    }


def index_line(url: str | None, date: str, offset: int, length: int, digest: str) -> str:
    """A line of the index: the address with its host reversed, the time, and where the record lies."""
    url = quote(url or "", safe=string.punctuation)
    host, _, rest = url.partition("://")[2].partition("/")
    where = {"url": url, "digest": f"sha1:{digest}", "offset": offset, "length": length, "filename": posixpath.basename(ARCHIVE)}
    return f"{','.join(reversed(host.lower().split('.')))})/{rest} {''.join(c for c in date if c.isdigit())} {json.dumps(where)}"


# Writing

def write_package(path: str, records: Iterator[tuple], date: str) -> int:
    """Write records, tuples of the arguments of record_bytes without the date, to a new package; its size in bytes."""
    files, name = FileSystem.from_uri(path)
    index, offset = [], 0
    with files.open_output_stream(name) as out:
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                for record_id, kind, url, refers_to, digest, payload in records:
                    data = gzip.compress(record_bytes(record_id, kind, url, refers_to, digest, payload, date), 6, mtime=0)
                    member.write(data)
                    index.append(index_line(url, date, offset, len(data), digest))
                    offset += len(data)
            package.writestr(INDEX, "\n".join(sorted(index)))
        return out.tell()


def write_packages(records: DataFrame, folder: str, most: int = PACKAGE_RECORDS) -> DataFrame:
    """Write WARC records into packages under folder, and return the path and size of each.

    records: record_id, record_type, url, refers_to, payload_digest and payload
    (string or binary). Every attempt of a task writes files of its own; the
    table returned names those of the attempts that count.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["record_id", "record_type", "url", "refers_to", "payload_digest"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ([value.as_py() for value in row] for batch in batches for row in zip(*batch.columns))
        for first in rows:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            size = write_package(path, chain([first], islice(rows, most - 1)), date)
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    return saved(records.select(*columns, F.col("payload").cast("binary")).mapInArrow(write, PACKAGE))


def page_records(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """The WARC record of each page: a response, or a revisit of the page of equal html with the largest page_id.

    Pages of fewer than least bytes are always responses. Null html counts as
    empty. Of rows that repeat the largest page_id all are responses; pages
    without an id get a random record id, and are responses unless a page with
    an id holds the same.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha1(html.cast("binary")).alias("payload_digest"))
    long = rows.where(F.octet_length("payload") >= least)
    groups = long.groupBy("payload_digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    groups = saved(groups)
    total = groups.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT_KEYS >= total
    # Copies of a common page find it in every task. Of the other rows only those that may have a match share a key.
    common = groups.where(often).select("payload_digest", F.col("first").alias("common"))
    rows = rows.join(F.broadcast(common), "payload_digest", "left")
    alone = F.concat("payload_digest", F.lit("-"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    rows = rows.withColumn("key", F.when(F.col("common").isNull() & (F.octet_length("payload") >= least), F.col("payload_digest")).otherwise(alone))
    rows = rows.join(small_side(groups.where(~often).select(F.col("payload_digest").alias("key"), F.col("first").alias("rare"))), "key", "left")
    first = F.when(F.octet_length("payload") >= least, F.coalesce("common", "rare"))
    again = first.isNotNull() & ~F.col("page_id").eqNullSafe(first)
    return rows.select(
        F.coalesce(F.concat(F.lit("urn:page:"), "page_id"), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), "url",
        F.when(again, F.concat(F.lit("urn:page:"), first)).alias("refers_to"), "payload_digest", "payload",
    )


# Reading

def _read_at(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of the data of each member that a ZIP file stores as it is.

    Only the directory and the members' headers are read.
    """
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = _read_at(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":  # where the 64-bit end record is
        large = _read_at(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        length, start = struct.unpack_from("<QQ", large, 40)
    directory, at, members = _read_at(file, start, length), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, size = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the fields that are all ones, in this order
                values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                plain, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + size :]
        if method == 0 and not flags & 1:
            local = struct.unpack_from("<HH", _read_at(file, header, 30), 26)
            members[name] = (header + 30 + sum(local), packed)
        at += 46 + name_size + extra_size + note_size
    return members


def record_spans(file: pa.NativeFile, most: int = SPAN_BYTES) -> Iterator[tuple[int, list[int]]]:
    """Runs of neighbouring records of a package: where each run starts, and the length of every record in it."""
    members = stored_members(file)
    archives = {posixpath.basename(name): at for name, (at, _) in members.items() if name.startswith("archive/")}
    places = []
    for name, (at, length) in members.items():
        if name.startswith("indexes/") and ".cdx" in name:
            text = _read_at(file, at, length)
            for line in (gzip.decompress(text) if name.endswith(".gz") else text).splitlines():
                if b"{" in line:
                    where = json.loads(line[line.index(b"{") :])
                    places.append((archives[where["filename"]] + int(where["offset"]), int(where["length"])))
    start, lengths = 0, []
    for at, length in sorted(places):
        if lengths and (at != start + sum(lengths) or sum(lengths) + length > most):
            yield start, lengths
            lengths = []
        start = start if lengths else at
        lengths.append(length)
    if lengths:
        yield start, lengths


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named by column path, as RECORD lists its columns.

    A revisit has no payload; its digest and length are those of the payload it
    refers to. Column bytes, the size of a package, says over how many tasks the reading is spread.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                for start, lengths in record_spans(file):
                    yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "lengths": [lengths]})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = dict(zip((c.split()[0] for c in RECORD.split(", ")), [pa.string()] * 5 + [pa.int64(), pa.binary()]))
        for span in (s for batch in batches for s in batch.to_pylist()):
            files, name = FileSystem.from_uri(span["path"])
            with files.open_input_file(name) as file:
                data = _read_at(file, span["start"], sum(span["lengths"]))
            rows, at = [], 0
            for length in span["lengths"]:
                rows.append(parsed_record(gzip.decompress(data[at : at + length])))
                at += length
            yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    total = packages.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    return packages.select("path").mapInArrow(spans, SPAN).repartition(int(tasks)).mapInArrow(records, RECORD)
