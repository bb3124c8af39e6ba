"""Web archives: what is written comes back, by a reader that is also tried on packages of other writers."""

import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from logpulse.llm import archives

SCHEMA = "page_id bigint, url string, html string, digest string, payload int, key string, n int, path string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", 1, "k", 2, "p") for i, u, h in rows], SCHEMA)


def test_pages_come_back_from_their_packages(spark, tmp_path):
    long, shared = "<p>é漢🙂</p>\r\n\r\n" * 90, "b" * 1_000
    rows = [(1, "http://a.org/x?y=1", long), (2, "http://a.org/ü z", shared), (3, None, shared), (9, "no address", shared), (4, "http://b.org", "short"),
            (5, "http://b.org/2", "short"), (6, "http://c.org\r\nX: y", None), (7, "", ""), (8, "u", "c" * 999), (10, "u", "c" * 999), (None, "u", shared), (None, "u", "d" * 2_000)]
    rows += [(100 + i, f"http://many.org/{i}", "e" * 1_500) for i in range(300)] + [(500, "u", "f" * 1_200)] * 2
    packages = archives.write_packages(archives.page_records(pages(spark, rows).repartition(3)), str(tmp_path / "new" / "folder"), most=50)
    assert packages.count() > 3
    found = archives.read_packages(packages).collect()
    assert len(found) == len(rows)
    largest = {shared: 9, "e" * 1_500: 399}
    by_id = {r.record_id: r for r in found}
    for page_id, url, html in rows:
        data, first = (html or "").encode(), largest.get(html)
        if page_id is None:
            continue
        r = by_id[f"urn:page:{page_id}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if first in (None, page_id):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{first}", None)
    assert by_id["urn:page:1"].url == "http://a.org/x?y=1" and by_id["urn:page:3"].url is None
    without = sorted((r.record_type, r.refers_to) for r in found if r.record_id.startswith("urn:uuid:"))
    assert [x[0] for x in without] == ["response", "revisit"] and without[1][1] == "urn:page:9"


def test_rare_copies_are_found_by_a_shuffled_join_too(spark, monkeypatch):
    monkeypatch.setattr(archives, "FREQUENT_KEYS", 2)
    monkeypatch.setattr(archives, "small_side", lambda df: df)
    rows = [(i, "u", f"{i % 40:04}" * 300) for i in range(120)] + [(200 + i, "u", "z" * 1_000) for i in range(200)]
    kinds = {int(r.record_id[9:]): r.refers_to for r in archives.page_records(pages(spark, rows)).collect()}
    assert kinds == {i: None if i in (399, *range(80, 120)) else f"urn:page:{399 if i >= 200 else 80 + i % 40}" for i in range(400) if i < 120 or i >= 200}


def test_an_empty_table_has_no_records(spark, tmp_path):
    packages = archives.write_packages(archives.page_records(pages(spark, []).where("false")), str(tmp_path))
    assert packages.count() == 0 and archives.read_packages(packages).collect() == []


def test_members_are_found_in_any_stored_form():
    def opened(package: io.BytesIO) -> pa.NativeFile:
        return pa.BufferReader(package.getvalue())

    class Unseekable(io.BytesIO):
        def seekable(self):
            return False

        def seek(self, *args):
            raise io.UnsupportedOperation

    for kind in (io.BytesIO, Unseekable):
        package = kind()
        with zipfile.ZipFile(package, "w") as z:
            with z.open("archive/ä.warc", "w", force_zip64=True) as member:
                member.write(b"first")
            z.writestr("packed", b"x" * 999, zipfile.ZIP_DEFLATED)
            z.writestr("indexes/i", b"second")
            z.comment = b"a remark at the end"
        file = opened(package)
        found = {name: archives._read_at(file, *at) for name, at in archives.stored_members(file).items()}
        assert found == {"archive/ä.warc": b"first", "indexes/i": b"second"}


def test_large_packages_are_read_through_their_64_bit_directory(monkeypatch):
    """With lower limits the writer stores sizes and places as it does beyond 4 GB and 65,535 members."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as z:
        for i in range(4):
            with z.open(f"archive/{i}", "w", force_zip64=True) as member:
                member.write(bytes([65 + i]) * (10 + 20 * i))
    file = pa.BufferReader(package.getvalue())
    assert b"PK\6\7" in package.getvalue()
    found = {name: archives._read_at(file, *at) for name, at in archives.stored_members(file).items()}
    assert found == {f"archive/{i}": bytes([65 + i]) * (10 + 20 * i) for i in range(4)}


def test_compressed_indexes_and_gaps_between_records():
    # A made-up package whose index lists records out of order and leaves one out.
    parts = [gzip.compress(str(i).encode()) for i in range(5)]
    starts = [sum(map(len, parts[:i])) for i in range(5)]
    lines = [f'k 2024 {{"offset": "{starts[i]}", "length": "{len(parts[i])}", "filename": "data.warc.gz"}}' for i in (4, 0, 1, 3)]
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as z:
        z.writestr("archive/data.warc.gz", b"".join(parts))
        z.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(["!meta", *lines]).encode()))
    file = pa.BufferReader(package.getvalue())
    spans = list(archives.record_spans(file))
    assert [len(lengths) for _, lengths in spans] == [2, 2]
    assert [gzip.decompress(archives._read_at(file, at, lengths[0])) for at, lengths in spans] == [b"0", b"3"]
    assert len(list(archives.record_spans(file, most=1))) == 4
