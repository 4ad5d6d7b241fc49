"""WARC archives: round trips of made-up pages, and archives damaged on purpose."""

import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamworks.llm import warc
from streamworks.llm.scratch import Scratch

PAGES = "page_id long, url string, html string, digest string, id string, payload string"


@pytest.fixture(scope="module")
def scratch(spark):
    return Scratch(spark, "warc-test")


def _archived(pages, scratch, folder, **options):
    files = warc.write_archives(warc.with_revisits(pages, scratch), f"{scratch.root}/{folder}", scratch, **options)
    return files, warc.read_archives(files)


def test_pages_come_back_and_repeated_payloads_are_revisits(spark, scratch):
    long, other = "<p>ü</p>" * 40, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9
    html = {7: long, 3: long, 9: long, 1: "short", 2: "short", 4: None, 5: "", 6: other, 8: "x" * 3_000_000, 10: other + "\r\n\r\n"}
    rows = [(i, f"http://a.example/{i} b\r\nc" if i % 2 else None, t, "", "", "") for i, t in html.items()]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    files, read = _archived(pages, scratch, "round", archive_bytes=2000)
    found = {int(r.record_id.rpartition(":")[2]): r for r in read.collect()}
    assert files.agg(F.sum("records")).first()[0] == len(found) == len(html)
    for i, text in html.items():
        payload, row = (text or "").encode(), found[i]
        assert row.payload_digest == hashlib.sha256(payload).hexdigest() and row.payload_bytes == len(payload)
        assert row.problem is None
        assert row.target_uri == (f"http://a.example/{i}%20b%0D%0Ac" if i % 2 else None)
        if i in (7, 9):
            assert (row.type, row.refers_to, row.payload) == ("revisit", "urn:record:3", None)
        else:
            assert (row.type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_rows_without_an_id_and_an_empty_table(spark, scratch):
    pages = spark.createDataFrame([(None, None, "y" * 200, "", "", "")] * 2, PAGES)
    assert [(r.record_id, r.type) for r in _archived(pages, scratch, "nameless")[1].collect()] == [
        ("urn:record:", "response")] * 2
    assert _archived(spark.createDataFrame([], PAGES), scratch, "empty")[1].count() == 0


def _members(count=6):
    return [warc._record({"id": str(i), "url": f"u{i}", "payload": f"page {i} ".encode() * 300, "first_id": None,
                          "digest": hashlib.sha256(f"page {i} ".encode() * 300).hexdigest()}, "2024-03-01T00:00:00Z")
            for i in range(count)]


def _salvaged(data):
    """Ids of the records found and ``(place, size)`` of the gaps; together they cover the file."""
    parts = list(warc.salvage(warc._Archive(pa.PythonFile(pa.BufferReader(data), "r"))))
    assert [p[0] for p in parts] + [len(data)] == [0, *(p[0] + p[1] for p in parts)]
    return ([p[2].fields["warc-record-id"].strip("<>")[-1] for p in parts if not isinstance(p[2], str)],
            [p[:2] for p in parts if isinstance(p[2], str)])


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_touches(packed):
    parts = [gzip.compress(m, mtime=0) if packed else m for m in _members()]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    whole = b"".join(parts)
    assert _salvaged(whole) == (list("012345"), [])
    middle = starts[2] + len(parts[2]) // 2
    flipped = whole[:middle] + bytes([whole[middle] ^ 1]) + whole[middle + 1:]
    assert _salvaged(flipped) == (list("01345"), [(starts[2], len(parts[2]))])
    lost = whole[:starts[1] + 20] + whole[starts[2] - 20:]  # the middle of a record is gone
    assert _salvaged(lost) == (list("02345"), [(starts[1], 40)])
    junk = b"\x1f\x8b\x08junk WARC/1. \r\n"
    assert _salvaged(whole[:starts[3]] + junk + whole[starts[3]:]) == (list("012345"), [(starts[3], len(junk))])
    assert _salvaged(whole[:-30]) == (list("01234"), [(starts[5], len(parts[5]) - 30)])
    assert _salvaged(whole[10:])[0] == list("12345")
    assert _salvaged(b"nothing") == ([], [(0, 7)])
    assert _salvaged(b"") == ([], [])


def test_gaps_longer_than_the_window_and_openings_on_its_border():
    member = gzip.compress(_members(1)[0], mtime=0)
    for length in (warc._WINDOW - 3, warc._WINDOW, warc._WINDOW + 5, 2 * warc._WINDOW + 1):
        assert _salvaged(b"." * length + member) == (["0"], [(0, length)])
        assert _salvaged(b"." * (length - 2) + b"\r\n" + _members(1)[0]) == (["0"], [(0, length)])


def test_gaps_are_rows_of_their_own(spark, tmp_path):
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(b"??" + b"".join(gzip.compress(m) for m in _members(2)))
    rows = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).orderBy("place").collect()
    assert [(r.place, r.problem, r.type) for r in rows][0] == (0, "no record header", None)
    assert [r.type for r in rows[1:]] == ["response", "response"] and rows[0].size == 2
