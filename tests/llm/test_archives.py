"""Archived pages come back whole and are found by address; all pages are made up for the test."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest

from intakeflow.llm import archives as A

SCHEMA = "page_id long, url string, html string, part int"
PAGES = [
    (1, "http://www.b.example/x?q=1#top", "<p>Größe\r\n\r\nWARC/1.1</p>"), (2, "https://b.example/", "<p>same</p>"), (3, "http://a.example:8080/y", "<p>same</p>"),
    (5, None, "<p>same</p>"), (6, "http://c.example/\r\nX: y", None), (7, "http://c.example/long", "long " * 400_000), (8, "http://b.example/", ""), (None, "http://b.example", "<p>same</p>"), (2, "https://b.example/", "<p>same</p>"),
]


@pytest.fixture(scope="module", params=[0, 12])
def archive(spark, tmp_path_factory, request):
    path = str(tmp_path_factory.mktemp("archive"))
    A.write_archive(spark.createDataFrame([(*p, 0) for p in PAGES], SCHEMA), path, "2026-01-31T00:00:00Z", request.param)
    return path, request.param


def test_records_come_back(spark, archive):
    path, least = archive
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload)) for r in A.read_archive(spark, path).collect()]
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, other in PAGES if i is not None and (other or "") == (html or ""))
        again = first != page_id and len(payload) >= least
        expected.append((page_id, "revisit" if again else "response", first if again else None, base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), None if again else payload))
    assert sorted(str(r[:5]) for r in found) == sorted(str(r[:5]) for r in expected)
    assert {r[0]: r[5] or b"" for r in found if r[1] == "response"} == {r[0]: r[5] or b"" for r in expected if r[1] == "response"}


def test_files_are_plain_warc(archive):
    records = b"".join(gzip.open(name).read() for name in glob.glob(f"{archive[0]}/warc/*.warc.gz"))
    assert records.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES) and records.endswith(b"\r\n\r\n")


def test_pages_are_found_by_address(spark, archive):
    asked = spark.createDataFrame([("http://B.example:80/",), ("http://a.example:8080/y",), ("http://none.example/",), (None,), ("https://b.example/#x",)], "url string")
    found = A.read_records(A.find_captures(spark, archive[0], asked), archive[0], 2)
    assert sorted((r.page_id or 0) for r in found.collect()) == [0, 2, 2, 3, 8]


def test_keys_that_fill_many_blocks_are_found_whole(spark, tmp_path):
    rows = [(k, f"http://site{k % 3}.example/", f"page {k}", 0) for k in range(5000)]
    A.write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path), "2026-01-31T00:00:00Z")
    asked = spark.createDataFrame([("http://site1.example/",)], "url string")
    assert {r.page_id for r in A.find_captures(spark, str(tmp_path), asked).collect()} == set(range(1, 5000, 3))


def test_address_keys():
    urls = ["http://www.a.org:8080/x?y#z", "https://user@A.org", "a.org/b/c", "//", "", None, "http://[::1]/x", "http://a.org?q"]
    assert [A.address_key(u) for u in urls] == ["org,a,www:8080)/x?y", "org,a)/", "org,a)/b/c", ")//", "", "", A.address_key("http://[::1]/x"), "org,a)/?q"]


def test_no_pages(spark, tmp_path):
    A.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path), "2026-01-31T00:00:00Z")
    assert A.read_archive(spark, str(tmp_path)).count() == 0
