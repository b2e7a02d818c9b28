"""WARC archives: exact round trip of payloads, revisits, and reads of chosen records."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest

from quern.llm.warc import read_records, write_archives

LONG = "<p>één</p>\r\n\r\nWARC/1.1\r\n" * 9
# Pages made up for the test.
PAGES = [
    (4, "http://a/4", LONG, "x"), (2, "http://a/2 b\r\n", LONG, "x"), (9, None, LONG, "x"), (None, "http://a/n", LONG, "x"),
    (1, "http://a/1", "short", "x"), (3, "http://a/3", "short", None), (5, "http://a/5", None, "x"), (6, "http://a/6", "", "x"),
    (7, "http://a/7", "\r\n\r\n" + LONG, "x"), (7, "http://a/7", "\r\n\r\n" + LONG, "x"), (8, "http://a/8", "z" * 300_000, "x"),
]
SCHEMA = "page_id long, url string, html string, archive string"


def sizes_and_links(pages):
    """What each page's record must say, from a plain walk over all pages."""
    found = []
    for page, _, html, *_ in pages:
        raw = (html or "").encode()
        equal = [p for p, _, other, *_ in pages if (other or "").encode() == raw and p is not None]
        first = min(equal, default=None) if len(raw) >= 100 else None
        refers_to = first if first != page else None
        found.append((page, len(raw), hashlib.sha256(raw).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
    return sorted(found, key=str)


@pytest.fixture(params=["128m", "300"])
def split_size(spark, request):
    """Archives are indexed in one piece, or in many pieces that start anywhere."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_round_trip(spark, out_dir, split_size):
    pages = spark.createDataFrame(PAGES[:-1], SCHEMA).coalesce(1)
    index = write_archives(pages, f"{out_dir}/a")
    found = read_records(index).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found], key=str) \
        == sizes_and_links(PAGES[:-1])
    texts = {p: (h or "").encode() for p, _, h, _ in PAGES}
    for row in found:
        assert row.payload is None if row.refers_to else bytes(row.payload) == texts[row.page_id]


def test_chosen_records(spark, out_dir):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{out_dir}/a")
    found = read_records(index.where("page_id in (1, 8)")).collect()
    assert sorted((r.page_id, len(r.payload)) for r in found) == [(1, 5), (8, 300_000)]


def test_archive_is_a_sequence_of_records(spark, out_dir):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{out_dir}/a")
    found = index.toPandas().groupby("file")
    assert len(found) == sum(os.path.getsize(f) > 0 for f in glob.glob(f"{out_dir}/a/archives/part-*"))
    for file, rows in found:
        data, at = open(file.removeprefix("file:"), "rb").read(), 0
        for row in rows.sort_values("offset").itertuples():
            record = data[row.offset:row.offset + row.length]
            assert row.offset == at and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            at += row.length
        assert at == len(data)


def test_no_pages(spark, out_dir):
    index = write_archives(spark.createDataFrame([], SCHEMA), f"{out_dir}/a")
    assert read_records(index).count() == 0
