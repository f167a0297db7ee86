from __future__ import annotations

import base64
import hashlib

import zstandard
from pyspark.sql import functions as F

from epiweek.llm import web_archives as wa


def test_pages_survive_the_archive(spark, monkeypatch):
    pages = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, None), (4, "http://a b\r\n/", ""),
             (5, "http://c/", "é\r\n\r\nWARC/1.1\r\n" * 5000), (6, "http://c/", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    rows = {r.page_id: r for r in wa.read_archives(wa.archive_pages(df)).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert wa.read_archives(wa.archive_pages(df.limit(0))).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    pages = [(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (3, "c", "y"), (3, "c", "y"), (None, "d", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = sorted((r.page_id, r.record_type, r.refers_to) for r in wa.read_archives(wa.archive_pages(df)).collect())
    assert rows == [(1, "revisit", 2), (1, "revisit", 2), (2, "response", None), (3, "response", None), (3, "response", None)]


def test_index_finds_single_records(monkeypatch):
    monkeypatch.setattr(wa, "FRAME_BYTES", 1000)
    writer = wa.BundleWriter()
    for i in range(40):
        writer.add(i, wa.make_record(i, "http://x/", b"p%d" % i * i * 20, None))
    archive = writer.finish()
    places = wa.frame_places(archive)
    assert len(places) > 5
    for record, frame, offset in writer.records:
        headers, block, _ = wa.read_record(wa.read_frame(archive, places[frame]), offset)
        assert headers["WARC-Record-ID"] == f"<urn:page:{record}>"
        assert block.endswith(b"\r\n\r\n" + b"p%d" % record * record * 20)
    whole = zstandard.ZstdDecompressor().stream_reader(archive, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 40  # any Zstandard reader skips the seek table
