"""Web archives: an exact round trip, revisits, and the order of the merged index."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime

from pyspark.sql import functions as F

from keyedflow.llm import archives, jobs

PAGES = "page_id long, url string, html string, captured timestamp"


def test_merging_equals_sorting():
    rng = random.Random(3)
    for count in range(20):
        runs = [sorted((rng.randrange(50), i, j) for j in range(rng.randrange(9))) for i in range(count)]
        assert list(archives.merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_pages_come_back_from_their_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(archives, "ENTRIES_PER_RANGE", 30)
    at = datetime(2026, 3, 1, 12)
    big, small = "é\r\n\r\nWARC/1.1\r\n" * 100, "tiny"
    # Made-up pages: shared payloads of both sizes, null texts and ids, a repeated row, and line breaks in an address.
    rows = [(i, f"https://www.site{i % 3}.example.org:80/A?{i % 2}#x", [big, small, f"page {i} " * 200][i % 3], at) for i in range(90)]
    rows += [(100, None, None, None), (101, "http://a.example/\r\nWARC-Type: odd", "", at), (None, "x", big, at), rows[5], rows[5]]
    df = spark.createDataFrame(rows, PAGES).withColumn("digest", F.lit("clash"))
    archives.write_archives(df, f"{scratch}/warc")
    got = archives.capture_histories(archives.read_index(spark, f"{scratch}/warc")).collect()
    assert len({r.archive for r in got}) > 3 and len({r.span for r in got}) > 1
    want = []
    for page_id, url, html, captured in rows:
        payload = (html or "").encode()
        copy = html == big and page_id not in (None, 87)
        want.append((str("" if page_id is None else page_id), captured, len(payload), hashlib.sha1(payload).hexdigest(),
                     "revisit" if copy else "response", "87" if copy else None))
    fields = ("record_id", "captured", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(str, want)) == sorted(str(tuple(r[f] for f in fields)) for r in got)
    keys = [(r.url_key, r.captured or datetime.min, r.record_id) for r in sorted(got, key=lambda r: r.span)]
    assert keys == sorted(keys)
    assert {"", "org,example,site0)/a?0", "example,a)/%0d%0awarc-type: odd"} <= {k for k, _, _ in keys}


def test_an_empty_table_gives_an_empty_index(spark, scratch):
    archives.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/warc")
    assert archives.capture_histories(archives.read_index(spark, f"{scratch}/warc")).count() == 0


def test_every_page_is_archived(spark, data_root):
    got = {r.page_id: r for r in jobs.archive_pages(spark, f"{data_root}/sf0.001").collect()}
    last, pages = {}, spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()
    for r in sorted(pages, key=lambda r: r.page_id):
        last[r.html] = r.page_id
    for r in pages:
        copy = len(r.html.encode()) >= 1000 and last[r.html] != r.page_id
        assert tuple(got[r.page_id])[1:5] == (len(r.html.encode()), hashlib.sha1(r.html.encode()).hexdigest(),
                                              "revisit" if copy else "response", last[r.html] if copy else None)
