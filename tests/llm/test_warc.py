"""Archives of small made-up pages: exact round trips, references between equal payloads, and the order of the merged index."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roadmart.llm import warc
from roadmart.session import scratch_path

LONG = "<p>" + "same words " * 20 + "</p>"
TRICKY = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n\r\n\r\nWARC/1.1\r\n" + "ü" * 100
PAGES = [(5, "http://a.example/x", LONG), (3, "https://www.a.example/x", LONG), (9, "http://b.example:8080/?q=1", LONG),
         (1, "http://a.example/", "short"), (2, "http://a.example/", "short"), (4, None, None), (6, "", ""), (7, "http://[bad", "\r\n\r\n"),
         (8, "http://c.example/a b\r\nX: y", TRICKY), (10, "http://c.example/", TRICKY), (11, "http://é.example/ü", "東京\r\n" * 50),
         (12, "x", "WARC/1.1\r\n"), (13, "x", "y" * 3_000_000), (None, "z", LONG), (14, "x", "\r\n" + "z" * 99), (14, "x", "\r\n" + "z" * 99)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"span": F.lit("s"), "_first": F.lit(1)}).repartition(3)


def expected(rows):
    payload = {i: (html or "").encode() for i, (_, _, html) in enumerate(rows)}
    out = []
    for i, (page_id, _, _) in enumerate(rows):
        same = [rows[j][0] for j in payload if payload[j] == payload[i] and rows[j][0] is not None]
        first = min(same, default=None) if len(payload[i]) >= 100 else page_id
        again = first is not None and page_id != first
        out.append((page_id, len(payload[i]), hashlib.sha256(payload[i]).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def result(index):
    rows = index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_every_page_is_archived_once_with_its_references(spark):
    assert result(warc.archive_pages(frame(spark, PAGES), scratch_path(spark, "a"))) == expected(PAGES)


def test_payloads_come_back_exactly(spark):
    path = scratch_path(spark, "a")
    warc.write_archives(frame(spark, PAGES), path)
    read = warc.read_archives(spark, path).collect()
    kept = {r.page_id: r.payload for r in read if r.record_type == "response"}
    html = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    assert len(read) == len(PAGES)
    assert all(bytes(kept[r.refers_to if r.record_type == "revisit" else r.page_id]) == html[r.page_id] for r in read)


def test_the_index_is_in_order_over_all_ranges(spark):
    rows = [(i, "http://hot.example/" if i % 3 else f"http://h{i % 17}.example/{i % 5}", f"page {i % 40} " * 15) for i in range(1200)]
    random.Random(1).shuffle(rows)
    path = scratch_path(spark, "a")
    warc.write_archives(frame(spark, rows), path, F.timestamp_seconds(F.col("page_id") % 7 * 100_000))
    index = warc.capture_history(spark, path, longest_run=60, block=4, range_blocks=9)
    got = sorted(index.collect(), key=lambda r: (r.span, r.place))
    keys = [(r.url_key, r.captured, r.page_id) for r in got]
    assert keys == sorted(keys) and len(keys) == 1200 and len({r.span for r in got}) > 5
    assert result(index) == expected(rows)


def test_an_empty_table_gives_an_empty_index(spark):
    assert warc.archive_pages(frame(spark, PAGES).limit(0), scratch_path(spark, "a")).count() == 0


def test_a_changed_payload_is_noticed(spark):
    record = frame(spark, PAGES[:1]).withColumns({"_digest": F.sha2("html", 256), "_first": F.lit(None).cast("long")})
    text = record.select(warc.warc_record(F.lit("2020-01-01").cast("timestamp"))).first()[0].encode()
    assert warc.parsed_record(text)[0]["captured"] == "2020-01-01T00:00:00Z"
    with pytest.raises(ValueError):
        warc.parsed_record(text.replace(b"same", b"some", 1))


def test_addresses_of_a_site_sort_together():
    keys = [warc.url_key(u) for u in ("http://www.Example.com/a?b=1#c", "https://example.com:443", "http://x.example.com:81/A", None, "mailto:x")]
    assert keys == ["com,example)/a?b=1", "com,example)/", "com,example,x:81)/A", "", "mailto:x"]
