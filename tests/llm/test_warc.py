import base64
import hashlib
import random

import pytest

from tonelab.llm import warc

# A record made up for the test, as it may stand inside a page about archives.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = "page_id long, url string, html string"


def _digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def _expected(rows):
    latest = {}
    for page, _, html in rows:
        if page is not None:
            latest[html or ""] = max(latest.get(html or "", -1), page)
    for page, _, html in rows:
        html = html or ""
        revisit = html in latest and latest[html] != page
        yield (None if page is None else str(page), "revisit" if revisit else "response", str(latest[html]) if revisit else None,
               len(html.encode()), _digest(html), b"" if revisit else html.encode())


def _read(spark, path):
    return [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload))
            for r in warc.read_archives(spark, path).collect()]


def test_round_trip_with_version_lines_in_payloads(spark, tmp_path):
    pick = random.Random(1)
    rows = [(1, "http://a b", None), (2, None, ""), (3, "u", "héllo"), (4, "u", "héllo"), (5, "u", INNER * 3),
            (6, "u", "x WARC/1.1\r\n"), (7, "u", INNER + "tail"), (8, "u", "WARC/1.1\r\nWARC/1.1\r\n\r\n\r\n"),
            (None, "u", "alone"), (9, "u", "z" * 200_000), (10, "u", INNER * 3), (10, "u", INNER * 3)]
    rows += [(i, "u", f"p{i % 70} {pick.choice([INNER, '', INNER[:-10]])}") for i in range(11, 150)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path)
    key = repr
    assert sorted(_read(spark, path), key=key) == sorted(_expected(rows), key=key)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_archives(spark, path).count() == 0


def test_nothing_is_read_after_a_damaged_place(spark, tmp_path):
    path = str(tmp_path / "archives")
    whole = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    cut = "WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 70\r\n\r\nlost\r\n\r\n"
    text = whole.format(1) + whole.format(2) + cut + whole.format(3)
    spark.createDataFrame([(text,)], "value string").write.option("lineSep", "\n").option("compression", "gzip").text(path)
    records = warc.read_archives(spark, path).collect()
    assert [(r.record_id, bytes(r.payload)) for r in sorted(records, key=lambda r: r.record_id)] == [
        ("<urn:x:1>", b"ok"), ("<urn:x:2>", b"ok")]


def test_uncompressed_parts_are_refused(spark, tmp_path):
    path = str(tmp_path / "archives")
    spark.range(2000).selectExpr("concat(repeat('x', 1000), 'WARC/1.1\\r') value").coalesce(1).write.text(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        with pytest.raises(Exception, match="compressed with gzip"):
            warc.read_archives(spark, path)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
