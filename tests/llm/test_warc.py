import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from auctionlake.llm import warc

SCHEMA = "page_id long, url string, html string"


def test_round_trip_and_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    rows = [(i, f"https://www.Site{i % 5}.example.org/p/{i % 40}?q={i % 3}#x", f"<p>é {i % 50}</p>\r\n\r\n" * (i % 9)) for i in range(300)]
    rows += [(900, None, None), (901, "not a url\r\nX: y", ""), (902, "http://[bad", "\u0000 tab\t \"quoted\""), (None, "http://a.b/", "alone"), (903, "http://big/", "x" * 17_000_000)]
    pages = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clashing name"))
    warc.write_archives(pages, f"{tmp_path}/archive")
    warc.write_index(warc.read_captures(spark, f"{tmp_path}/archive"), f"{tmp_path}/index")
    got = {r.page_id: r for r in warc.indexed_captures(spark, f"{tmp_path}/index").collect()}
    assert len(got) == len(rows)
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for page_id, payload in payloads.items():
        latest = max((p for p, other in payloads.items() if other == payload and p is not None), default=None)
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if page_id == latest else ("revisit", latest))
    for number in (7, 39, 250):
        url = rows[number][1]
        want = [(i, payloads[i]) for i, other, _ in rows[:300] if other == url]
        assert warc.find_pages(spark, f"{tmp_path}/index", url.replace("https://www.", "http://")) == want
    assert warc.find_pages(spark, f"{tmp_path}/index", "http://nowhere.example/") == []
    files = list(Path(tmp_path, "archive").glob("part-*"))
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files) == len(rows)


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "v", "abc"), (4, "v", "abc")], SCHEMA)
    warc.write_archives(pages, f"{tmp_path}/archive", min_revisit_bytes=3)
    got = warc.read_captures(spark, f"{tmp_path}/archive").orderBy("page_id").collect()
    assert [(r.record_type, r.refers_to) for r in got] == [("response", None), ("response", None), ("revisit", 4), ("response", None)]


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archive")
    warc.write_index(warc.read_captures(spark, f"{tmp_path}/archive"), f"{tmp_path}/index")
    assert warc.indexed_captures(spark, f"{tmp_path}/index").count() == 0
