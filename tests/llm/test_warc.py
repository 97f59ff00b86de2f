import gzip
import hashlib
import os

from checkpost.llm import warc
from checkpost.session import new_table_path


def test_round_trip_through_the_index(spark):
    long, other = "é" * 700, "<p>" + "x" * 2000
    # Invented pages: repeated payloads, addresses that differ only in scheme, and odd rows.
    rows = [(i, f"https://h{i % 7}.example.com/{i % 50}", f"page {i} " * 200) for i in range(300)]
    rows += [(400, "http://a.example.org/x?q=1", long), (401, "https://A.example.org/x?q=1", long), (402, None, long),
             (403, "not a url\r\nwith lines", other), (None, "http://n.example.org", other), (404, "", None),
             (405, "http://s.example.org", "short"), (406, "http://s.example.org", "short"), (407, "http://ü.example.org/ä b", "")]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, key string")
    folder = new_table_path(spark, "archive_test")
    warc.write_archives(pages, folder, archive_bytes=20_000, block_captures=7)
    found = warc.read_records(warc.look_up(pages, folder), folder).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        holder = {long: 402, other: 403}.get(html)
        refers = holder if holder != page else None
        assert got[page] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers)
    one = spark.createDataFrame([("https://h3.example.com/3",), ("https://missing.example.com/",)], "url string")
    assert {r.page_id for r in warc.read_records(warc.look_up(one, folder), folder).collect()} == {
        i for i in range(300) if i % 7 == 3 and i % 50 == 3}
    archive = next(f for f in os.scandir(folder.removeprefix("file://") + "/archives"))
    assert gzip.open(archive.path).read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_table_path(spark, "archive_test")
    warc.write_archives(pages, folder)
    assert warc.read_records(warc.look_up(pages, folder), folder).count() == 0
