"""Main text of pages, and web archives."""

import base64
import gzip
import hashlib
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from chatpulse.llm import html, warc


def test_blocks_follow_the_markup():
    page = "<p>a &amp;\n <b>b</b><br>c<p>d<script>var x='</p>';</script>e<!-- <p>no --><ul><li>f<li>g</ul>h"
    assert [b[0] for b in html.blocks(page)] == ["a & b c", "de", "f", "g", "h"]
    assert html.blocks("") == [] and html.blocks("< 3")[0][0] == "< 3"


def test_field_labels_held_out_pages():
    field = html.train()
    right = total = 0
    for page, main in html.made_up_pages(200, seed=77):
        found = html.blocks(page)
        labels = field.decode([html.features(b) for b in found])
        right += sum((b[0].split()[0] in main) == bool(x) for b, x in zip(found, labels))
        total += len(found)
    assert right > 0.98 * total


def test_odd_pages_give_a_text(spark):
    page = '<body><nav><a href="/">Home</a></nav><article><h1>Title</h1><p>Long  story.</article><footer>&copy; me</footer>'
    rows = [(1, page, "x"), (2, None, "x"), (3, "", None), (4, "<<>><p", "x"), (1, page, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string")
    field = html.train()
    texts = [(r["page_id"], r["text"]) for r in html.extract(pages, field).collect()]
    assert texts.count((1, "Title\nLong story.")) == 2 and (2, "") in texts and (3, "") in texts and len(texts) == 5
    assert html.extract(pages.limit(0), field).count() == 0


def test_captures_survive_the_archive(spark):
    awkward = "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nno record"
    rows = [(1, "http://a/ b", "same é"), (2, None, "same é"), (3, "http://c", awkward), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-test-")
    warc.write_archives(pages, f"{folder}/a")
    found = warc.captures(warc.read_records(spark, f"{folder}/a")).select("request.uri", "response.*", F.col("metadata.payload").cast("string").alias("fields")).collect()
    by_id = {int(r["fields"].split()[1]): r for r in found}
    assert len(found) == len(by_id) == 6
    for page_id, _, text in rows:
        data = (text or "").encode()
        assert by_id[page_id]["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = page_id in (2, 5)
        assert by_id[page_id]["record_type"] == ("revisit" if revisit else "response")
        assert by_id[page_id]["payload"] == (b"" if revisit else data)
    assert by_id[2]["refers_to"] == by_id[1]["record_id"] and by_id[5]["refers_to"] == by_id[4]["record_id"]
    warc.write_archives(pages.limit(0), f"{folder}/b")
    assert warc.captures(warc.read_records(spark, f"{folder}/b")).count() == 0


def test_records_link_in_either_direction_and_torn_files_end(spark):
    record = lambda kind, name, to: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{f'WARC-Concurrent-To: {to}' + chr(13) + chr(10) if to else ''}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()
    data = record("request", "<q>", None) + record("response", "<r>", "<q>") + record("metadata", "<m>", "<q>")
    assert [r[0] for r in warc.parse(gzip.compress(data[:90]) + gzip.compress(data[90:]))] == ["<q>", "<r>", "<m>"]
    assert [r[0] for r in warc.parse(data[:-9])] == ["<q>", "<r>"]
    rows = spark.createDataFrame([tuple(r) for r in warc.parse(data)], warc.RECORD)
    assert [(r["request"]["record_id"], r["response"]["record_id"], r["metadata"]["record_id"]) for r in warc.captures(rows).collect()] == [("<q>", "<r>", "<m>")]


def test_every_page_is_a_capture_whatever_its_id(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (None, "v", "other"), (2, "u", "other"), (1, "w", "third")]
    folder = tempfile.mkdtemp(prefix="warc-test-")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/a")
    found = warc.captures(warc.read_records(spark, f"{folder}/a")).collect()
    fields = [dict(x.split(": ") for x in bytes(r["metadata"]["payload"]).decode().split("\r\n") if x) for r in found]
    shown = sorted((f.get("page-id", ""), r["response"]["record_type"], f.get("revisits-page", "")) for r, f in zip(found, fields))
    assert shown == [("", "revisit", "1"), ("", "revisit", "2"), ("1", "response", ""), ("1", "response", ""), ("1", "revisit", "1"), ("2", "response", "")]
    known = {r["response"]["record_id"] for r in found if r["response"]["record_type"] == "response"}
    assert all(r["response"]["refers_to"] in known for r in found if r["response"]["record_type"] == "revisit")


def test_links_are_followed_through_chains(spark):
    # Made-up records: metadata names the response, which names the request; one names two others; one stands alone.
    links = [("m1", "metadata", ["r1"]), ("r1", "response", ["q1"]), ("q1", "request", []),
             ("m2", "metadata", ["q2", "r2"]), ("q2", "request", []), ("r2", "revisit", []), ("r3", "response", None),
             ("q4", "request", ["r4"]), ("r4", "response", ["q4"])]
    rows = [(name, kind, to, None, None, None, None) for name, kind, to in links]
    found = warc.captures(spark.createDataFrame(rows, warc.RECORD)).collect()
    name = lambda record: record and record["record_id"]
    assert sorted((name(r["response"]), name(r["request"]), name(r["metadata"])) for r in found) == [
        ("r1", "q1", "m1"), ("r2", "q2", "m2"), ("r3", None, None), ("r4", "q4", None)]


@pytest.mark.parametrize("piece", ["<p ", "<div>", "<script ", "<!", "<div>word", "</section><div>", "<li></li><div>", '<a "', "<"])
def test_long_broken_pages_take_seconds(piece):
    started = time.monotonic()
    html.blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 15
