"""Archives written and read back, with payloads that look like archives themselves."""

import base64
import hashlib
import random

import pytest

from gridform.llm.web_archives import read_archives, write_archives

SCHEMA = "page_id long, url string, html string"


def text_files(spark, folder):
    return spark.read.text(folder, wholetext=True).collect()


@pytest.fixture()
def small_parts(spark):
    """Files are read in parts of about a kilobyte, so that records lie across them."""
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def test_payloads_that_contain_archives(spark, scratch_dir, small_parts):
    rng = random.Random(4)
    first = f"{scratch_dir}/first"
    write_archives(spark.createDataFrame([(7, "http://a.example/", "<p>inner</p>")], SCHEMA), first)
    inner = "".join(row[0] for row in text_files(spark, first))
    # Made-up payloads: whole records, beginnings and ends of records, and line ends.
    parts = [inner, inner[:40], inner[-9:], "\r\n\r\nWARC/1.1\r\nContent-Length: 4\r\n\r\nabcd", "\r\n\r\nWARC/", "WARC/1.1\r\n", "\r\n", "\r\n\r\n", "é" * 300, "x"]
    rows = [(i, f"http://b.example/{i}", "".join(rng.choices(parts, k=rng.randint(0, 9)))) for i in range(200)]
    folder = f"{scratch_dir}/archives"
    write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(2), folder)
    kept = {}
    for i, _, html in rows:
        kept[html] = i
    found = {r["record_id"]: r for r in read_archives(spark, folder).collect()}
    assert len(found) == 200
    for i, url, html in rows:
        record = found[f"<urn:page:{i}>"]
        assert record["url"] == url
        assert record["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        if kept[html] == i:
            assert (record["record_type"], bytes(record["payload"]), record["refers_to"]) == ("response", html.encode(), None)
        else:
            assert (record["record_type"], bytes(record["payload"]), record["refers_to"]) == ("revisit", b"", f"<urn:page:{kept[html]}>")


def test_odd_rows_and_clashing_columns(spark, scratch_dir):
    long = "word " * 200_000
    rows = [
        (1, None, None, 1),
        (2, "http://a.example/\r\nWARC-Type: x", "", 1),
        (None, "u", "same", 1),
        (3, "u", "same", 1),
        (3, "u", "same", 2),
        (4, "u", long, 1),
        (None, "u", "alone", 1),
    ]
    pages = spark.createDataFrame(rows, SCHEMA + ", size int").withColumnRenamed("size", "digest")
    folder = f"{scratch_dir}/archives"
    write_archives(pages, folder)
    found = [(r["record_id"], r["record_type"], r["url"], bytes(r["payload"]).decode(), r["refers_to"]) for r in read_archives(spark, folder).collect()]
    same = ("<urn:page:3>", "response", "u", "same", None)
    want = [
        ("<urn:page:1>", "revisit", None, "", "<urn:page:2>"),
        ("<urn:page:2>", "response", "http://a.example/%0D%0AWARC-Type: x", "", None),
        ("<urn:page:>", "revisit", "u", "", "<urn:page:3>"),
        same,
        same,
        ("<urn:page:4>", "response", "u", long, None),
        ("<urn:page:>", "response", "u", "alone", None),
    ]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_short_payloads_are_written_out_and_empty_tables_have_no_records(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], SCHEMA)
    write_archives(pages, f"{scratch_dir}/a", shortest_revisit=3)
    types = {r["record_id"]: r["record_type"] for r in read_archives(spark, f"{scratch_dir}/a").collect()}
    assert types == {"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "revisit", "<urn:page:4>": "response"}
    write_archives(pages.limit(0), f"{scratch_dir}/b")
    assert read_archives(spark, f"{scratch_dir}/b").collect() == []


def test_a_record_cut_off_by_its_file_is_left_out(spark, scratch_dir):
    write_archives(spark.createDataFrame([(1, "u", "whole"), (2, "u", "cut off here")], SCHEMA).coalesce(1), f"{scratch_dir}/a")
    text = "".join(row[0] for row in text_files(spark, f"{scratch_dir}/a"))
    # Made-up damage: the file ends within the last payload.
    spark.createDataFrame([(text[:-8],)], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{scratch_dir}/b")
    assert [bytes(r["payload"]) for r in read_archives(spark, f"{scratch_dir}/b").collect()] == [b"whole"]
