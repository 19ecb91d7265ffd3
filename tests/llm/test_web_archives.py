"""Archives read back as they were written.  All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from dyadflow.llm import warc, web_archives

LONG = "<p>" + "é river " * 200
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2\r\nx: y", LONG), (5, None, LONG), (5, "http://a.example/5", LONG),
    (7, "http://b.example/", "short"), (8, "http://b.example/8", "short"), (9, "http://c.example/", None), (10, "http://c.example/ü", ""),
    (None, "http://d.example/", LONG), (11, "http://d.example/11", "WARC/1.1\r\n\r\n" * 80_000), (None, None, LONG + "x"), (None, None, LONG + "x"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives"))
    rows = [(*p, "x", b"y") for p in PAGES]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string, payload binary").repartition(3)
    table.write.parquet(f"{path}/pages.parquet")
    warc.write_archives(web_archives.page_records(table), f"{path}/archive")
    return path


def test_every_page_comes_back(spark, folder):
    got = web_archives.archived_pages(spark, folder).collect()
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        last = max((p[0] for p in PAGES if p[2] == html and p[0] is not None), default=None)
        revisit = len(data) >= 1000 and last is not None and page_id != last
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_files_are_plain_gzip_and_hold_the_records(folder):
    texts = [gzip.open(f"{folder}/archive/{name}").read() for name in os.listdir(f"{folder}/archive") if name.endswith(".gz") and name[0] != "."]
    whole = b"".join(texts)
    assert whole.count(b"WARC-Type: response\r\n") == 9 and whole.count(b"WARC-Type: revisit\r\n") == 3
    assert b"http://a.example/2%0D%0Ax: y" in whole


def test_filters_reach_the_headers(spark, folder):
    records = warc.read_archives(spark, f"{folder}/archive")
    some = records.where("record_type = 'response' and target_uri like 'http://b.%' and payload_bytes > 0")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "record_type = response" not in plan.split("BatchScan")[0] and "payload_bytes" in plan.split("BatchScan")[0]
    assert {bytes(r["payload"]) for r in some.collect()} == {b"short"}
    assert records.where("record_type != 'response'").count() == 3 + records.where("record_type = 'warcinfo'").count()
    heads = warc.read_archives(spark, f"{folder}/archive", payload=False).where("refers_to is not null").collect()
    assert len(heads) == 3 and all(r["payload"] is None and r["payload_bytes"] == len(LONG.encode()) for r in heads)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_archives_of_other_writers(spark, tmp_path, name):
    record = lambda kind, body: b"WARC/1.0\r\nWARC-Type: %s\r\nX-Note: a\r\n b\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(body), body)
    bodies = [(b"metadata", b"m" * 300_000), (b"resource", "ü\r\n\r\n".encode()), (b"metadata", b"")]
    pack = gzip.compress if name.endswith(".gz") else bytes
    (tmp_path / name).write_bytes(b"".join(pack(record(*b)) for b in bodies))
    got = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(r["record_type"].encode(), bytes(r["payload"]), r["headers"]["x-note"]) for r in got] == [(*b, "a b") for b in bodies]
    assert [bytes(r["payload"]) for r in warc.read_archives(spark, str(tmp_path)).where("record_type = 'resource'").collect()] == [bodies[1][1]]


def test_damage_and_empty_folders(spark, tmp_path):
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(Exception, match="a.warc: record at byte 0 is cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(web_archives.page_records(pages), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
