import base64
import glob
import gzip
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from hustings.llm.warc import archive_pages, archived_pages, read_archives
from hustings.session import run_dir

from ..helpers import sf_dir


def test_pages_come_back_with_revisits(spark):
    pages = [(5, "http://a/é", "same ü"), (3, "http://b", "same ü"), (4, None, None), (6, "u", ""), (9, "v", "x" * 300_000),
             (10, "w\r\nWARC-Type: warcinfo", "WARC/1.1\r\n\r\n\r\n\r\n")]
    path = run_dir(spark, "warc-test")
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    archive_pages(df.repartition(3), path)
    got = {int(r.record_id[10:-1]): r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page, url, html in pages:
        data, r = (html or "").encode(), got[page]
        assert r.payload_length == len(data)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", f"<urn:page:{first}>"))
        assert bytes(r.payload) == (data if page == first else b"")
    light = read_archives(spark, path, payload=False)
    assert "payload" not in light.columns
    assert light.where("record_type = 'revisit'").count() == 2
    assert light.where("record_type in ('response') and target_uri = 'http://b'").count() == 1
    empty = run_dir(spark, "warc-test")
    archive_pages(df.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_long_texts_are_revisited_only_from_the_given_size(spark):
    path = run_dir(spark, "warc-test")
    df = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy"), (3, "c", "long" * 9), (4, "d", "long" * 9)], "page_id long, url string, html string")
    archive_pages(df, path, min_revisit_bytes=10)
    assert sorted(r.record_type for r in read_archives(spark, path, False).collect()) == ["response"] * 3 + ["revisit"]


def test_foreign_archives_without_member_lengths(spark):
    record = lambda n, body: (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{n}>\r\nContent-Length: {len(body)}\r\n\r\n"
                              ).encode() + body + b"\r\n\r\n"
    bodies = [os.urandom(200_000), b"", b"second"]
    folder = tempfile.mkdtemp(prefix="warc-test-")
    with open(f"{folder}/a.warc.gz", "wb") as f:
        f.write(b"".join(gzip.compress(record(i, b)) for i, b in enumerate(bodies)))
    with open(f"{folder}/b.warc", "wb") as f:
        f.write(b"".join(record(i + 3, b) for i, b in enumerate(bodies)))
    got = {r.record_id: bytes(r.payload) for r in read_archives(spark, folder).collect()}
    assert got == {f"<urn:{i}>": bodies[i % 3] for i in range(6)}
    assert read_archives(spark, folder, payload=False).count() == 6


def test_later_writes_add_records(spark):
    path = run_dir(spark, "warc-test")
    for i in range(2):
        archive_pages(spark.createDataFrame([(i, "u", f"text {i}")], "page_id long, url string, html string"), path)
    assert sorted(bytes(r.payload) for r in read_archives(spark, path).collect()) == [b"text 0", b"text 1"]


def test_repeated_and_missing_page_ids_lose_nothing(spark):
    path = run_dir(spark, "warc-test")
    rows = [(1, "a", "same"), (3, "b", "same"), (3, "c", "other"), (None, "d", "same"), (None, "e", "own"), (-1, "f", "minus")]
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.target_uri: (r.record_id, r.record_type, r.refers_to, bytes(r.payload)) for r in read_archives(spark, path).collect()}
    assert got == {
        "a": ("<urn:page:1>", "response", None, b"same"), "b": ("<urn:page:3>", "revisit", "<urn:page:1>", b""),
        "c": ("<urn:page:3>", "response", None, b"other"), "d": ("<urn:page:none>", "revisit", "<urn:page:1>", b""),
        "e": ("<urn:page:none>", "response", None, b"own"), "f": ("<urn:page:-1>", "response", None, b"minus"),
    }
    archives = "".join(gzip.open(f).read().decode() for f in glob.glob(f"{path.removeprefix('file:')}/*.warc.gz"))
    assert archives.count("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest") == 2


def test_query_returns_plain_digests(spark):
    folder = sf_dir("sf0.001")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html or "", p.page_id)
    want = set()
    for p in pages:
        data, origin = (p.html or "").encode(), first[p.html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((p.page_id, len(data), digest, *(("response", None) if origin == p.page_id else ("revisit", origin))))
    got = archived_pages(spark, folder)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert set(map(tuple, got.collect())) == want
