"""Archives give back every page, as whole files and record by record."""

import base64
import glob
import gzip
import hashlib

from tally.llm.warc import RECORD_END, _inflated, archived_pages, member, normalise, read_archives, read_records, records, write_stream


def expected(pages):
    digest = {i: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, html in pages}
    last = {d: max(i for i in digest if digest[i] == d) for d in set(digest.values())}
    return {
        i: (len((html or "").encode()), digest[i], "response" if last[digest[i]] == i else "revisit", last[digest[i]] if last[digest[i]] != i else None)
        for i, html in pages
    }


def rows(found):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()}


def test_every_page(spark, medium):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{medium}/pages.parquet").collect()]
    assert rows(archived_pages(spark, medium)) == expected(pages)


def test_odd_pages_files_and_single_records(spark, scratch_dir):
    pages = [(1, None), (2, ""), (3, f"a{RECORD_END}é{RECORD_END}"), (4, "same"), (5, "same"), (6, "\0" * 3_000_000), (7, "x\r\n")]
    table = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i}\r\nX: 1", html) for i, html in pages], "page_id long, url string, html string")
    write_stream(table.selectExpr("*", "1 as digest_"), f"{scratch_dir}/in")
    index = normalise(spark, f"{scratch_dir}/in", scratch_dir)
    assert rows(read_records(spark, scratch_dir, index)) == expected(pages)
    assert set(rows(read_records(spark, scratch_dir, index.where("record_id = '<urn:page:3>'")))) == {3}
    held = [r for f in glob.glob(f"{scratch_dir}/archives/part-*") for r in records(iter([gzip.open(f).read()]))]
    assert len(held) == len(pages)
    write_stream(table.limit(0), f"{scratch_dir}/none")
    assert normalise(spark, f"{scratch_dir}/none", f"{scratch_dir}/empty").count() == 0


def test_members_end_with_zero():
    for size in (0, 10, 1 << 24, (1 << 24) + 5):
        packed = member(b"a" * size, 1)
        assert packed[-1] == 0 and len(gzip.decompress(packed)) == size


def test_many_members_are_read_in_steps():
    html = [("a" * size + f"{size}").encode() for size in range(0, 200_000, 997)]
    made = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(x), x) for x in html]
    for content in (b"".join(member(r) for r in made), gzip.compress(b"".join(made))):
        assert [record for _, record in records(_inflated(memoryview(content)))] == made


def test_many_equal_pages_in_files_of_few_records(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("tally.llm.warc.FILE_RECORDS", 10)
    pages = [(i, "same" if i % 3 == 0 else f"page {i}") for i in range(200)]
    write_stream(spark.createDataFrame([(i, "http://a/", html) for i, html in pages], "page_id long, url string, html string"), f"{scratch_dir}/in")
    index = normalise(spark, f"{scratch_dir}/in", scratch_dir)
    assert index.groupBy("part").count().agg({"count": "max"}).first()[0] <= 10
    assert rows(read_archives(spark, scratch_dir)) == rows(read_records(spark, scratch_dir, index)) == expected(pages)
