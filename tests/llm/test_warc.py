import gzip
import hashlib

from pyspark.sql import functions as F

from wattscore.llm import warc


def test_round_trip(spark, scratch):
    long, wide = "<p>long</p>" * 40000, "é𝒳\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a/", long), (2, "http://b/ \r\n%20é", long), (3, None, wide), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""),
            (8, "u", "x" * 999), (9, "u", "x" * 999), (10, "u", "y" * 1000), (11, "u", "y" * 1000), (None, "u", "y" * 1000), (11, "u", "y" * 1000), (None, "u", "z" * 2000)]
    pages = spark.createDataFrame([(*r, "s", 1) for r in rows], "page_id long, url string, html string, digest string, chunk int")
    files = warc.write_archives(pages.repartition(2), "file://" + scratch, file_bytes=2000)
    assert files.agg(F.sum("records")).first()[0] == len(rows) and files.count() > 2
    assert b"WARC/1.1\r\n" == gzip.open(files.first().file.removeprefix("file://")).readline()
    chunks = warc.read_archives(files)
    last = sorted(((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in chunks.where("last").collect()), key=repr)
    origin = {long: 2, "y" * 1000: 11}
    want = []
    for page, url, html in rows:
        data = (html or "").encode()
        refers = origin[html] if html in origin and page != origin[html] else None
        want.append((page, url, "response" if refers is None else "revisit", refers, len(data), hashlib.sha1(data).hexdigest()))
    assert last == sorted(want, key=repr)
    parts = chunks.where("page_id = 3").orderBy("chunk").collect()
    assert len(parts) > 2 and b"".join(p.data for p in parts).decode() == wide
    assert parts[0].payload_digest == hashlib.sha1(parts[0].data).hexdigest()
    slim = warc.read_archives(files, payloads=False).select("page_id", "payload_digest")
    assert sorted(map(tuple, slim.collect()), key=repr) == sorted(((w[0], w[5]) for w in want), key=repr)


def test_long_ids_stay_exact_next_to_nulls(spark, scratch):
    first, text = (1 << 60) + 1, "x" * 2000
    rows = [(first, "u", text), (first + 2, "u", text), (None, "u", text), (5, "u", "alone")]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), "file://" + scratch)
    found = {(r.page_id, r.refers_to) for r in warc.read_archives(files).collect()}
    assert found == {(first, first + 2), (first + 2, None), (None, first + 2), (5, None)}


def test_empty_table(spark, scratch):
    files = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), "file://" + scratch)
    assert warc.read_archives(files).collect() == []
