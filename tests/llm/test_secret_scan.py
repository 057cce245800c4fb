import random
import re

from pyspark.sql import functions as F

from wattscore.llm import secret_scan
from wattscore.llm.secret_scan import RULES, Rule, mask_secrets, scan_documents

# All credentials here are made up for the tests.
PARTS = ["password", "PassWD", "api_key", "apikey", "toKen", "secret", "=", ":", " ", "\"", "'", "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef",
         "abc", "deadbeef", "x/+y.z-_=1234567", "é", "𝒳", "\n", "K", "ſecret"]


def expected(text):
    text, found = text or "", []
    keyed = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found += [(m.start(), 0, "assign", m.end()) for m in keyed.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_matches_plain_search_and_masks(spark, scratch):
    pick = random.Random(2)
    rows = [(k, "".join(pick.choice(PARTS) for _ in range(pick.randrange(25)))) for k in range(250)]
    rows += [rows[3], (400, rows[4][1]), (None, rows[5][1]), (None, None), (401, None), (402, ""), (403, "x " * 50000 + "secret=abcdefghijklmnop")]
    docs = spark.createDataFrame([(d, t, "b", 1) for d, t in rows], "doc_id long, text string, blob string, spans int").withColumn("masked", F.lit(2)).withColumn("doc", F.lit(3))
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in scan_documents(docs, scratch + "/a").collect()), key=repr)
    assert got == sorted(((d, expected(t)) for d, t in rows), key=repr)
    masked = {(r.doc_id, r.text) for r in mask_secrets(docs, scratch + "/b").collect()}
    for doc, text in rows:
        want, at = "", 0
        for a, _, b in expected(text):
            want += (text[at:a] + "[secret]") if a >= at else ""
            at = max(at, b)
        assert (doc, None if text is None else want + text[at:]) in masked


def test_second_run_scans_only_new_texts_and_rules(spark, scratch):
    docs = spark.createDataFrame([(1, "secret=aaaaaaaaaaaaaaa"), (2, "nothing")], "doc_id long, text string")
    scan_documents(docs, scratch).collect()
    more = docs.union(spark.createDataFrame([(3, "new"), (4, "nothing")], "doc_id long, text string"))
    assert [r.doc_id for r in scan_documents(more, scratch).where(F.size("spans") > 0).collect()] == [1]
    ledger = spark.read.parquet(scratch)
    assert ledger.count() == 3
    rules = (*RULES, Rule("word", "noth[a-z]+", 0, 1))
    assert sorted((r.doc_id, r.spans[0].rule) for r in scan_documents(more, scratch, rules).where(F.size("spans") > 0).collect()) == [(1, "assign"), (2, "word"), (4, "word")]
    added = spark.read.schema(secret_scan.LEDGER).parquet(scratch).where(F.array_contains("rules", rules[-1].version))
    assert {tuple(r.rules) for r in added.collect()} == {(rules[-1].version,)} and added.count() == 3


def test_texts_that_stand_twice_in_the_ledger(spark, scratch):
    docs = spark.createDataFrame([(1, "secret=aaaaaaaaaaaaaaa"), (2, "nothing")], "doc_id long, text string")
    once = scan_documents(docs, scratch).collect()
    spark.createDataFrame(spark.read.parquet(scratch).collect(), secret_scan.LEDGER).write.mode("append").parquet(scratch)
    assert sorted(scan_documents(docs, scratch).collect()) == sorted(once)


def test_empty_table(spark, scratch):
    assert scan_documents(spark.createDataFrame([], "doc_id long, text string"), scratch).collect() == []
