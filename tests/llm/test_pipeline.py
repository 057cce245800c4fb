import random

from pyspark.sql import functions as F

import corpus_pipeline
from wattscore.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(pick, words):
    # Invented words, made for the test.
    return " ".join("".join(pick.choice("ka lo mi ne ru ti so".split()) for _ in range(3)) for _ in range(words))


def test_documents_without_an_id_or_with_a_shared_one_are_judged_by_their_text(spark, scratch):
    pick = random.Random(5)
    one, two, three, leaked = (prose(pick, 60) for _ in range(4))
    rows = [(None, one), (None, one), (None, two), (1, three), (2, three), (2, leaked), (None, leaked), (2, prose(pick, 70))]
    docs = spark.createDataFrame([(k, t, "aa", "s", len(t)) for k, t in rows], SCHEMA)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    texts = sorted((r.doc_id or 0, r.text) for r in single.collect())
    assert texts == sorted([(0, one), (0, two), (1, three), (2, leaked), (2, rows[-1][1])])
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted((k or 0, t) for k, t in rows if leaked not in t)


def test_every_stage_takes_effect(spark, scratch):
    pick = random.Random(12)
    texts = {k: prose(pick, 80) for k in range(20)}
    leaked = prose(pick, 15)
    texts |= {20: texts[3], 21: "12 34", 22: None, 23: prose(pick, 30) + " " + leaked, 24: prose(pick, 40) + " secret=abcdefghijklmnop"}
    rows = [(k, t, "aa", "s", None if t is None else len(t)) for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in packed.collect()) == [*range(20), 24]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), "tests")
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
    last = docs.where("doc_id = 24").first()
    assert last.text.endswith(" [secret]") and last.n_chars == len(last.text)
    assert docs.where("doc_id != 24").where(F.col("n_chars") != F.length("text")).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).collect() == []


def test_other_columns_stay_whatever_their_names(spark, scratch):
    pick = random.Random(9)
    spark.createDataFrame([(1, prose(pick, 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(k, prose(pick, 50), None if k % 2 else "aa", k, f"m{k}", [k], -k, "d") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, version long, masked string, spans array<long>, id long, doc string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), "tests")
        assert sorted(docs.collect()) == sorted((*r[:2], "aa", *r[3:]) for r in rows)


def test_language_stage_stores_what_it_finds(spark, scratch):
    pick = random.Random(3)
    other = lambda n: " ".join(pick.choice(["schung", "eitver", "unger"]) for _ in range(n))
    rows = [(k, (prose if k % 2 else lambda _, n: other(n))(pick, 40), "aa" if k % 2 else "bb", "s", 1) for k in range(60)]
    rows += [(100, prose(pick, 40), "bb", "s", 1), (101, other(40), None, "s", 1), (102, "12", "aa", "s", 1), (103, None, "aa", "s", 1)]
    found = {r.doc_id: r.lang for r in corpus_pipeline.store_languages(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()}
    assert found == {k: lang for k, _, lang, *_ in rows[:60]} | {100: "aa", 101: "bb"}
