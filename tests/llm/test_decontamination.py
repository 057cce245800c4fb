import random
import re

import pytest

from wattscore.llm import decontamination
from wattscore.llm.decontamination import find_contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, window):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, told in items:
            t = words(told)
            n = min(window, len(t))
            passages = {tuple(t[k:k + n]) for k in range(len(t) - n + 1)} if t else set()
            for k in range(len(w) - n + 1):
                if n and tuple(w[k:k + n]) in passages:
                    hit.update(range(k, k + n))
                    found.add(item)
        out.append((doc, len(w), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("limit", [500_000, 0])
def test_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
    pick = random.Random(8)
    vocabulary = ["The", "a", "Éa", "éa", "x1", "of", "und", "ß", "K", "to", "be", "or"]
    text = lambda n: pick.choice([" ", "-", ", "]).join(pick.choice(vocabulary) for _ in range(n))
    items = [(k, text(pick.choice([0, 3, 7, 9, 10, 11, 30]))) for k in range(14)] + [(20, None), (None, text(12)), (21, "")]
    docs = []
    for doc in range(50):
        parts = [text(pick.randrange(25))]
        for _ in range(pick.randrange(3)):
            copied = words(pick.choice(items)[1])
            parts += [" ".join(copied[pick.randrange(2):]), text(pick.randrange(9))]
        docs.append((doc, " . ".join(parts)))
    docs += [docs[3], (5, docs[7][1]), (None, docs[8][1]), (None, None), (90, None), (91, ""), (92, "--"), (93, text(9000))]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, words string, id int").repartition(3)
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_contamination(table, bench).collect()), key=repr)
    assert got == expected(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items).drop("version").collect()] == [(1, 2, 0, [], False)]
    assert find_contamination(docs.limit(0), items).collect() == []
