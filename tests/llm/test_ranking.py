import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wattscore.llm import ranking
from wattscore.llm.ranking import rank_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, queries, limit):
    """Every document scored for every query."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, c, c.total()) for doc, c in counted if c]
    count, total = len(counted), sum(n for _, _, n in counted)
    out = []
    for item, text in queries:
        scores = Counter()
        for term in set(terms(text)):
            holding = sum(term in c for _, c, _ in counted)
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
            for k, (_, c, n) in enumerate(counted):
                m = 50 + 50 * n * count // total
                scores[k] += weight * (1000000000 * c[term] // (1000 * c[term] + 20 * m)) if c[term] else 0
        best = sorted((-score, counted[k][0] is not None, counted[k][0] or 0) for k, score in scores.items() if score > 0)[:limit]
        out += [(item, rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(best, 1)]
    return sorted(out, key=repr)


def sample(pick, count):
    vocabulary = ["The", "a", "Éa", "éa", "x1", "of", "und", "ß", "K", "9", "to_be", "or", *(f"w{k}" for k in range(60))]
    text = lambda n: pick.choice([" ", "-", ", "]).join(pick.choice(vocabulary[:pick.choice([5, 30, 72])]) for _ in range(n))
    docs = [(k, text(pick.choice([1, 5, 5, 5, 30, pick.randrange(200)]))) for k in range(count)]
    return docs, [(k, text(pick.choice([1, 3, 12, 40]))) for k in range(12)]


@pytest.mark.parametrize("block", [ranking.BLOCK_TERMS, 20])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    docs, queries = sample(random.Random(6), 150)
    docs += [docs[3], (5, docs[7][1]), (None, docs[8][1]), (None, None), (90, ""), (91, "--"), (92, "of " * 50000), (93, "x1")]
    queries += [(20, None), (21, ""), (22, "nowhere"), (None, "x1 of")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, terms string, score int").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    for limit in (5, 500):
        assert sorted((tuple(r) for r in rank_documents(table, asked, limit).collect()), key=repr) == expected(docs, queries, limit)


def test_strata_that_cannot_matter_are_left_out(spark, monkeypatch):
    """Visits in small steps end early and change nothing."""
    docs, queries = sample(random.Random(7), 400)
    whole = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted((tuple(r) for r in whole.collect()), key=repr) == expected(docs, queries, 3)
    monkeypatch.setattr(ranking, "FIRST_VISIT", 1)
    counts = [sorted(Counter(terms(text)).items()) for _, text in docs]
    names = sorted({t for c in counts for t, _ in c})
    table = pa.table({"doc_id": [d for d, _ in docs], "m": pa.array([50 + sum(n for _, n in c) for c in counts], pa.int64()),
                      "terms": pa.array([[names.index(t) for t, _ in c] for c in counts], pa.list_(pa.int32())),
                      "counts": pa.array([[n for _, n in c] for c in counts], pa.list_(pa.int32()))})
    segment, weights = ranking._Segment(table, len(names)), np.arange(len(names)) % 7
    for asked in ([3], [1, 5, 9, 30], list(range(40))):
        scores = {d: sum(int(weights[names.index(t)]) * (1000000000 * n // (1000 * n + 20 * (50 + sum(k for _, k in c)))) for t, n in c if names.index(t) in asked)
                  for (d, _), c in zip(docs, counts)}
        want = sorted((-s, d) for d, s in scores.items() if s > 0)[:4]
        ids, found = segment.best(np.array(asked), weights[asked], 4)
        assert [(-s, d) for d, s in zip(ids.tolist(), found.tolist())] == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert rank_documents(docs, queries.limit(0)).collect() == rank_documents(docs.limit(0), queries).collect() == []
