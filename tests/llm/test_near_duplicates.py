import random
import re

import numpy as np
import pytest
import xxhash

from wattscore.llm import near_duplicates as nd
from wattscore.llm.components import component_roots


def fingerprint(text, shingle=4):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(nodes, linked):
    """The smallest node reachable from each, by repeated passes over all pairs."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_matches_brute_force(spark):
    pick = random.Random(3)
    base = [[f"{pick.choice('abcdé')}{pick.randrange(50)}" for _ in range(120)] for _ in range(12)]
    rows = []
    for doc in range(90):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(3)):
            words[pick.randrange(len(words))] = "Changed"
        rows.append((doc + 3, " ".join(words)))
    rows += [(1, None), (2, ""), (200, " \n"), (201, "one"), (202, "ONE"), (203, "É"), (204, "é"), rows[4], (None, rows[5][1]), (None, "alone here")]
    prints = [fingerprint(t) for _, t in rows]
    least = classes(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for (doc, _), p in zip(rows, prints):
        if doc is not None:
            first[least[p]] = min(doc, first.get(least[p], doc))
    want = sorted(((d, f"{p:016x}", first.get(least[p])) for (d, _), p in zip(rows, prints)), key=repr)
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, bits string, root int")
    assert sorted((tuple(r) for r in nd.near_duplicates(docs.repartition(3)).select("doc_id", "fingerprint", "component_id").collect()), key=repr) == want


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_comparison_finds_every_close_pair(radius):
    pick = np.random.default_rng(radius)
    bits = np.unique(np.r_[pick.integers(0, 1 << 63, 150, dtype=np.uint64), np.uint64(5) ^ (np.uint64(1) << pick.integers(0, 64, 60).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 60).astype(np.uint64))])
    pick.shuffle(bits)
    ends = np.repeat([130, len(bits)], [130, len(bits) - 130])
    roots = nd._spanned(bits, ends, radius)
    want = classes(range(len(bits)), lambda a, b: ends[a] == ends[b] and int(bits[a] ^ bits[b]).bit_count() <= radius)
    assert roots.tolist() == [want[k] for k in range(len(bits))]


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_chains_stay_whole_across_machine_words(seed):
    pick = np.random.default_rng(seed)
    starts = pick.integers(0, 1 << 63, 4, dtype=np.uint64)
    steps = np.array([(1 << k) - 1 for k in range(61)], np.uint64)
    bits, chain = (starts[:, None] ^ steps).ravel(), np.repeat(np.arange(4), 61)
    order = pick.permutation(len(bits))
    roots = nd._spanned(bits[order], np.full(len(bits), len(bits)), 1)
    first = [int(np.flatnonzero(chain[order] == k)[0]) for k in range(4)]
    assert roots.tolist() == [first[k] for k in chain[order]]


def test_any_close_pair_shares_a_bucket_for_every_corpus_size():
    pick = random.Random(1)
    for count in (10, 10**6, 10**9, 10**12):
        masks = nd._tables(count, 4)
        for _ in range(300):
            change = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(m & change == 0 for m in masks)


def test_large_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(nd, "TILE", 16)
    nodes = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    links = nd.close_pairs(spark.createDataFrame([(n,) for n in nodes], "bits long"), 2)
    assert {r.root for r in component_roots(links).collect()} == {min(nodes)}


def test_components_of_chains_and_empty_tables(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (7, 7), (None, 3), (200, 200)]
    found = component_roots(spark.createDataFrame(chain, "a long, b long").repartition(3)).collect()
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(41)] + [(k, 100) for k in (100, 101, 102)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).collect() == []
