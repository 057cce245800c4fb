"""Ranked search for words over all documents, by a length-stratified index.

A document's length counts only through a whole number, its normaliser.  The
documents with one normaliser form a stratum, and within a stratum the
postings of a term are kept by how often it occurs, so what a term adds to a
score is computed once for each such number.  The most that a stratum can give
bounds its documents: strata are visited from the highest bound down, until
none left can change the result.

The texts are read once for each block of queries.  What is kept of them are
the counts of the queries' terms; the index is made of these, segment by
segment, where it is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattscore.session import stored
from wattscore.llm.text_arrays import Words, chunks, lower_ascii

#: True for the bytes between terms: all of ASCII but letters and digits.
BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Terms of the queries that are broadcast at once, 8 bytes each; further queries take another pass.
BLOCK_TERMS = 1 << 21
#: Postings that a task indexes at once.
SEGMENT_POSTINGS = 1 << 21
#: Documents in the first visit to the strata; each further visit takes four times as many.
FIRST_VISIT = 2000
#: Stands for a missing id while documents are ranked.
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class _Queries:
    """A block of queries: their ids, hashes of all terms, where each query's terms start in ``terms``, and weights."""

    ids: pa.Array
    vocabulary: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None


def rank_documents(docs: DataFrame, queries: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Takes ``doc_id`` and ``text``, ``item_id`` and ``text``; ids are whole numbers.  Terms are runs of
    letters, digits and characters beyond ASCII, with A to Z in lower case.
    Rare terms count for more, repeats in a document for less and less, and
    the longer the document the less they count.  A query's repeats count once.

    Documents that share no term with the query are left out, so a null or
    empty text is never found and finds nothing.  Equal scores are ranked by
    ``doc_id``, a null one first.  Every row is a document or query of its
    own, also if it repeats another.  Terms are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    found = None
    for block in _blocks(queries):
        part = _rank_block(texts, block, limit)
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def _blocks(queries: DataFrame) -> Iterator[_Queries]:
    """The queries in blocks with few enough terms to be broadcast."""
    terms = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_terms, "item_id long, terms array<long>")
    ids, lists, size = [], [], 0

    def block() -> _Queries:
        vocabulary, places = np.unique(np.concatenate(lists), return_inverse=True)
        return _Queries(pa.array(ids, pa.int64()), vocabulary, np.r_[0, np.cumsum([len(x) for x in lists])], places)

    for row in terms.where(F.size("terms") > 0).toLocalIterator():
        if size and size + len(row.terms) > BLOCK_TERMS:
            yield block()
            ids, lists, size = [], [], 0
        ids.append(row.item_id)
        lists.append(np.array(row.terms, np.int64))
        size += len(row.terms)
    if ids:
        yield block()


def _rank_block(texts: DataFrame, block: _Queries, limit: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    told = context.broadcast(block)
    counted = stored(texts.mapInArrow(lambda batches: _count(batches, told.value), "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")
    all_docs, all_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(block.vocabulary), np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding[held["term"].to_numpy(int)] = held["count"].to_numpy(int)
    weights = np.array([math.floor(1000 * math.log((2 * all_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    weighed = context.broadcast(replace(block, weights=weights))
    normaliser = F.expr(f"50 + (50 * n * {all_docs}L) div {all_terms or 1}L")
    best = counted.where(F.size("terms") > 0).select("doc_id", normaliser.alias("m"), "terms", "counts").mapInArrow(
        lambda batches: _search(batches, weighed.value, limit), "query int, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of every query."""
    for batch in batches:
        words = Words(lower_ascii(batch["text"]), BREAKS)
        hashes = words.hashes().view(np.int64)
        lists = [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"], "terms": pa.array(lists, pa.list_(pa.int64()))})


def _count(batches: Iterator[pa.RecordBatch], block: _Queries) -> Iterator[pa.RecordBatch]:
    """How many terms each document has, and how often each term of the queries."""
    size = len(block.vocabulary)
    for batch in (part for whole in batches for part in chunks(whole)):
        words = Words(lower_ascii(batch["text"]), BREAKS)
        hashes = words.hashes().view(np.int64)
        term = np.minimum(np.searchsorted(block.vocabulary, hashes), size - 1)
        asked = block.vocabulary[term] == hashes
        pairs, counts = np.unique(words.text[asked] * size + term[asked], return_counts=True)
        starts = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * size), pa.int32())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n": words.counts.astype(np.int64),
            "terms": pa.ListArray.from_arrays(starts, pa.array(pairs % size, pa.int32())),
            "counts": pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32()))})


def _search(batches: Iterator[pa.RecordBatch], block: _Queries, limit: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in filter(len, batches):
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= SEGMENT_POSTINGS:
            yield _best(pa.Table.from_batches(held), block, limit)
            held, size = [], 0
    if held:
        yield _best(pa.Table.from_batches(held), block, limit)


class _Segment:
    """Postings of some documents by term, stratum and number of occurrences, the most frequent first.

    A run holds the documents that agree in all three.
    """

    def __init__(self, docs: pa.Table, terms: int):
        table = docs.combine_chunks()
        lists = table["terms"].combine_chunks()
        self.ids = table["doc_id"].to_numpy()
        normalisers, stratum = np.unique(table["m"].to_numpy(), return_inverse=True)
        self.sizes = np.bincount(stratum)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(lists.offsets.to_numpy()))
        term, count = lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((-count, stratum[doc], term))
        self.doc, term, count = doc[order], term[order], count[order].astype(np.int64)
        place = stratum[self.doc]
        new_group = np.r_[True, (term[1:] != term[:-1]) | (place[1:] != place[:-1])]
        first = np.flatnonzero(new_group | np.r_[True, count[1:] != count[:-1]])
        self.first, self.length = first, np.diff(np.r_[first, len(term)])
        self.stratum, self.highest = place[first], new_group[first]
        self.impact = 1_000_000_000 * count[first] // (1000 * count[first] + 20 * normalisers[self.stratum])
        self.of_term = np.searchsorted(term[first], np.arange(terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the highest scores above 0, and these scores."""
        low, high = self.of_term[terms], self.of_term[terms + 1]
        runs = _ranges(low, high - low)
        worth = np.repeat(weights, high - low) * self.impact[runs]
        place, highest = self.stratum[runs], self.highest[runs]
        bounds = np.zeros(len(self.sizes), np.int64)
        np.add.at(bounds, place[highest], worth[highest])
        order = np.argsort(-bounds, kind="stable")
        ends = np.cumsum(self.sizes[order])
        scores, done, visit, least = np.zeros(len(self.ids), np.int64), 0, FIRST_VISIT, 1
        turn = np.empty(len(order), np.int64)
        turn[order] = np.arange(len(order))
        while done < len(order) and bounds[order[done]] >= least:
            until = max(done + 1, int(np.searchsorted(ends, visit)))
            now = (turn[place] >= done) & (turn[place] < until)
            length = self.length[runs[now]]
            np.add.at(scores, self.doc[_ranges(self.first[runs[now]], length)], np.repeat(worth[now], length))
            if len(scores) > limit:
                least = max(1, np.partition(scores, -limit)[-limit])
            done, visit = until, visit * 4
        found = np.flatnonzero(scores >= least)
        found = found[np.lexsort((self.ids[found], -scores[found]))[:limit]]
        return self.ids[found], scores[found]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, on end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _best(docs: pa.Table, block: _Queries, limit: int) -> pa.RecordBatch:
    segment, query, ids, scores = _Segment(docs, len(block.vocabulary)), [], [], []
    for k in range(len(block.ids)):
        terms = block.terms[block.starts[k]:block.starts[k + 1]]
        found, score = segment.best(terms, block.weights[terms], limit)
        query.append(np.full(len(found), k, np.int32))
        ids.append(found)
        scores.append(score)
    query = np.concatenate(query)
    return pa.RecordBatch.from_pydict({"query": query, "item_id": block.ids.take(pa.array(query)), "doc_id": np.concatenate(ids), "score": np.concatenate(scores)})
