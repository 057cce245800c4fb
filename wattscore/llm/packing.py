"""Packing of tokenized documents into training sequences, best fit by length.

Placing documents one by one would need all of them in one place.  The plan
only needs to know how many pieces there are of each length: best fit runs
over that histogram, moving whole groups of alike sequences at once, and
gives every length a list of slots.  Each piece then takes the slot of its
rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zlib import crc32

from wattscore.session import stored
from wattscore.llm.text_arrays import BLANKS, Words, chunks, lower_ascii

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task string, place long"
PLAN = "length long, from_rank long, to_rank long, sequence long, per_sequence long, offset long"


def pack(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """The place of every document in sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text``; ``vocabulary`` is the content of a
    ``tokenizers`` JSON file that looks at runs of letters one at a time.  A
    document is its token ids and then ``end_id``.  Only documents longer than
    ``size`` are cut, into full pieces and a last one.

    Returns ``doc_id``, ``piece``, ``start`` (in the document), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (in the sequence).  Sequences have no gaps.
    Null, empty and blank texts are ``end_id`` alone.  Repeated rows and rows
    without an id are packed like others.
    """
    pieces = stored(token_pieces(docs, vocabulary, size, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row per length, at most ``size`` of them.
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_slots(counts, size), PLAN)
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("place") + F.col("before"))
    # The plan's size depends on ``size`` alone, not on the data.
    slot = F.col("rank") - F.col("from_rank")
    return ranked.join(F.broadcast(plan.withColumnRenamed("length", "planned")),
                       (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + slot % F.col("per_sequence") * F.col("length")).alias("offset"))


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over a histogram of lengths.

    Each row of the result places the pieces of ``length`` with ranks from
    ``from_rank`` up to ``to_rank``: ``per_sequence`` of them side by side in
    each sequence from ``sequence`` on, the first at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # by free tokens: first sequence and number of alike ones
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=0)
            if free:
                first, number = room[free].pop()
                if not room[free]:
                    del room[free]
            else:
                free, first, number = size, opened, -(-left // (size // length))
                opened += number
            # The best fit for the next piece of this length is the same sequence, until it is full.
            each = free // length
            full, rest = min(number, left // each), 0
            if full:
                plan.append((length, rank, rank + full * each, first, each, size - free))
                room.setdefault(free - each * length, []).append((first, full))
            if full < number and (rest := left - full * each):
                plan.append((length, rank + full * each, rank + left, first + full, each, size - free))
                room.setdefault(free - rest * length, []).append((first + full, 1))
            unused = number - full - bool(rest)
            if unused:
                room.setdefault(free, []).append((first + number - unused, unused))
            rank, left = rank + full * each + rest, left - full * each - rest
        room.pop(0, None)
    return plan


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """The pieces of all documents; ``place`` numbers the pieces of one length within ``task``."""
    told = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, _encoder(told.value), size, end_id), PIECES)


def _pieces(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    task, placed = uuid.uuid4().hex, np.zeros(size + 1, np.int64)
    for batch in (part for whole in batches for part in chunks(whole)):
        ids, ends = encoder.encode(batch["text"])
        marks = ends + np.arange(1, len(ends) + 1)
        stream = np.full(len(ids) + len(ends), end_id, "<u4")
        inside = np.ones(len(stream), bool)
        inside[marks - 1] = False
        stream[inside] = ids
        totals = np.diff(np.r_[0, marks])
        parts = -(-totals // size)
        piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        length = np.minimum(np.repeat(totals, parts) - piece * size, size)
        first = np.repeat(marks - totals, parts) + piece * size
        order = np.argsort(length, kind="stable")
        new = np.searchsorted(length[order], length[order])
        place = np.empty(len(length), np.int64)
        place[order] = np.arange(len(length)) - new
        place += placed[length]
        placed += np.bincount(length, minlength=size + 1)
        data = memoryview(stream).cast("B")
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(pa.array(np.repeat(np.arange(len(parts)), parts))), "piece": piece.astype(np.int32),
            "start": piece * size, "length": length,
            "ids_crc32": np.array([crc32(data[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())], np.int64),
            "task": pa.array([task] * len(piece), pa.string()), "place": place})


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(vocabulary))


class WordEncoder:
    """Token ids of texts, with the ids of words seen lately kept in a table of fixed size."""

    SLOTS, WIDTH = 1 << 21, 5

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.names = np.zeros(self.SLOTS, np.uint64)
        self.sizes = np.zeros(self.SLOTS, np.uint8)
        self.ids = np.zeros((self.SLOTS, self.WIDTH), np.uint32)
        # Latin letters that the tokenizer's first steps turn into one piece, and what they turn them into.
        steps = {c: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c)) for c in map(chr, range(0x250)) if c.isalpha()}
        self.letters = str.maketrans({c: found[0][0] for c, found in steps.items() if len(found) == 1})

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids on end, and where each text ends among them."""
        column = pc.fill_null(column, "")
        # Special tokens, which start with "<", are known only in their own case; words are not.
        words = Words(column if pc.any(pc.match_substring(column, "<|")).as_py() else lower_ascii(column), BLANKS)
        words.split_last(b".,")
        names = words.hashes()
        slots = (names % np.uint64(self.SLOTS)).astype(np.int64)
        missing = np.flatnonzero(self.names[slots] != names)
        _, first, again = np.unique(names[missing], return_index=True, return_inverse=True)
        ids, sizes = self._new(words, missing[first])
        starts = np.cumsum(sizes) - sizes
        counts = self.sizes[slots].astype(np.int64)
        counts[missing] = sizes[again]
        ends = np.cumsum(counts)
        out = np.empty(ends[-1] if len(ends) else 0, np.uint32)
        known = np.ones(len(names), bool)
        known[missing] = False
        for k in range(self.WIDTH):
            use = np.flatnonzero(known & (counts > k))
            out[ends[use] - counts[use] + k] = self.ids[slots[use], k]
        lengths = sizes[again]
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(ends[missing] - lengths, lengths) + step] = ids[np.repeat(starts[again], lengths) + step]
        short = np.flatnonzero(sizes <= self.WIDTH)
        at = slots[missing[first[short]]]
        # Of several new words for one slot the last one stays.
        at, last = np.unique(at[::-1], return_index=True)
        short = short[::-1][last]
        self.names[at], self.sizes[at] = names[missing[first[short]]], sizes[short]
        for k in range(self.WIDTH):
            use = np.flatnonzero(sizes[short] > k)
            self.ids[at[use], k] = ids[starts[short[use]] + k]
        return out, np.r_[0, ends][words.first[1:]]

    def _new(self, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen words on end, and the number of each."""
        data, model, letters = words.data.tobytes(), self.tokenizer.model, self.letters.keys()
        texts = [data[a:b].decode() for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())]
        # A word of Latin letters is one piece for the model and can skip the costly steps before it.
        plain = [letters >= set(map(ord, text)) for text in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        found = [[t.id for t in model.tokenize(text.translate(self.letters))] if p else next(others).ids for text, p in zip(texts, plain)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum()), sizes
