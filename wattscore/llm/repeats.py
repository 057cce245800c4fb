"""Removal of passages that an earlier document already holds.

A passage of ``window`` words counts as repeated when the same words also
stand in a document with a smaller id.  Hashing every window of a corpus and
shuffling the hashes would move more bytes than the text has, so the search
has two steps:

1. Short runs of words are hashed only where their position modulo a period
   lies in a difference cover.  For any two positions some shift below the
   period moves both into the cover, so two copies of a long passage always
   share one hashed run, however they are aligned.
2. Only around runs that several documents have, the match is extended: the
   hashes of the full windows decide.

Both steps ask the same question, which keys of a document others have too,
and answer it from one row per key and block of text, so a passage that a
third of all documents share costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.llm.text_arrays import Words, chunks, mix, text_column

#: Difference covers by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
NO_ID = -(1 << 63)
#: Bytes of text whose keys one task holds.
BUCKET_BYTES = 128 << 20
_BLOCKS = pa.schema([("bucket", pa.int32()), ("told", pa.bool_()), ("docs", pa.binary()), ("keys", pa.binary())])


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document without the words that repeated passages cover.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by one space.  Words are
    runs without ASCII white space.  Windows are judged on the input, not on
    what is left.

    Null and empty texts have no words and return an empty text.  A document
    without an id is kept whole and makes no other one a repeat.  Repeated
    rows, and rows that share an id, are no repeats of each other.  Windows
    are compared by 64-bit hashes.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    near = _keys_of_several(texts.select("key", "text"), lambda words, hashes, _: _anchors(words, hashes, window), buckets, later=False)
    # Both joins read the same columns of the texts, so Spark shuffles them once for both.
    around = texts.join(near.hint("shuffle_hash"), "key").select("doc_id", "key", "text", "known")
    repeated = _keys_of_several(around, lambda words, hashes, batch: _extended(words, hashes, batch, window), buckets, later=True)
    return texts.join(repeated.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "known").mapInArrow(
        lambda batches: _without_repeats(batches, window),
        "doc_id long, n_words long, n_removed long, text string")


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of short runs at cover positions, and the word each starts at."""
    period = max(p for p in COVERS if 2 * p <= window + 1)
    keys, at = words.runs(hashes, window - period + 1)
    chosen = np.isin((at - words.first[words.text[at]]) % period, COVERS[period])
    return keys[chosen], at[chosen]


def _extended(words: Words, hashes: np.ndarray, batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the full windows that hold a run known from another document."""
    keys, at = _anchors(words, hashes, window)
    hits = np.zeros(len(hashes) + 1, np.int64)
    hits[at[_known(words.text[at], keys, batch)] + 1] = 1
    hits = np.cumsum(hits)
    windows, start = words.runs(hashes, window)
    period = max(p for p in COVERS if 2 * p <= window + 1)
    held = hits[start + period] > hits[start]
    return windows[held], start[held]


def _known(text: np.ndarray, keys: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Whether each key is in its own document's column ``known``."""
    lists = batch["known"]
    owners = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    told = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(keys ^ mix(text.astype(np.uint64)), told ^ mix(owners.astype(np.uint64)))


def _keys_of_several(texts: DataFrame, extract, buckets: int, later: bool) -> DataFrame:
    """For each document the keys that other documents have too: ``key``, ``known`` array.

    Each of the ``buckets`` is a task of its own.  With ``later`` the document
    with the smallest id is not told of its keys.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole)):
            words = Words(batch["text"])
            keys, at = extract(words, words.hashes(), batch)
            docs = batch["key"].to_numpy()[words.text[at]]
            docs, keys, new, told = _compared(docs[docs != NO_ID], keys[docs != NO_ID], later)
            # What this block already tells goes to any bucket; one row a key asks the other blocks.
            yield from _by_bucket(docs[told], keys[told], docs[told] % buckets, True)
            yield from _by_bucket(docs[new], keys[new], (keys[new] % np.uint64(buckets)).astype(np.int64), False)

    def answers(table: pa.Table) -> pa.Table:
        parts = {True: [], False: [(b"", b"")]}
        for told, *part in zip(*(table[c].to_pylist() for c in ("told", "docs", "keys"))):
            parts[told].append(part)
        docs, keys = (b"".join(x) for x in zip(*parts[False]))
        docs, keys, _, told = _compared(np.frombuffer(docs, np.int64), np.frombuffer(keys, np.uint64), later)
        docs, keys = (b"".join(x) for x in zip((docs[told].tobytes(), keys[told].tobytes()), *parts[True]))
        docs, keys = np.frombuffer(docs, np.int64), np.frombuffer(keys, np.uint64)
        return pa.Table.from_batches(_by_bucket(docs, keys, docs % buckets, True), _BLOCKS)

    def lists(table: pa.Table) -> pa.Table:
        docs, keys = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("docs", "keys"))
        order = np.argsort(docs, kind="stable")
        docs, keys = docs[order], keys[order]
        first = np.flatnonzero(_changes(docs))
        return pa.table({"key": docs[first], "known": pa.ListArray.from_arrays(pa.array(np.r_[first, len(docs)], pa.int32()), pa.array(keys))})

    # Keys travel in blocks, to a bucket of keys and then to one of documents, not as a row for each.
    columns = "bucket int, told boolean, docs binary, keys binary"
    dealt = lambda rows: rows.repartitionById(buckets, F.col("bucket")).groupBy("bucket")
    return dealt(dealt(texts.mapInArrow(blocks, columns)).applyInArrow(answers, columns)).applyInArrow(lists, "key long, known array<long>")


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a sorted array starts a new value."""
    return np.r_[True, values[1:] != values[:-1]][:len(values)]


def _compared(docs: np.ndarray, keys: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both arrays by key, the first row of each key, and the rows whose key several documents have."""
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    new = _changes(keys)
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    least = docs[first][group]
    last = np.flatnonzero(np.r_[new[1:], True][:len(new)])
    most = docs if later else docs[last][group]
    return docs, keys, new, most > least


def _by_bucket(docs: np.ndarray, keys: np.ndarray, bucket: np.ndarray, told: bool) -> Iterator[pa.RecordBatch]:
    if not len(docs):
        return
    order = np.lexsort((docs, bucket))
    docs, keys, bucket = docs[order], keys[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    pieces = list(zip(cuts[:-1], cuts[1:]))
    yield pa.RecordBatch.from_pydict({
        "bucket": bucket[cuts[:-1]].astype(np.int32), "told": np.full(len(pieces), told),
        "docs": pa.array([docs[a:b].tobytes() for a, b in pieces], pa.binary()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary())})


def _without_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in chunks(whole)):
        words = Words(batch["text"])
        covered = np.zeros(len(words.starts) + 1, np.int64)
        if batch["known"].null_count < len(batch):
            keys, start = words.runs(words.hashes(), window)
            start = start[_known(words.text[start], keys, batch)]
            np.add.at(covered, start, 1)
            np.add.at(covered, start + window, -1)
        kept = np.cumsum(covered)[:-1] == 0
        removed = np.r_[0, np.cumsum(~kept)]
        data, _, bounds = words.joined(kept)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": words.counts,
            "n_removed": removed[words.first[1:]] - removed[words.first[:-1]], "text": text_column(data, bounds)})
