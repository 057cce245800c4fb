"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for the majority of the hashes of a document's word
runs, so texts that share most runs differ in few bits.  Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked
documents form components.

Fingerprints within the radius agree on all but ``radius`` of any blocks the
64 bits are cut into.  Each choice of blocks that stay equal is a table of
buckets, and only fingerprints of one bucket are compared.  Within buckets
the comparison is bit-sliced: bit planes hold one bit of 64 fingerprints in a
machine word, carry-save counters add up the differing bits of 64 pairs at a
time, and rows whose 64 partners are all beyond the radius are left early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.llm.components import component_roots
from wattscore.session import stored
from wattscore.llm.text_arrays import Words, chunks, lower_ascii

#: Fingerprints of one bucket that one task compares; larger buckets are dealt out as pairs of tiles.
TILE = 1 << 16
_ALL = np.uint64((1 << 64) - 1)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The fingerprint and the component of every document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id``, the smallest id that links reach, ``version``, a
    hash that tells apart texts with the same id, and ``component``, a number
    that is the component's own even if no document in it has an id.  A to Z
    count as lower case.  A text of fewer than ``shingle`` words is hashed as
    a whole; null, empty and blank texts have fingerprint zero and are linked
    like any other.  Rows without an id have a component too, null if no
    linked document has an id.  Repeated rows come back as often as they are.
    """
    marked = stored(docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle), "doc_id long, version long, bits long"), "fingerprints")
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = component_roots(close_pairs(nodes.select("bits"), radius))
    placed = stored(nodes.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "least", F.coalesce("root", "bits").alias("root")), "placed")
    # Written before the join, so that Spark can split a component with very many fingerprints.
    names = stored(placed.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    members = placed.join(names, "root").select("bits", "component_id", F.col("root").alias("component"))
    return marked.join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "version", "component")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in chunks(whole)):
        words = Words(lower_ascii(batch["text"]))
        data, places, _ = words.joined()
        first, last = words.first[:-1], words.first[1:]
        runs = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
        ends = np.r_[0, np.cumsum(runs)]
        start = np.arange(ends[-1]) + np.repeat(first - ends[:-1], runs)
        stop = np.minimum(start + shingle, np.repeat(last, runs))
        text, digest = data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(places[start].tolist(), (places[stop] - 1).tolist())), np.uint64, len(start))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "version": batch["version"], "bits": _majority(hashes, ends).view(np.int64)})


def _majority(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each stretch of hashes the bits that more than half of them have."""
    out, runs = np.zeros(len(ends) - 1, np.uint64), np.diff(ends)
    full = np.flatnonzero(runs)
    if len(full):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int32), ends[full])
            out[full] |= (2 * ones > runs[full]).astype(np.uint64) << np.uint64(bit)
    return out


def close_pairs(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within the radius.

    Of a group of close fingerprints only a spanning star is returned, not
    every pair.
    """
    masks = _tables(nodes.count(), radius)
    keys = F.array(*(F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks)))
    rows = nodes.select("bits", F.explode(keys).alias("k")).select("k.table", "k.key", "bits")
    large = rows.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.hash("bits"), tiles)
    pair = F.transform(F.sequence(F.lit(0), tiles - 1), lambda x: F.struct(F.least(x, own).alias("low"), F.greatest(x, own).alias("high")))
    single = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    dealt = rows.join(large, ["table", "key"], "left").select(
        "table", "key", "bits", F.explode(F.when(F.col("n").isNull(), single).otherwise(pair)).alias("tile"))
    group = ["table", "key", "low", "high"]
    return (dealt.select("table", "key", "tile.low", "tile.high", "bits").repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(lambda batches: _links(batches, radius), "a long, b long"))


def _tables(count: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within the radius agree on one.

    The bits are cut into more blocks for more fingerprints, so that a bucket
    holds about one machine word of them.
    """
    for blocks in range(radius + 1, 65):
        kept = blocks - radius
        if count >> (64 * kept // blocks) <= 64 or blocks == radius + 5:
            break
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(parts, kept)]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the sorted rows, a number of whole buckets at a time."""
    held = None
    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in ("table", "key", "low", "high", "bits")])
        held = rows if held is None else np.concatenate([held, rows], axis=1)
        if held.shape[1] >= TILE:
            new = np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(axis=0))
            if len(new):
                yield _compared(held[:, :new[-1] + 1], radius)
                held = held[:, new[-1] + 1:]
    if held is not None:
        yield _compared(held, radius)


def _compared(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    changes = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
    sizes = np.diff(np.r_[0, changes, rows.shape[1]])
    shared = np.repeat(sizes > 1, sizes)
    bits, sizes = rows[4, shared].view(np.uint64), sizes[sizes > 1]
    roots = _spanned(bits, np.repeat(np.cumsum(sizes), sizes), radius)
    linked = np.flatnonzero(roots != np.arange(len(bits)))
    return pa.RecordBatch.from_pydict({"a": bits[linked].view(np.int64), "b": bits[roots[linked]].view(np.int64)})


def _spanned(bits: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint a close one it hangs below; ``ends`` is where its bucket ends."""
    roots, rows = np.arange(len(bits)), np.arange(len(bits))
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint64)
    padded[:len(bits)] = bits
    planes = np.stack([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64) for b in range(64)])
    shift = 0
    while len(rows):
        for part in np.array_split(rows, -(-len(rows) // TILE)):
            a, b = _within(bits, planes, part, part // 64 + shift, ends[part], radius)
            while len(a):
                # Only roots get a new pointer: that of any other row is its one link to the rows merged before.
                np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                open_ = roots[a] != roots[b]
                a, b = a[open_], b[open_]
        shift += 1
        rows = rows[(rows // 64 + shift) * 64 < ends[rows]]
    return roots


def _within(bits: np.ndarray, planes: np.ndarray, rows: np.ndarray, word: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each row and those of the 64 fingerprints in ``word`` that follow it in its bucket and are close."""
    lanes = lambda count: np.where(count >= 64, _ALL, (np.uint64(1) << np.minimum(count, 63).astype(np.uint64)) - np.uint64(1))
    beyond = ~(lanes(np.clip(ends - word * 64, 0, 64)) & ~lanes(np.clip(rows + 1 - word * 64, 0, 64)))
    # The counters start so high that the last carry comes with the first bit beyond the radius.
    size = max(1, int(radius).bit_length())
    counters = [np.full(len(rows), _ALL if (1 << size) - 1 - radius >> k & 1 else 0, np.uint64) for k in range(size)]
    for bit in range(64):
        carry = planes[bit][word] ^ (np.uint64(0) - (bits[rows] >> np.uint64(bit) & np.uint64(1)))
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if bit % 8 == 7:
            left = beyond != _ALL
            rows, word, beyond, counters = rows[left], word[left], beyond[left], [c[left] for c in counters]
    close = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(close)
    return rows[at], word[at] * 64 + lane
