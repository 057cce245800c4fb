"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of a
random plane it lies on, and keeps the strings in a sorted array.  A query
descends to the longest prefix that it shares with some string of some tree.
Then it ascends in all trees at once, a bit at a time, and takes in the
strings with ever shorter common prefixes, until it has candidates enough; if
these are fewer than the neighbours asked for, all vectors are.
The original vectors of the candidates are compared exactly.

Vectors are dealt into shards, each with a forest of its own, and queries
into blocks, so a task holds one shard and one block whatever the corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_ROWS = 16_384, 2_048
#: Bits in a hash string.
DEPTH = 32
FOUND = "query_id long, version long, vec_id long, score double"


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 64, share: float = 1.0) -> DataFrame:
    """The ``k`` nearest vectors of every query, by inner product.

    Takes ``vec_id`` and ``embedding``; ``is_query`` says which rows are
    queries.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties in order of ``vec_id``.  A query looks on until its prefixes hold
    ``share`` times the rows of a shard, counted once for each tree; more
    trees and a larger share find more of the true neighbours.

    Vectors that are null, zero, or hold null or non-finite numbers take no
    part, nor do rows without an id and vectors of another length than most.
    A row is no neighbour of rows with its own id.  A repeated query is
    answered once; other repeated rows are neighbours as often as they are.
    """
    value = F.col("embedding").cast("array<double>")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select("vec_id", value.alias("vector"), is_query.alias("asks")).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).where("norm > 0")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max("norm").alias("norm")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["size"])
    shards, blocks = -(-sizes.n // SHARD_ROWS), max(1, -(-sizes.asking // BLOCK_ROWS))
    version = F.xxhash64("vector")
    # Both sides need the same types for their keys to meet.
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = usable.select("vec_id", "vector", part(shards).alias("shard"), every(blocks).alias("block"))
    queries = usable.where("asks").select("vec_id", "vector", version.alias("version")).distinct().select(
        "vec_id", "vector", "version", part(blocks).alias("block"), every(shards).alias("shard"))
    top = float(sizes.norm)
    found = rows.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        lambda shard, block: _search(shard, block, k, trees, share, top), FOUND)
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(shard: pa.Table, block: pa.Table, k: int, trees: int, share: float, top: float) -> pa.Table:
    ids, vectors = _matrix(shard)
    asked, queries = _matrix(block)
    out = [[], [], [], []]
    if len(ids) and len(asked):
        versions = block["version"].to_numpy()
        for q, near in enumerate(_candidates(vectors, queries, trees, share * len(ids), top)):
            near = near[ids[near] != asked[q]]
            if len(near) < k:
                near = np.flatnonzero(ids != asked[q])
            scores = vectors[near] @ queries[q]
            if len(near) > k:
                kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                near, scores = near[kept], scores[kept]
            order = np.lexsort((ids[near], -scores))[:k]
            for column, values in zip(out, (np.full(len(order), asked[q]), np.full(len(order), versions[q]), ids[near[order]], scores[order])):
                column.append(values)
    return pa.table({name: np.concatenate([np.zeros(0, kind), *column]) for name, kind, column in zip(
        ("query_id", "version", "vec_id", "score"), (np.int64, np.int64, np.int64, float), out)})


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["vector"].combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1) if len(table) else np.zeros((0, 1))


def _candidates(vectors: np.ndarray, queries: np.ndarray, trees: int, enough: float, top: float):
    """For each query the rows that share a long enough prefix with it in any tree."""
    # With one more coordinate all vectors are equally long, so the angle to a query follows the inner product.
    extra = np.sqrt(np.maximum(top - (vectors ** 2).sum(axis=1), 0))
    planes = np.random.default_rng(17).normal(size=(trees, vectors.shape[1] + 1, DEPTH))
    powers = 1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64)
    strings, orders, asked = [], [], []
    for plane in planes:
        codes = (vectors @ plane[:-1] + extra[:, None] * plane[-1] > 0) @ powers
        orders.append(np.argsort(codes, kind="stable"))
        strings.append(codes[orders[-1]])
        asked.append((queries @ plane[:-1] > 0) @ powers)
    first, last = np.zeros((2, trees, len(queries)), np.int64)
    searching = np.arange(len(queries))
    for cut in range(DEPTH + 1):
        for t in range(trees):
            low = asked[t][searching] >> cut << cut
            first[t, searching] = np.searchsorted(strings[t], low)
            last[t, searching] = np.searchsorted(strings[t], low + (1 << cut))
        searching = searching[(last - first)[:, searching].sum(axis=0) < enough]
        if not len(searching):
            break
    for q in range(len(queries)):
        near = np.zeros(len(vectors), bool)
        for t in range(trees):
            near[orders[t][first[t, q]:last[t, q]]] = True
        yield np.flatnonzero(near)
