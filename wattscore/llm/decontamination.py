"""Benchmark passages in training documents, by winnowing.

A shared passage of ``window`` words has the same word runs in both texts, so
it also has the same run with the smallest hash.  Keeping that run's hash for
every window gives each text a few fingerprints, of which any two texts with
a common passage share one.  Documents that share a fingerprint with a
benchmark item are looked at again: around the shared runs, whole windows are
compared word by word.  Everything is done by Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattscore.session import stored

#: Words in a hashed run.
RUN = 5
#: A table of this many fingerprints is small enough to send to every executor; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``.  Words are
    runs of digits, letters and other non-ASCII characters, A to Z in lower
    case.  A passage is ``window`` consecutive words of an item, or all words
    of a shorter item.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage found), ``items`` (sorted ids, as text, of the items
    with passages in the document), ``contaminated`` and ``version``, a hash
    that tells apart texts with the same id.

    Null, empty and blank texts have no words and hit nothing, on either
    side.  Repeated rows and rows that share an id are judged one by one.
    Items without an id count as hits but are not listed.
    """
    items = stored(benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0), "items")
    # At most one length for every number below the window.
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < window).distinct().collect())
    marks = stored(_hashed(items).select(F.explode(_fingerprints(window, short)).alias("mark")).distinct(), "marks")
    passages = items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))), lambda k: _passage(k, F.lit(window)))).alias("passage"))
    # Passages of the same items carry one number for all of these, so a common passage costs one row a place.
    owned = passages.groupBy("passage").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    owned = stored(owned.withColumn("owners", F.xxhash64("items")), "passages")

    named = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("version"), "text")
    read = _hashed(named.select("doc_id", "id", "version", _words("text").alias("words")))
    known = stored(read.select("doc_id", "id", "version", F.size("words").alias("n_words"), _fingerprints(window, short).alias("marks")), "fingerprints")
    small = marks.count() <= BROADCAST_ROWS
    shared = (known.select("id", "version", F.explode("marks").alias("mark")).join(F.broadcast(marks) if small else marks, "mark")
              .groupBy("id", "version").agg(F.collect_set("mark").alias("shared")))

    near = named.select("id", "version", "text").join(shared.hint("shuffle_hash"), ["id", "version"])
    near = _hashed(near.select("id", "version", "shared", _words("text").alias("words")))
    candidates = near.select("id", "version", F.explode(_around(window, short)).alias("c")).select(
        "id", "version", "c.start", "c.length", "c.passage")
    found = stored(candidates.join(owned.select("passage", "owners"), "passage").groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "length")).alias("places"), F.collect_set("owners").alias("owners")), "places")
    listed = (found.select("id", "version", F.explode("owners").alias("owners"))
              .join(owned.select("owners", "items").dropDuplicates(["owners"]), "owners")
              .groupBy("id", "version").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p.start, p.start + p.length - 1)))))
    hits = found.select("id", "version", covered.alias("n_hit")).join(listed, ["id", "version"])
    return known.select("doc_id", "id", "version", "n_words").join(hits, ["id", "version"], "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"), "version")


def _words(text: str) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hashed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``runs``, the hash of every run of words, and ``hashes``, of every word."""
    hashed = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("runs", _runs(RUN))


def _runs(length: int) -> Column:
    last = F.size("hashes") - length
    run = F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(*(F.get("hashes", k + j) for j in range(length))))
    return F.when(last >= 0, run).otherwise(F.array().cast("array<long>"))


def _fingerprints(window: int, short: list[int]) -> Column:
    """The smallest run hash of every window, and every run as long as a short item."""
    span = max(1, window - RUN + 1)
    last = F.size("runs") - span
    least = F.transform(F.sequence(F.lit(0), last), lambda k: F.array_min(F.slice("runs", k + 1, span)) if span == 1 else F.least(*(F.get("runs", k + j) for j in range(span))))
    kept = F.when(last >= 0, least).otherwise(F.array().cast("array<long>"))
    return F.array_distinct(F.concat(kept, *(_runs(n) for n in short)))


def _passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _around(window: int, short: list[int]) -> Column:
    """The places and words of all passages that hold a shared run."""
    def at(runs: Column, length: int, before: int) -> Column:
        hit = F.filter(F.transform(runs, lambda h, k: F.when(F.array_contains("shared", h), k)), lambda k: k.isNotNull())
        starts = F.array_distinct(F.flatten(F.transform(hit, lambda k: F.sequence(F.greatest(k - before, F.lit(0)), k))))
        whole = F.filter(starts, lambda k: k + length <= F.size("words"))
        return F.transform(whole, lambda k: F.struct(k.alias("start"), F.lit(length).alias("length"), _passage(k, F.lit(length)).alias("passage")))

    return F.concat(at(F.col("runs"), window, window - RUN), *(at(_runs(n), n, 0) for n in short))
