"""Language identification with error-correcting output codes.

Every language gets a codeword.  One binary classifier for each bit tells the
languages with that bit from the others by the byte 3-grams of a text, and a
text is given the language whose codeword fits all classifiers best.  More
bits than needed let the others outvote a wrong one.  In the decoding a bit
counts for a language as much as its classifier separates that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.llm.text_arrays import chunks, lower_ascii, utf8

#: Buckets that 3-grams are hashed to.
FEATURES = 1 << 14
UNDETERMINED = "und"
_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 and 1), and for each bit the 3-gram weights and its worth for each language."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    worth: np.ndarray


def codewords(count: int, bits: int | None = None) -> np.ndarray:
    """A row of -1 and 1 for each of ``count`` languages.

    Up to seven languages get every way to part them in two; more get the
    random code with the largest least distance of 40.
    """
    if bits is None and count <= 7:
        splits = np.arange(1, 1 << max(count, 2) - 1)
        return np.where(splits >> np.arange(count)[:, None] & 1, 1, -1)
    pick = np.random.default_rng(11)
    tries = [pick.choice([-1, 1], (count, bits or 12 * int(np.ceil(np.log2(count))))) for _ in range(40)]
    return max(tries, key=lambda c: np.min(c.shape[1] - (c @ c.T) + 4 * c.shape[1] * np.eye(count)))


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without one of them are left out.

    All rows count.  What reaches the driver is one number for each language
    and 3-gram bucket.
    """
    rows = labelled.select("text", "lang").where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((len(languages), FEATURES), 0.5)
    np.add.at(table, (np.searchsorted(languages, counts["lang"]) if languages else [], counts["gram"].to_numpy(int)), counts["n"].to_numpy(float))
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((codes.shape[1], FEATURES), np.float32), np.ones(codes.shape))
    side = lambda sign: (codes == sign).T @ shares / (codes == sign).sum(axis=0)[:, None]
    weights = np.log(side(1)) - np.log(side(-1))
    margins = codes * (shares @ weights.T)
    weights /= np.abs(margins).mean(axis=0)[:, None]
    worth = np.clip(margins, 1e-3, None)
    return LanguageModel(languages, codes, weights.astype(np.float32), worth / worth.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel, margin: float = 0.1) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score``, ``ambiguous`` and ``version``.

    ``version`` is a hash that tells apart texts with the same id.
    ``score`` runs from 0 to 1.  ``ambiguous`` marks texts whose two best
    languages have scores within ``margin``.  A text that is null, empty or
    without letters is ``und`` with score 0, and so is every text if nothing
    was learned.  Ties go to the language that sorts first.
    """
    told = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        lambda batches: _identify(batches, told.value, margin), "doc_id long, lang_pred string, score double, ambiguous boolean, version long")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the language found in ``text`` as ``lang``, in place of the given one; all other columns stay."""
    told = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("doc"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("version"), "text")
    found = rows.mapInArrow(
        lambda batches: _identify(batches, told.value, 0.0, "doc"),
        f"doc_id long, lang_pred string, score double, ambiguous boolean, version long, doc {docs.schema.simpleString()}")
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of 3-gram buckets and the text each comes from."""
    data, bounds = utf8(lower_ascii(column))
    for low in range(0, len(data) - 2, _BLOCK):
        part = data[low:low + _BLOCK + 2].astype(np.uint32)
        gram = (part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]) * np.uint32(2654435761) >> np.uint32(18)
        places = np.arange(low, low + len(gram))
        first, last = (np.searchsorted(bounds, places[[0, -1]], side="right") - 1)
        text = np.repeat(np.arange(first, last + 1), np.diff(np.clip(bounds[first:last + 2], low, low + len(gram))))
        whole = places + 3 <= bounds[text + 1]
        yield gram[whole].astype(np.int64), text[whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in (part for whole in batches for part in chunks(whole)):
        codes = batch["lang"].dictionary_encode()
        names, lang = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        sums = np.zeros(len(names) * FEATURES, np.int64)
        for gram, text in _grams(batch["text"]):
            sums += np.bincount(lang[text] * FEATURES + gram, minlength=len(sums))
        for name, row in zip(names, sums.reshape(len(names), FEATURES)):
            totals[name] = totals.get(name, 0) + row
        if len(totals) > 500:
            yield from _rows(totals)
            totals = {}
    yield from _rows(totals)


def _rows(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for name, row in totals.items():
        gram = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(gram), pa.string()), "gram": gram.astype(np.int32), "n": row[gram]})


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel, margin: float, *keep: str) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in chunks(whole)):
        count = len(batch)
        sums, grams = np.zeros((len(model.weights), count)), np.zeros(count)
        for gram, text in _grams(batch["text"]):
            grams += np.bincount(text, minlength=count)
            for bit, weights in enumerate(model.weights):
                sums[bit] += np.bincount(text, weights[gram], minlength=count)
        lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in batch["text"]], bool)
        if not model.languages:
            lettered[:] = False
        names = np.array([*model.languages, UNDETERMINED], object)
        best, scores, close = np.full(count, len(model.languages)), np.zeros(count), np.zeros(count, bool)
        if model.languages and count:
            outputs = sums / np.maximum(grams, 1)
            losses = np.einsum("lb,lbn->ln", model.worth, np.logaddexp(0, -3 * model.codes[:, :, None] * outputs))
            losses = losses.round(12)  # Equal losses may differ in their last digits.
            fit = np.exp(-4 * (losses - losses.min(axis=0)))
            fit /= fit.sum(axis=0)
            order = np.sort(np.r_[fit, np.zeros((1, count))], axis=0)
            best = np.where(lettered, fit.argmax(axis=0), best)
            scores = np.where(lettered, order[-1], 0.0)
            close = lettered & (order[-1] - order[-2] < margin)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "lang_pred": pa.array(names[best], pa.string()), "score": scores, "ambiguous": close, "version": batch["version"],
            **{name: batch[name] for name in keep}})
