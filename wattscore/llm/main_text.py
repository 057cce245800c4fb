"""The main text of web pages, by a graphical model over the tree of their blocks.

Every block is main text or not.  What a block is, how it is named and what
text it has speak for or against it; a potential on each pair of parent and
child says how they go together, more strictly if the child is a plain
paragraph, item or cell.  Messages passed up and down the tree sum
over all labellings and give each block the exact chance of being main text.
The weights are those that make the labels of marked pages most likely.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattscore.llm.page_tree import Page, read_page

_SIZES = np.array([1, 25, 100, 300])
_SHARES = np.array([0.01, 0.25, 0.6, 0.95])
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r"""\bdata-main\s*=\s*["']?([01])""")
#: Blocks that tell by themselves that a new part begins, as does a name.
_PARTS = frozenset("article aside dialog fieldset footer form header main menu nav section".split())
#: Pages that are labelled at once.
PAGES = 500


@dataclass(frozen=True)
class MainTextModel:
    """A number for each known feature, their weights, and the potentials by kind of child and labels of parent and child."""

    features: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray


class _Forest:
    """Blocks of several pages, their features and the order in which messages pass."""

    def __init__(self, pages: list[Page], features: dict[str, int], learn: bool = False):
        sizes = [len(p.tags) for p in pages]
        self.first = np.r_[0, np.cumsum(sizes)].astype(np.int64)
        self.parent = np.concatenate([np.array(p.parents) + (low if low else 0) for p, low in zip(pages, self.first)]) if pages else np.zeros(0, np.int64)
        self.parent[self.first[:-1]] = -1
        self.text_block = np.concatenate([np.zeros(0, np.int64), *(np.array([b for b, _ in p.texts], np.int64) + low for p, low in zip(pages, self.first))])
        depth = np.zeros(self.first[-1], np.int64)
        for node, parent in enumerate(self.parent.tolist()):
            if parent >= 0:
                depth[node] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        self.kind = np.array([bool(names) or tag in _PARTS for p in pages for tag, names in zip(p.tags, p.names)], np.int64)
        self.node, self.feature = self._features(pages, features, learn)
        # Plain blocks of one parent share one voice, or a long list of short paragraphs would outvote all else.
        plain = np.bincount(self.parent + 1, 1 - self.kind, len(self.parent) + 1)
        self.voice = np.where(self.kind == 1, 1, 1 / np.maximum(plain[self.parent + 1], 1))[self.node]

    def _features(self, pages: list[Page], known: dict[str, int], learn: bool) -> tuple[np.ndarray, np.ndarray]:
        number = (lambda name: known.setdefault(name, len(known))) if learn else known.get
        cache: dict[tuple[str, str, str], list[int]] = {}
        nodes, found = [], []
        for page, low in zip(pages, self.first.tolist()):
            for k, (tag, names, parent) in enumerate(zip(page.tags, page.names, page.parents)):
                key = tag, names, page.tags[parent] if parent >= 0 else "-"
                if key not in cache:
                    said = {f"name {w.lower()[:7]}" for w in _WORD.findall(names)}
                    cache[key] = [n for n in map(number, [f"tag {tag}", f"in {key[2]}", *sorted(said)]) if n is not None]
                found += cache[key]
                nodes += [low + k] * len(cache[key])
        chars = np.array([len(t) for p in pages for _, t in p.texts], float)
        stops = np.array([sum(map(t.count, ".,;!?")) for p in pages for _, t in p.texts], float)
        links = np.array([n for p in pages for n in p.links], float)
        total = np.stack([np.bincount(self.text_block, x, self.first[-1]) for x in (chars, links, stops)])
        below = total.copy()
        for level in self.levels[:0:-1]:
            for row in below:
                np.add.at(row, self.parent[level], row[level])
        every = np.arange(self.first[-1])
        for name, (size, linked, stopped) in (("own", total), ("all", below)):
            facts = [("links", np.where(size > 0, np.searchsorted(_SHARES, linked / np.maximum(size, 1), "right"), 9))]
            if name == "own":
                facts += [("size", np.searchsorted(_SIZES, size, "right")), ("stops", np.searchsorted([0.5, 2.5], stopped))]
            for kind, value in facts:
                ids = np.array([-1 if (n := number(f"{name} {kind} {v}")) is None else n for v in range(10)])[value]
                nodes += every[ids >= 0].tolist()
                found += ids[ids >= 0].tolist()
        return np.array(nodes, np.int64), np.array(found, np.int64)

    def marginals(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each block to be main text, and of each pair of labels of it and its parent."""
        count, pairs = len(self.parent), pairs[self.kind]
        up = np.zeros((count, 2))
        up[:, 1] = np.bincount(self.node, weights[self.feature] * self.voice, count)
        sent = np.zeros((count, 2))
        for level in self.levels[:0:-1]:
            sent[level] = np.logaddexp.reduce(pairs[level] + up[level][:, None, :], axis=2)
            np.add.at(up, self.parent[level], sent[level])
        belief, both = up.copy(), np.zeros((count, 2, 2))
        for level in self.levels[1:]:
            above = belief[self.parent[level]] - sent[level]
            joint = above[:, :, None] + pairs[level] + up[level][:, None, :]
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            both[level] = np.exp(joint)
            belief[level] = np.logaddexp.reduce(joint, axis=1)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), both


def train(marked: Iterable[str], steps: int = 150) -> MainTextModel:
    """Learn from pages whose main text is marked as in ``page_examples``.

    The pages are held in memory: a few hundred are enough.
    """
    pages, features = [read_page(html) for html in marked], {}
    forest = _Forest(pages, features, learn=True)
    label = np.zeros(len(forest.parent), np.int64)
    for node, (attributes, parent) in enumerate(zip((a for p in pages for a in p.attributes), forest.parent.tolist())):
        mark = _MARK.search(attributes)
        label[node] = int(mark[1]) if mark else label[parent] if parent >= 0 else 0
    seen = np.bincount(forest.feature, label[forest.node] * forest.voice, len(features))
    child = np.flatnonzero(forest.parent >= 0)
    pairs_seen = np.zeros((2, 2, 2))
    np.add.at(pairs_seen, (forest.kind[child], label[forest.parent[child]], label[child]), 1)
    values = np.zeros(len(features) + 8)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):  # gradient ascent with a step length for each weight
        chance, both = forest.marginals(values[:-8], values[-8:].reshape(2, 2, 2))
        slope = np.r_[seen - np.bincount(forest.feature, chance[forest.node] * forest.voice, len(features)), (pairs_seen - [both[forest.kind == k].sum(axis=0) for k in (0, 1)]).ravel()] - values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return MainTextModel(features, values[:-8], values[-8:].reshape(2, 2, 2))


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Takes ``page_id``, ``url`` and ``html``.  Texts of blocks that are more
    likely main text than not are joined by line breaks in page order.  A page
    that is null, empty or without main text has an empty text.  Every row
    gives one row, also if it repeats another; an empty table gives none.
    """
    told = pages.sparkSession.sparkContext.broadcast(model)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        lambda batches: _extract(batches, told.value), "page_id long, url string, text string")


def main_texts(html: list[str], model: MainTextModel) -> list[str]:
    """The main text of each page."""
    pages = [read_page(text) for text in html]
    forest = _Forest(pages, model.features)
    chosen = iter((forest.marginals(model.weights, model.pairs)[0] > 0.5)[forest.text_block].tolist())
    return ["\n".join([text for _, text in page.texts if next(chosen)]) for page in pages]


def _extract(batches: Iterator[pa.RecordBatch], model: MainTextModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), PAGES):
            part = batch.slice(low, PAGES)
            texts = main_texts([html or "" for html in part["html"].to_pylist()], model)
            yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string())})
