"""Words of many texts as numpy arrays, for use inside Arrow tasks.

Texts stay in Arrow's UTF-8 buffers: a word is a byte range, and its 64-bit
hash comes from prefix sums over the bytes, so no Python object is made for
a word.  Equal words have equal hashes in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 4 << 20
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1

#: True for the bytes that separate words: space and the controls from tab to carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_BLOCK, base, np.uint64)])


_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``CHUNK_BYTES`` of text each, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text starts and ends; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words:
    """The words of several texts.

    ``starts`` and ``ends`` are byte positions, ``text`` is the index of each
    word's text, and ``first[i]`` is the number of words before text ``i``.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = BLANKS):
        self.data, self.bounds = utf8(column)
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~separators[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        cuts = self.bounds
        joined = before.copy()
        joined[cuts] = False
        self.starts = np.flatnonzero(inside & ~joined)
        over = ~inside
        over[cuts] = True
        self.ends = np.flatnonzero(before & over)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        at = np.zeros((2, len(self.starts)), np.uint64)
        carry, scale, ends = np.uint64(0), 1, (self.starts, self.ends)
        for low in range(0, len(self.data) + 1, _BLOCK):
            part = self.data[low:low + _BLOCK]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * _UP[:len(part)], out=sums[1:])
            sums = sums * np.uint64(scale) + carry
            for row, places in zip(at, ends):
                a, b = np.searchsorted(places, (low, low + _BLOCK))
                row[a:b] = sums[places[a:b] - low]
            carry, scale = sums[-1], scale * int(_UP[_BLOCK]) & _MASK
        shifts = np.array([pow(int(_DOWN[_BLOCK]), k, 1 << 64) for k in range(len(self.data) // _BLOCK + 1)], np.uint64)
        return mix((at[1] - at[0]) * _DOWN[self.starts % _BLOCK] * shifts[self.starts // _BLOCK])

    def split_last(self, marks: bytes) -> None:
        """Make the last byte of a word a word of its own, where it is one of ``marks`` behind an ASCII letter."""
        last = np.isin(self.data[self.ends - 1], np.frombuffer(marks, np.uint8)) & (self.ends - self.starts > 1)
        letter = self.data[self.ends - 2] | np.uint8(0x20)
        pieces = 1 + (last & (letter >= 0x61) & (letter <= 0x7A))
        second = np.zeros(pieces.sum(), bool)
        second[np.cumsum(pieces)[pieces == 2] - 1] = True
        starts, ends = np.repeat(self.starts, pieces), np.repeat(self.ends, pieces)
        self.starts, self.ends = np.where(second, ends - 1, starts), np.where(np.r_[second[1:], [False] * bool(len(second))], ends - 1, ends)
        self.first = np.r_[0, np.cumsum(pieces)][self.first]
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``length`` consecutive words of one text, and the index of the first word of each."""
        n = max(0, len(hashes) - length + 1)
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total = total * np.uint64(_BASE) + hashes[k:k + n]
        whole = np.flatnonzero(self.text[:n] == self.text[length - 1:length - 1 + n])
        return mix(total[whole]), whole

    def joined(self, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The kept words with one space after each: bytes, where each word starts, and where each text starts."""
        starts, ends, text = self.starts, self.ends, self.text
        if kept is not None:
            starts, ends, text = starts[kept], ends[kept], text[kept]
        places = np.r_[0, np.cumsum(ends - starts + 1)]
        source = np.arange(places[-1]) - np.repeat(places[:-1] - starts, np.diff(places))
        source[places[1:] - 1] = 0
        out = self.data[source]
        out[places[1:] - 1] = 0x20
        return out, places, places[np.searchsorted(text, np.arange(len(self.counts) + 1))]


def lower_ascii(column: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and every other character as it is."""
    data, bounds = utf8(column)
    capital = (data >= 0x41) & (data <= 0x5A)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds), pa.py_buffer(data + capital * np.uint8(32)))


def text_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts that end with one separator each, as an Arrow column without it."""
    whole = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data))
    return pc.utf8_rtrim(whole, " ").cast(pa.string())
