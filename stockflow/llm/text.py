"""Vectorised words and hashes of Arrow text columns.

Python workers get documents in Arrow batches. The functions here work on the
UTF-8 bytes of many texts at once: they find the words, hash them and hash runs
of them with a few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 20

_byte = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = (_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D))
#: All of ASCII but digits and lower-case letters ends a word.
NOT_ALPHANUMERIC = (_byte < 0x80) & ~(((_byte >= 0x30) & (_byte <= 0x39))
                                      | ((_byte >= 0x61) & (_byte <= 0x7A)))
LOWER = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mix(_byte.astype(U64) + U64(0x9E3779B97F4A7C15))


class RunHasher:
    """64-bit hashes of runs ``values[start:end]``, all from one running sum.

    A run's value is ``sum(values[start + i] * B**i)`` modulo 2**64. ``B`` is odd,
    so it has an inverse, and the sum up to each position serves every run.
    """

    _base = 0x9E3779B97F4A7C15 | 5

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, U64)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(values):
            size = len(values) + 2 + len(values) // 4
            up, down = np.full(size, self._base, U64), np.full(size, pow(self._base, -1, 1 << 64), U64)
            up[0] = down[0] = 1
            self._up, self._down = np.cumprod(up), np.cumprod(down)
        total = np.zeros(len(values) + 1, U64)
        np.cumsum(values * self._up[:len(values)], out=total[1:])
        return total

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = self._sums(values)
        runs = (total[ends] - total[starts]) * self._down[starts]
        return mix(runs + (ends - starts).astype(U64))

    def without_each(self, values: np.ndarray) -> np.ndarray:
        """For every ``i``, the hash of all of ``values`` but the ``i``-th."""
        total = self._sums(values)
        runs = total[:-1] + (total[-1] - total[1:]) * self._down[1]
        return mix(runs + U64(len(values) - 1))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, to bound memory.

    A longer text comes alone and whole.
    """
    sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts in them; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def value_hashes(column: pa.Array, hasher: RunHasher) -> np.ndarray:
    """64-bit hash of each whole string of a column."""
    data, bounds = text_bytes(column)
    return hasher(_BYTE_VALUE[data], bounds[:-1], bounds[1:])


class Words:
    """The words of a slice of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i``
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, ends_word: np.ndarray = WHITE_SPACE, lower: bool = True):
        data, self.bounds = text_bytes(column)
        self.data = LOWER[data] if lower else data
        inside = ~ends_word[self.data]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(data))]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edges], after[edges - 1] = False, False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, hasher: RunHasher) -> np.ndarray:
        return hasher(_BYTE_VALUE[self.data], self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` consecutive words inside one text, or the whole shorter text.

    Returns each window's first word, the word after its last, and its text. Texts
    without words have no window.
    """
    counts = np.diff(first)
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    start = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text]
    return start, np.minimum(start + size, first[text + 1]), text


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)
