"""Vectorised text helpers that run inside tasks on Arrow string columns.

A string column already holds all its texts in one UTF-8 buffer.  These helpers
hash every word, prefix or shingle of that buffer with a few numpy passes, so no
Python string is made per word.  Texts are taken in groups of about
``GROUP_BYTES``, which bounds a task's memory by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base & _MASK, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _table(changes: dict[int, int]) -> np.ndarray:
    t = np.arange(256, dtype=np.uint8)
    for k, v in changes.items():
        t[k] = v
    return t


LOWER = _table({c: c + 32 for c in range(65, 91)})
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
# Letters are a-z, A-Z and every byte of a non-ASCII character.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of texts; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a group of texts: byte ranges, and prefix hashes that give any substring's hash at once.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE,
                 fold_accents: bool = False):
        low = LOWER[data]
        if fold_accents:  # the Latin-1 capitals in UTF-8, 0xC3 0x80 to 0xC3 0x9E
            hit = np.flatnonzero(data[:-1] == 0xC3) + 1
            hit = hit[(data[hit] >= 0x80) & (data[hit] <= 0x9E)]
            low[hit] += 32
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = ~separators[data]
        begin = inside[:-1].copy()
        begin[1:] &= ~inside[:-2]
        cuts = offsets[1:-1]
        cuts = cuts[cuts < len(data)]
        begin[cuts] = inside[cuts]  # a word never runs on into the next text
        self.start = np.flatnonzero(begin)
        stop = inside[:-1].copy()
        stop &= ~inside[1:]
        if len(cuts):
            stop[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        self.end = np.flatnonzero(stop) + 1
        size = 1 << max(12, int(len(data)).bit_length())
        power, self._inverse = _powers(size)
        self._sum = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_HASH[low] * power[:len(data)], out=self._sum[1:])
        self.bounds = np.searchsorted(self.start, offsets)

    def hashes(self, end: np.ndarray | None = None, start: np.ndarray | None = None) -> np.ndarray:
        """Hash of each word, or of its part from ``start`` up to ``end``."""
        start, end = self.start if start is None else start, self.end if end is None else end
        return mix((self._sum[end] - self._sum[start]) * self._inverse[start])


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in text order, and their bounds by text.

    A text with fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    count = np.diff(bounds)
    full = np.maximum(count - width + 1, 0)
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width):
        if n > 0:
            rolled += words[k:k + n] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
    short = (count > 0) & (full == 0)
    out_bounds = np.concatenate([[0], np.cumsum(full + short)])
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    if n > 0:
        keep = np.zeros(len(words) + 1, dtype=np.int32)
        has = full > 0
        np.add.at(keep, bounds[:-1][has], 1)
        np.add.at(keep, bounds[:-1][has] + full[has], -1)
        keep = np.cumsum(keep)[:n] > 0
        place = np.ones(len(out), dtype=bool)
        place[out_bounds[:-1][short]] = False
        out[place] = rolled[keep]
    for i in np.flatnonzero(short):
        run = words[bounds[i]:bounds[i + 1]]
        out[out_bounds[i]] = np.uint64(hash_run(run))
    return mix(out), out_bounds


def hash_run(run: np.ndarray) -> int:
    """Hash of a short sequence of words, different for each length."""
    total = len(run) * 0xD6E8FEB86659FD93
    for w in run.tolist():
        total = (total * _BASE + w) & _MASK
    return total
