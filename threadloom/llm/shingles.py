"""Words and word n-grams of whole texts as 64-bit hashes, computed column-wise."""

from __future__ import annotations

import numpy as np

from threadloom.llm.columns import ranges

#: Words end at a space or one of the characters 9 to 13. A-Z count as a-z.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the bounds of each text's words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, bounds)


class Hasher:
    """Hashes of byte ranges from running sums; keeps the powers it needs between calls."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            self.powers, self.inverses = (
                np.concatenate([np.ones(1, np.uint64), np.full(len(data), x, np.uint64).cumprod()])
                for x in (BASE, BASE_INVERSE))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values."""
    runs = max(0, len(hashes) - n + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(n):
        total = total * BASE + hashes[k:k + runs]
    return mixed(total)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each n-gram of words. With ``whole_short``, fewer than ``n`` words make one shingle."""
    counts = np.diff(bounds)
    runs = np.maximum(counts - n + 1, 0)
    rows = np.repeat(np.arange(len(counts)), runs)
    hashes = joined(words, n)[ranges(bounds[:-1], runs)]
    short = np.flatnonzero((counts > 0) & (counts < n)) if whole_short else np.zeros(0, np.int64)
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            whole[has] = whole[has] * BASE + words[bounds[short[has]] + k]
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, mixed(whole ^ BASE)])
    return rows, hashes


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (row, hash) once, by row and then hash."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
