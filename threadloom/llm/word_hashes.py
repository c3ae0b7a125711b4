"""The words of whole texts as 64-bit hashes, in slices that stay small however long a text is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from threadloom.llm.columns import text_bytes
from threadloom.llm.shingles import Hasher, word_spans

SLICE_BYTES = 1 << 20
SEPARATOR = 0x20


def symbols(kept: str) -> np.ndarray:
    """Per byte, what it counts as: ASCII characters of ``kept`` and all bytes of other characters
    count as themselves, A-Z as a-z, and everything else separates words."""
    table = np.full(256, SEPARATOR, np.uint8)
    table[128:] = np.arange(128, 256)
    for x in kept.encode("ascii"):
        table[x] = x
    table[65:91] = table[97:123]
    return table


def slice_end(data: np.ndarray, bounds: np.ndarray, start: int, table: np.ndarray, most: int) -> int:
    """Where a slice from ``start`` ends: after about ``most`` bytes, between two words or two texts."""
    end = start + most
    if end >= len(data):
        return len(data)
    between = int(bounds[np.searchsorted(bounds, end, "right") - 1])
    spaces = np.flatnonzero(table[data[max(start, between):end]] == SEPARATOR)
    if len(spaces):
        return max(start, between) + int(spaces[-1]) + 1
    if between > start:
        return between
    text_end = int(bounds[np.searchsorted(bounds, end, "right")])
    while end < text_end:  # one word is longer than a slice
        spaces = np.flatnonzero(table[data[end:min(end + most, text_end)]] == SEPARATOR)
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += most
    return text_end


def word_hashes(texts: pa.Array, table: np.ndarray, hasher: Hasher, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of each word, some thousand at a time, in the order of the texts.

    A long text is cut between words. A slice exceeds ``most`` bytes only for a single longer word.
    """
    data, bounds = text_bytes(texts)
    start = 0
    while start < len(data):
        end = slice_end(data, bounds, start, table, most)
        first, last = np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, end, "left")
        part = table[data[start:end]]
        starts, ends, word_bounds = word_spans(part, np.clip(bounds[first:last + 1], start, end) - start)
        yield first + np.repeat(np.arange(last - first), np.diff(word_bounds)), hasher(part, starts, ends)
        start = end
