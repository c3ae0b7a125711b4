"""Arrow columns as numpy buffers: texts as one byte array, rows as slices of one array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the bounds of each (n + 1 numbers). Null counts as empty."""
    column = texts.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row: ``values[bounds[i]:bounds[i + 1]]`` as raw bytes."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1,
                                       [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def binary_values(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`binary_column`: all values in one array, and each row's bounds."""
    column = column.cast(pa.large_binary())
    width = np.dtype(dtype).itemsize
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    raw = np.ascontiguousarray(raw[bounds[0]:bounds[-1]])
    return np.frombuffer(raw, dtype), (bounds - bounds[0]) // width


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair, one after the other."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(lengths.sum())


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals of ``lengths``."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def row_slices(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes each; a longer row gets a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)
