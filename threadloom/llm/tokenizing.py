"""Whole texts to token ids with a ``tokenizers`` vocabulary file, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from threadloom.llm.columns import bounds_of, ranges, row_slices, text_bytes
from threadloom.llm.shingles import SLICE_BYTES, Hasher

WORDS_AT_ONCE = 2000
#: A worker starts afresh when it knows so many words, which take about 100 MB.
KEPT_WORDS = 2_000_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file. It travels to the tasks, which need no such file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=4)
def tokenizer(content: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a text can be cut without changing its tokens: its start, and each
    space after a character that is surely no white space.

    The byte-pair vocabularies used here split texts before merging, and none of their
    pieces goes on from a visible character to a space. A character that may be a wide
    Unicode space (judged by its first bytes) gives no cut, which is always safe.
    """
    cut = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[spaces >= 3]
    last, second, third = data[spaces - 1], data[spaces - 2], data[spaces - 3]
    visible = ((last > 0x20) & (last < 0x7F)) | (
        (last >= 0x80) & (second != 0xC2) & ~((third >= 0xE1) & (third <= 0xE3)))
    cut[spaces[visible]] = True
    cut[bounds] = True
    return np.flatnonzero(cut)


class WordIds:
    """The ids of the words met so far, found by hash. A worker keeps it from task to task."""

    def __init__(self, content: str) -> None:
        self.made, self.hasher = tokenizer(content), Hasher()
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words, whose hashes are new and in ascending order."""
        groups = [words[a:a + WORDS_AT_ONCE] for a in range(0, len(words), WORDS_AT_ONCE)]
        found = self.made.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)
        lengths = np.concatenate([np.bincount(np.array(x.word_ids, np.int64), minlength=len(group)) for x, group in zip(found, groups)])
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *[np.array(x.ids, np.int32) for x in found]])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.lengths = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, starts), (self.lengths, lengths)))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        cuts = word_starts(data, bounds)
        hashes, first, word = np.unique(self.hasher(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[place] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            starts, sizes = cuts[first[new]], np.diff(cuts)[first[new]]
            words = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(bounds_of(sizes)), pa.py_buffer(data[ranges(starts, sizes)]))
            self.learn(hashes[new], words.to_pylist())
            place = np.searchsorted(self.hashes, hashes)
        sizes = self.lengths[place][word]
        return self.ids[ranges(self.starts[place][word], sizes)], np.diff(bounds_of(sizes)[np.searchsorted(cuts, bounds)])


@lru_cache(maxsize=2)
def word_ids(content: str) -> WordIds:
    return WordIds(content)


def encoded(content: str, texts: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some rows at a time: the first row, all ids in one array and the bounds of each row's.

    Each text is followed by the id ``end``. Null counts as empty.
    """
    data, bounds = text_bytes(texts)
    for first, last in row_slices(bounds, SLICE_BYTES):
        ids, counts = word_ids(content).encode(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        yield first, *with_end(ids, bounds_of(counts), end)


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows, each followed by the id ``end``."""
    rows = np.arange(len(bounds) - 1)
    longer = np.full(len(ids) + len(rows), end, np.int32)
    longer[ranges(bounds[:-1] + rows, np.diff(bounds))] = ids
    return longer, bounds + np.arange(len(bounds))
