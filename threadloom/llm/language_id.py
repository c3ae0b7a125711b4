"""Language identification by cross-parsing: the language that a text copies from most easily wins.

Per language, a suffix automaton holds every substring of a small labelled sample. A text
is read as the fewest phrases that each occur in the sample, always taking the longest
match. Phrases times the logarithm of the sample's length estimate how many bits the text
costs in that language's terms, and naming the language costs more bits the rarer it is
among the labels. The lowest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import bounds_of, ranges, row_slices, text_bytes
from threadloom.llm.tables import load

UNDETERMINED = "und"
#: The sample of a language: so many distinct labelled texts, cut off at so many bytes in all.
SAMPLE_TEXTS = 32
SAMPLE_BYTES = 48_000
#: Sample texts of up to this many characters are preferred, so that one text doesn't fill a sample.
SAMPLE_TEXT_CHARS = 4_000
#: Texts are parsed in pieces of so many bytes side by side; each piece starts a new phrase.
PIECE = 512
SLICE_BYTES = 1 << 20

#: Letters keep their byte (ASCII ones in lower case), all other ASCII characters become a space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[:128] = 0x20
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)


def fold(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded texts with runs of spaces made one, and their new bounds."""
    data = FOLDED[data]
    keep = np.ones(len(data) + 1, bool)
    keep[1:-1] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    return data[keep[:-1]], (np.cumsum(keep) - keep)[bounds]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions by state; state 0 is the start, and every path from it spells a substring."""
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return following


@lru_cache(maxsize=1)
def parsers(samples: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Symbol by byte, and per sample a table [state, symbol]: the next state, or its complement
    where a phrase ends and the symbol starts the next one."""
    used = sorted(set(b"".join(samples)))
    symbol_of = np.full(256, len(used), np.uint8 if len(used) < 256 else np.uint16)
    symbol_of[used] = np.arange(len(used))
    tables = []
    for sample in samples:
        following = suffix_automaton(symbol_of[np.frombuffer(sample, np.uint8)].tolist())
        restart = np.zeros(len(used) + 1, np.int32)
        for symbol, state in following[0].items():
            restart[symbol] = state
        table = np.tile(~restart, (len(following), 1))
        for state, steps in enumerate(following):
            table[state, list(steps)] = list(steps.values())
        tables.append(table)
    return symbol_of, tables


def phrase_counts(samples: tuple[bytes, ...], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases of each text (row) in terms of each sample (column)."""
    symbol_of, tables = parsers(samples)
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE)
    row = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    length = np.minimum(sizes[row] - start, PIECE)
    order = np.argsort(-length, kind="stable")
    grid = np.zeros((len(row), PIECE), symbol_of.dtype)
    grid.reshape(-1)[ranges(np.arange(len(row)) * PIECE, length[order])] = symbol_of[
        data[ranges((bounds[row] + start)[order], length[order])]]
    steps = np.ascontiguousarray(grid.T)
    active = np.searchsorted(-length[order], -np.arange(PIECE), "left")
    found = np.zeros((len(sizes), len(tables)), np.int64)
    for k, table in enumerate(tables):
        flat, width = table.reshape(-1), table.shape[1]
        state, phrases = np.zeros(len(row), np.int32), np.ones(len(row), np.int32)
        for step in range(PIECE):
            n = active[step]
            if not n:
                break
            following = flat[state[:n] * width + steps[step, :n]]
            ended = following >> 31
            phrases[:n] -= ended
            state[:n] = following ^ ended
        found[:, k] = np.bincount(row[order], phrases, len(sizes))
    return found


@dataclass(frozen=True)
class Language:
    """A bounded sample of folded text, and the language's share of the labelled rows."""

    sample: bytes
    share: float


def learned_languages(labelled: DataFrame) -> dict[str, Language]:
    """What is known of each value of ``lang``; rows without text or lang don't count."""
    texts = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", F.lower("text").alias("text"), F.xxhash64("text").alias("key"),
        (F.length("text") > SAMPLE_TEXT_CHARS).alias("long"))
    first = Window.partitionBy("lang").orderBy("long", "key")
    chosen = (texts.select("lang", "long", "key").distinct().withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= SAMPLE_TEXTS).collect())
    keys = sorted({x["key"] for x in chosen})
    rows = texts.where(F.col("key").isin(keys)).dropDuplicates(["lang", "key"]).select(
        "lang", "long", "key", F.substring("text", 1, SAMPLE_BYTES).alias("text")).collect()
    taken = {(x["lang"], x["key"]) for x in chosen}
    samples: dict[str, bytes] = {}
    for x in sorted(rows, key=lambda x: (x["lang"], x["long"], x["key"])):
        if (x["lang"], x["key"]) in taken:
            folded = fold(*text_bytes(pa.array([x["text"]])))[0].tobytes()
            samples[x["lang"]] = (samples.get(x["lang"], b"") + b" " + folded)[:SAMPLE_BYTES]
    rows_of = {x["lang"]: x["count"] for x in texts.groupBy("lang").count().collect()}
    return {x: Language(samples[x], rows_of[x] / sum(rows_of.values())) for x in samples}


def language_of(text: Column, languages: dict[str, Language]) -> Column:
    """Struct (lang, score) for a text column.

    ``score`` is how much cheaper the text is in the chosen language than in the next one,
    0 to 1. Null and texts without a letter give ``und`` and 0; ties go to the first name.
    """
    names = sorted(languages)
    texts = tuple(languages[x].sample for x in names)
    if not names:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    weights = np.log2([len(x) + 2 for x in texts])
    naming = -np.log2([languages[x].share for x in names])

    def judged_texts(column: pa.Array) -> pa.Array:
        data, bounds = text_bytes(column)
        parts = [np.zeros((0, len(names)))]
        for first, last in row_slices(bounds, SLICE_BYTES):
            folded = fold(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
            parts.append(phrase_counts(texts, *folded) * weights + naming)
        costs = np.concatenate(parts)
        best = costs.argmin(axis=1) if len(costs) else np.zeros(0, np.int64)
        ordered = np.sort(costs, axis=1)
        score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if len(names) > 1 else np.ones(len(costs))
        return pa.StructArray.from_arrays(
            [pa.array(names).take(pa.array(best)), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    @F.arrow_udf("struct<lang: string, score: double>")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from map(judged_texts, columns)
        finally:
            parsers.cache_clear()  # about 100 MB, which the worker would keep during later jobs

    judged = judge(F.lower(F.coalesce(text.cast("string"), F.lit(""))))
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), judged).otherwise(undetermined)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    languages = learned_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), languages).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
