"""Scoring texts with a byte model trained on the corpus: prediction by partial matching.

The model is a trie of byte contexts. A byte is predicted from the four bytes before it; what
was never seen after them escapes to the context of three, then two, one and none, each
time leaving out the bytes that the longer context had already offered.

Within a word, the context is longer: all of the word so far. After the first three bytes (the
stem), the trie goes on with every word of the training texts. A word seen there costs its
share among the words with that stem; a new word escapes, with a chance estimated from the
words seen once, and its bytes are predicted from shorter contexts.

Contexts and words are kept by their real bytes, so the model grows with the corpus. They are
dealt out in parts, each with all that follows a context of three bytes or a stem. Texts are
read in batches; each batch lists the contexts and words it uses, and gets back the log
probabilities of these alone. Only contexts of up to two bytes go to every task.

Beside it stands a plain word-frequency score as the base to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.columns import row_slices, text_bytes
from threadloom.llm.shingles import LOWERED, SPACE, Hasher, mixed, word_spans
from threadloom.llm.tables import load, saved

#: A symbol is a byte or the text's end, which also stands before each text's start.
END = 256
SYMBOLS = 257
BITS = 9
CONTEXT = 4
#: Contexts of at most so many bytes are known to every task.
SHARED_CONTEXT = 2
#: So many first bytes of a word select the branch of the trie that holds whole words.
STEM = 3
#: Stands for the end of a text among word hashes.
END_WORD = np.uint64(0x5BD1E995)
BATCH_BYTES = 8 << 20
#: Hashing takes some fifty bytes of memory for each byte of text, so it goes in smaller steps.
HASHED_BYTES = 1 << 20
#: Each part of the model serves so many bytes of text; small corpora have LEAST_PARTS.
PART_BYTES = 32 << 20
LEAST_PARTS = 32
#: Up to so many possible values are numbered through a table, more by sorting.
TABLE = 1 << 24


def packed(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns of one length as compressed bytes."""
    batch = pa.RecordBatch.from_pydict({name: pa.array(x) if isinstance(x, np.ndarray) else x for name, x in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: pa.Scalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(data.as_buffer()) as stream:
        return stream.read_next_batch()


def numbered(values: np.ndarray, possible: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    if possible > TABLE:
        return np.unique(values, return_inverse=True)
    place = np.zeros(possible, np.int32)
    place[values] = 1
    found = np.flatnonzero(place)
    place[found] = np.arange(len(found))
    return found, place[values]


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams (a symbol and the four before it, as one number) in order, the place among
    them of the gram at every byte and every end of text, and each text's bounds."""
    rows, own = np.arange(len(bounds) - 1), bounds + np.arange(len(bounds))
    scored = np.ones(own[-1] + CONTEXT * len(rows), bool)  # all but the ends before each text
    scored[(own[:-1] + CONTEXT * rows)[:, None] + np.arange(CONTEXT)] = False
    inside = scored.copy()
    inside[own[1:] + CONTEXT * (rows + 1) - 1] = False
    symbols = np.full(len(scored), END, np.int32)
    symbols[inside] = data
    pairs, pair = numbered(symbols[:-1] * SYMBOLS + symbols[1:], SYMBOLS ** 2)
    pair = pair.astype(np.int32 if len(pairs) ** 2 < 1 << 31 else np.int64)
    fours, four = numbered(pair[:-2] * len(pairs) + pair[2:], len(pairs) ** 2)
    del pair
    four = four[:-1][scored[CONTEXT:]].astype(np.int32 if len(fours) * SYMBOLS < 1 << 31 else np.int64)
    found, place = numbered(four * SYMBOLS + symbols[scored], len(fours) * SYMBOLS)
    pairs = pairs // SYMBOLS << BITS | pairs % SYMBOLS
    fours = pairs[fours // len(pairs)] << 2 * BITS | pairs[fours % len(pairs)]
    return fours[found // SYMBOLS] << BITS | found % SYMBOLS, place, own


def words_of(data: np.ndarray, bounds: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Start, stop and text of every word; then the distinct word hashes, their stems (-1 if shorter), the
    place among them of each word and each text's end, and the bounds of each text's places."""
    starts, stops, places = word_spans(data, bounds)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(places))
    at = np.arange(len(starts)) + rows
    hashes = np.full(len(starts) + len(bounds) - 1, END_WORD)
    for a, b in row_slices(bounds, HASHED_BYTES):
        some = slice(places[a], places[b])
        hashes[at[some]] = hasher(data[bounds[a]:bounds[b]], starts[some] - bounds[a], stops[some] - bounds[a])
    stem = np.full(len(hashes), -1, np.int64)
    long = stops - starts >= STEM
    first = starts[long]
    stem[at[long]] = data[first].astype(np.int64) << 16 | data[first + 1].astype(np.int64) << 8 | data[first + 2]
    listed, seen, place = np.unique(hashes, return_index=True, return_inverse=True)
    return starts, stops, rows, listed, stem[seen], place, places + np.arange(len(places))


def dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one part together, and the bounds of the parts."""
    part = (mixed(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def deal_grams(found: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return dealt(found >> BITS & (1 << 3 * BITS) - 1, parts)


def deal_words(listed: np.ndarray, stem: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return dealt(np.where(stem < 0, listed, stem.view(np.uint64)), parts)


def discount(once: float, twice: float) -> float:
    """What each count gives up for the unseen, estimated from how many were seen once and twice."""
    return float((once + 1) / (once + 2 * twice + 2))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts; keys never counted are left out."""
    found, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, counts, len(found)).astype(np.int64)
    return found[total > 0], total[total > 0]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Even:
    """What is known without any context: nothing, so all symbols are equally likely."""

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        return np.full(len(wanted), -np.log10(SYMBOLS))


class Contexts:
    """Log10 probabilities after contexts of one length, given those after shorter ones.

    A context with N occurrences of D distinct symbols keeps D / N of the discount for escaping.
    One that has seen all symbols keeps nothing.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, length: int, less: float, shorter: Contexts | Even) -> None:
        self.keys, self.shorter, self.suffix = keys, shorter, (1 << BITS * length) - 1
        self.contexts, first, distinct = np.unique(keys >> BITS, return_index=True, return_counts=True)
        total = np.add.reduceat(counts, first) if len(keys) else np.zeros(0)
        kept = np.where(distinct < SYMBOLS, less, 0)
        self.share = np.log10((counts - np.repeat(kept, distinct)) / np.repeat(total, distinct))
        offered = np.add.reduceat(10 ** shorter(keys & self.suffix), first) if len(keys) else np.zeros(0)
        self.escape = np.log10(np.where(kept > 0, kept * distinct / total, 1)) - np.log10(np.maximum(1 - offered, 1e-12))

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        at, seen = find(self.keys, wanted)
        out = np.empty(len(wanted))
        out[seen] = self.share[at[seen]]
        new = wanted[~seen]
        at, known = find(self.contexts, new >> BITS)
        out[~seen] = self.shorter(new & self.suffix)
        out[np.flatnonzero(~seen)[known]] += self.escape[at[known]]
        return out


def times(counts: np.ndarray) -> tuple[int, int]:
    """How many were counted once, and how many twice."""
    return np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)


def shared_contexts(keys: np.ndarray, counts: np.ndarray) -> Contexts | Even:
    """The model of the contexts of up to two bytes."""
    known = Even()
    for length in range(SHARED_CONTEXT + 1):
        grams_of = summed(keys & (1 << BITS * (length + 1)) - 1, counts)
        known = Contexts(*grams_of, length, discount(*times(grams_of[1])), known)
    return known


def separator_costs(frequency: np.ndarray, texts: float) -> np.ndarray:
    """log10 of how often each byte, or the text's end (the last number), is what ends a word."""
    often = np.append(np.where(SPACE[:256], frequency + 1, 0), texts + 1)
    return np.log10(np.maximum(often, 1) / often.sum())


def batches_of(texts: DataFrame, parts: int) -> DataFrame:
    """Rows of three kinds, tied by ``batch``: its texts (part -1), and by part the grams (from part 0)
    and words (from part ``parts``) that it uses, with their counts in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, batch_id = Hasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            _, all_bounds = text_bytes(batch.column("text"))
            for a, b in row_slices(all_bounds, BATCH_BYTES):
                rows = batch.slice(a, b - a)
                data, bounds = text_bytes(rows.column("text"))
                data, training = LOWERED[data], ~rows.column("held_out").to_numpy(zero_copy_only=False)
                pieces = [packed(**{name: rows.column(name) for name in rows.schema.names})]
                found, place, own = grams(data, bounds)
                counts = np.bincount(place[np.repeat(training, np.diff(own))], minlength=len(found))
                order, ends = deal_grams(found, parts)
                found, counts = found[order], counts[order]
                pieces += [packed(step=np.diff(found[x:y], prepend=0), n=counts[x:y]) for x, y in zip(ends[:-1], ends[1:])]
                *_, listed, stem, place, own = words_of(data, bounds, hasher)
                counts = np.bincount(place[np.repeat(training, np.diff(own))], minlength=len(listed))
                order, ends = deal_words(listed, stem, parts)
                listed, stem, counts = listed[order].view(np.int64), stem[order], counts[order]
                pieces += [packed(word=listed[x:y], stem=stem[x:y].astype(np.int32), n=counts[x:y]) for x, y in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pieces), batch_id)), pa.array(np.arange(-1, 2 * parts), pa.int32()), pa.array(pieces, pa.binary())],
                    ["batch", "part", "data"])
                batch_id += 1

    return texts.mapInArrow(run, "batch long, part int, data binary")


def part_of(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]:
    """The distinct keys of all pieces of a part, the place of each piece's keys among them, and the pieces."""
    pieces = [unpacked(x) for x in table.column("data")]
    keys = [x.column(name).to_numpy() for x in pieces]
    found, place = np.unique(np.concatenate([np.cumsum(x) for x in keys] if name == "step" else keys), return_inverse=True)
    return found, place, pieces


def joined_column(pieces: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([x.column(name).to_numpy() for x in pieces])


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    Both models learn from all rows where ``held_out`` is false. A null text is an empty
    one: only its end is scored. ``score`` and ``base_score`` are log10 probabilities; the base
    gives a word (count + 1) / (N + V + 1) for N words, V of them distinct, in training.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES)
    rows = saved(batches_of(texts, parts), "text-batches")
    used = rows.where("part >= 0").groupBy("part")
    suffix = (1 << BITS * (SHARED_CONTEXT + 1)) - 1

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Counts by kind and key: grams of the shared contexts (kind 2); of longer contexts (3, 4) and words with
        a stem (5) how many were seen once and twice; of all words (6) the sum (0) and how many are distinct (1)."""
        if key[0].as_py() < parts:
            found, place, pieces = part_of(table, "step")
            found, n = summed(found[place], joined_column(pieces, "n"))
            short, short_n = summed(found & suffix, n)
            three = summed(found & (1 << BITS * CONTEXT) - 1, n)[1]
            kinds, keys = np.r_[np.full(len(short), 2), 3, 3, 4, 4], np.r_[short, 1, 2, 1, 2]
            counts = np.r_[short_n, times(three), times(n)]
        else:
            found, place, pieces = part_of(table, "word")
            n = np.bincount(place, joined_column(pieces, "n"), len(found))
            stem = np.zeros(len(found), np.int64)
            stem[place] = joined_column(pieces, "stem")
            kinds, keys, counts = np.array([5, 5, 6, 6]), np.array([1, 2, 0, 1]), np.r_[times(n[stem >= 0]), n.sum(), np.count_nonzero(n)]
        return pa.table({"kind": kinds.astype(np.int32), "key": keys.astype(np.int64), "n": counts.astype(np.int64)})

    counted = used.applyInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).toPandas()
    short = counted[counted["kind"] == 2].sort_values("key")
    number = {(kind, key): n for kind, key, n in counted[counted["kind"] > 2].itertuples(index=False)}
    less = {kind: discount(number.get((kind, 1), 0), number.get((kind, 2), 0)) for kind in (3, 4, 5)}
    train_tokens, distinct_words = number.get((6, 0), 0), number.get((6, 1), 0)
    shared = shared_contexts(short["key"].to_numpy(np.int64), short["n"].to_numpy(np.int64))
    frequency = np.bincount(short["key"].to_numpy(np.int64) & (1 << BITS) - 1, short["n"].to_numpy(), SYMBOLS)
    separators = separator_costs(frequency[:END], frequency[END])

    def look_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """For each batch, the log10 probabilities of the grams it uses; for words their count and share of
        the stem's words, or the escape."""
        if key[0].as_py() < parts:
            found, place, pieces = part_of(table, "step")
            n = np.bincount(place, joined_column(pieces, "n"), len(found)).astype(np.int64)
            three = Contexts(*summed(found & (1 << BITS * CONTEXT) - 1, n), CONTEXT - 1, less[3], shared)
            columns = {"code": Contexts(found[n > 0], n[n > 0], CONTEXT, less[4], three)(found).astype(np.float32)}
        else:
            found, place, pieces = part_of(table, "word")
            n = np.bincount(place, joined_column(pieces, "n"), len(found)).astype(np.int64)
            stem = np.zeros(len(found), np.int64)
            stem[place] = joined_column(pieces, "stem")
            _, branch = np.unique(stem, return_inverse=True)
            total, words = np.bincount(branch, n)[branch], np.bincount(branch, n > 0)[branch]
            share = np.where(n > 0, n - less[5], np.where(total > 0, words * less[5], 1)) / np.maximum(total, 1)
            columns = {"code": np.where(stem < 0, 0, np.log10(share)).astype(np.float32), "n": n}
        ends = np.cumsum([0, *(x.num_rows for x in pieces)])
        data = [packed(**{name: x[place[a:b]] for name, x in columns.items()}) for a, b in zip(ends[:-1], ends[1:])]
        return pa.table({"batch": table.column("batch"), "part": table.column("part"), "data": pa.array(data, pa.binary())})

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        batch = unpacked(left.column("data")[0])
        right = right.sort_by("part")
        pieces = [unpacked(x) for x in right.column("data")]
        data, bounds = text_bytes(batch.column("text"))
        data = LOWERED[data]
        found, place, own = grams(data, bounds)
        code = np.empty(len(found))
        code[deal_grams(found, parts)[0]] = joined_column(pieces[:parts], "code")
        sums = bounds_of_sums(code[place])
        starts, stops, text, listed, stem, place, ends = words_of(data, bounds, Hasher())
        order, _ = deal_words(listed, stem, parts)
        share, n = np.empty(len(listed)), np.empty(len(listed), np.int64)
        share[order], n[order] = joined_column(pieces[parts:], "code"), joined_column(pieces[parts:], "n")
        # A known word and its end cost its share and the kind of end, in place of their bytes' codes.
        word = place[np.arange(len(starts)) + text]
        whole = (n[word] > 0) & (stem[word] >= 0)
        last = stops == bounds[text + 1]
        ending = separators[np.where(last, END, data[np.minimum(stops, len(data) - 1)])] if len(data) else np.zeros(0)
        after = np.minimum(starts + STEM, stops) + text
        change = share[word] + np.where(whole, ending - sums[stops + text + 1] + sums[after], 0)
        change = bounds_of_sums(change)[ends - np.arange(len(ends))]
        return pa.table({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": np.diff(ends),
                         "n_known": np.diff(bounds_of_sums(n[place] > 0)[ends]).astype(np.int64),
                         "gain": np.diff(bounds_of_sums(np.log10(n + 1.0)[place])[ends]),
                         "score": np.diff(sums[own]) + np.diff(change)})

    scored = (rows.where("part < 0").groupBy("batch")
              .cogroup(used.applyInArrow(look_up, "batch long, part int, data binary").groupBy("batch"))
              .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, gain double, score double"))
    each = float(np.log10(train_tokens + distinct_words + 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
                         (F.col("gain") - F.col("n_tokens") * each).alias("base_score"), "score")


def bounds_of_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, dtype=np.float64, out=sums[1:])
    return sums


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(load(spark, data_dir, "documents"), held_out)
