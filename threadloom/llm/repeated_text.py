"""Exact removal of long repeated passages: every byte that lies in a 400-byte string which
also starts somewhere else.

Comparing the strings at every position of a corpus would take more room than the corpus.
Instead, each 400-byte string is named by an anchor inside it, the 32 bytes with the smallest
hash. Equal strings have equal anchors at equal distances, so strings are compared in
blocks around their anchor. A block's strings all repeat if the bytes that they span
together do; none repeats unless the bytes that they share do. Only blocks in between,
at the edges of a repeated passage, are cut out and looked at again in smaller blocks, down to
single strings. What travels between tasks is a few hashes for each block, counted before they move, the pieces cut out,
and the texts that have something to look at or to remove; all others stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.bitmap import bitmap_of, is_marked, marked
from threadloom.llm.columns import binary_values, row_slices, text_bytes
from threadloom.llm.shingles import Hasher, mixed
from threadloom.llm.tables import load, saved

LENGTH = 400
GRAM = 32
SLICE_BYTES = 1 << 20
#: Strings to a block, first to last look. Each divides the one before; the last is 1.
BLOCKS = (128, 16, 1)


def anchors(data: np.ndarray, hasher: Hasher) -> np.ndarray:
    """For each string start, where the string's anchor starts; the first one, if several are equal."""
    spots = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    value = (hasher(data, spots, spots + GRAM) >> bits << bits) | spots.astype(np.uint64)
    width = LENGTH - GRAM + 1
    padded = np.full(-(-len(value) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(value)] = value
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).reshape(-1)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = len(data) - LENGTH + 1
    return (np.minimum(after[:starts], before[width - 1:width - 1 + starts]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


FOUND = "row long, anchor long, distance long, shared long, spanned long"


def described(part: np.ndarray, hasher: Hasher, row: np.ndarray, anchor: np.ndarray, distance: np.ndarray, size: int,
              begin: np.ndarray | int, low: np.ndarray, high: np.ndarray, shared: np.ndarray | None = None) -> pa.RecordBatch:
    """Blocks with the hashes of what their strings share and span.

    ``part`` holds the text from its byte ``begin`` on, at ``low`` to ``high``; ``anchor`` counts
    from the start of the text. ``spanned`` is null where the span leaves the text. ``shared``
    marks the values of that hash to keep.
    """
    last = anchor - distance - begin + low
    first = last - size + 1
    common = mixed(hasher(part, last, first + LENGTH) + distance.astype(np.uint64)).view(np.int64)
    if shared is not None:
        known = marked(shared, common)
        row, anchor, distance, low, high, first, last, common = (
            x[known] for x in (row, anchor, distance, low, high, first, last, common))
    whole = (first >= low) & (last + LENGTH <= high)
    spanned = mixed(hasher(part, np.where(whole, first, 0), np.where(whole, last + LENGTH, 0)) + distance.astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(anchor), pa.array(distance), pa.array(common), pa.array(spanned, mask=~whole)],
                                      ["row", "anchor", "distance", "shared", "spanned"])


def blocks(texts: DataFrame, size: int, shared: np.ndarray | None = None) -> DataFrame:
    """All blocks of the texts, or those whose shared bytes are marked in ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            ids = batch.column("row").to_numpy()
            for a, b in row_slices(bounds, SLICE_BYTES):
                part, own = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
                if len(part) < LENGTH:
                    continue
                anchor = anchors(part, hasher)
                start = np.arange(len(anchor))
                text = np.repeat(np.arange(b - a), np.diff(own))[:len(anchor)]
                inside = start + LENGTH <= own[text + 1]
                start, anchor, text = start[inside], anchor[inside], text[inside]
                distance = (anchor - start) // size * size
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (distance[1:] != distance[:-1]) | (text[1:] != text[:-1])
                anchor, distance, text = anchor[new], distance[new], text[new]
                yield described(part, hasher, ids[a:b][text], anchor - own[text], distance, size, 0, own[text], own[text + 1], shared)

    return texts.select("row", "text").mapInArrow(run, FOUND)


def smaller_blocks(pieces: DataFrame, parent: int, size: int) -> DataFrame:
    """The blocks of ``size`` strings in pieces cut out for blocks of ``parent`` strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, bounds = binary_values(batch.column("text"), "uint8")
            row, anchor, distance, begin = (batch.column(x).to_numpy() for x in ("row", "anchor", "distance", "start"))
            for a, b in row_slices(bounds, SLICE_BYTES):
                part, own = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
                piece = np.repeat(np.arange(b - a), parent // size)
                inner = distance[a:b][piece] + np.tile(np.arange(0, parent, size), b - a)
                last = anchor[a:b][piece] - inner - begin[a:b][piece]
                held = np.maximum(last - size + 1, 0) <= np.minimum(last, np.diff(own)[piece] - LENGTH)
                piece, inner = piece[held], inner[held]
                yield described(part, hasher, row[a:b][piece], anchor[a:b][piece], inner, size, begin[a:b][piece], own[piece], own[piece + 1])

    return pieces.select("row", "anchor", "distance", "start", "text").mapInArrow(run, FOUND)


def cut_out(texts: DataFrame, keys: DataFrame, size: int, on: list[str]) -> DataFrame:
    """The bytes that the blocks ``keys`` of ``size`` strings span, as far as they lie in the text, and where they start."""
    end = F.col("anchor") - F.col("distance") + LENGTH
    start = F.greatest(end - LENGTH - size + 1, F.col("start"))
    return texts.join(keys, on).select("row", "anchor", "distance", start.alias("start"), F.substr(
        "text", (start - F.col("start") + 1).cast("int"), (end - start).cast("int")).alias("text"))


def repeated(found: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that stand in more than one row."""
    return found.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """row, start, end of byte ranges in which each 400-byte string also starts elsewhere.

    ``texts`` has columns row (a number that tells different rows apart) and text. Ranges
    overlap, and together they cover exactly the bytes to remove.
    """
    first, second, last = BLOCKS
    common = bitmap_of(repeated(blocks(texts, first), "shared"), "shared")
    spans, edges = settled(saved(blocks(texts, first, common), "text-blocks"), first)
    edges = saved(edges, "edge-blocks")
    whole = texts.where(is_marked(bitmap_of(edges, "row"))("row")).select(
        "row", F.lit(0).cast("long").alias("start"), F.col("text").cast("binary").alias("text"))
    pieces = saved(cut_out(whole, edges, first, ["row"]), "edge-pieces")
    more, edges = settled(saved(smaller_blocks(pieces, first, second), "text-blocks"), second)
    pieces = cut_out(pieces.withColumnRenamed("distance", "around"), edges.withColumn("around", F.col("distance") - F.col("distance") % first),
                     second, ["row", "anchor", "around"])
    rest = repeated_blocks(saved(smaller_blocks(pieces, second, last), "text-blocks"), "inner")
    return spans.unionByName(more).unionByName(spans_of(rest, last))


def repeated_blocks(found: DataFrame, how: str) -> DataFrame:
    """``found`` with ``same``: true for blocks that repeat as a whole, else null; ``how`` "inner" returns only those."""
    return found.join(repeated(found, "spanned").withColumn("same", F.lit(True)), "spanned", how)


def spans_of(same: DataFrame, size: int) -> DataFrame:
    """row, start and end of the bytes that blocks of ``size`` strings span."""
    end = F.col("anchor") - F.col("distance") + LENGTH
    return same.select("row", (end - LENGTH - size + 1).alias("start"), end.alias("end"))


def settled(found: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The spans of blocks that repeat as a whole, and the blocks to look into: row, anchor, distance."""
    found = saved(repeated_blocks(found, "left"), "compared-blocks")
    same, edges = found.where("same"), found.where("same IS NULL")
    # An edge's strings may repeat in a settled block: one of each kind is looked at again with it.
    kinds = same.groupBy("shared", "spanned").agg(F.min(F.struct("row", "anchor", "distance")).alias("at"))
    again = edges.select("shared", "row", "anchor", "distance").unionByName(kinds.select("shared", "at.*"))
    open_ends = found.groupBy("shared").agg(F.count("*").alias("n"), F.count_if(F.col("same").isNull()).alias("edges")).where("n > 1 AND edges > 0")
    return spans_of(same, size), again.join(open_ends, "shared", "left_semi").select("row", "anchor", "distance").distinct()


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, kept (the remaining bytes), n_removed and n_spans of every document.

    A null text is an empty one. All copies of a passage go, the first one too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    spans = saved(repeated_spans(texts.where(F.octet_length("text") >= LENGTH)).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeated-spans")
    has_spans = is_marked(bitmap_of(spans, "row"))("row")
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            kept, removed, runs = [], [], []
            for n in range(batch.num_rows):
                part = data[bounds[n]:bounds[n + 1]]
                starts, ends = batch.column("starts")[n], batch.column("ends")[n]
                if not starts.is_valid:
                    kept.append(part.tobytes()), removed.append(0), runs.append(0)
                    continue
                depth = np.zeros(len(part) + 1, np.int32)
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, ends.values.to_numpy(), -1)
                gone = np.cumsum(depth) > 0
                kept.append(part[~gone[:-1]].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    cut = texts.where(has_spans).join(spans, "row", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, kept binary, n_removed long, n_spans long")
    none = F.lit(0).cast("long")
    return cut.unionByName(texts.where(~has_spans).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("kept"),
        none.alias("n_removed"), none.alias("n_spans")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once all repeated 400-byte passages are gone."""
    return without_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
