"""Best-fit packing of token sequences, planned on how many pieces there are of each length.

Documents are cut only where they are longer than a sequence. The plan sees a histogram
(at most ``capacity`` counts), never a document: longest first, all pieces of one length
go into the fullest open sequences that have room, many equal sequences in one step. Each
step is a run of slots for one length. The k-th piece of that length takes the k-th slot,
found by a join on length and rank, so documents are placed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import binary_column, binary_values, bounds_of
from threadloom.llm.tables import load, saved
from threadloom.llm.token_files import thin
from threadloom.llm.tokenizing import encoded, vocabulary

VOCABULARY = "word_bpe_49k.json"
END_ID = 0
CAPACITY = 2048


@dataclass(frozen=True)
class Slots:
    """Pieces ``first_rank`` to ``end_rank`` of one length, dealt over ``sequences`` equal sequences."""

    slot_length: int
    first_rank: int
    end_rank: int
    sequences: int
    first_sequence: int
    first_offset: int


def plan_slots(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best fit, longest first, over ``counts`` (length: number of pieces)."""
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    slots: list[Slots] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(free: int, first: int, many: int, each: int) -> None:
            nonlocal rank, left
            slots.append(Slots(length, rank, rank + many * each, many, first, capacity - free))
            room[free - each * length].append((first, many))
            rank, left = rank + many * each, left - many * each

        free = length
        while left:
            if free > capacity:
                many = -(-left // (capacity // length))
                room[capacity].append((opened, many))
                opened, free = opened + many, capacity
            if not room[free]:
                free += 1
                continue
            first, many = room[free].pop()
            each = free // length
            full = min(many, left // each)
            if full:
                fill(free, first, full, each)
            if left and full < many:
                fill(free, first + full, 1, left)
                full += 1
            if full < many:
                room[free].append((first + full, many - full))
    return slots


def token_pieces(documents: DataFrame, content: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's pieces: doc_id, piece, start, length, ids (unsigned 16- or 32-bit), and
    ``task`` and ``seen`` (pieces of the same length before it in that task)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, ids, bounds in encoded(content, batch.column("text"), end_id):
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                before = np.empty(len(row), np.int64)
                before[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered)
                before += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                wide = "<u2" if ids.max(initial=0) < 1 << 16 else "<u4"
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + first)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), binary_column(ids.astype(wide), bounds_of(length)),
                     pa.array(np.full(len(row), task, np.int32)), pa.array(before)],
                    ["doc_id", "piece", "start", "length", "ids", "task", "seen"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, task int, seen long")


def pack(documents: DataFrame, content: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document: doc_id, piece, start, length, ids, sequence_id, offset.

    A null text is an empty one (just the end id). Pieces of a sequence stand side by side
    from offset 0 without gaps. No two lengths, tasks or documents need to meet in one
    task: a piece's rank is its place in its task plus the counts of the tasks before.
    """
    spark = documents.sparkSession
    pieces = saved(token_pieces(documents, content, end_id, capacity), "token-pieces")
    by_task = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = {x["length"]: x["n"] for x in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        [astuple(x) for x in plan_slots(counts, capacity)],
        "slot_length long, first_rank long, end_rank long, sequences long, first_sequence long, first_offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("seen")
    place = rank - F.col("first_rank")
    return (pieces.join(ranks, ["length", "task"])
            .join(F.broadcast(plan), (F.col("length") == F.col("slot_length"))
                  & (rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
            .select("doc_id", "piece", "start", "length", "ids",
                    (F.col("first_sequence") + place % F.col("sequences")).alias("sequence_id"),
                    (F.col("first_offset") + F.floor(place / F.col("sequences")) * F.col("length"))
                    .cast("long").alias("offset")))


def with_wide_ids(packed: DataFrame) -> DataFrame:
    """The same rows with ids as little-endian unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in thin(whole, "length")):
            lengths, at = batch.column("length").to_numpy(), batch.schema.get_field_index("ids")
            raw, bounds = binary_values(batch.column("ids"), "u1")
            wide = np.repeat(np.diff(bounds) == 4 * lengths, lengths)
            ids = np.zeros((len(wide), 4), np.uint8)
            ids[np.arange(4) < np.where(wide, 4, 2)[:, None]] = raw
            yield batch.set_column(at, "ids", binary_column(ids.reshape(-1), 4 * bounds_of(lengths)))

    return packed.mapInArrow(run, packed.schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = pack(load(spark, data_dir, "documents"), vocabulary(VOCABULARY))
    return with_wide_ids(packed).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                        "sequence_id", "offset")
