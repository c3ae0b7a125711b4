"""Token files: every document's token ids, most frequent ids in the fewest bytes.

Ids are replaced by their frequency rank and written in one to four whole bytes each.
The byte counts (two bits an id) stand apart as control bytes, so a reader finds every
id's place with a table lookup and a running sum, without looking at one id after another.

A token file set is a Parquet folder. Its part files follow each other in ascending
doc_id order; a row holds one document: ``shard`` and ``position`` (ids before it in its
part), ``n_tokens``, ``control`` and ``data``. The ids by rank lie beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.columns import binary_column, binary_values, bounds_of, ranges, row_slices
from threadloom.llm.tables import load, saved
from threadloom.llm.tokenizing import encoded, vocabulary
from threadloom.session import run_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
IDS_AT_ONCE = 1 << 21

#: By control byte, the byte counts of its four ids.
LENGTHS = 1 + ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8)


def pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes, their bounds by row, data bytes and their bounds by row."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    counts = np.diff(bounds)
    control_bounds = bounds_of((counts + 3) // 4)
    codes = np.zeros(4 * control_bounds[-1], np.uint8)
    codes[ranges(4 * control_bounds[:-1], counts)] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8), control_bounds, data, bounds_of(size)[bounds]


def unpack_ranks(control: np.ndarray, control_bounds: np.ndarray, data: np.ndarray,
                 counts: np.ndarray) -> np.ndarray:
    """The ranks of all rows, one after the other."""
    size = LENGTHS[control].reshape(-1)[ranges(4 * control_bounds[:-1], counts)]
    at = np.cumsum(size, dtype=np.int64) - size
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    ranks = padded[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        ranks[longer] |= padded[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def thin(batch: pa.RecordBatch, sizes: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch``, few enough at a time that column ``sizes`` adds up to about IDS_AT_ONCE."""
    for a, b in row_slices(bounds_of(batch.column(sizes).to_numpy()), IDS_AT_ONCE):
        yield batch.slice(a, b - a)


@dataclass(frozen=True)
class TokenFiles:
    """A written token file set: its folder, and the id that each rank stands for."""

    path: str
    ids_by_rank: np.ndarray


def token_ids(documents: DataFrame, content: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and the ids (raw little-endian unsigned numbers) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, bounds in encoded(content, batch.column("text"), end_id):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(bounds) - 1), pa.array(np.diff(bounds)),
                     binary_column(ids.astype("<u4"), bounds)], ["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs: one row for each id of the vocabulary that is used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(binary_values(batch.column("ids"), "<u4")[0], minlength=len(total))
            counts[:len(total)] += total
            total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, content: str, end_id: int = END_ID) -> TokenFiles:
    """Encode all documents (null text: only the end id) and write them in doc_id order.

    Rows with equal doc_id stay separate rows; null ids come first. What reaches the
    driver is one count for each id of the vocabulary.
    """
    tokens = saved(token_ids(documents, content, end_id), "token-ids")
    counts = id_counts(tokens).orderBy(F.desc("n"), "id").toPandas()
    ids_by_rank = counts["id"].to_numpy(np.uint32)
    rank_of = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[ids_by_rank] = np.arange(len(ids_by_rank), dtype=np.uint32)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in thin(whole, "n_tokens")):
            ids, bounds = binary_values(batch.column("ids"), "<u4")
            control, control_bounds, data, data_bounds = pack_ranks(rank_of[ids], bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), binary_column(control, control_bounds),
                 binary_column(data, data_bounds)], ["doc_id", "n_tokens", "control", "data"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            bounds = before + bounds_of(batch.column("n_tokens").to_numpy())
            before = int(bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, shard, np.int32)), pa.array(bounds[:-1]), *batch.columns],
                ["shard", "position", *batch.schema.names])

    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "doc_id long, n_tokens long, control binary, data binary"
    path = run_folder(documents.sparkSession, "token-files")
    (tokens.mapInArrow(coded, columns)
     .repartitionByRange(shards, "doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "data")
     .mapInArrow(placed, f"shard int, position long, {columns}")
     .write.option("compression", "zstd").parquet(path))
    return TokenFiles(path, ids_by_rank)


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, from the files."""
    ids_by_rank = files.ids_by_rank

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in thin(whole, "n_tokens")):
            counts = batch.column("n_tokens").to_numpy()
            control, control_bounds = binary_values(batch.column("control"), "u1")
            data, _ = binary_values(batch.column("data"), "u1")
            ids = ids_by_rank[unpack_ranks(control, control_bounds, data, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                 binary_column(ids.astype("<u4"), bounds_of(counts))], ["doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.parquet(files.path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    before = dict(zip((x["shard"] for x in sizes), np.cumsum([0, *(x["n"] for x in sizes)]).tolist()))
    offsets = spark.createDataFrame(list(before.items()), "shard int, before long")
    return (rows.join(F.broadcast(offsets), "shard").withColumn("start", F.col("before") + F.col("position"))
            .select("doc_id", "start", "n_tokens", "control", "data")
            .mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files of all documents, read them back, and list each document's place and checksum."""
    files = write_token_files(load(spark, data_dir, "documents"), vocabulary(VOCABULARY))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
