"""Exact top-k search by inner product, skipping terms that can't change the result.

A vector's dimensions are the terms of a query. Within a shard, each term can add no more
than its largest product. Once k scores are known, the terms whose bounds together cannot
lift a vector past the k-th score are non-essential: scores are first summed over the
essential terms, and the rest are read only for vectors that still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.tables import load, saved

TOP = 20
QUERY_ROWS = 1024
SHARD_ROWS = 8192
#: Non-essential terms are read so many at a time, with a look at who still competes in between.
PROBED = 8


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """row, vec_id and floor(scale * x) of each component. Rows that are null or hold null or
    non-finite components, and rows without an id, are left out. The others are numbered, so
    that vectors with the same vec_id stay apart."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return saved(whole, "whole-vectors")  # the numbers must not change between reads


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """The vectors in blocks of at most ``rows``: row numbers, ids, width and a matrix of whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vector = part.column("vector")
                sizes = np.diff(vector.offsets.to_numpy())
                matrix = np.zeros((part.num_rows, int(sizes.max(initial=0))), "<i8")
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vector.flatten().to_numpy(zero_copy_only=False)
                numbers, ids = (part.column(name).to_numpy().astype("<i8") for name in ("row", "vec_id"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers.tobytes()]), pa.array([ids.tobytes()]), pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.tobytes()])],
                    ["numbers", "ids", "width", "matrix"])

    count = vectors.count()
    return vectors.repartition(max(1, -(-count // rows))).mapInArrow(run, "numbers binary, ids binary, width int, matrix binary")


def best_in_shard(query: np.ndarray, shard: np.ndarray, low: np.ndarray, high: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the vectors that reach the shard's k-th best score for ``query``.

    ``low`` and ``high`` are the shard's smallest and largest component by term.
    """
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    spread = most - least
    terms = np.argsort(-spread, kind="stable")
    terms = terms[:np.count_nonzero(spread)]
    fixed = least[spread == 0].sum()
    after_least = fixed + np.concatenate([np.cumsum(least[terms][::-1])[::-1], [0]])
    after_most = fixed + np.concatenate([np.cumsum(most[terms][::-1])[::-1], [0]])
    seeds = shard[:4 * k] @ query
    bar = np.partition(seeds, len(seeds) - k)[-k] if len(seeds) >= k else -np.inf
    # Terms from `essential` on can't lift a vector past the bar when all earlier ones add their least.
    earlier_least = after_least[0] - after_least
    essential = max(1, int(np.argmax(earlier_least + after_most < bar))) if (earlier_least + after_most < bar).any() else len(terms)
    rows, scores = np.arange(len(shard)), shard[:, terms[:essential]] @ query[terms[:essential]]
    done = min(essential, len(terms))
    while True:
        if len(rows) > k:
            bar = max(bar, np.partition(scores, len(scores) - k)[-k] + after_least[done])
        competes = scores + after_most[done] >= bar
        rows, scores = rows[competes], scores[competes]
        if done == len(terms):
            return rows, scores + fixed
        read = terms[done:done + PROBED]
        scores = scores + shard[np.ix_(rows, read)] @ query[read]
        done += len(read)


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k best candidates other than itself.

    Both sides have columns row, vec_id and vector (whole numbers), as :func:`whole_numbers` gives
    them; shorter vectors count as padded with zeros. Equal scores rank by vec_id. Every row is
    a vector of its own: queries that share a vec_id get k matches each, and each other. Blocks of queries meet blocks of
    candidates, each pair of blocks in a task of its own, and only k rows a query and block go on.
    """
    asked = saved(blocks(queries, QUERY_ROWS), "query-blocks").select(
        F.col("numbers").alias("query_numbers"), F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("matrix").alias("queries"))
    shards = saved(blocks(candidates, SHARD_ROWS), "vector-shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in range(batch.num_rows):
                width, raw, query_width, query_raw = (batch.column(c)[x].as_py() for c in ("width", "matrix", "query_width", "queries"))
                numbers, ids, query_numbers, query_ids = (np.frombuffer(batch.column(c)[x].as_py(), "<i8") for c in (
                    "numbers", "ids", "query_numbers", "query_ids"))
                common = min(width, query_width)
                shard = np.frombuffer(raw, "<i8").reshape(len(ids), width)[:, :common]
                query = np.frombuffer(query_raw, "<i8").reshape(len(query_ids), query_width)[:, :common]
                largest = float(np.abs(shard).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(common, 1)
                if largest < 2 ** 53:  # sums are then exact in floating point, which is faster
                    shard, query = shard.astype(np.float64), query.astype(np.float64)
                low, high = (shard.min(axis=0), shard.max(axis=0))
                found = []
                for n, one in enumerate(query):
                    rows, scores = best_in_shard(one, shard, low, high, k + 1)
                    other = numbers[rows] != query_numbers[n]
                    rows, scores = rows[other], scores[other]
                    order = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(order), query_numbers[n]), np.full(len(order), query_ids[n]), ids[rows[order]], scores[order].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(part)) for part in zip(*found)], ["query", "query_id", "vec_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (shards.crossJoin(asked).mapInArrow(run, "query long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = whole_numbers(load(spark, data_dir, "embeddings"))
    return top_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors)
