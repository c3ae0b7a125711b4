"""Benchmark decontamination: find short test items inside long documents.

An item is contained when a document has at least 80 % of its distinct five-word shingles.
A whole-document sketch would drown an item of forty words in a document of ten thousand,
so the sketch is taken on the item's side: its MinHash is the k smallest shingle hashes,
with k set by the size partition the item falls in. k exceeds the number of shingles that
a contained item may lack, so a document that contains the item shares at least one of
the k. Those pairs are candidates; exact shingle containment decides.

An item of fewer than five words has no such shingle: all its words, in order, are its only one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.bitmap import bitmap_of, marked
from threadloom.llm.columns import bounds_of, row_slices, text_bytes
from threadloom.llm.shingles import LOWERED, SLICE_BYTES, Hasher, distinct, shingles, word_spans
from threadloom.llm.tables import load, saved

WORDS = 5
PERCENT = 80


def short_lengths(items: DataFrame) -> list[int]:
    """The numbers of words, from 1 to WORDS - 1, that items have."""
    words = F.size(F.regexp_extract_all(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    return sorted(x["n"] for x in items.select(words.alias("n")).where(F.col("n").between(1, WORDS - 1)).distinct().collect())


def shingle_sets(rows: DataFrame, key: str, shorter: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """``key`` and the distinct shingle hashes of ``text``; rows without any are left out.

    Items with one of the ``shorter`` numbers of words count as one shingle. With ``wanted``, a
    bitmap of the items' hashes, all runs of as many words are looked up too, and only hashes
    whose bit is set are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, last in row_slices(bounds, SLICE_BYTES):
                part = LOWERED[data[bounds[first]:bounds[last]]]
                starts, ends, word_bounds = word_spans(part, bounds[first:last + 1] - bounds[first])
                words, counts, found = hasher(part, starts, ends), np.diff(word_bounds), []
                for n in (WORDS, *shorter):
                    row, hashes = shingles(words, word_bounds, n, whole_short=False)
                    if wanted is not None:
                        known = marked(wanted, hashes)
                    else:
                        known = (counts[row] == n) | (n == WORDS)
                    found.append((row[known], hashes[known]))
                row, hashes = distinct(*map(np.concatenate, zip(*found)))
                present, counts = np.unique(row, return_counts=True)
                lists = pa.ListArray.from_arrays(pa.array(bounds_of(counts).astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(present + first)), lists], [key, "shingles"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, F.col("text").cast("string")).mapInArrow(run, f"{key} {kind}, shingles array<bigint>")


def sketch(shingle_set: Column) -> Column:
    """The item's k smallest hashes. Items are partitioned by size in powers of two, and k is
    one more than the shingles that the largest item of the partition may lack."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size(shingle_set))))
    return F.slice(F.sort_array(shingle_set), F.lit(1),
                   (F.floor(largest * (100 - PERCENT) / 100) + 1).cast("int"))


def contained_items(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, shared, item_shingles, containment) for each item that a document contains.

    Null texts and texts without words contain nothing and, as items, are found nowhere. An item
    of fewer than five words is contained where all its words follow each other. Rows that repeat a key and contain an item give one row for it, with the best match.
    Items without an item_id are found like all others, and each gives a row of its own.
    """
    shorter = short_lengths(benchmark)
    items = saved(shingle_sets(benchmark, "item_id", shorter).withColumn("number", F.monotonically_increasing_id()), "benchmark-shingles")
    wanted = bitmap_of(items.select(F.explode("shingles").alias("hash")), "hash")
    hits = saved(shingle_sets(documents, key, shorter, wanted).withColumn("row", F.expr("uuid()")), "benchmark-hits")
    candidates = (hits.select("row", F.explode("shingles").alias("hash"))
                  .join(items.select("number", F.explode(sketch(F.col("shingles"))).alias("hash")), "hash")
                  .select("row", "number").distinct())
    shared = F.size(F.array_intersect("shingles", "item"))
    return (candidates.join(hits, "row").join(items.withColumnRenamed("shingles", "item"), "number")
            .select(key, "item_id", F.when(F.col("item_id").isNull(), F.col("number")).alias("unnamed"), shared.cast("long").alias("shared"), F.size("item").cast("long").alias("item_shingles"))
            .where(F.col("shared") * 100 >= F.col("item_shingles") * PERCENT)
            .groupBy(key, "item_id", "unnamed").agg(F.max("shared").alias("shared"), F.max("item_shingles").alias("item_shingles")).drop("unnamed")
            .withColumn("containment", F.col("shared") / F.col("item_shingles")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles they have."""
    return contained_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
