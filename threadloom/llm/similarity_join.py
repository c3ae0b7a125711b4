"""Jaccard self-join of documents on word n-grams, by prefix filtering.

Every document's distinct n-grams are put in one order, rare ones first. Two sets that are
similar enough share an n-gram among the first few of both, so only those prefixes are
joined. Length, positions and a parity sketch of both sets bound the overlap before a pair
is made, and the spread of the sets over ranges of hashes bounds it again before they are
intersected. Each pair is verified once.

A group of thousands of near copies would make millions of pairs that say nothing new.
Per shared n-gram, the copies are therefore first compared with one of them, the one with
the fewest rare n-grams of its own. Pairs are then made only across the components found
so far, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.bitmap import bitmap_of, marked
from threadloom.llm.columns import binary_column, binary_values, bounds_of, ranges, row_slices, text_bytes
from threadloom.llm.components import components, joined_components
from threadloom.llm.shingles import LOWERED, SLICE_BYTES, Hasher, distinct, mixed, shingles, word_spans
from threadloom.llm.tables import load, saved

#: n-grams are counted by hash in so many buckets; the counts only set the order.
BUCKETS = 1 << 20
COUNT_PARTS = 64
#: Ranges of hashes over which a set's spread is counted, one byte each; 255 stands for that or more.
RANGES = 256
#: Whether a set has an odd number of hashes in each range, 64 ranges to a number.
PARITY = [f"odd{k}" for k in range(RANGES // 64)]


def sets_of(batch: pa.RecordBatch, hasher: Hasher, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, counts by row and sorted distinct shingle hashes, some rows at a time."""
    data, bounds = text_bytes(batch.column("text"))
    for first, last in row_slices(bounds, SLICE_BYTES):
        part = LOWERED[data[bounds[first]:bounds[last]]]
        starts, ends, word_bounds = word_spans(part, bounds[first:last + 1] - bounds[first])
        rows, hashes = distinct(*shingles(hasher(part, starts, ends), word_bounds, words))
        yield first, np.bincount(rows, minlength=last - first), hashes


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    return mixed(row_sums(mixed(hashes), bounds) * np.uint64(3) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def bucket_counts(texts: DataFrame, words: int) -> np.ndarray:
    """In how many documents the n-grams of each bucket occur; BUCKETS numbers, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, hashes in sets_of(batch, hasher, words):
                total += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        parts = total.reshape(COUNT_PARTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNT_PARTS), pa.int32()), pa.array([x.astype("<i8").tobytes() for x in parts])], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS // COUNT_PARTS, np.int64)
        for batch in batches:
            for x in batch.column("counts"):
                total += np.frombuffer(x.as_py(), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["part", "counts"])

    kind = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    counts = np.zeros((COUNT_PARTS, BUCKETS // COUNT_PARTS), np.int64)
    for x in rows:
        counts[x["part"]] = np.frombuffer(x["counts"], "<i8")
    return counts.reshape(-1)


def prefixes(texts: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The keys, n_shingles, set_id, spread, parity and the prefix of each document's set, rare n-grams first."""
    rarity = np.minimum(np.log2(counts + 1.0) * 1.4, 63).astype(np.uint64) << np.uint64(58)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for first, sizes, hashes in sets_of(batch, hasher, words):
                bounds = bounds_of(sizes)
                ordered = rarity[(hashes % np.uint64(BUCKETS)).astype(np.int64)] | (hashes >> np.uint64(6))
                ordered = ordered[np.lexsort((ordered, np.repeat(np.arange(len(sizes)), sizes)))]
                length = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds_of(length).astype(np.int32)), pa.array(ordered[ranges(bounds[:-1], length)].view(np.int64)))
                cells = np.repeat(np.arange(len(sizes)) * RANGES, sizes) + (hashes >> np.uint64(56)).astype(np.int64)
                spread = np.bincount(cells, minlength=len(sizes) * RANGES)
                odd = np.packbits((spread & 1).astype(np.uint8)).view("<i8").reshape(len(sizes), -1)
                spread = np.minimum(spread, 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*[x.slice(first, len(sizes)) for x in batch.columns[:-1]], pa.array(sizes), pa.array(set_ids(hashes, bounds)), lists,
                     binary_column(spread, np.arange(len(sizes) + 1) * RANGES), *[pa.array(x) for x in odd.T.copy()]],
                    [*batch.schema.names[:-1], "n_shingles", "set_id", "prefix", "spread", *PARITY])

    kept = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in texts.schema.fields[:-1])
    return texts.mapInArrow(run, f"{kept}, n_shingles long, set_id long, prefix array<bigint>, spread binary, " + ", ".join(f"{x} long" for x in PARITY))


def full_sets(texts: DataFrame, words: int, wanted: np.ndarray) -> DataFrame:
    """set_id and shingles of the sets whose bit in ``wanted`` is set, each set once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for _, sizes, hashes in sets_of(batch, hasher, words):
                bounds = bounds_of(sizes)
                ids, row = np.unique(set_ids(hashes, bounds), return_index=True)
                known = marked(wanted, ids) & (sizes[row] > 0)
                ids, row = ids[known], row[known]
                chosen = hashes[ranges(bounds[row], sizes[row])]
                lists = pa.ListArray.from_arrays(pa.array(bounds_of(sizes[row]).astype(np.int32)), pa.array(chosen.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids), lists], ["set_id", "shingles"])

    return texts.select("text").mapInArrow(run, "set_id long, shingles array<bigint>").dropDuplicates(["set_id"])


def overlap_needed(n: Column, m: Column, percent: int) -> Column:
    """The least intersection of sets of ``n`` and ``m`` that are similar enough."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def may_link(x: str, y: str, percent: int) -> Column:
    """Length, positional and parity filter for two postings (structs at, set_id, n, shared, PARITY) of one n-gram.

    What two sets have in common before an n-gram is no more than either has there of
    n-grams that other sets have too (``shared``); after it, no more than the shorter rest.
    Where one set has an odd number of hashes in a range and the other an even one, they
    differ there by at least one n-gram.
    """
    n, m, i, j = F.col(f"{x}.n"), F.col(f"{y}.n"), F.col(f"{x}.at"), F.col(f"{y}.at")
    apart = sum((F.bit_count(F.col(f"{x}.{k}").bitwiseXOR(F.col(f"{y}.{k}"))) for k in PARITY), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (n + m - 2 * overlap_needed(n, m, percent) >= apart)
            & (F.least(f"{x}.shared", f"{y}.shared") + F.least(n - i, m - j) >= overlap_needed(n, m, percent)))


def may_overlap(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: the pairs (a, b) whose sets have enough in common range by range of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (binary_values(batch.column(c), "u1")[0].reshape(-1, RANGES).astype(np.int32) for c in ("a_spread", "b_spread"))
            full = np.iinfo(np.int32).max // RANGES
            most = np.minimum(np.where(x == 255, full, x), np.where(y == 255, full, y)).sum(axis=1)
            n = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(most * (100 + percent) >= n * percent))

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("spread").alias(f"{x}_spread"), F.col("n_shingles").alias(f"{x}_n"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough."""
    pairs = saved(may_overlap(pairs, sets, percent), "likely-pairs")
    wanted = bitmap_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    full = saved(full_sets(texts, words, wanted), "full-sets")
    side = lambda x: full.select(F.col("set_id").alias(x), F.col("shingles").alias(f"{x}_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.size(F.array_intersect("a_set", "b_set")) >= overlap_needed(F.size("a_set"), F.size("b_set"), percent))
            .select("a", "b"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, n_shingles and ``group`` of every row: rows share a group when links lead from one to the other.

    Two rows link when 100 * intersection >= percent * union of their sets of ``words``-word
    shingles. A text of fewer words is one shingle; null and wordless texts have none and link
    with nothing (their group is null). Copies are one set and need no pairs.
    """
    texts = documents.select(*keys, F.col("text").cast("string").alias("text"))
    rows = saved(prefixes(texts, words, percent, bucket_counts(texts, words)), "ngram-prefixes")
    some = rows.where("n_shingles > 0")
    sets = saved(some.select("set_id", "n_shingles", "spread", *PARITY).dropDuplicates(["set_id"]), "ngram-sets")
    same = Window.partitionBy("ngram")
    # Most n-grams stand in one set only, so what the filters need of a set joins those that are left.
    common = (some.select("set_id", "prefix").dropDuplicates(["set_id"]).select("set_id", F.posexplode("prefix").alias("at", "ngram"))
              .withColumn("many", F.count("*").over(same)).where("many > 1")
              .withColumn("shared", F.row_number().over(Window.partitionBy("set_id").orderBy("at")) - 1)
              .join(sets.select("set_id", F.col("n_shingles").alias("n"), *PARITY), "set_id"))
    postings = saved(common.select("ngram", F.struct("at", "set_id", "n", "shared", *PARITY).alias("x"))
                     .withColumn("hub", F.min("x").over(same)), "postings")
    ordered = lambda x, y: (F.least(f"{x}.set_id", f"{y}.set_id").alias("a"), F.greatest(f"{x}.set_id", f"{y}.set_id").alias("b"))
    near_hub = saved(postings.where("x.set_id <> hub.set_id").where(may_link("x", "hub", percent))
                     .select(*ordered("x", "hub")).distinct(), "hub-pairs")
    links = saved(verified(near_hub, sets, texts, words, percent), "hub-links")
    found = saved(components(links), "hub-components")

    in_component = lambda name, column: found.select(F.col("node").alias(name), F.col("component").alias(column))
    placed = saved(postings.withColumn("id", F.col("x.set_id")).withColumn("hub_id", F.col("hub.set_id"))
                   .join(in_component("id", "component"), "id", "left").join(in_component("hub_id", "hub_component"), "hub_id", "left")
                   .select("ngram", "x", F.coalesce("component", "id").alias("component"),
                           F.coalesce("hub_component", "hub_id").alias("hub_component")), "placed-postings")
    apart = placed.where("component <> hub_component").select("ngram", F.col("x").alias("y"), F.col("component").alias("y_component"))
    across = (placed.join(apart, "ngram").where("component <> y_component and (component = hub_component or x.set_id < y.set_id)")
              .where(may_link("x", "y", percent)).select(*ordered("x", "y")).distinct()
              .join(near_hub, ["a", "b"], "left_anti"))
    across = saved(across, "cross-pairs")
    groups = joined_components(found, verified(across, sets, texts, words, percent))
    return (rows.drop("prefix", "spread", *PARITY).join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))).drop("component", "set_id"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined on four-word shingles at a similarity of 0.85, as connected groups."""
    rows = saved(similar_documents(load(spark, data_dir, "documents"), words=4, percent=85), "similar-documents")
    first = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
