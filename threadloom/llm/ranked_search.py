"""Ranked lexical search for many items at once, by a dual tree.

Items form one hierarchy and documents another. A node of the document tree holds, per term,
the highest contribution that any of its documents gives (its coordinate maxima); a node of
the item tree holds the terms of all its items. Their product bounds the score of every pair
below the two nodes. Where the bound is less than the weakest k-th score among the node's
items, the whole pair of branches is skipped, which loses nothing.

The document trees are built inside tasks, over a few thousand documents each, so no task
holds more, and their best scores are merged per item. Items are taken in blocks of
BLOCK_TERMS terms (or one longer item), one pass over the documents each. All scores are
exact integers.

Texts that are null or have no term are found by nothing and find nothing. Every row of
items is searched for, also where item_id is null or repeats; documents that repeat a
doc_id are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import binary_column, binary_values, bounds_of
from threadloom.llm.shingles import Hasher, distinct
from threadloom.llm.tables import load, saved
from threadloom.llm.word_hashes import symbols, word_hashes

TOP = 10
#: Terms in a block of items; bounds what a task holds of the items.
BLOCK_TERMS = 1 << 15
#: Documents in a leaf, branches of a node, and items in a leaf of theirs.
LEAF, BRANCHES, ITEM_LEAF = 32, 8, 8
#: Leaves times terms in a document tree, at eight bytes each.
TREE_CELLS = 1 << 22
#: One document in so many is searched first, for scores that the others must reach.
SCOUTS = 64

WORD_SYMBOLS = symbols("0123456789abcdefghijklmnopqrstuvwxyz")
VECTORS = "doc_id long, words long, terms binary, counts binary"
FOUND = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and the terms in all of them."""

    documents: int
    words: int

    def weights(self, holding: np.ndarray) -> np.ndarray:
        """What a term weighs that stands in so many documents."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)

    def contributions(self, weight: np.ndarray, count: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document that has it ``count`` times among ``words``."""
        length = 100 - 90 + (90 * words * self.documents) // max(self.words, 1)
        return weight * ((1_000_000_000 * count) // (1000 * count + 8 * length))


class ItemTree:
    """Items ordered by their weightiest term, so that items of a leaf have terms in common."""

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        own = np.split(terms, bounds[1:-1])
        self.order = sorted(range(len(own)), key=lambda x: (int(own[x][weights[own[x]].argmax()]), x))
        self.leaves = [np.array(self.order[a:a + ITEM_LEAF]) for a in range(0, len(own), ITEM_LEAF)]
        self.leaf_terms = [np.unique(np.concatenate([own[x] for x in leaf])) for leaf in self.leaves]
        self.leaf_items = [np.stack([np.isin(columns, own[x]) for x in leaf], axis=1).astype(float)
                           for leaf, columns in zip(self.leaves, self.leaf_terms)]
        leaf_maxima = np.zeros((len(self.leaves), len(weights)))
        for x, columns in enumerate(self.leaf_terms):
            leaf_maxima[x, columns] = 1
        #: From the leaves up: each node's terms. Node x has the nodes from BRANCHES * x on below it.
        self.levels = levels(leaf_maxima)


def levels(leaves: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of the leaves, of the nodes above them, and so on up to one root."""
    made = [leaves]
    while len(made[-1]) > 1:
        made.append(np.maximum.reduceat(made[-1], np.arange(0, len(made[-1]), BRANCHES), axis=0))
    return made


class Best:
    """The highest scores of each item so far. Equal scores go to the smaller doc_id."""

    def __init__(self, floors: np.ndarray, top: int) -> None:
        self.scores, self.ids = np.zeros((len(floors), top), np.int64), np.full((len(floors), top), np.iinfo(np.int64).max)
        self.floors = floors

    def weakest(self) -> np.ndarray:
        """Per item, the score that a document must reach."""
        return np.maximum(np.maximum(self.scores[:, -1], self.floors), 1)

    def offer(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` holds a row per item and a column per document."""
        scores = np.concatenate([self.scores[items], scores], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(tree: ItemTree, best: Best, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, gains: np.ndarray, width: int) -> None:
    """Offer ``best`` every document that can still enter it. ``gains`` are contributions of ``terms``."""
    rows = np.repeat(np.arange(len(ids)), np.diff(bounds))
    # Documents with the same outstanding term become neighbours, so that maxima are tight.
    highest = np.zeros(len(ids), np.int64)
    ascending = np.argsort(gains, kind="stable")
    highest[rows[ascending]] = terms[ascending]
    place = np.empty(len(ids), np.int64)
    place[np.argsort(highest, kind="stable")] = np.arange(len(ids))
    rows, ids = place[rows], ids[np.argsort(place)]
    by_leaf = np.argsort(rows // LEAF, kind="stable")
    rows, terms, gains = rows[by_leaf], terms[by_leaf], gains[by_leaf].astype(float)
    leaves = -(-len(ids) // LEAF)
    leaf_bounds = np.searchsorted(rows, np.arange(leaves + 1) * LEAF) if len(rows) else np.zeros(leaves + 1, np.int64)
    leaf_maxima = np.zeros((leaves, width))
    np.maximum.at(leaf_maxima, (rows // LEAF, terms), gains)

    documents, open_pairs = levels(leaf_maxima), np.ones((1, 1), bool)
    height = max(len(documents), len(tree.levels))
    for depth in range(height):
        mine = documents[max(len(documents) - 1 - depth, 0)]
        theirs_at = max(len(tree.levels) - 1 - depth, 0)
        theirs = tree.levels[theirs_at]
        for axis, size in enumerate((len(mine), len(theirs))):
            if size > open_pairs.shape[axis]:
                open_pairs = np.repeat(open_pairs, BRANCHES, axis=axis).take(np.arange(size), axis=axis)
        weakest = np.array([best.weakest()[leaf].min() for leaf in tree.leaves], np.int64)
        for _ in range(theirs_at):
            weakest = np.minimum.reduceat(weakest, np.arange(0, len(weakest), BRANCHES))
        some, others = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        if not len(some) or not len(others):
            return
        limit = np.zeros(open_pairs.shape)
        limit[np.ix_(some, others)] = mine[some] @ theirs[others].T
        open_pairs &= limit >= weakest

    dense = np.zeros((LEAF, width))
    for leaf in np.argsort(-np.where(open_pairs, limit, 0).max(axis=1), kind="stable"):
        wanted = np.flatnonzero(open_pairs[leaf])
        own = slice(leaf_bounds[leaf], leaf_bounds[leaf + 1])
        loaded = False
        for x in wanted[np.argsort(-limit[leaf, wanted], kind="stable")]:
            items = tree.leaves[x]
            weakest = best.weakest()[items]
            if limit[leaf, x] < weakest.min():
                continue
            if not loaded:
                dense[rows[own] % LEAF, terms[own]] = gains[own]
                loaded = True
            members = ids[leaf * LEAF:(leaf + 1) * LEAF]
            scores = (dense[:len(members), tree.leaf_terms[x]] @ tree.leaf_items[x]).T.astype(np.int64)
            able = (scores >= weakest[:, None]).any(axis=1)
            if able.any():
                best.offer(items[able], members, np.where(scores >= weakest[:, None], scores, 0)[able])
        if loaded:
            dense[rows[own] % LEAF, terms[own]] = 0


def document_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term (columns of VECTORS): its number of terms, and how often it has which
    ones of ``vocabulary`` (hashes in ascending order; terms are places in it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            words, pairs = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int64)]
            for rows, hashes in word_hashes(batch.column("text"), WORD_SYMBOLS, hasher):
                words += np.bincount(rows, minlength=batch.num_rows)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs.append(rows[known] * len(vocabulary) + place[known])
            pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary))
            made = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), binary_column((pairs % len(vocabulary)).astype("<u4"), bounds),
                 binary_column(counts.astype("<u4"), bounds)], ["doc_id", "words", "terms", "counts"])
            yield made.filter(pa.array(words > 0))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(count, VECTORS)


def documents_holding(vectors: DataFrame, width: int) -> np.ndarray:
    """In how many documents each term stands; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(binary_values(batch.column("terms"), "<u4")[0], minlength=width)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "documents"])

    holding = np.zeros(width, np.int64)
    for x in vectors.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        holding[x["term"]] = x["n"]
    return holding


def best_of_parts(vectors: DataFrame, tree: ItemTree, corpus: Corpus, weights: np.ndarray, floors: np.ndarray, top: int) -> DataFrame:
    """The best documents of each item (columns of FOUND) in every partition of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, size = Best(floors, top), LEAF * max(1, TREE_CELLS // len(weights))
        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            terms, bounds = binary_values(batch.column("terms"), "<u4")
            counts, words = binary_values(batch.column("counts"), "<u4")[0].astype(np.int64), batch.column("words").to_numpy()
            terms = terms.astype(np.int64)
            gains = corpus.contributions(weights[terms], counts, np.repeat(words, np.diff(bounds)))
            for at in range(0, len(ids), size):
                end = min(at + size, len(ids))
                own = slice(bounds[at], bounds[end])
                search(tree, best, ids[at:end], bounds[at:end + 1] - bounds[at], terms[own], gains[own], len(weights))
        item, place = np.nonzero(best.scores)
        found = best.ids[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(found, mask=found == np.iinfo(np.int64).max), pa.array(best.scores[item, place])], ["item", "doc_id", "score"])

    return vectors.mapInArrow(run, FOUND)


def ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_block(documents: DataFrame, bounds: np.ndarray, hashes: np.ndarray, top: int) -> DataFrame:
    """Search for a block of items, given the different terms of each (hashes and their bounds)."""
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    vectors = saved(document_vectors(documents, vocabulary), "search-vectors")
    totals = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    corpus = Corpus(totals["documents"], totals["words"])
    weights = corpus.weights(documents_holding(vectors, len(vocabulary)))
    tree, floors = ItemTree(bounds, terms, weights), np.zeros(len(bounds) - 1, np.int64)
    scouts = vectors.where(F.pmod(F.xxhash64("doc_id", "words", "terms"), F.lit(SCOUTS)) == 0)
    reached = ranked(best_of_parts(scouts, tree, corpus, weights, floors, top), top).where(F.col("rank") == top)
    for x in reached.collect():
        floors[x["item"]] = x["score"]
    return ranked(best_of_parts(vectors, tree, corpus, weights, floors, top), top)


def item_blocks(items: DataFrame) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Items with terms in blocks: their numbers, and their term hashes with bounds. The driver holds one block."""

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *word_hashes(batch.column("text"), WORD_SYMBOLS, hasher)]
            rows, hashes = distinct(*(np.concatenate(x) for x in zip(*found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), binary_column(hashes, np.searchsorted(rows, np.arange(batch.num_rows + 1)))], ["number", "hashes"])

    numbers, held, size = [], [], 0
    for x in items.select("number", "text").mapInArrow(terms_of, "number long, hashes binary").toLocalIterator():
        hashes = np.frombuffer(x["hashes"], np.uint64)
        if not len(hashes):
            continue
        if held and size + len(hashes) > BLOCK_TERMS:
            yield numbers, bounds_of([len(h) for h in held]), np.concatenate(held)
            numbers, held, size = [], [], 0
        numbers.append(x["number"])
        held.append(hashes)
        size += len(hashes)
    if held:
        yield numbers, bounds_of([len(h) for h in held]), np.concatenate(held)


def best_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item that share a term with it."""
    numbered = saved(items.select("item_id", F.col("text").cast("string").alias("text"))
                     .withColumn("number", F.monotonically_increasing_id()), "search-items")
    found = None
    for numbers, bounds, hashes in item_blocks(numbered):
        block = search_block(documents, bounds, hashes, top)
        block = saved(block.withColumn("number", F.get(F.lit(numbers).cast("array<long>"), F.col("item").cast("int"))), "search-results")
        found = block if found is None else found.unionByName(block)
    if found is None:
        return numbered.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
