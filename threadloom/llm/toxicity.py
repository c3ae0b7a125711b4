"""Toxicity by a factorization machine over hashed terms.

A linear model adds up the weights of single words and so misses pairs that are harmless
apart, such as an insult and the mention of a group. The machine also gives each term a
short vector, and the product of two vectors weighs the pair; pairs never seen in training
borrow from what their terms did elsewhere.

It learns from a bounded sample of labelled documents (SAMPLE_ROWS of each class, texts that
repeat counted once) and is small enough for every task; scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.shingles import Hasher
from threadloom.llm.tables import load, saved
from threadloom.llm.word_hashes import symbols, word_hashes

#: The training sample: so many different texts labelled toxic, and as many labelled harmless.
SAMPLE_ROWS = 10_000
#: Words fall into so many terms by hash; the FEATURES terms found in most toxic texts count.
TERMS = 1 << 20
FEATURES = 4096
#: A term must be in so many toxic texts of the sample to count.
LEAST_TEXTS = 5

FACTORS = 4
EPOCHS = 12
BATCH = 128
STEP = 0.1
SHRINKAGE = 2e-4

WORD_SYMBOLS = symbols("abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Machine:
    """``terms`` are known, in ascending order; each has a weight and a vector."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray, features: np.ndarray, count: int) -> np.ndarray:
        """Probability of label 1 for ``count`` texts, given (row, feature) pairs without repeats."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows, features, count)[0], -30, 30)))

    def _sums(self, rows: np.ndarray, features: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        chosen = self.vectors[features]
        total = np.stack([np.bincount(rows, x, count) for x in chosen.T], axis=1)
        squares = np.bincount(rows, (chosen * chosen).sum(axis=1), count)
        linear = np.bincount(rows, self.weights[features], count)
        return self.bias + linear + ((total * total).sum(axis=1) - squares) / 2, total


def known_terms(texts: pa.Array, terms: np.ndarray | None, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) for each different term of each text; with ``terms``, places in it, for these only."""
    found = [np.zeros(0, np.int64)]
    for rows, hashes in word_hashes(texts, WORD_SYMBOLS, hasher):
        term = (hashes % np.uint64(TERMS)).astype(np.int64)
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
            known = terms[place] == term if len(terms) else np.zeros(len(term), bool)
            rows, term = rows[known], place[known]
        found.append(np.unique(rows * TERMS + term))
    pairs = np.unique(np.concatenate(found))
    return pairs // TERMS, pairs % TERMS


def trained(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, importance: np.ndarray, terms: np.ndarray) -> Machine:
    """Fit by AdaGrad on logistic loss; ``rows`` ascend. The same input gives the same machine."""
    made = np.random.default_rng(1)
    weights, vectors = np.zeros(len(terms)), made.normal(0, 0.01, (len(terms), FACTORS))
    share = float(np.clip(np.average(labels, weights=importance), 1e-6, 1 - 1e-6))
    machine = Machine(terms, float(np.log(share / (1 - share))), weights, vectors)
    weight_steps, vector_steps = np.full(weights.shape, 1e-2), np.full(vectors.shape, 1e-2)
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    for _ in range(EPOCHS):
        order = made.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            sizes = np.diff(bounds)[chosen]
            row = np.repeat(np.arange(len(chosen)), sizes)
            feature = features[np.concatenate([np.arange(bounds[x], bounds[x + 1]) for x in chosen])]
            sums, total = machine._sums(row, feature, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels[chosen]) * importance[chosen]
            used, place = np.unique(feature, return_inverse=True)
            slope = np.bincount(place, error[row]) + SHRINKAGE * weights[used] * BATCH
            bends = error[row, None] * (total[row] - vectors[feature])
            bends = np.stack([np.bincount(place, x) for x in bends.T], axis=1) + SHRINKAGE * vectors[used] * BATCH
            weight_steps[used] += slope * slope
            vector_steps[used] += bends * bends
            weights[used] -= STEP * slope / np.sqrt(weight_steps[used])
            vectors[used] -= STEP * bends / np.sqrt(vector_steps[used])
    return machine


def sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, text, importance): a bounded, even sample of both classes, whatever their shares.

    ``importance`` restores the shares. A document whose labels disagree counts as toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {x["toxic"]: x["count"] for x in known.groupBy("toxic").count().collect()}
    drawn = None
    for toxic, size in sorted(sizes.items()):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        part = part.withColumn("importance", F.lit(size / sum(sizes.values()) / min(size, SAMPLE_ROWS)))
        drawn = part if drawn is None else drawn.unionByName(part)
    if drawn is None:
        return known.select("toxic", F.lit("").alias("text"), F.lit(1.0).alias("importance"))
    # At most 2 * SAMPLE_ROWS rows of three numbers, so the texts need no shuffle.
    joined = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    return joined.select("toxic", "text", "importance")


def learned(documents: DataFrame, labels: DataFrame) -> Machine:
    """The machine fitted to ``labels`` (doc_id, toxic 0 or 1) of ``documents``.

    Null texts and labels teach nothing. Without a usable label, every score is 0.
    """

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            rows, terms = known_terms(batch.column("text"), None, hasher)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("importance"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(terms.astype(np.int32)))],
                ["toxic", "importance", "terms"])

    chosen = sample(documents, labels).where("text is not null").select(F.col("toxic").cast("int").alias("toxic"), "importance", "text")
    rows = saved(chosen.mapInArrow(terms_of, "toxic int, importance double, terms array<int>")
                 .groupBy("toxic", "terms").agg(F.sum("importance").alias("importance")), "toxicity-sample")
    counted = (rows.where("toxic = 1").select(F.explode("terms").alias("term")).groupBy("term").count()
               .where(F.col("count") >= LEAST_TEXTS).orderBy(F.desc("count"), "term").limit(FEATURES).collect())
    terms = np.sort(np.array([x["term"] for x in counted], np.int64))
    # Only the chosen terms of each row travel to the driver: at most 2 * SAMPLE_ROWS lists of FEATURES numbers.
    kept = F.array_intersect("terms", F.lit(terms.tolist()).cast("array<int>")) if len(terms) else F.array().cast("array<int>")
    table = rows.select("toxic", "importance", F.array_sort(kept).alias("terms")).orderBy("toxic", F.xxhash64("terms"), "importance").toArrow()
    if not table.num_rows:
        return Machine(terms, -30.0, np.zeros(len(terms)), np.zeros((len(terms), FACTORS)))
    lists = table["terms"].combine_chunks()
    importance = table["importance"].to_numpy()
    return trained(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                   np.searchsorted(terms, lists.flatten().to_numpy()), table["toxic"].to_numpy(),
                   importance / importance.mean(), terms)


def toxicity(text: Column, machine: Machine) -> Column:
    """Probability that a text is toxic. Null counts as empty, which gets the machine's bias alone."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores(*known_terms(texts, machine.terms, Hasher()), len(texts)))

    return judge(F.coalesce(text.cast("string"), F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A score for every document, learned from four fifths of the labelled ones."""
    documents = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    machine = learned(documents, load(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
