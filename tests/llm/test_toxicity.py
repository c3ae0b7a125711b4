"""The factorization machine on made-up texts whose label hangs on a pair of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from threadloom.llm.toxicity import learned, toxicity

DOCUMENTS = "doc_id long, text string, toxic int, terms string, importance string"  # the last three clash with names used inside


def text_of(made: random.Random, words: list[str]) -> str:
    filler = ["the", "of", "house", "green", "walks", "river", "seven", "lamp", "Über", "naïve"]
    mixed = made.choices(filler, k=made.randint(5, 12)) + words
    made.shuffle(mixed)
    return ", ".join(mixed)


@pytest.fixture(scope="module")
def rows():
    """"blorp" and "zindi" (both invented) are toxic together and harmless apart."""
    made = random.Random(3)
    out = []
    for n in range(1600):
        words = [["blorp", "zindi"], ["BLORP"], ["zindi"], []][n % 4]
        out.append((n, text_of(made, words), int(n % 4 == 0)))
    return out


@pytest.fixture(scope="module")
def machine(spark, rows):
    documents = spark.createDataFrame([(n, text, None, None, None) for n, text, _ in rows], DOCUMENTS)
    labels = spark.createDataFrame([(n, toxic) for n, _, toxic in rows if n < 1200] + [(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int")
    return learned(documents, labels)


def scores(spark, machine, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    return [x["score"] for x in table.select("n", toxicity(F.col("text"), machine).alias("score")).orderBy("n").collect()]


def test_pairs_are_learned(spark, machine, rows):
    held_out = rows[1200:]
    got = scores(spark, machine, [text for _, text, _ in held_out])
    right = sum((score >= 0.5) == bool(toxic) for score, (_, _, toxic) in zip(got, held_out))
    assert right >= 0.98 * len(held_out)


def test_a_long_text_is_read_to_its_end(spark, machine):
    long = "river, " * 400_000  # longer than two slices
    clean, toxic = scores(spark, machine, [long, long + "blorp zindi"])
    assert clean < 0.5 < toxic


def test_scores_without_text_or_labels(spark, machine):
    null, empty, blank = scores(spark, machine, [None, "", " \n"])
    assert null == empty == blank and 0 <= null < 0.5
    nothing = spark.createDataFrame([], DOCUMENTS)
    untaught = learned(nothing, spark.createDataFrame([], "doc_id long, toxic int"))
    assert scores(spark, untaught, ["blorp zindi", None]) == pytest.approx([0, 0], abs=1e-9)
    assert not nothing.select(toxicity(F.col("text"), machine)).collect()


def test_the_same_rows_give_the_same_machine(spark, machine, rows):
    documents = spark.createDataFrame([(n, text, None, None, None) for n, text, _ in reversed(rows)], DOCUMENTS).repartition(5)
    labels = spark.createDataFrame([(n, toxic) for n, _, toxic in rows if n < 1200], "doc_id long, toxic int")
    texts = [text for _, text, _ in rows[:50]]
    assert scores(spark, learned(documents, labels), texts) == pytest.approx(scores(spark, machine, texts), abs=1e-6)
