"""Dual-tree search against scoring every pair, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from threadloom.llm import ranked_search
from threadloom.llm.ranked_search import best_documents

SCHEMA = "doc_id long, text string, score string, words string"  # the last two clash with names used inside
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in TERM.findall(text or "")]


def every_pair(documents, items, top):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    counted = [x for x in counted if x[1]]
    n, words = len(counted), sum(sum(x.values()) for _, x in counted)
    holding = Counter(term for _, x in counted for term in x)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, x in counted:
            m = 100 - 90 + (90 * sum(x.values()) * n) // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * x[t]) // (1000 * x[t] + 8 * m))
                        for t in set(terms_of(text)) if t in x)
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def words():
    made = random.Random(5)
    return ["".join(made.choices("abcdeéñß漢09", k=made.randint(1, 4))) for _ in range(300)]


def text_of(made, words, most):
    chosen = made.choices(words, weights=[1 / (n + 1) for n in range(len(words))], k=made.randint(1, most))
    return "".join(x.upper() + made.choice([" ", ", ", "\n", "-"]) for x in chosen)


@pytest.fixture(scope="module")
def documents(words):
    made = random.Random(6)
    rows = [(n, text_of(made, words, 60)) for n in range(700)]
    return [*rows, *rows[:30], *[(n + 1000, rows[3][1]) for n in range(40)],  # repeated rows, and ties
            (2000, None), (2001, ""), (2002, " .;\n"), (None, rows[3][1]), (2003, " ".join(words) * 40)]


@pytest.mark.parametrize("block_terms", [1 << 15, 50])
def test_equal_to_every_pair(spark, documents, words, block_terms, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    made = random.Random(7)
    items = [(n, text_of(made, words, 25)) for n in range(9 if block_terms == 50 else 60)]
    items += [(3, items[3][1]), (None, items[4][1]), (70, None), (71, "..."), (72, "unheardof"), (73, documents[3][1])]
    got = best_documents(spark.createDataFrame([(*x, "a", "b") for x in documents], SCHEMA).repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, every_pair(documents, items, 10)))


def test_empty_tables(spark, documents):
    no_items, items = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    nothing = spark.createDataFrame([], SCHEMA)
    assert not best_documents(nothing, items).collect()
    assert not best_documents(nothing, no_items).collect()
