"""Fill-in-the-middle rewriting against plain string slicing, on small rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from threadloom.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, row long, piece string, form string"  # the last three clash with names used inside
TEXTS = [None, "", "a", "ab", "naïve 漢字 🙂 text\n", "x<P>y", "ends in <", "<S", "word " * 4000, "é" * 9000, "\x00null\ttab"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, TEXTS[n % len(TEXTS)], 1, "x", "y") for n in range(120)]
    return spark.createDataFrame([*rows, rows[4], rows[4], (None, "no id", None, None, None)], SCHEMA)


def rewritten(doc_id, text):
    """(form, prefix length, middle length, new text)"""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_digests_equal_string_slicing(documents):
    got = fim.digests(fim.output_pieces(documents)).collect()
    want = []
    for doc_id, text in documents.select("doc_id", "text").collect():
        form, prefix, middle, output = rewritten(doc_id, text)
        want.append((doc_id, len(text or ""), form, prefix, middle, sha(output), sha(text)))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {x["form"] for x in got} == {"plain", "psm", "spm"}


def test_joined_pieces_are_the_new_text(documents):
    pieces = fim.output_pieces(documents).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces")).collect()
    texts = {x["doc_id"]: x["text"] for x in documents.collect()}
    assert len(pieces) == documents.count()
    for x in pieces:
        assert "".join(p["piece"] for p in x["pieces"]) == rewritten(x["doc_id"], texts[x["doc_id"]])[3]
        assert all(len(p["piece"]) <= fim.PIECE + 3 for p in x["pieces"])


@pytest.mark.parametrize("size", [1, 2, 3, 5, 100])
def test_sentinels_are_found_wherever_the_output_is_cut(size):
    output = "<S>tail <<P>he<ad<M>mid<"
    parts = {0: "", 1: "", 2: ""}
    for part, piece in fim.original_parts("spm", (output[a:a + size] for a in range(0, len(output), size))):
        parts[part] += piece
    assert parts == {0: "he<ad", 1: "mid<", 2: "tail <"}


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert not fim.digests(fim.output_pieces(nothing)).collect()
