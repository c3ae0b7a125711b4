"""Corpus operators against brute force on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from threadloom.llm import (byte_model, decontamination, language_id, packing, repeated_text, secret_ledger, sharding,
                            similarity_join, token_files, vector_search)
from threadloom.llm.components import components, joined_components
from threadloom.llm.tokenizing import vocabulary
from threadloom.session import run_folder

SCHEMA = "doc_id long, text string, lang string, found string"  # `found` clashes with names used inside


def prose(seed: int, words: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdeiorst", k=made.randint(2, 7))) for _ in range(words))


LONG = prose(1, 900)
TEXTS = [None, "", " \n\t", "one", LONG, LONG, LONG[:2000] + " changed " + LONG[2010:], prose(2, 300), prose(3, 90),
         "a" * 1500, "tab\tand  two spaces é  end ", prose(4, 40) + " " + LONG[100:700],
         "names <|endoftext|> and x<|endoftext|>y, <|startoftext|> too"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "xx", "extra") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(name: str, text: str | None, end: int) -> list[int]:
    from tokenizers import Tokenizer
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*made.encode(text or "", add_special_tokens=False).ids, end]


def test_token_files_round_trip(spark, documents, nothing):
    content = vocabulary(token_files.VOCABULARY)
    got = token_files.read_token_files(spark, token_files.write_token_files(documents, content)).collect()
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    for x in got:
        assert np.frombuffer(x["ids"], "<u4").tolist() == library_ids(token_files.VOCABULARY, texts[x["doc_id"]], 2)
    at = 0
    for x in sorted(got, key=lambda x: x["start"]):
        assert x["start"] == at
        at += x["n_tokens"]
    assert len(got) == documents.count()
    assert not token_files.read_token_files(spark, token_files.write_token_files(nothing, content)).collect()


def test_ranks_of_every_width_round_trip():
    ranks, bounds = np.array([0, 255, 256, 65535, 65536, 1 << 24, 7], np.uint32), np.array([0, 3, 3, 7])
    control, control_bounds, data, _ = token_files.pack_ranks(ranks, bounds)
    assert token_files.unpack_ranks(control, control_bounds, data, np.diff(bounds)).tolist() == ranks.tolist()


def test_packing_is_gapless_and_tight(documents, nothing):
    got = packing.pack(documents, vocabulary(packing.VOCABULARY), capacity=256).collect()
    total = sum(len(library_ids(packing.VOCABULARY, t, 0)) for t in [*TEXTS, TEXTS[7], "no id"])
    assert sum(x["length"] for x in got) == total
    ends: dict[int, int] = {}
    for x in sorted(got, key=lambda x: (x["sequence_id"], x["offset"])):
        assert x["offset"] == ends.get(x["sequence_id"], 0)
        ends[x["sequence_id"]] = x["offset"] + x["length"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-total // 256) + 1
    assert not packing.pack(nothing, vocabulary(packing.VOCABULARY)).collect()


def test_repeated_strings_are_removed(documents, nothing):
    texts = [(t or "").encode() for t in [*TEXTS, TEXTS[7], "no id"]]
    seen = Counter(t[k:k + 400] for t in texts for k in range(len(t) - 399))
    expected = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        expected.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    got = repeated_text.without_repeats(documents).collect()
    assert Counter(bytes(x["kept"]) for x in got) == Counter(expected)
    assert not repeated_text.without_repeats(nothing).collect()


def test_texts_without_repeats_are_not_moved(spark):
    """Only texts that lose something are matched with what they lose; all others stay in the partition they were read in."""
    rows = [(n, prose(100 + n, 120)) for n in range(12)]  # made up for the test
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id")
    path = run_folder(spark, "unmoved-texts")
    texts.write.parquet(path)
    stored = spark.read.parquet(path)
    before = {frozenset(x["doc_id"] for x in part) for part in stored.rdd.glom().collect() if part}
    got = repeated_text.without_repeats(stored)
    after = {frozenset(x["doc_id"] for x in part) for part in got.rdd.glom().collect() if part}
    assert after == before
    assert {x["doc_id"]: bytes(x["kept"]).decode() for x in got.collect()} == dict(rows)


def test_benchmark_items_are_found(spark, documents, nothing):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[50:80])), (2, prose(9, 30)), (3, "too short"), (4, None)], "item_id long, text string")
    got = {(x["doc_id"], x["item_id"]) for x in decontamination.contained_items(documents, items).collect()}
    assert got == {(4, 1), (5, 1), (6, 1), (11, 1)}
    assert not decontamination.contained_items(nothing, items).collect()


def test_benchmark_items_without_an_id_are_found(spark, documents):
    words = LONG.split()
    items = spark.createDataFrame([(None, " ".join(words[50:80])), (None, " ".join(words[60:100])), (3, prose(9, 30))], "item_id long, text string")
    got = Counter((x["doc_id"], x["item_id"], x["item_shingles"]) for x in decontamination.contained_items(documents, items).collect())
    assert got == Counter((n, None, size) for n in (4, 5, 6, 11) for size in (26, 36))


def test_benchmark_items_of_few_words_are_found_as_they_stand(spark):
    texts = ["The capital\tof  France is far", "capital france of", None, "", "Paris", "is it Paris?", "of France", "capital of"]
    items = ["capital of France", "paris", "OF FRANCE", "a b c d", " ", None, "france is far away now"]
    rows = lambda made, key: spark.createDataFrame(list(enumerate(made)), f"{key} long, text string")
    got = {(x["doc_id"], x["item_id"], x["containment"]) for x in
           decontamination.contained_items(rows(texts, "doc_id"), rows(items, "item_id")).collect()}
    want = {(d, i, 1.0) for d, text in enumerate(texts) for i, item in enumerate(items[:4])
            if text and f" {' '.join(item.lower().split())} " in f" {' '.join(text.lower().split())} "}
    assert got == want and len(want) == 4


def test_similar_documents_share_a_group(documents, nothing):
    got = similarity_join.similar_documents(documents).where("doc_id is not null").collect()
    group = {x["doc_id"]: x["group"] for x in got}
    assert group[4] == group[5] == group[6] and group[0] is group[1] is group[2] is None
    assert len({group[n] for n in (3, 4, 7, 8, 9, 10, 11)}) == 7
    assert not similarity_join.similar_documents(nothing).collect()


def test_components_found_in_two_steps_equal_one_search(spark):
    first, second = [(2, 1), (3, 2), (9, 8), (20, 21)], [(3, 9), (21, 30), (30, 31), (40, 41)]
    links = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    rows = lambda df: sorted(tuple(x) for x in df.select("node", "component").collect())
    got = rows(joined_components(components(links(first)), links(second)))
    assert got == rows(components(links(first + second)))
    assert dict(got) == {1: 1, 2: 1, 3: 1, 8: 1, 9: 1, 20: 20, 21: 20, 30: 20, 31: 20, 40: 40, 41: 40}


def test_model_learns_and_base_counts_words(documents, nothing):
    from pyspark.sql import functions as F
    got = {x["doc_id"]: x for x in byte_model.score_documents(documents.where("doc_id <> 7"), F.col("doc_id") == 8).collect()}
    assert got[0]["n_tokens"] == got[1]["n_tokens"] == 1 and got[0]["score"] == got[1]["score"] < 0
    assert got[4]["score"] / len(LONG) > got[8]["score"] / len(TEXTS[8])  # seen text costs less
    assert got[8]["held_out"] and not got[4]["held_out"] and got[4]["n_known"] == 901
    assert not byte_model.score_documents(nothing, F.lit(False)).collect()


def test_rare_letters_are_told_apart_by_what_precedes_them(spark):
    from pyspark.sql import functions as F
    # Made-up texts: many common symbols, and a few letters of a rarer script in a fixed order.
    common, letters = "".join(map(chr, range(33, 127))) * 50, "αβγδεζηθ"
    ordered = letters[3:] + letters * 3
    rows = [(1, common), (2, letters * 30), (3, ordered), (4, "".join(sorted(ordered)))]
    got = {x["doc_id"]: x["score"] for x in byte_model.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 2).collect()}
    assert got[3] > got[4] + 10


def test_contexts_are_counted_exactly_and_their_chances_add_up_to_one():
    made = random.Random(6)
    texts = [bytes(made.choices(range(256), k=made.randint(0, 3000))) for _ in range(9)] + [b"abcabcabd" * 40, b""]
    found, place, _ = byte_model.grams(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    symbols = [[byte_model.END] * 4 + list(t) + [byte_model.END] for t in texts]
    expected = [sum(s << 9 * (4 - k) for k, s in enumerate(t[at:at + 5])) for t in symbols for at in range(len(t) - 4)]
    assert found[place].tolist() == expected and len(found) == len(set(expected))
    keys, counts = byte_model.summed(found[place], np.ones(len(place)))
    known = byte_model.shared_contexts(*byte_model.summed(keys & (1 << 27) - 1, counts))
    for length in (3, 4):
        known = byte_model.Contexts(*byte_model.summed(keys & (1 << 9 * (length + 1)) - 1, counts), length, 0.6, known)
    for context in [*(keys[::500] >> 9), 0x123456789]:
        assert np.isclose((10 ** known((int(context) << 9) + np.arange(byte_model.SYMBOLS))).sum(), 1)


def test_top_matches_equal_full_search(spark):
    made = np.random.default_rng(3)
    vectors = [(int(n), [float(x) for x in v]) for n, v in enumerate(made.normal(size=(300, 12)).round(1))]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, vectors[0][1])]
    kept = vector_search.whole_numbers(spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>"))
    got = {(x["query_id"], x["rank"]): (x["vec_id"], x["score"]) for x in vector_search.top_matches(kept.where("vec_id % 20 = 0"), kept, 7).collect()}
    rows = [*vectors, odd[3]]
    ids, whole = np.array([x[0] for x in rows]), np.floor(64 * np.array([x[1] for x in rows])).astype(int)
    for n in range(0, 300, 20):
        scores = whole @ whole[n]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != n][:7]
        assert [got[n, r + 1] for r in range(7)] == [(ids[k], scores[k]) for k in order]


def test_vectors_that_share_an_id_keep_all_their_matches(spark):
    made = np.random.default_rng(4).normal(size=(40, 6)).round(1)
    ids = [0, 0, 0, *range(1, 38)]
    rows = [(n, [float(x) for x in v]) for n, v in zip(ids, made)]
    kept = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = Counter(tuple(x) for x in vector_search.top_matches(kept.where("vec_id = 0"), kept, 5).collect())
    whole = np.floor(64 * made).astype(int)
    expected = Counter()
    for n in range(3):
        scores = whole @ whole[n]
        order = [k for k in np.lexsort((ids, -scores)) if k != n][:5]
        expected.update((0, r + 1, ids[k], scores[k]) for r, k in enumerate(order))
    assert got == expected


def test_ledger_scans_only_what_it_lacks(spark):
    # The credentials are made up for the test.
    texts = ["é password = hunter22 and AKIA" + "B" * 16, "nothing here", "0123456789abcdef01234567", "token: abc"]
    blobs = spark.createDataFrame([(hashlib.sha256(t.encode()).hexdigest(), t) for t in [*texts, texts[0]]], "blob string, text string")
    first = secret_ledger.scan(blobs, spark.createDataFrame([], secret_ledger.LEDGER))
    found = {(x["rule"], s["start"], s["end"]) for x in first.collect() for s in x["spans"]}
    assert found == {("assign", 2, 21), ("access", 26, 46), ("hex", 0, 24)}
    assert first.count() == 3 * len(texts) and not secret_ledger.scan(blobs, first).collect()


def test_languages_are_told_apart(spark):
    word = lambda made, letters: "".join(made.choices(letters, k=5))
    made = random.Random(5)
    rows = [(k, " ".join(word(made, letters) for _ in range(60)), lang) for k in range(12) for lang, letters in (("p", "abcdef"), ("q", "uvwxyz"))]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = language_id.learned_languages(labelled)
    tested = spark.createDataFrame([("feed cab bed",), ("wuzzy yxw",), (None,), ("123 !",), ("",)], "text string")
    assert [x[0]["lang"] for x in tested.select(language_id.language_of(tested["text"], languages)).collect()] == ["p", "q", "und", "und", "und"]


def test_documents_without_a_label_get_their_language(spark):
    made = random.Random(7)
    text = lambda letters: " ".join("".join(made.choices(letters, k=5)) for _ in range(60))
    rows = [(k, text(letters), lang) for k in range(12) for lang, letters in (("p", "abcdef"), ("q", "uvwxyz"))]
    more = [(20, "feed cab bed", None), (21, "wuzzy yxw", None), (22, "ôö îï", "p"), (23, "123 !", None), (24, None, "p")]
    docs = spark.createDataFrame([*rows, *more], "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_identified(spark, docs, "").where("doc_id >= 20").collect()
    assert {x["doc_id"]: x["lang"] for x in got} == {20: "p", 21: "q", 22: "p"}


def test_found_languages_decide_what_is_packed_together(spark):
    rows = [(k, f"{words} " * 20, lang) for k in range(12) for lang, words in (("p", "feed cab bed dead"), ("q", "wuzzy yxw vuzz"))]
    docs = spark.createDataFrame([*rows, (20, "feed cab bed", None), (21, "wuzzy yxw", "p")], "doc_id long, text string, lang string")
    got = corpus_pipeline.pack_sequences(spark, corpus_pipeline.keep_identified(spark, docs, ""), "").collect()
    assert {x["doc_id"]: x["lang"] for x in got if x["doc_id"] >= 20} == {20: "p", 21: "q"}
    assert len({(x["sequence_id"], x["lang"]) for x in got}) == len({x["sequence_id"] for x in got})
    places = [(x["sequence_id"], x["offset"]) for x in got]
    assert len(set(places)) == len(places) == len(rows) + 2


def test_shards_keep_copies_together_and_even(spark, nothing):
    rows = [(k, prose(k, 50), None, None) for k in range(200)] + [(k, "copy " * 9, None, None) for k in range(200, 230)]
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards=5).collect()
    assert len({x["shard"] for x in got if x["doc_id"] >= 200}) == 1
    sizes = Counter()
    for x in got:
        sizes[x["shard"]] += x["size"]
    assert len(sizes) == 5 and max(sizes.values()) < 1.1 * min(sizes.values())
    for shard in sizes:
        assert sorted(x["slot"] for x in got if x["shard"] == shard) == list(range(sum(x["shard"] == shard for x in got)))
    assert not sharding.assign_shards(nothing).collect()
