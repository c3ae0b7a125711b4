"""Documents saved by hand, in every layout. All of them are made up for the test."""

from __future__ import annotations

import json

import pytest

from payloads import node, single, timeline_page
from threadloom import jobs
from threadloom.sources.saved_documents import broken_documents, import_saved_documents

TEXT = "two  spaces,\na line break, ​ and 漢字 🙂"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    top = tmp_path_factory.mktemp("saved documents")
    page = json.loads(timeline_page([single(node("1", text=TEXT, repost=node("2", text="original"))), single("3")]))
    files = {
        "page.json": json.dumps(page),
        "spread/page.json": json.dumps(page, indent=4, ensure_ascii=False),
        "100%+1.txt": json.dumps(single(node("4", text=TEXT)), indent="\t"),
        "marked.json": "﻿" + json.dumps(single("5")),
        "promoted.json": json.dumps(single("6", entry_id="promoted-tweet-6")),
        "other.json": json.dumps({"data": {"user": {}}}),
        "list.json": "[1, 2]",
        "cut.json": json.dumps(page)[:-5],
        "blank.json": " \n",
        "empty.json": "",
    }
    for name, text in files.items():
        path = top / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(top)


def test_layout_and_folders_do_not_matter(spark, folder):
    got = sorted((x["response_id"], x["seq"], x["id"], x["text"], x["tweet_source"]) for x in jobs.saved_document_posts(spark, folder).collect())
    page = [(0, "2", "original", "retweet"), (1, "1", "original", "timeline"), (2, "3", "plain text", "timeline")]
    assert got == sorted([("100%+1", 0, "4", TEXT, "timeline"), ("marked", 0, "5", "plain text", "timeline"),
                          ("promoted", 0, "6", "plain text", "timeline"),
                          *[(name, *x) for name in ("page", "spread/page") for x in page]])


def test_broken_files_are_named(spark, folder, tmp_path):
    broken = broken_documents(import_saved_documents(spark, folder, str(tmp_path / "table"))).collect()
    assert {(x["response_id"], x["problem"]) for x in broken} == {
        ("other", "unknown_document"), ("list", "unknown_document"), ("cut", "invalid_json"), ("blank", "invalid_json")}
    assert all(x["path"].endswith(f"/{x['response_id']}.json") for x in broken)
