"""The catalogue by day, and the removal of withdrawn posts, on hand-written rows. All posts are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catalogue_rows import catalogue, day, row
from payloads import T0, detail_page, item, node, responses, single, timeline_page
from threadloom.operators import withdrawal as W
from threadloom.plans import day_table as D


def files(root):
    return {x: x.stat().st_mtime_ns for x in Path(root).rglob("*.parquet") if "versions" not in str(x)}


def rows_of(df):
    return Counter(map(repr, df.collect()))


def test_upkeep_rewrites_only_what_it_must(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(D, "FILE_ROWS", 3)
    root, as_of = str(tmp_path / "table"), day(30)
    rows = [row(f"gone{n}", day(-5), "a", n) for n in range(2)]
    rows += [row("last second", as_of - dt.timedelta(days=30, seconds=1), "b"), row("exact", as_of - dt.timedelta(days=30), "b", 1)]
    rows += [row(f"many{n}", day(3), "c", n, f"i{n % 5}") for n in range(11)]
    rows += [row(f"full{n}", day(4), "d", n) for n in range(3)] + [row("undated", None, "e")] * 2
    D.create(catalogue(spark, rows), root, F.col("machine_data.source_instance"))
    before = files(root)
    report = {str(x["ingest_date"]): tuple(x)[1:] for x in D.upkeep(spark, root, as_of).collect()}
    assert report == {"2026-01-27": (2, 0, 1, 0, "dropped"), "2026-02-01": (2, 1, 1, 1, "rewritten"), "2026-02-04": (11, 11, 5, 4, "rewritten"),
                      "2026-02-05": (3, 3, 1, 1, "kept"), "None": (2, 2, 1, 1, "kept")}
    assert rows_of(D.read(spark, root)) == rows_of(catalogue(spark, rows[3:]))
    after = files(root)
    assert all(after[x] == before[x] for x in before)
    assert {x["action"] for x in D.upkeep(spark, root, as_of).collect()} == {"kept"} and files(root) == after
    assert {x["action"] for x in D.upkeep(spark, root, day(90)).collect()} == {"dropped", "kept"}
    assert rows_of(D.read(spark, root)) == rows_of(catalogue(spark, rows[-2:]))


@pytest.fixture
def shown(spark):
    tomb = {"__typename": "TweetTombstone"}
    named = lambda n, eid: {**item(n), "entryId": eid}
    module = {"entryId": "home-conversation-1", "content": {"entryType": "TimelineTimelineModule", "items": [
        named(tomb, "home-conversation-1-tweet-3"), named(node("4"), "home-conversation-1-tweet-4"), named(None, "home-conversation-1-tweet-5")]}}
    hour = dt.timedelta(hours=1)
    page = lambda *entries: timeline_page(entries)
    thread = detail_page([{"type": "TimelineAddEntries", "entries": [single({"__typename": "TweetUnavailable"}, "tweet-6")]}])
    return responses(spark, [
        ("a", "timeline", page(single(tomb, "tweet-1"), single(tomb, "tweet-2"), module)), ("b", "timeline", page(single(node("2"))), None, T0 + hour),
        ("c", "detail", thread, "6"), ("d", "timeline", page(single(node("1"))), None, None),
        ("e", "timeline", page(single(tomb, "tweet-7"), single(node("7"))))])


def test_the_latest_showing_decides(spark, shown):
    assert {x["tweet_id"] for x in W.withdrawn_posts(W.shown_posts(shown)).collect()} == {"1", "3", "6"}


def test_reposts_go_with_their_originals(spark, shown, tmp_path):
    root = str(tmp_path / "table")
    go = [row("1", day(0)), row("1", day(0), "again"), row("20", day(1), retweet_tweet_id="1"), row("21", day(1), retweet_tweet_id="20"),
          row("21", day(2), "plain"), row("22", day(1), retweet_tweet_id="3")]  # 3 itself isn't stored
    stay = [row("2", day(0)), row("30", day(1), quote_tweet_id="1"), row("31", day(3), reply_to_id="1"), row("31", day(3), reply_to_id="1"),
            row("40", day(3), retweet_tweet_id="41"), row("41", day(3), retweet_tweet_id="40")]
    D.create(catalogue(spark, go + stay), root)
    untouched = {x: t for x, t in files(root).items() if "2026-02-04" in str(x)}

    def purge():
        return sorted((x["tweet_id"], x["reason"]) for x in D.remove_posts(
            spark, root, W.with_reposts(W.withdrawn_posts(W.shown_posts(shown)), D.read(spark, root))).collect())
    assert purge() == [("1", "withdrawn")] * 2 + [("20", "repost"), ("21", "repost"), ("21", "repost"), ("22", "repost")]
    assert rows_of(D.read(spark, root)) == rows_of(catalogue(spark, stay))
    assert {x.folder for x in D.listed_days(spark, root)[1]} >= {str(next(iter(untouched)).parent)}
    version = D.listed_days(spark, root)[0]
    assert purge() == [] and D.listed_days(spark, root)[0] == version
