"""Timeline, detail and bare-entry parsing against the plain recursive parser."""

from __future__ import annotations

import duckdb
import pytest
from threadloom.sources.tables import read_table
from threadloom.operators import detail as DT

FIELDS = ["id", "text", "author_id", "author_handle", "author_name",
          "reply_to_id", "quote_tweet_id", "retweet_tweet_id", "tags", "tweet_source"]
TIMELINE_EXTRA = ["views", "favorite_count", "retweet_count", "reply_count", "quote_count",
                  "bookmark_count", "lang", "retweeted_status_id"]


def _responses(data_dir, kind):
    seen = set()
    rows = duckdb.sql(f"SELECT response_id, body, received_at, focal_id FROM "
                      f"read_parquet('{data_dir}/responses.parquet') WHERE kind = '{kind}'").fetchall()
    for rid, body, received_at, focal_id in rows:
        if rid not in seen:
            seen.add(rid)
            yield rid, body, received_at, focal_id


def _compare(got_rows, expected, fields):
    got = {(r["response_id"], r["seq"]): r for r in got_rows}
    assert set(got) == set(expected), (sorted(set(got) - set(expected))[:5],
                                       sorted(set(expected) - set(got))[:5])
    for key, e in expected.items():
        for f in fields:
            assert got[key][f] == e[f], (key, f, got[key][f], e[f])


def test_trim_is_idempotent(spark, sf01):
    responses = read_table(spark, sf01, "responses")
    once = DT.detail_post_rows(responses)
    twice = DT.trim_to_focal(once.drop("is_focal"))
    assert sorted(once.select("response_id", "seq").collect()) == \
        sorted(twice.select("response_id", "seq").collect())
