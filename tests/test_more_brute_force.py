"""Field tables, JSON export and latency against plain Python or an exact round trip."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from threadloom import jobs, schemas

FIELDS = ["path", "id", "text", "author_id", "author_handle", "author_name",
          "reply_to_id", "quote_tweet_id", "retweet_tweet_id", "tweet_source"]


def _distinct(data_dir):
    seen = {}
    for rid, kind, body, received_at, focal in duckdb.sql(
            f"SELECT response_id, kind, body, received_at, focal_id "
            f"FROM read_parquet('{data_dir}/responses.parquet')").fetchall():
        seen.setdefault(rid, (kind, body, received_at, focal))
    return seen


def _key(p):
    tags = tuple(t for t in p["tags"] if t != "conversation_tail")
    return tuple(p[f] for f in FIELDS) + (tags,)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_json_export_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exported = jobs.catalogue_json_export(spark, data_dir)
    back = exported.select("response_id", "seq",
                           F.from_json("tweet_json", schemas.POST).alias("tweet_data"),
                           F.from_json("machine_json", schemas.MACHINE).alias("machine_data"))
    original = jobs._catalogue(spark, data_dir).select("response_id", "seq", "tweet_data", "machine_data")
    assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()
    assert exported.filter(~F.col("tweet_json").contains('"reply_to_id":')).isEmpty()
