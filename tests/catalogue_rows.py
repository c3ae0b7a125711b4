"""Builds catalogue rows for tests. Every post, author and id is made up."""

from __future__ import annotations

import datetime as dt

from threadloom import schemas

POST = {x: None for x in schemas.POST_FIELDS}
COUNTS = {x: None for x in schemas.METADATA_FIELDS}


def row(tweet_id, at=None, response_id="r", seq=0, instance="m1-acct", favorite_count=None, **post):
    """One stored row; ``post`` holds members of tweet_data."""
    data = POST | {"id": tweet_id, "tweet_source": "timeline", "metadata": tuple((COUNTS | {"favorite_count": favorite_count}).values())} | post
    return (response_id, seq, tweet_id, tuple(data.values()), (instance, None), at, at and at.date(), 1)


def catalogue(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOGUE)


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 2, 1, hour) + dt.timedelta(days=n)
