"""How many posts of each page its instance had only just seen.

An instance remembers the posts it saw last, page after page. To follow that in parallel, its
pages are cut into days: the last posts of each day give the list that the next day starts
with, and then every day is counted on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import stored

LIST_POSTS = 200
SHOWN_BY_PAGE = ("timeline", "timeline_conversation")


def pages_with_posts(responses: DataFrame, posts: DataFrame) -> DataFrame:
    """Timeline pages with a known instance and time, their day, and the ids they show in order."""
    pages = (responses.where("kind = 'timeline' and source_instance is not null and received_at is not null")
             .select("response_id", "source_instance", "received_at").dropDuplicates(["response_id"]))
    shown = (posts.where(F.col("tweet_source").isin(*SHOWN_BY_PAGE) & (F.col("id") != ""))
             .groupBy("response_id", "id").agg(F.max("seq").alias("seq"))
             .groupBy("response_id").agg(F.array_sort(F.collect_list(F.struct("seq", "id")))["id"].alias("ids")))
    return (pages.join(shown, "response_id", "left").withColumn("ids", F.coalesce("ids", F.array().cast("array<string>")))
            .withColumn("day", F.floor(F.unix_seconds("received_at") / 86400)))


def remember(seen: dict[str, None], ids: Iterable[str]) -> None:
    """Put ``ids`` at the end of the list, the latest last, and forget the oldest beyond LIST_POSTS."""
    for x in ids:
        seen.pop(x, None)
        seen[x] = None
    for x in list(seen)[:max(0, len(seen) - LIST_POSTS)]:
        del seen[x]


def _last_posts(pages: pd.DataFrame) -> pd.DataFrame:
    seen: dict[str, None] = {}
    for ids in pages.sort_values(["received_at", "response_id"])["ids"]:
        remember(seen, ids)
    return pd.DataFrame({"source_instance": pages["source_instance"].iloc[:1], "day": pages["day"].iloc[:1], "ids": [list(seen)]})


def _first_lists(days: pd.DataFrame) -> pd.DataFrame:
    days, seen, lists = days.sort_values("day"), {}, []
    for ids in days["ids"]:
        lists.append(list(seen))
        remember(seen, ids)
    return days.assign(ids=lists)


def _count_seen(pages: pd.DataFrame, first: pd.DataFrame) -> pd.DataFrame:
    pages, seen, counts = pages.sort_values(["received_at", "response_id"]), dict.fromkeys(first["ids"].iloc[0]), []
    for ids in pages["ids"]:
        counts.append(sum(x in seen for x in ids))
        remember(seen, ids)
    return pages.assign(n_posts=pages["ids"].map(len), n_seen=counts)[
        ["response_id", "source_instance", "received_at", "n_posts", "n_seen"]]


def seen_post_savings(responses: DataFrame, posts: DataFrame) -> DataFrame:
    """Per page, the posts it shows and those among the last LIST_POSTS that its instance saw before.

    A task holds one day of one instance, and of all its days only their last posts.
    """
    pages = stored(pages_with_posts(responses, posts), "pages-with-posts")
    kind = "source_instance string, day long, ids array<string>"
    lists = (pages.groupBy("source_instance", "day").applyInPandas(_last_posts, kind)
             .groupBy("source_instance").applyInPandas(_first_lists, kind))
    return (pages.groupBy("source_instance", "day").cogroup(lists.groupBy("source_instance", "day"))
            .applyInPandas(_count_seen, "response_id string, source_instance string, received_at timestamp, n_posts long, n_seen long"))
