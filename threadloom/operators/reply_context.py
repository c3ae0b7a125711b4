"""The chain of posts that leads to each stored reply, with their texts.

Chains are found by pointer doubling: every round joins a post's chain with that of its last
member, which doubles its length, so rounds grow with the logarithm of the longest chain.
Finished chains are set aside and only looked up. Texts are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import stored


def latest_posts(catalogue: DataFrame) -> DataFrame:
    """(tweet_id, text, parent): each post's latest text, and the least post id that it replies to."""
    order = F.struct("created_at", "response_id", "seq")  # a missing time is the earliest
    parent = F.nullif(F.col("tweet_data.reply_to_id"), F.lit(""))
    return catalogue.groupBy("tweet_id").agg(F.max_by("tweet_data.text", order).alias("text"), F.min(parent).alias("parent"))


def reply_chains(links: DataFrame) -> DataFrame:
    """(tweet_id, chain) given (tweet_id, parent): all posts above, the direct parent first.

    ``links`` names stored parents only. A chain ends before a post that it already holds, or
    before the post it belongs to.
    """
    start = links.where("tweet_id <> parent").select("tweet_id", F.array("parent").alias("chain"), F.col("parent").alias("last"))
    open_chains, finished = stored(start, "reply-chains"), []
    while not open_chains.isEmpty():
        every = open_chains
        for x in finished:
            every = every.unionByName(x)
        above = every.select(F.col("tweet_id").alias("last"), F.col("chain").alias("more"), F.col("last").alias("next"))
        met = F.concat("chain", F.array("tweet_id"))
        repeated = F.array_position(F.transform("more", lambda x: F.array_contains(met, x)), True)
        new = F.when(F.arrays_overlap(met, "more"), F.slice("more", F.lit(1), (repeated - 1).cast("int"))).otherwise(F.col("more"))
        longer = open_chains.join(above, "last", "left").select(
            "tweet_id", F.when(F.col("more").isNull(), F.col("chain")).otherwise(F.concat("chain", new)).alias("chain"),
            F.when(~F.arrays_overlap(met, "more"), F.col("next")).alias("last"))
        longer = stored(longer, "reply-chains")
        finished.append(longer.where("last is null"))
        open_chains = longer.where("last is not null")
    done = start.select("tweet_id", "chain").limit(0)
    for x in finished:
        done = done.unionByName(x.select("tweet_id", "chain"))
    return done


def reply_context(catalogue: DataFrame) -> DataFrame:
    """Each stored reply with the posts and texts above it, topmost first.

    ``complete`` is true when the topmost post is no reply itself. Without a stored parent
    the context is empty.
    """
    posts = stored(latest_posts(catalogue), "latest-posts")
    links = posts.where("parent is not null").select("tweet_id", "parent")
    known = links.join(posts.select(F.col("tweet_id").alias("parent")), "parent", "left_semi")
    members = reply_chains(known).select("tweet_id", F.posexplode("chain").alias("distance", "member"))
    told = members.join(posts.select(F.col("tweet_id").alias("member"), F.col("text").alias("said"), F.col("parent").isNull().alias("opens")), "member")
    chains = told.groupBy("tweet_id").agg(F.sort_array(F.collect_list(F.struct("distance", "member", "said", "opens")), asc=False).alias("above"))
    return (posts.where("parent is not null").join(chains, "tweet_id", "left").select(
        "tweet_id", "text", F.coalesce("above.member", F.array().cast("array<string>")).alias("context_ids"),
        F.coalesce("above.said", F.array().cast("array<string>")).alias("context_texts"),
        F.coalesce(F.get("above", 0)["opens"], F.lit(False)).alias("complete")))
