"""A shareable copy of the collected posts: people and posts bear pseudonyms, links still hold.

Pseudonyms are keyed hashes (HMAC with SHA-256), so they can't be worked out from ids without
the secret, and the same secret gives the same ones in later releases.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.session import stored

BLOCK_BYTES = 64
NOBODY = "@user"


def pseudonym(name: Column, secret: str) -> Column:
    """The HMAC-SHA-256 of ``name`` in hexadecimal digits; null for null."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(x ^ pad for x in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)


def _known(name: Column) -> Column:
    return F.when(~name.isin("", "unknown"), name)


def _is_mention(piece: Column) -> Column:
    return piece.startswith("@") & (F.length(piece) > 1)


def _pieces(text: Column) -> Column:
    """``text`` cut into mentions, single @ and what stands between them."""
    return F.regexp_extract_all(text, F.lit(r"@[A-Za-z0-9_]*|[^@]+"), F.lit(0))


def latest_posts(catalogue: DataFrame) -> DataFrame:
    """The released fields of each post's latest observation."""
    post = F.col("tweet_data")
    seen = F.struct("created_at", "response_id", "seq", *[post[x].alias(x) for x in (
        "author_id", "text", "publish_timestamp", "reply_to_id", "quote_tweet_id", "retweet_tweet_id")],
        post["metadata"]["favorite_count"].alias("favorite_count"), post["metadata"]["lang"].alias("lang"))
    return catalogue.groupBy("tweet_id").agg(F.max(seen).alias("last")).select("tweet_id", "last.*")


def research_release(catalogue: DataFrame, secret: str) -> DataFrame:
    """One row per post, as last observed, without any id or handle of the network.

    A mention in a text becomes the pseudonym of the author with that handle, or ``@user`` where
    no stored post shows who that is.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    posts = stored(latest_posts(catalogue), "latest-posts")
    handle, author = F.col("tweet_data.author_handle"), _known(F.col("tweet_data.author_id"))
    owners = (catalogue.where(handle.rlike(r"^[A-Za-z0-9_]+\z") & (F.lower(handle) != "unknown") & author.isNotNull())
              .groupBy(F.lower(handle).alias("handle")).agg(F.min(author).alias("owner")))
    mentions = posts.select("tweet_id", F.explode(F.array_distinct(F.transform(
        F.filter(_pieces(F.col("text")), _is_mention), lambda x: F.lower(F.substr(x, F.lit(2)))))).alias("handle"))
    named = (mentions.join(owners, "handle").groupBy("tweet_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("handle", F.concat(F.lit("@"), pseudonym(F.col("owner"), secret))))).alias("names")))
    replaced = F.transform(_pieces(F.col("text")), lambda x: F.when(
        _is_mention(x), F.coalesce(F.try_element_at("names", F.lower(F.substr(x, F.lit(2)))), F.lit(NOBODY))).otherwise(x))
    key = lambda name: pseudonym(_known(F.col(name)), secret)
    return posts.join(named, "tweet_id", "left").select(
        pseudonym(F.col("tweet_id"), secret).alias("post_key"), key("author_id").alias("author_key"),
        F.array_join(replaced, "").alias("text"), "publish_timestamp", key("reply_to_id").alias("reply_to_key"),
        key("quote_tweet_id").alias("quote_key"), key("retweet_tweet_id").alias("retweet_key"), "favorite_count", "lang")
