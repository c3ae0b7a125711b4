"""Posts that the network has withdrawn, and the reposts that go with them.

A page or conversation shows a deleted or withheld post as a tombstone in the post's old
place. The latest response that shows a post decides whether it still exists. A repost
carries its original's text, so it goes when the original goes, and so on along reposts of
reposts; quotes and replies have words of their own and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions import variant as V
from threadloom.operators import detail as DT
from threadloom.operators import timeline as TL
from threadloom.session import checkpoint_root, stored

WITHDRAWN_TYPES = ("TweetTombstone", "TweetUnavailable")


def _shown_in(entry: Column, entry_id: Column, item_pos: Column) -> Column:
    """The id of the entry, or of the module item, that a root stands in."""
    item = F.get(V.array(entry, "$.content.items"), item_pos)
    return F.when(item_pos.isNotNull(), V.text(item, "$.entryId")).otherwise(entry_id)


def shown_posts(responses: DataFrame) -> DataFrame:
    """(tweet_id, source_instance, received_at, response_id, is_live) for each root that names its post.

    The post's id follows the last ``tweet-`` of the entry's id; a tombstone itself has none.
    """
    found = []
    for roots in (TL.placed_roots(responses), DT.placed_roots(responses)):
        name = _shown_in(F.col("entry"), F.col("entry_id"), F.col("item_pos"))
        kind = V.text(F.col("root"), "$.__typename")
        found.append(roots.where(~F.col("is_malformed")).select(
            F.nullif(F.regexp_extract(name, r"(?s).*tweet-(.*)", 1), F.lit("")).alias("tweet_id"), "source_instance", "received_at", "response_id",
            (~F.coalesce(kind.isin(*WITHDRAWN_TYPES), F.lit(False))).alias("is_live")))
    return found[0].unionByName(found[1]).where(F.col("tweet_id").isNotNull())


def withdrawn_posts(shown: DataFrame) -> DataFrame:
    """(tweet_id) of posts whose latest showing is a tombstone. One that shows both counts as live."""
    latest = F.max(F.struct("received_at", "response_id", "is_live"))
    return shown.groupBy("tweet_id").agg(latest.alias("last")).where(~F.col("last.is_live")).select("tweet_id")


def with_reposts(withdrawn: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(tweet_id, reason) of all posts that go: ``withdrawn`` ones, and by ``repost`` those that repost one that goes.

    Each round follows one more link from the posts found last, and the rounds end when there
    are no new ones. Only ids are joined.
    """
    checkpoint_root(withdrawn.sparkSession)
    links = (catalogue.select("tweet_id", F.col("tweet_data.retweet_tweet_id").alias("original"))
             .where(F.coalesce(F.col("original") != "", F.lit(False))).distinct().checkpoint())
    gone = latest = withdrawn.select("tweet_id", F.lit("withdrawn").alias("reason")).distinct().checkpoint()
    while not latest.isEmpty():
        reached = links.join(latest.select(F.col("tweet_id").alias("original")), "original").select("tweet_id").distinct()
        latest = reached.join(gone, "tweet_id", "left_anti").withColumn("reason", F.lit("repost")).checkpoint()
        gone = gone.unionByName(latest)
    return gone


def regional_withholding(shown: DataFrame, instances: DataFrame) -> DataFrame:
    """Posts withdrawn in one region and later still live in others.

    A region withholds a post from the first tombstone on after which its collectors never saw
    the post live again. Only times per post and region are compared, never single showings.
    """
    regions = instances.where("region is not null").select("source_instance", "region")
    seen = stored(shown.where("received_at is not null").join(regions, "source_instance")
                  .groupBy("tweet_id", "region", "received_at").agg(F.max("is_live").alias("is_live")), "regional-showings")
    live = seen.where("is_live").groupBy("tweet_id", "region").agg(F.max("received_at").alias("last_live"))
    withheld = (seen.where("not is_live").join(live, ["tweet_id", "region"], "left").where("last_live is null or received_at > last_live")
                .groupBy("tweet_id", "region").agg(F.min("received_at").alias("withheld_since")))
    elsewhere = live.withColumnRenamed("region", "live_region")
    return (withheld.join(elsewhere, "tweet_id").where("live_region <> region and last_live > withheld_since")
            .groupBy("tweet_id", "region", "withheld_since")
            .agg(F.sort_array(F.collect_set("live_region")).alias("live_regions"), F.max("last_live").alias("last_live")))
