"""How many favourites a post will have a day after publication, from its first observation.

Favourites come quickly at first and hardly at all later, so the growth still to come hangs
on the post's age when it was first seen. A robust linear regression learns it on the
logarithms: straight pieces between the ages in KNOTS, with a correction for small counts.
It learns only from rows created before a given time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import stored

DAY = 86400
#: Ages in minutes at which the growth may change its slope.
KNOTS = (15, 60, 180, 360, 720)
#: Counts below this one follow a slope of their own.
SMALL = 4
#: With fewer posts to learn from, the first count is the forecast.
LEAST_POSTS = 20


def observed(catalogue: DataFrame) -> DataFrame:
    """(tweet_id, order, published, favorites, age) of usable rows; ``age`` in seconds at the observation."""
    published = F.col("tweet_data.publish_timestamp")
    return (catalogue.where(F.col("created_at").isNotNull() & F.col("tweet_data.metadata.favorite_count").isNotNull()
                            & (published > 0) & F.col("tweet_data.retweet_tweet_id").isNull())
            .select("tweet_id", F.struct("created_at", "response_id", "seq").alias("order"), published.alias("published"),
                    F.col("tweet_data.metadata.favorite_count").alias("favorites")))


def first_and_outcome(rows: DataFrame) -> DataFrame:
    """(tweet_id, published, age, first, actual) of posts first seen within a day of publication.

    ``actual`` is the count of the first row from a day after publication on, null without one.
    """
    first = rows.groupBy("tweet_id").agg(F.min_by(F.struct("order", "published", "favorites"), "order").alias("f"))
    seen = first.select("tweet_id", "f.published", F.col("f.favorites").alias("first"),
                        (F.unix_micros("f.order.created_at") / 1e6 - F.col("f.published")).alias("age")).where(F.col("age") < DAY)
    # The publication time is the first observation's, so outcomes are found after joining it.
    later = (rows.select("tweet_id", "order", "favorites").join(seen.select("tweet_id", "published"), "tweet_id")
             .where(F.unix_micros("order.created_at") >= (F.col("published") + DAY) * 1_000_000)
             .groupBy("tweet_id").agg(F.min_by("favorites", "order").alias("actual")))
    return seen.join(later, "tweet_id", "left")


def with_features(posts: DataFrame) -> DataFrame:
    minutes, count = F.log1p(F.greatest(F.col("age"), F.lit(0.0)) / 60), F.log1p(F.greatest("first", F.lit(0)))
    small = F.greatest(F.log(F.lit(1.0 + SMALL)) - count, F.lit(0.0))
    features = {"age_log": minutes, "count_log": count, "small": small, "small_age": small * minutes}
    features |= {f"after_{x}": F.greatest(minutes - F.log1p(F.lit(float(x))), F.lit(0.0)) for x in KNOTS}
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(posts.withColumns(features)).drop(*features)


def engagement_forecast(catalogue: DataFrame, known_until: dt.datetime) -> DataFrame:
    """(tweet_id, first_favorites, predicted, actual) of posts published from ``known_until`` (UTC) on."""
    rows, start = observed(catalogue), int(known_until.replace(tzinfo=dt.timezone.utc).timestamp())
    learned_rows = rows.where(F.unix_micros("order.created_at") < F.lit(start * 1_000_000))
    growth = F.log1p(F.greatest("actual", F.lit(0))) - F.log1p(F.greatest("first", F.lit(0)))
    known = stored(first_and_outcome(learned_rows).where("actual is not null").withColumn("growth", growth), "forecast-known")
    wanted = first_and_outcome(rows).where(F.col("published") >= start)
    if known.count() < LEAST_POSTS:
        predicted = wanted.withColumn("grown", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="growth", predictionCol="grown", loss="huber", regParam=1e-4, maxIter=200).fit(with_features(known))
        predicted = model.transform(with_features(wanted))
    forecast = F.greatest(F.exp(F.log1p(F.greatest("first", F.lit(0))) + F.col("grown")) - 1, F.lit(0.0))
    return predicted.select("tweet_id", F.col("first").alias("first_favorites"), forecast.alias("predicted"), "actual")
