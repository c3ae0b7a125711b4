"""Which collector instances widen coverage: a greedy order by the posts each adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import stored

OWN_FEED = ("timeline", "timeline_conversation")
COVERAGE = "source_instance string, position int, own_posts bigint, new_posts bigint, covered_share double"


def instance_sets(catalogue: DataFrame, instances: DataFrame) -> DataFrame:
    """(instances, posts): how many posts exactly this set of listed instances showed in their own feeds.

    There are far fewer sets than posts, and the order is found from them alone.
    """
    rows = (catalogue.where(F.col("tweet_data.tweet_source").isin(*OWN_FEED))
            .select("tweet_id", F.col("machine_data.source_instance").alias("source_instance")).distinct()
            .join(instances.select("source_instance").distinct(), "source_instance", "left_semi"))
    return (rows.groupBy("tweet_id").agg(F.sort_array(F.collect_set("source_instance")).alias("instances"))
            .groupBy("instances").agg(F.count("*").alias("posts")))


def instance_coverage_order(catalogue: DataFrame, instances: DataFrame) -> DataFrame:
    """All instances, next always the one with most posts that those before it lack (columns of COVERAGE).

    Ties go to the least name. Instances without posts come last.
    """
    sets = stored(instance_sets(catalogue, instances), "instance-sets")
    each = lambda x: {r[0]: r[1] for r in x.select(F.explode("instances").alias("i"), "posts").groupBy("i").agg(F.sum("posts")).collect()}
    names = sorted(x[0] for x in instances.select("source_instance").distinct().collect())
    own, every = each(sets), sets.agg(F.sum("posts")).first()[0] or 0
    order, covered, new = [], 0, own
    while names:
        chosen = max(names, key=lambda x: new.get(x, 0))  # the first of equals, so the least name
        covered += new.get(chosen, 0)
        order.append((chosen, len(order) + 1, own.get(chosen, 0), new.get(chosen, 0), covered / every if every else None))
        names.remove(chosen)
        new = each(sets.where(~F.arrays_overlap("instances", F.lit([x[0] for x in order])))) if covered < every else {}
    return catalogue.sparkSession.createDataFrame(order, COVERAGE)
