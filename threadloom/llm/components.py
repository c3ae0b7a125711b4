"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.tables import saved


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _contracted(links: DataFrame) -> DataFrame:
    """Every node linked to the smallest of its neighbours; then the same among smaller ones only."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = (both.join(least, "a").where(F.col("b") > F.col("a"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
    down = larger.groupBy("a").agg(F.min("b").alias("m"))
    return (larger.join(down, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("m").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that has a link (columns a, b): the smallest node it reaches.

    Each round is written out, and the number of rounds grows with the logarithm of the
    longest chain. No task holds a component.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = _fingerprint(now)
    while True:
        after = saved(_contracted(now), "links")
        if (new_mark := _fingerprint(after)) == mark:
            break
        now, mark = after, new_mark
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def joined_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (node, component) after further ``links``, which lead from one component to another.

    Only the components that have such a link are searched again. Nodes that are not in
    ``found`` are components of their own.
    """
    home = lambda x: found.select(F.col("node").alias(x), F.col("component").alias(f"{x}_component"))
    ends = saved(links.join(home("a"), "a", "left").join(home("b"), "b", "left")
                 .select("a", "b", F.coalesce("a_component", "a").alias("x"), F.coalesce("b_component", "b").alias("y")), "component-links")
    merged = components(ends.select(F.col("x").alias("a"), F.col("y").alias("b")))
    new = (ends.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("x").alias("component")),
                                         F.struct(F.col("b").alias("node"), F.col("y").alias("component")))).alias("end"))
           .where("end.node = end.component").select("end.*").distinct())
    every = found.unionByName(new).distinct()
    return (every.join(merged.select(F.col("node").alias("component"), F.col("component").alias("least")), "component", "left")
            .select("node", F.coalesce("least", "component").alias("component")))
