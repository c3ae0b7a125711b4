"""Byte-balanced shards: the smallest largest shard over ordered groups, cut in one pass.

Equal texts hash to the same group and so stay in one shard. Group sizes, a list whose
length is a parameter and not the number of documents, are all that the planner sees. It
finds the smallest capacity for which greedy filling needs no more shards than asked for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.tables import load, saved

SHARDS = 40
GROUPS = 1 << 16
#: Documents of a shard are numbered in so many parts at once.
PARTS = 1 << 10
ROW_BYTES = 16


def greedy_end(totals: np.ndarray, start: int, capacity: int) -> int:
    """The end of the longest run of groups from ``start`` that holds no more than ``capacity``."""
    return int(np.searchsorted(totals, totals[start] + capacity, "right")) - 1


def shards_needed(totals: np.ndarray, start: int, capacity: int, most: int) -> int:
    """How many shards greedy filling takes from ``start`` on; stops counting past ``most``."""
    used = 0
    while start < len(totals) - 1 and used <= most:
        start, used = greedy_end(totals, start, capacity), used + 1
    return used


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """End group of each shard, so that the largest shard is as small as can be.

    Filling each shard to that capacity would leave the last ones empty. A shard therefore
    ends where it is nearest to an equal part of what remains, unless the groups after it
    would then no longer fit into the other shards.
    """
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(sizes.max(initial=0)), int(totals[-1])
    while low < high:
        middle = (low + high) // 2
        if shards_needed(totals, 0, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    ends, start = [], 0
    for left in range(shards, 0, -1):
        furthest = greedy_end(totals, start, low)
        goal = totals[start] + (totals[-1] - totals[start]) / left
        end = int(np.searchsorted(totals, goal))
        if end > start + 1 and goal - totals[end - 1] < totals[end] - goal:
            end -= 1
        end = min(end, furthest)
        if shards_needed(totals, end, low, left - 1) > left - 1:
            end = furthest
        ends.append(end)
        start = end
    return ends


def numbered(rows: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each ``key``. A key's rows are numbered in PARTS parts side by side."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, "part").agg(F.count("*").alias("n"))
              .select(key, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order))
    return (rows.withColumn("place", place).join(before, [key, "part"])
            .withColumn(name, F.col("before") + F.col("place") - 1).drop("part", "place", "before"))


def assign_shards(documents: DataFrame, shards: int = SHARDS, groups: int = GROUPS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the text's UTF-8 bytes plus 16. A null text counts as an empty one. A group
    of copies larger than an equal part fills a shard of its own; the others stay even.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group")), "document-sizes")
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()
    equal_part = sum(x["size"] for x in sizes) / shards
    ordered = sorted(sizes, key=lambda x: x["size"] <= equal_part)  # the few large groups first, else as hashed
    ends = cut_points(np.array([x["size"] for x in ordered], np.int64), shards)
    shard_of = np.searchsorted(ends, np.arange(len(ordered)), "right").tolist()
    plan = documents.sparkSession.createDataFrame(
        [(x["group"], shard) for x, shard in zip(ordered, shard_of)], "group int, shard int")
    placed = rows.join(F.broadcast(plan), "group").drop("group")
    return numbered(placed, "shard", [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal bytes, copies together."""
    return assign_shards(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
