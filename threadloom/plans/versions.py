"""Table versions: one small record, written last, that makes a batch visible as a whole.

A batch writes its catalogue rows, its work list and its cursors first. Readers don't see
them yet: they go by the newest record here, which names the last finished batch and the
time before which rows have expired. A batch that fails half-way leaves no trace for readers,
and its retry replaces what it wrote. Expired rows are invisible at once; the storage they
take is freed by rewriting old days from time to time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadloom.operators import catalogue as C

SCHEMA = "batch_id bigint, newest timestamp, cutoff timestamp"


def record(spark: SparkSession, versions: str, batch_id: int, newest: dt.datetime | None, cutoff: dt.datetime | None) -> None:
    """Add one record. It is a single file, so it appears whole or not at all."""
    spark.createDataFrame([(batch_id, newest, cutoff)], SCHEMA).coalesce(1).write.mode("append").parquet(versions)


def current(spark: SparkSession, versions: str, before: int | None = None) -> Row:
    """The newest record (batch_id, newest, cutoff), or the newest of batches ``before`` one."""
    records = spark.read.schema(SCHEMA).parquet(versions)
    if before is not None:
        records = records.where(F.col("batch_id") < before)
    # Times only ever rise, so a repeated record changes nothing.
    return records.agg(F.max("batch_id").alias("batch_id"), F.max("newest").alias("newest"), F.max("cutoff").alias("cutoff")).first()


def first_batch(spark: SparkSession, versions: str) -> int:
    """The batch that the table started with."""
    return spark.read.schema(SCHEMA).parquet(versions).agg(F.min("batch_id")).first()[0]


def commit(spark: SparkSession, versions: str, batch_id: int, newest: dt.datetime | None, days: int = C.RETENTION_DAYS) -> None:
    """Make a finished batch visible. Whenever captures reach a new hour, rows older than ``days`` expire."""
    last = current(spark, versions, before=batch_id)
    newest = max((x for x in (newest, last["newest"]) if x is not None), default=None)
    hour = newest and newest.replace(minute=0, second=0, microsecond=0) - dt.timedelta(days=days)
    record(spark, versions, batch_id, newest, max((x for x in (hour, last["cutoff"]) if x is not None), default=None))


def expire(spark: SparkSession, versions: str, as_of: dt.datetime | None = None, days: int = C.RETENTION_DAYS) -> None:
    """Expire rows created more than ``days`` before ``as_of`` (by default, before the newest capture)."""
    last = current(spark, versions)
    as_of = as_of or last["newest"]
    if as_of is not None:
        record(spark, versions, last["batch_id"], last["newest"], as_of - dt.timedelta(days=days))


def visible(spark: SparkSession, catalogue: str, versions: str) -> DataFrame:
    """The catalogue as readers see it: rows of finished batches that haven't expired.

    Rows without a creation time never expire, and rows exactly at the limit stay.
    """
    now = current(spark, versions)
    rows = C.read(spark, catalogue).where(F.col("batch_id") <= F.lit(now["batch_id"]))
    if now["cutoff"] is None:
        return rows
    return rows.where(F.col("created_at").isNull() | (F.col("created_at") >= F.lit(now["cutoff"])))


def expiry_history(spark: SparkSession, catalogue: str, versions: str) -> DataFrame:
    """(cutoff, batch_id, expired_rows): each expiry with the batch that brought it and the rows it hid newly."""
    runs = (spark.read.schema(SCHEMA).parquet(versions).where("cutoff is not null")
            .groupBy("cutoff").agg(F.min("batch_id").alias("batch_id")))
    # Rows are counted per creation time first: the join never sees single rows, and each of them expired once.
    times = C.read(spark, catalogue).where("created_at is not null").groupBy("created_at").count()
    cutoffs = sorted(x["cutoff"] for x in runs.select("cutoff").collect())
    hid = F.get(F.filter(F.lit(cutoffs).cast("array<timestamp>"), lambda x: x > F.col("created_at")), 0)
    expired = times.select(hid.alias("cutoff"), "count").groupBy("cutoff").agg(F.sum("count").alias("expired_rows"))
    return runs.join(expired, "cutoff", "left").select("cutoff", "batch_id", F.coalesce("expired_rows", F.lit(0)).cast("long").alias("expired_rows"))
