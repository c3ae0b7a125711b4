"""The stored catalogue by day: days are dropped or rewritten one by one, all others keep their files.

A version of the table is a list of days, each with the folder that holds its rows and what is
known of them (number of rows and files, oldest and newest ``created_at``). Upkeep decides by
that list and reads only days that it can't decide about. A new version is listed last, so
readers see all of it or nothing. Files of earlier versions stay for readers that still use
them; the storage's own lifecycle rules remove them.

The number of days is bounded by the calendar, so the list is handled on the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.operators import catalogue as C

FILE_ROWS = 1_000_000
DAYS = ("ingest_date date, folder string, n_rows bigint, n_files bigint, oldest timestamp, newest timestamp, undated bigint, "
        "version int")


@dataclass(frozen=True)
class Day:
    """One day of a version; ``undated`` rows have no ``created_at``."""

    ingest_date: dt.date | None
    folder: str
    n_rows: int
    n_files: int
    oldest: dt.datetime | None
    newest: dt.datetime | None
    undated: int

    def has_expired(self, cutoff: dt.datetime) -> bool:
        """All rows are older than ``cutoff``."""
        return not self.undated and self.newest is not None and self.newest < cutoff

    def may_expire(self, cutoff: dt.datetime) -> bool:
        """Some rows are older than ``cutoff``."""
        return self.oldest is not None and self.oldest < cutoff


def listed_days(spark: SparkSession, root: str) -> tuple[int, list[Day]]:
    """The newest version and its days."""
    rows = spark.read.schema(DAYS).parquet(f"{root}/versions").collect()
    version = max(x["version"] for x in rows)
    return version, [Day(*x[:-1]) for x in rows if x["version"] == version and x["folder"] is not None]


def read_days(spark: SparkSession, days: list[Day]) -> DataFrame:
    if not days:
        return spark.createDataFrame([], schemas.CATALOGUE)
    return spark.read.schema(schemas.CATALOGUE).option("recursiveFileLookup", "true").parquet(*[x.folder for x in days])


def read(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest version."""
    return read_days(spark, listed_days(spark, root)[1])


def _list_version(spark: SparkSession, root: str, version: int, days: list[Day]) -> None:
    # A version without days still needs a row.
    rows = [(x.ingest_date, x.folder, x.n_rows, x.n_files, x.oldest, x.newest, x.undated, version) for x in days]
    rows = rows or [(None,) * 7 + (version,)]
    spark.createDataFrame(rows, DAYS).coalesce(1).write.mode("append").parquet(f"{root}/versions")


def _store(rows: DataFrame, folder: str) -> list[Day]:
    """Write rows below ``folder``, a subfolder per day (and per ``part``, if there is one), and describe the days."""
    spark = rows.sparkSession
    parts = ["day", *[x for x in rows.columns if x == "part"]]
    (rows.withColumn("day", F.coalesce(F.col("ingest_date").cast("string"), F.lit("none")))
     .write.partitionBy(*parts).option("maxRecordsPerFile", FILE_ROWS).mode("errorifexists").parquet(folder))
    written = spark.read.schema(schemas.CATALOGUE).option("recursiveFileLookup", "true").parquet(folder)
    known = written.select("ingest_date", "created_at", F.col("_metadata.file_path").alias("file")).groupBy("ingest_date", "file").agg(
        F.count("*").alias("n"), F.min("created_at").alias("oldest"), F.max("created_at").alias("newest"),
        F.count_if(F.col("created_at").isNull()).alias("undated")).groupBy("ingest_date").agg(
        F.sum("n"), F.count("*"), F.min("oldest"), F.max("newest"), F.sum("undated")).collect()
    return [Day(x[0], f"{folder}/day={x[0] or 'none'}", *x[1:]) for x in known]


def create(rows: DataFrame, root: str, split: Column | None = None) -> None:
    """A new table at ``root``; with ``split``, one file per day and value of it, as writers leave them."""
    parts = rows if split is None else rows.withColumn("part", F.coalesce(split, F.lit("none"))).repartition("ingest_date", "part")
    _list_version(rows.sparkSession, root, 0, _store(parts, f"{root}/rows-0"))


def in_full_files(rows: DataFrame, most: int) -> DataFrame:
    """Rows dealt so that each day is written to the fewest files of at most FILE_ROWS rows.

    ``most`` is the number of rows of the largest day. Rows of a day are numbered in salted
    groups of about a file's size, so no task sorts a whole day.
    """
    salt = F.pmod(F.xxhash64("response_id", "seq", "tweet_id"), F.lit(-(-most // FILE_ROWS)))
    rows = rows.withColumn("salt", salt)
    earlier = Window.partitionBy("d").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(F.col("ingest_date").alias("d"), F.col("salt").alias("s")).count()
             .select("d", "s", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("ingest_date", "salt").orderBy("tweet_id")) - 1
    return (rows.join(sizes, F.col("ingest_date").eqNullSafe(F.col("d")) & (F.col("salt") == F.col("s")))
            .withColumn("file", F.floor(place / FILE_ROWS)).repartition("ingest_date", "file")
            .sortWithinPartitions("ingest_date", "file", "tweet_id").select(*[x.name for x in schemas.CATALOGUE.fields]))


def rewrite(spark: SparkSession, root: str, touched: list[Day], rows: DataFrame, dropped: list[Day] = ()) -> list[Day]:
    """A new version in which ``rows`` replace the ``touched`` days and the ``dropped`` ones are gone.

    Returns the days written. All other days keep their files. Without any change there is no new version.
    """
    if not touched and not dropped:
        return []
    version, days = listed_days(spark, root)
    most = max((x.n_rows for x in touched), default=0)
    written = _store(in_full_files(rows, most), f"{root}/rows-{version + 1}") if most else []
    replaced = {x.folder for x in [*touched, *dropped]}
    _list_version(spark, root, version + 1, [x for x in days if x.folder not in replaced] + written)
    return written


def remove_posts(spark: SparkSession, root: str, gone: DataFrame) -> DataFrame:
    """Take all rows of some posts (tweet_id, reason) out of the table.

    Returns the removed rows: response_id, seq, tweet_id and reason. They are read from the
    version before, whose files stay.
    """
    days = listed_days(spark, root)[1]
    rows = read_days(spark, days)
    removed = rows.join(gone, "tweet_id").select("response_id", "seq", "tweet_id", "reason")
    dates = {x[0] for x in rows.join(gone, "tweet_id", "left_semi").select("ingest_date").distinct().collect()}
    touched = [x for x in days if x.ingest_date in dates]
    rewrite(spark, root, touched, read_days(spark, touched).join(gone, "tweet_id", "left_anti"))
    return removed


UPKEEP = "ingest_date date, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint, action string"


def upkeep(spark: SparkSession, root: str, as_of: dt.datetime, days: int = C.RETENTION_DAYS) -> DataFrame:
    """Remove rows created more than ``days`` before ``as_of`` and merge small files, day by day.

    Days that have expired are dropped unread; days with some expired rows or too many files are
    rewritten. Returns what happened to each day (columns of UPKEEP).
    """
    cutoff = as_of - dt.timedelta(days=days)
    before = listed_days(spark, root)[1]
    dropped = [x for x in before if x.has_expired(cutoff)]
    touched = [x for x in before if not x.has_expired(cutoff) and (x.may_expire(cutoff) or x.n_files != -(-x.n_rows // FILE_ROWS))]
    kept = F.col("created_at").isNull() | (F.col("created_at") >= F.lit(cutoff))
    written = {x.ingest_date: x for x in rewrite(spark, root, touched, read_days(spark, touched).where(kept), dropped)}
    report = []
    for x in before:
        after, action = (None, "dropped") if x in dropped else (written[x.ingest_date], "rewritten") if x in touched else (x, "kept")
        report.append((x.ingest_date, x.n_rows, after.n_rows if after else 0, x.n_files, after.n_files if after else 0, action))
    return spark.createDataFrame(report, UPKEEP)
