"""Readers for the four input tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.session import stored


PARSE_PARTITIONS = "spark.threadloom.parsePartitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``responses``, ``catalogue``, ``pending`` or ``instances``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of a declared table as a stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def is_json(body: Column) -> Column:
    """True when the text is one complete JSON document without repeated keys."""
    return F.coalesce(F.try_parse_json(body).isNotNull(), F.lit(False))


def body_bytes(body: Column) -> Column:
    return F.octet_length(body).cast("bigint")


def with_json_flags(responses: DataFrame) -> DataFrame:
    return (responses
            .withColumn("is_json", is_json(F.col("body")))
            .withColumn("body_bytes", body_bytes(F.col("body"))))


def read_responses(spark: SparkSession, data_dir: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured responses with ``is_json`` and ``body_bytes`` added, one per response_id.

    Replayed deliveries (rows repeated under one response_id) collapse to one row.
    A batch read finds them by their ids alone and shuffles no body. In a stream it is keyed state holding every id seen so far
    (no watermark, since capture times may be missing and late copies must still be
    recognised); on a long-running stream use a state store sized for it, or
    :meth:`DataFrame.dropDuplicatesWithinWatermark` when a lateness bound is acceptable.
    """
    if streaming:
        raw = read_stream_table(spark, data_dir, "responses", max_files_per_trigger)
        return with_json_flags(raw).dropDuplicates(["response_id"])
    return with_json_flags(distinct_responses(read_table(spark, data_dir, "responses")))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id of a table read from Parquet; copies of a response are identical rows.

    Of the few ids that repeat, the place of the first row is written down; the planner sees
    how small that table is and sends it to the scan, instead of the bodies to a shuffle.
    """
    placed = responses.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    repeated = stored(placed.groupBy("response_id").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
                      .where("_n > 1").select(F.col("response_id").alias("_id"), "_first"), "repeated-responses")
    return (placed.join(repeated, F.col("response_id") == F.col("_id"), "left")
            .where(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).select(*responses.columns))


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session setting PARSE_PARTITIONS says.

    Without the setting the scan's own splits are used. It is meant for small tables
    stored as one row group, which a single task would otherwise parse.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw captured responses, replayed copies included, spread for parsing.

    Parsers take this form and collapse copies on their own, much narrower output.
    """
    return spread(read_table(spark, data_dir, "responses"))
