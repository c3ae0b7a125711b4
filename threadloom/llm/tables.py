"""Reading input tables and cutting lineage with tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.session import run_folder


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work area, and read from there.

    Later steps read the written rows, so nothing upstream runs twice and a lost
    executor costs only the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
