"""Stored catalogue rows: appending counts them, retention and replays never lose or double them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from threadloom import jobs, schemas
from threadloom.operators import catalogue as C
from threadloom.session import run_folder

AS_OF = dt.datetime(2026, 3, 9)


def rows(spark, *items):
    """Made-up catalogue rows (response_id, created_at, ingest_date, batch_id)."""
    short = spark.createDataFrame(items, "response_id string, created_at timestamp, ingest_date date, batch_id bigint")
    return short.select(*[F.col(f.name) if f.name in short.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schemas.CATALOGUE.fields])


def test_append_reports_the_counts_before_and_the_new_batch(spark, sf001):
    day = lambda df: {x["ingest_date"]: x["n"] for x in df.groupBy("ingest_date").agg(F.count("*").alias("n")).collect()}
    before = day(spark.read.parquet(f"{sf001}/catalogue.parquet"))
    added = day(jobs.catalogue_encode(spark, sf001))
    got = jobs.catalogue_append(spark, sf001).collect()
    assert {x["ingest_date"]: x["rows_before"] for x in got if x["rows_before"]} == before
    assert {x["ingest_date"]: x["rows_added"] for x in got if x["rows_added"]} == added
    assert all(x["rows_after"] == x["rows_before"] + x["rows_added"] for x in got)


def test_retention_looks_at_created_at_alone(spark):
    old_day = dt.date(2026, 1, 2)
    table = rows(spark, ("recent", AS_OF - dt.timedelta(days=1), old_day, 1), ("untimed", None, old_day, 1),
                 ("expired", AS_OF - dt.timedelta(days=40), AS_OF.date(), 1))
    target = run_folder(spark, "retained")
    C.apply_retention(table, target, F.lit(AS_OF))
    assert {x["response_id"] for x in C.read(spark, target).collect()} == {"recent", "untimed"}
    assert {x["response_id"] for x in C.retained(table, F.lit(AS_OF)).collect()} == {"recent", "untimed"}
