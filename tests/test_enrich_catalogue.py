"""Enrichment boundaries and catalogue writes on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from payloads import T0, node
from threadloom import schemas
from threadloom.operators import catalogue as C
from threadloom.session import run_folder

H = dt.timedelta(hours=1)


def utc(ts):
    """Collected timestamps are naive UTC (the session zone); make them comparable."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts is not None and ts.tzinfo is None else ts


def cat_row(tweet_id, created_at, source="detail", instance="m1-acct", rid="c1", seq=0, batch=1):
    post = (tweet_id, "t", "u", "h", "n", 0, 0.0, [], None, None, None, ["tweet"], source,
            (None, None, None, None, None, None, None, None))
    day = created_at.date() if created_at else None
    return (rid, seq, tweet_id, post, (instance, 0.0), created_at, day, batch)


def catalogue(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOGUE)


def candidates(spark, rows):
    return spark.createDataFrame(rows, "response_id string, tweet_id string, as_of timestamp")


def test_append_keeps_every_observation_and_empty_batch_is_noop(spark):
    target = run_folder(spark, "test-catalogue")
    C.create_table(spark, target)
    assert C.read(spark, target).count() == 0
    rows = catalogue(spark, [cat_row("a", T0, instance="m1"), cat_row("a", T0, instance="m2", seq=1)])
    C.write_batch(rows, target)
    C.write_batch(rows.limit(0), target)
    assert C.read(spark, target).count() == 2


def test_replayed_batch_replaces_only_its_partitions(spark):
    target = run_folder(spark, "test-replay")
    first = catalogue(spark, [cat_row("a", T0, batch=1), cat_row("b", T0, batch=2, seq=1)])
    C.write_batch(first, target)
    again = catalogue(spark, [cat_row("a", T0, batch=1)])
    C.write_batch(again, target, replace_batch=True)
    C.write_batch(again, target, replace_batch=True)
    got = sorted((r["tweet_id"], r["batch_id"]) for r in C.read(spark, target).collect())
    assert got == [("a", 1), ("b", 2)]


def test_retention_boundary(spark):
    as_of = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    cat = catalogue(spark, [cat_row("a", as_of - dt.timedelta(days=30)),
                            cat_row("b", as_of - dt.timedelta(days=30, seconds=1), seq=1),
                            cat_row("c", None, seq=2)])
    counts = C.retention_counts(cat, F.lit(as_of)).collect()[0]
    assert (counts["kept_rows"], counts["deleted_rows"], counts["input_rows"]) == (2, 1, 3)
    target = run_folder(spark, "test-retention")
    C.apply_retention(cat, target, F.lit(as_of))
    assert sorted(r["tweet_id"] for r in C.read(spark, target).collect()) == ["a", "c"]


def test_latest_state_merge_is_idempotent(spark):
    cat = catalogue(spark, [cat_row("a", T0, rid="r1"), cat_row("a", T0 + H, rid="r2")])
    earlier, later = cat.filter(F.col("response_id") == "r1"), cat.filter(F.col("response_id") == "r2")
    merged = C.merge_latest_state(C.latest_state(earlier), C.state_update(later, earlier))
    again = C.merge_latest_state(merged, C.state_update(later, cat))
    row = merged.collect()[0]
    assert utc(row["last_seen"]) == T0 + H and utc(row["first_seen"]) == T0
    assert row["n_observations"] == 2
    assert again.collect() == [row]


def reply_row(tweet_id, parent, seq):
    post = (tweet_id, "t", "u", "h", "n", 0, 0.0, [], parent, None, None, ["tweet"], "timeline",
            (None, None, None, None, None, None, None, None))
    return ("c1", seq, tweet_id, post, ("m1", 0.0), T0, T0.date(), 1)


def test_reply_thread_roots_with_cycle_and_missing_parent(spark):
    from threadloom.operators import analytics as AN
    rows = [reply_row("a", "b", 0), reply_row("b", "c", 1), reply_row("c", "a", 2),
            reply_row("d", "a", 3), reply_row("e", "zz", 4), reply_row("f", "e", 5),
            reply_row("f", "", 6), reply_row("g", None, 7)]
    got = {r["tweet_id"]: (r["root_id"], r["depth"], r["root_missing"])
           for r in AN.reply_thread_roots(catalogue(spark, rows)).collect()}
    assert got == {"a": ("c", 2, False), "b": ("a", 2, False), "c": ("b", 2, False),
                   "d": ("c", 3, False), "e": ("e", 0, True), "f": ("e", 1, True),
                   "g": ("g", 0, False)}
