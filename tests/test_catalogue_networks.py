"""Reply contexts, influence, coverage, hashtags and forecasts against plain versions. All posts are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogue_rows import catalogue, day, row
from threadloom import jobs, schemas
from threadloom.operators.coverage import instance_coverage_order
from threadloom.operators.forecast import engagement_forecast
from threadloom.operators.reply_context import reply_context


def test_reply_contexts(spark):
    made = random.Random(1)
    parents = {f"c{n}": f"c{n - 1}" for n in range(1, 41)} | {"c0": None}  # a long chain
    parents |= {"a": "b", "b": "c", "c": "b", "into": "a", "self": "self", "lost": "nowhere", "below": "lost", "blank": ""}
    parents |= {f"t{n}": made.choice([None, f"t{made.randrange(60)}"]) for n in range(60)}  # trees and more cycles
    texts = {x: None if x == "c3" else f"text of {x}" for x in parents}
    rows = [row(x, day(2), f"r{x}", text=texts[x], reply_to_id=p) for x, p in parents.items()]
    rows += [row("c5", day(1), "old", text="older", reply_to_id="c4"), row("c5", None, "undated", text="undated"), rows[3], rows[3]]
    want = []
    for x, parent in parents.items():
        if not parent:
            continue
        above, at = [], parent
        while at in parents and at != x and at not in above:
            above.insert(0, at)
            at = parents[at]
        want.append((x, texts[x], above, [texts[a] for a in above], bool(above) and not parents[above[0]]))
    assert sorted(map(repr, map(tuple, reply_context(catalogue(spark, rows)).collect()))) == sorted(map(repr, want))


def test_coverage_order_is_greedy(spark):
    made = random.Random(3)
    names = [f"i{n}" for n in range(7)]
    shown = {x: {str(made.randrange(60)) for _ in range(made.choice([3, 12, 25]))} for x in names[:5]} | {"i5": set(), "i6": set()}
    rows = [row(post, response_id=x, instance=x) for x in names for post in shown[x]] * 2
    rows += [row("900", instance="unlisted"), row("901", instance="i5", tweet_source="quote"), row("902", instance=None)]
    instances = spark.createDataFrame([(x, None, None, None, None, None) for x in names], schemas.INSTANCES)
    want, covered, left, every = [], set(), list(names), set().union(*shown.values())
    while left:
        best = min(left, key=lambda x: (-len(shown[x] - covered), x))
        new = len(shown[best] - covered)
        covered |= shown[best]
        left.remove(best)
        want.append((best, len(want) + 1, len(shown[best]), new, pytest.approx(len(covered) / len(every))))
    assert sorted(map(tuple, instance_coverage_order(catalogue(spark, rows), instances).collect()), key=lambda x: x[1]) == want
    alone = instance_coverage_order(catalogue(spark, []), instances).collect()
    assert [x["source_instance"] for x in alone] == names and {x["covered_share"] for x in alone} == {None}


def test_forecasts_beat_the_first_count_and_learn_nothing_later(spark):
    rows = jobs._catalogue(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    start = dt.datetime(2026, 3, 2)
    got = {x["tweet_id"]: x for x in engagement_forecast(rows, start).collect()}
    known = [x for x in got.values() if x["actual"] is not None]
    error = lambda guess: np.mean([abs(math.log1p(x[guess]) - math.log1p(x["actual"])) for x in known])
    assert len(known) > 300 and error("predicted") <= max(0.1, 2 / 3 * error("first_favorites"))
    # Without later observations the forecasts are the same and the outcomes unknown.
    first = rows.where("created_at is not null").groupBy("tweet_id").agg(F.min("created_at").alias("first_at"))
    early = rows.join(first, "tweet_id").where((F.col("created_at") < F.lit(start)) | (F.col("created_at") == F.col("first_at"))).select(*rows.columns)
    for x in engagement_forecast(early, start).collect():
        if x["tweet_id"] in got and x["first_favorites"] == got[x["tweet_id"]]["first_favorites"]:
            assert x["predicted"] == pytest.approx(got[x["tweet_id"]]["predicted"], rel=1e-6)


def test_without_rows_to_learn_from_the_first_count_is_the_forecast(spark):
    published = int(day(40).replace(tzinfo=dt.timezone.utc).timestamp())
    rows = [row("1", day(40, 14), favorite_count=5, publish_timestamp=published), row("1", day(42), "s", favorite_count=9, publish_timestamp=published)]
    assert [tuple(x) for x in engagement_forecast(catalogue(spark, rows), day(30)).collect()] == [("1", 5, pytest.approx(5), 9)]
