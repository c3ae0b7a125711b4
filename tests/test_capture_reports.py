"""Format drift, regional withholding and posts seen before, on made-up responses."""

from __future__ import annotations

import datetime as dt
import json
import random

from payloads import T0, responses, single, timeline_page
from threadloom import schemas
from threadloom.operators import seen_posts
from threadloom.operators.withdrawal import regional_withholding, shown_posts

HOUR = dt.timedelta(hours=1)


def test_posts_withheld_in_one_region_only(spark):
    gone = lambda post: single({"__typename": "TweetTombstone"}, f"tweet-{post}")
    rows, regions = [], {"e1": "east", "e2": "east", "w1": "west", "n1": "north", "u1": None}

    def show(instance, hour, live=(), withdrawn=()):
        page = timeline_page([*(single(x) for x in live), *map(gone, withdrawn)])
        rows.append((f"r{len(rows)}", "timeline", page, None, None if hour is None else T0 + hour * HOUR, instance))

    show("e1", 0, ["1", "2", "3", "4", "5"])
    show("e2", 2, ["2"], ["1", "3", "4", "5", "6"])
    show("e1", 3, ["4", "6"], ["1", "4"])          # 4 both ways counts as live, 6 comes back
    show("w1", 2, ["1"])                           # at the same time isn't after it
    show("w1", 5, ["1", "2", "4", "6"], ["5"])
    show("n1", 4, ["1", "5"], ["3"])
    show("u1", 9, ["3"])
    show("w1", None, ["3"])
    show("elsewhere", 9, ["3"])
    instances = spark.createDataFrame([(x, None, None, None, region, None) for x, region in regions.items()], schemas.INSTANCES)
    got = {tuple(map(repr, x)) for x in regional_withholding(shown_posts(responses(spark, rows + rows[:2])), instances).collect()}
    at = lambda hour: (T0 + hour * HOUR).replace(tzinfo=None)
    assert got == {tuple(map(repr, x)) for x in [("1", "east", at(2), ["north", "west"], at(5)), ("5", "east", at(2), ["north"], at(4))]}


def test_posts_seen_before_equal_a_plain_list(spark):
    made, rows, shown = random.Random(5), [], {}
    for n in range(160):
        instance, at = made.choice(["a", "a", "b"]), T0 + made.randrange(90) * HOUR
        ids = [str(made.randrange(600)) for _ in range(made.choice([0, 5, 30, 230]))]
        rows.append((f"r{n}", "timeline", "{}", None, at, instance))
        shown[at, f"r{n}"] = (instance, ids)
    rows += [rows[3], ("x", "timeline", "{}", None, None, "a"), ("y", "detail", "{}", None, T0, "a")]
    posts = [(f, k, x, "timeline") for (_, f), (_, ids) in shown.items() for k, x in enumerate(ids)]
    posts += [("r0", 900, "quoted", "quote"), ("r0", 901, None, "timeline"), ("x", 0, "1", "timeline")]
    want, seen = {}, {"a": [], "b": []}
    for (_, response), (instance, ids) in sorted(shown.items()):
        known = seen[instance]
        want[response] = (len(set(ids)), len(set(ids) & set(known[-200:])))
        last = sorted(set(ids), key=lambda x: max(k for k, y in enumerate(ids) if x == y))
        seen[instance] = [x for x in known if x not in last] + last
    got = seen_posts.seen_post_savings(responses(spark, rows), spark.createDataFrame(posts, "response_id string, seq int, id string, tweet_source string"))
    assert {x["response_id"]: (x["n_posts"], x["n_seen"]) for x in got.collect()} == want
    assert sum(n for _, n in want.values()) > 500
