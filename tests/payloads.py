"""Builders of small timeline and detail documents for rule tests.

Every post, user and id built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from threadloom import schemas

T0 = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def node(pid, text="plain text", user="u1", handle="handle1", name="Name One",
         created="Sun Jan 25 17:01:51 +0000 2026", repost=None, quote=None, is_quote=False,
         reply=None, typename="Tweet", legacy_extra=None, **extra):
    legacy = {"id_str": pid, "user_id_str": user, "full_text": text, "created_at": created,
              "favorite_count": 1, "retweet_count": 2, "reply_count": 3, "quote_count": 4,
              "bookmark_count": 5, "lang": "en", "is_quote_status": is_quote}
    if reply:
        legacy["in_reply_to_status_id_str"] = reply
    if repost is not None:
        legacy["retweeted_status_result"] = {"result": repost}
    if legacy_extra:
        legacy.update(legacy_extra)
    n = {"__typename": typename, "legacy": legacy,
         "core": {"user_results": {"result": {"core": {"screen_name": handle, "name": name}}}},
         "views": {"count": "10"}}
    if quote is not None:
        n["quoted_status_result"] = {"result": quote}
    n.update(extra)
    return n


def single(pid_or_node, entry_id=None):
    n = pid_or_node if isinstance(pid_or_node, dict) else node(pid_or_node)
    eid = entry_id or f"tweet-{n.get('legacy', {}).get('id_str', 'x')}"
    return {"entryId": eid, "content": {"entryType": "TimelineTimelineItem",
                                        "itemContent": {"itemType": "TimelineTweet",
                                                        "tweet_results": {"result": n}}}}


def malformed_single(eid="tweet-999"):
    return {"entryId": eid, "content": {"entryType": "TimelineTimelineItem",
                                        "itemContent": {"itemType": "TimelineTweet",
                                                        "tweet_results": {}}}}


def item(n):
    results = {"result": n} if n is not None else {}
    return {"entryId": "item", "item": {"itemContent": {"itemType": "TimelineTweet",
                                                       "tweet_results": results}}}


def module(nodes, eid="home-conversation-1"):
    return {"entryId": eid, "content": {"entryType": "TimelineTimelineModule",
                                        "items": [item(n) for n in nodes]}}


def cursor(kind, value):
    return {"entryId": f"cursor-{kind}-1", "content": {"entryType": "TimelineTimelineCursor",
                                                       "value": value}}


def timeline_page(entries, key="home_timeline_urt", extra_instructions=()):
    instr = [{"type": "TimelineClearCache"}, {"type": "TimelineAddEntries", "entries": entries},
             *extra_instructions]
    return json.dumps({"data": {"home": {key: {"instructions": instr}}}})


def detail_page(instructions):
    return json.dumps({"data": {"threaded_conversation_with_injections_v2": {
        "instructions": instructions}}})


def responses(spark, rows):
    """rows: (response_id, kind, body[, focal_id[, received_at[, source_instance]]])."""
    full = []
    for r in rows:
        rid, kind, body = r[:3]
        focal = r[3] if len(r) > 3 else None
        received = r[4] if len(r) > 4 else T0
        inst = r[5] if len(r) > 5 else "m1-acct"
        full.append((rid, kind, inst, received, focal, 200, 0.1, body))
    return spark.createDataFrame(full, schemas.RESPONSES)
