"""Parsing and planning jobs over one small folder of tables. All posts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from payloads import T0, cursor, detail_page, item, malformed_single, module, node, responses, single, timeline_page
from threadloom import jobs, schemas

HOUR = dt.timedelta(hours=1)
PUBLISHED = 1769360511  # Sun Jan 25 17:01:51 +0000 2026


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    picture = {"entities": {"media": [{"media_url_https": "a.jpg"}]},
               "extended_entities": {"media": [{"media_url_https": "a.jpg"}, {"media_url_https": "b.jpg"}]}}
    page = timeline_page([
        single(node("1", text="RT", repost=node("2", text="original", user="u2", handle="second", name="Two", legacy_extra=picture))),
        module([node("10"), node("11", reply="10"), node("12", reply="11")]),
        single({"__typename": "TweetTombstone"}, "tweet-20"),
        malformed_single("tweet-21"),
        cursor("top", "c1"),
        single(node("30"), "promoted-tweet-30"),
        single({"__typename": "TweetWithVisibilityResults", "tweet": node("50")}, "tweet-50")])
    thread = detail_page([{"type": "TimelineAddEntries", "entries": [single(node("40", user="A")), single(node("41", user="B"))]},
                          {"type": "TimelineAddToModule", "moduleItems": [item(node("42", user="A"))]}])
    top = tmp_path_factory.mktemp("capture")
    tables = {"responses": responses(spark, [("p1", "timeline", page), ("p1", "timeline", page), ("d1", "detail", thread, "40")]),
              "catalogue": spark.createDataFrame([], schemas.CATALOGUE),
              "pending": spark.createDataFrame([("p0", "40", T0 - HOUR), ("p0", "40", T0 - HOUR), ("p0", "77", T0 - HOUR)], schemas.PENDING),
              "instances": spark.createDataFrame([], schemas.INSTANCES)}
    for name, table in tables.items():
        table.write.parquet(f"{top}/{name}.parquet")
    return str(top)


ENTRIES = ["tweet-1", "home-conversation-1", "tweet-20", "tweet-21", "cursor-top-1", "promoted-tweet-30", "tweet-50"]
KINDS = ["tweet", "module", "tweet", "tweet", "cursor_top", "other", "tweet"]
#: response, instruction, entry, item, path and id of every node
NODES = {("p1", 1, 0, None, "01", "2"), ("p1", 1, 0, None, "1", "1"), ("p1", 1, 1, 0, "1", "10"), ("p1", 1, 1, 1, "1", "11"),
         ("p1", 1, 1, 2, "1", "12"), ("p1", 1, 6, None, "1", "50"), ("d1", 0, 0, None, "1", "40"), ("d1", 0, 1, None, "1", "41"),
         ("d1", 1, 0, None, "1", "42")}
PLACE = ["response_id", "instr_pos", "entry_pos", "item_pos", "path", "post_id"]

CASES = [
    (jobs.timeline_entries, ["response_id", "instr_pos", "entry_pos", "entry_id"], {("p1", 1, n, x) for n, x in enumerate(ENTRIES)}),
    (jobs.timeline_entry_kinds, ["entry_pos", "entry_kind"], set(enumerate(KINDS))),
    (jobs.timeline_roots, ["entry_pos", "item_pos", "tweet_source", "root_id", "is_malformed"], {
        (0, None, "timeline", "1", False), (1, 0, "timeline_conversation", "10", False), (1, 1, "timeline_conversation", "11", False),
        (1, 2, "timeline_conversation", "12", False), (2, None, "timeline", None, False), (3, None, "timeline", None, True),
        (6, None, "timeline", None, False)}),  # the id of a wrapped post is inside its wrapper
    (jobs.conversation_tails, ["response_id", "instr_pos", "entry_pos", "tail_id", "n_roots"], {("p1", 1, 1, "12", 3)}),
    (jobs.timeline_stats, ["total_entries", "entries_tweet", "entries_module", "entries_cursor", "items_from_module", "total_items_loaded"],
     {(7, 4, 1, 1, 3, 6)}),
    (jobs.live_results, [*PLACE[:4], "post_id", "was_wrapped"], {(*x[:4], x[5], x[5] == "50") for x in NODES if x[4] == "1"}),
    (jobs.expand_embedded, [*PLACE, "depth", "tweet_source"], {
        (*x, int(x[5] == "2"), "retweet" if x[5] == "2" else "detail" if x[0] == "d1" else "timeline_conversation" if x[3] is not None else "timeline")
        for x in NODES}),
    (jobs.repost_text, [*PLACE, "text", "retweet_tweet_id"], {("p1", 1, 0, None, "1", "1", "original", "2")}),
    (jobs.post_authors, ["post_id", "author_id", "author_handle", "author_name"], {
        (x[5], {"2": "u2", "40": "A", "41": "B", "42": "A"}.get(x[5], "u1"), *(("second", "Two") if x[5] == "2" else ("handle1", "Name One"))) for x in NODES}),
    (jobs.post_timestamps, [*PLACE, "publish_timestamp"], {(*x, PUBLISHED) for x in NODES}),
    (jobs.post_media, ["post_id", "media"], {(x[5], ("a.jpg", "b.jpg") if x[5] == "2" else ()) for x in NODES}),
    (jobs.post_text, ["post_id", "text", "is_article"], {(x[5], {"1": "RT", "2": "original"}.get(x[5], "plain text"), False) for x in NODES}),
    (jobs.post_engagement, ["post_id", "views", "favorite_count", "retweet_count", "reply_count", "quote_count", "bookmark_count", "lang",
                            "retweeted_status_id"], {(x[5], "10", 1, 2, 3, 4, 5, "en", "2" if x[5] == "1" else None) for x in NODES}),
    (jobs.post_tags, ["post_id", "tags"], {(x[5], ("retweet" if x[5] == "1" else "tweet",)) for x in NODES}),
    (jobs.detail_entries, ["response_id", "instr_pos", "entry_pos", "focal_id", "from_module_add"],
     {("d1", 0, 0, "40", False), ("d1", 0, 1, "40", False), ("d1", 1, 0, "40", True)}),
    (jobs.focal_thread, ["response_id", "id", "author_id"], {("d1", "40", "A"), ("d1", "42", "A")}),
    (jobs.candidate_stats, ["response_id", "n_candidates", "n_replies", "n_articles", "n_tails"], {("p1", 1, 2, 0, 1)}),
    (jobs.resolve_details, ["tweet_id", "response_id", "id", "tweet_source"], {("40", "d1", "40", "detail"), ("40", "d1", "42", "detail")}),
    (jobs.pending_merge, ["tweet_id", "as_of", "first_response_id"],
     {("77", (T0 - HOUR).timestamp(), "p0"), ("12", T0.timestamp(), "p1")}),
    (jobs.detection_delay_by_instance, ["source_instance", "n_posts", "mean_delay_s", "max_delay_s", "first_share"],
     {("m1-acct", 5, T0.timestamp() - PUBLISHED, T0.timestamp() - PUBLISHED, 1.0)}),
    (jobs.batch_replay, ["rows_after_first", "rows_after_second", "equal"], {(6, 6, True)}),
    (jobs.catalogue_encode, ["response_id", "seq", "tweet_id", "text", "source_instance", "created_at"], {
        ("p1", n, x, "original" if x in ("1", "2") else "plain text", "m1-acct", T0.timestamp()) for n, x in enumerate(["2", "1", "10", "11", "12", "50"])}),
    (jobs.read_responses, ["response_id", "kind", "is_json"], {("p1", "timeline", True), ("d1", "detail", True)}),
]


def plain(value):
    if isinstance(value, dt.datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


@pytest.mark.parametrize("job,columns,expected", CASES, ids=[x[0].__name__ for x in CASES])
def test_job(spark, folder, job, columns, expected):
    rows = [tuple(plain(v) for v in x) for x in job(spark, folder).select(*columns).collect()]
    assert len(rows) == len(expected)
    assert set(rows) == expected
