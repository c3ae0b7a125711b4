"""Parsing rules, one synthetic case each. All payloads are made up for the tests."""

from __future__ import annotations

import json

import pytest

from payloads import (cursor, detail_page, item, malformed_single, module, node, responses,
                      single, timeline_page)
from threadloom.operators import detail as DT
from threadloom.operators import page_summary as PS
from threadloom.operators import timeline as TL


def posts(spark, entries, on_error="truncate", **kw):
    df = responses(spark, [("r1", "timeline", timeline_page(entries, **kw))])
    return [r.asDict() for r in TL.timeline_posts(df, on_error).orderBy("seq").collect()]


def test_repost_of_quote_emits_original_quote_then_repost(spark):
    quoted = node("3", text="quoted")
    original = node("2", text="original", quote=quoted, is_quote=True)
    repost = node("1", text="RT text", repost=original)
    got = posts(spark, [single(repost)])
    assert [p["id"] for p in got] == ["2", "3", "1"]
    assert [p["tweet_source"] for p in got] == ["retweet", "quote", "timeline"]
    assert got[2]["text"] == "original" and got[2]["retweet_tweet_id"] == "2"
    assert got[2]["tags"] == ["retweet"] and got[0]["tags"] == ["quote"]


def test_author_tiers(spark):
    n = node("1")
    n["core"] = {"user_results": {"result": {"core": {"name": "A", "screen_name": ""},
                                             "legacy": {"screen_name": "h", "name": "B"}}}}
    got = posts(spark, [single(n)])[0]
    assert (got["author_handle"], got["author_name"]) == ("h", "B")
    n2 = node("2")
    n2["core"] = {"user_results": {"result": {"core": {"name": "A"}}}}
    got = posts(spark, [single(n2)])[0]
    assert (got["author_handle"], got["author_name"]) == ("unknown", "A")


@pytest.mark.parametrize("text,expected", [
    ("Sun Jan 25 17:01:51 +0200 2026", 1769353311),
    ("Sun Jan 25 17:01:51 +0000 2026", 1769360511),
    ("Wed Jan 25 17:01:51 +0000 2026", 1769360511),
    ("Sun, 25 Jan 2026 17:01:51 GMT", 1769360511),
    ("Mon Feb 30 10:00:00 +0000 2026", 0),
    ("2026-01-25T17:01:51.000Z", 0),
    ("", 0),
])
def test_publish_timestamp(spark, text, expected):
    assert posts(spark, [single(node("1", created=text))])[0]["publish_timestamp"] == expected


def test_missing_date_key_is_zero(spark):
    n = node("1")
    del n["legacy"]["created_at"]
    assert posts(spark, [single(n)])[0]["publish_timestamp"] == 0


def _media(urls):
    return {"media": [{"media_url_https": u} for u in urls]}


def test_media_order_and_dedup(spark):
    media = _media
    n = node("1", legacy_extra={"entities": media(["a", "a"]),
                                "extended_entities": media(["c", "b", "a", "c"])})
    assert posts(spark, [single(n)])[0]["media"] == ["a", "a", "c", "b"]


def test_article_blocks_keep_blank_lines(spark):
    art = {"article_results": {"result": {"title": "T", "preview_text": "P",
                                          "content_state": {"blocks": [{"text": "x"}, {}, {"text": "y"}]}}}}
    got = posts(spark, [single(node("1", article=art))])[0]
    assert got["text"] == "x\n\ny" and got["tags"] == ["article", "tweet"]


def test_blank_article_blocks_fall_back_to_title_and_preview(spark):
    art = {"article_results": {"result": {"title": "T", "preview_text": "P",
                                          "content_state": {"blocks": [{"text": " \n"}, {"text": " "}]}}}}
    assert posts(spark, [single(node("1", article=art))])[0]["text"] == "T\nP"


def test_empty_article_without_results_reads_the_note(spark):
    note = {"note_tweet_results": {"result": {"text": "long note"}}}
    got = posts(spark, [single(node("1", article={}, note_tweet=note))])[0]
    assert got["text"] == "long note" and got["tags"] == ["tweet"]


def test_repost_of_wrapped_child_has_no_kind_tag(spark):
    wrapped = {"__typename": "TweetWithVisibilityResults", "tweet": node("2")}
    got = posts(spark, [single(node("1", text="own", repost=wrapped))])
    assert [p["id"] for p in got] == ["1"]
    assert got[0]["tags"] == [] and got[0]["text"] == "own" and got[0]["retweet_tweet_id"] is None


def test_repost_of_article_inherits_text_only(spark):
    art = {"article_results": {"result": {"title": "T", "preview_text": "P"}}}
    original = node("2", article=art)
    got = posts(spark, [single(node("1", text="own", repost=original))])
    assert got[1]["tags"] == ["retweet"] and got[1]["text"] == "T\nP"


def test_tombstone_unavailable_and_empty_legacy_yield_nothing(spark):
    entries = [single({"__typename": "TweetTombstone"}, "tweet-1"),
               single({"__typename": "TweetUnavailable"}, "tweet-2"),
               single({"__typename": "Tweet", "legacy": {}}, "tweet-3"),
               single({"__typename": "TweetWithVisibilityResults", "tweet": node("4")}, "tweet-4")]
    assert [p["id"] for p in posts(spark, entries)] == ["4"]


@pytest.mark.parametrize("roots,tail", [
    ([node("1"), node("2")], None),
    ([node("1"), node("2"), node("3")], "3"),
    ([node("1"), node("2"), {"__typename": "TweetWithVisibilityResults", "tweet": node("3")}], None),
    ([node("1"), node("2", quote=node("9"))], None),
])
def test_conversation_tail(spark, roots, tail):
    got = posts(spark, [module(roots)])
    tagged = [p["id"] for p in got if "conversation_tail" in p["tags"]]
    assert tagged == ([tail] if tail else [])


def test_cursor_is_last_non_empty_top(spark):
    page = timeline_page([cursor("top", "a"), cursor("bottom", "b"), cursor("top", "c"),
                          cursor("top", "")])
    got = PS.page_cursors(responses(spark, [("r1", "timeline", page)])).collect()
    assert got[0]["cursor"] == "c"


def test_truncation_and_skip_modes(spark):
    entries = [module([node("1"), None, node("3"), node("4")]), single(node("5"))]
    truncated = posts(spark, entries, "truncate")
    assert [p["id"] for p in truncated] == ["1", "5"]
    assert not any("conversation_tail" in p["tags"] for p in truncated)
    skipped = posts(spark, entries, "skip")
    assert [p["id"] for p in skipped] == ["1", "3", "4", "5"]
    assert [p["id"] for p in skipped if "conversation_tail" in p["tags"]] == ["4"]


def test_module_stops_at_an_item_without_content(spark):
    broken = module([node(str(n)) for n in range(1, 6)])
    broken["content"]["items"][3]["item"] = {}
    got = posts(spark, [broken, single(node("9"))])
    assert [p["id"] for p in got] == ["1", "2", "3", "9"]
    assert not any("conversation_tail" in p["tags"] for p in got)


def test_missing_entries_loses_rest_of_page(spark):
    page = timeline_page([single(node("1"))],
                         extra_instructions=[{"type": "TimelineAddEntries"},
                                             {"type": "TimelineAddEntries", "entries": [single(node("2"))]}])
    got = TL.timeline_posts(responses(spark, [("r1", "timeline", page)])).collect()
    assert [r["id"] for r in got] == ["1"]


def test_first_timeline_key_in_document_order(spark):
    body = ('{"data":{"home":{"x_ctx":"v","z_timeline_urt":{"instructions":[{"type":"TimelineAddEntries",'
            '"entries":[' + json.dumps(single(node("1"))) + ']}]},'
            '"a_timeline_urt":{"instructions":[]}}}}')
    got = TL.timeline_posts(responses(spark, [("r1", "timeline", body)])).collect()
    assert [r["id"] for r in got] == ["1"]


def detail_posts(spark, instructions, focal, on_error="truncate"):
    df = responses(spark, [("d1", "detail", detail_page(instructions), focal)])
    return [r.asDict() for r in DT.detail_posts(df, on_error).orderBy("seq").collect()]


def test_focal_trim(spark):
    entries = [single(node("1", user="B")), single(node("2", user="A")),
               single(node("3", user="C")), single(node("4", user="A"))]
    instr = [{"type": "TimelineAddEntries", "entries": entries}]
    assert [p["id"] for p in detail_posts(spark, instr, "2")] == ["1", "2", "4"]
    assert [p["id"] for p in detail_posts(spark, instr, "99")] == ["1", "2", "3", "4"]


def test_focal_quote_by_other_author_is_dropped(spark):
    focal = node("2", user="A", quote=node("7", user="C"))
    instr = [{"type": "TimelineAddEntries", "entries": [single(node("1", user="B")), single(focal)]}]
    assert [p["id"] for p in detail_posts(spark, instr, "2")] == ["1", "2"]


def test_detail_truncation(spark):
    instr = [{"type": "TimelineAddEntries", "entries": [
        single(node("1", user="A")), module([node("2", user="A"), None]), single(node("3", user="A"))]}]
    assert [p["id"] for p in detail_posts(spark, instr, "zz")] == ["1"]
    assert [p["id"] for p in detail_posts(spark, instr, "zz", "skip")] == ["1", "2", "3"]


def test_detail_empty_single_is_skipped_and_module_add(spark):
    instr = [{"type": "TimelineAddEntries", "entries": [malformed_single(), single(node("1"))]},
             {"type": "TimelineAddToModule", "moduleItems": [item(node("2"))]}]
    assert [p["id"] for p in detail_posts(spark, instr, "zz")] == ["1", "2"]


def test_detail_root_with_empty_results_is_listed_as_malformed(spark):
    page = detail_page([{"type": "TimelineAddEntries", "entries": [malformed_single(), single(node("1"))]}])
    got = DT.detail_roots(responses(spark, [("d1", "detail", page, "1")])).collect()
    assert {(r["entry_pos"], r["root_id"], r["is_malformed"]) for r in got} == {(0, None, True), (1, "1", False)}


def test_items_without_content_are_rejects(spark):
    from threadloom.operators import rejects as RJ
    blank = {"entryId": "item", "item": {}}
    last, first = module([node("1"), node("2")]), module([node("3"), None, node("4")])
    last["content"]["items"].append(blank)
    first["content"]["items"][1:1] = [blank]
    first["content"]["items"].append(blank)
    got = {(r["entry_pos"], r["item_pos"], r["reason"]) for r in RJ.parse_rejects(
        responses(spark, [("r1", "timeline", timeline_page([last, first]))])).collect()}
    assert got == {(0, 2, "missing_result"), (1, 1, "missing_result"), (1, 2, "truncated"), (1, 3, "truncated"), (1, 4, "truncated")}


def test_reject_report(spark):
    from threadloom.operators import rejects as RJ
    deep = node("13")
    for pid in range(12, 1, -1):
        deep = node(str(pid), quote=deep)
    no_id = node("x")
    del no_id["legacy"]["id_str"]
    page = timeline_page(
        [module([node("1"), None, node("3")]), malformed_single("tweet-8"), single(deep, "tweet-2"),
         single(no_id, "tweet-9")],
        extra_instructions=[{"type": "TimelineAddEntries"},
                            {"type": "TimelineAddEntries", "entries": [single(node("7"))]}])
    df = responses(spark, [("r1", "timeline", page), ("r2", "timeline", '{"data": {'),
                           ("d1", "detail", detail_page([{"type": "TimelineAddEntries", "entries": [
                               module([node("1"), None]), single(node("2"))]}]), "1")])
    got = {(r["response_id"], r["instr_pos"], r["entry_pos"], r["item_pos"], r["path"], r["reason"])
           for r in RJ.parse_rejects(df).collect()}
    assert got == {
        ("r2", None, None, None, None, "invalid_json"),
        ("r1", 2, None, None, None, "missing_entries"),
        ("r1", 3, 0, None, None, "truncated"),
        ("r1", 1, 0, 1, None, "missing_result"),
        ("r1", 1, 0, 2, None, "truncated"),
        ("r1", 1, 1, None, None, "missing_result"),
        *{("r1", 1, 2, None, "2" * depth + "1", "too_deep") for depth in range(5, 12)},
        ("r1", 1, 3, None, "1", "missing_id"),
        ("d1", 0, 0, 1, None, "missing_result"),
        ("d1", 0, 0, 0, None, "truncated"),
        ("d1", 0, 1, None, None, "truncated"),
    }
