"""Coordinated accounts and the pseudonymous release against plain versions. All posts are made up."""

from __future__ import annotations

import hashlib
import hmac
import random

import pytest

from catalogue_rows import catalogue, day, row
from threadloom.operators.release import research_release


@pytest.mark.parametrize("secret", ["made up for the test", "longer than a block " * 5])
def test_release_keeps_links_and_hides_names(spark, secret):
    key = lambda x: hmac.new(secret.encode(), x.encode(), hashlib.sha256).hexdigest()
    rows = [row("1", day(1), author_id="7", author_handle="Ann_1", text="old", reply_to_id="9"),
            row("1", day(2), "s", author_id="7", author_handle="Ann_1", text="@ann_1, a@BOB\n@@nobody @unknown @ é@ann_1é", reply_to_id="2",
                quote_tweet_id="unknown", retweet_tweet_id="", publish_timestamp=5, favorite_count=3),
            row("1", None, "t", text="undated"), row("2", day(1), author_id="8", author_handle="bob", text=None),
            row("3", day(1), author_id="70", author_handle="BOB", text=""), row("unknown", day(1), author_id="unknown", author_handle="unknown", text="@")]
    got = {x["post_key"]: tuple(x)[1:] for x in research_release(catalogue(spark, [*rows, rows[1]]), secret).collect()}
    ann, bob = f"@{key('7')}", f"@{key('70')}"
    assert got == {
        key("1"): (key("7"), f"{ann}, a{bob}\n@@user @user @ é{ann}é", 5, key("2"), None, None, 3, None),
        key("2"): (key("8"), None, None, None, None, None, None, None), key("3"): (key("70"), "", None, None, None, None, None, None),
        key("unknown"): (None, "@", None, None, None, None, None, None)}


def test_release_needs_a_secret(spark):
    with pytest.raises(ValueError):
        research_release(catalogue(spark, []), "")
