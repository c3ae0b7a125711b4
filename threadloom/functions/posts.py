"""Expressions that read one post's fields out of its result node.

Each builder takes the node as SQL text (a column name such as ``node`` or any
VARIANT expression) and returns SQL text; :func:`col` turns text into a Column.
Building the text in Python and handing it to Spark once per output column keeps
plan construction cheap even though the expansion enumerates dozens of tree
positions; the result is the same expression tree as the Column API builds, and it
runs as generated JVM code with no Python per row.

A missing key and a key holding JSON null both read as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path steps from a node to its embedded children.
REPOST_STEP = ".legacy.retweeted_status_result.result"
QUOTE_STEP = ".quoted_status_result.result"

# Layouts of creation dates accepted after the weekday is removed; the first that
# reads wins: 'Jan 25 17:01:51 +0000 2026', '25 Jan 2026 17:01:51 +0000',
# '25 Jan 2026 17:01:51 GMT'.
DATE_PATTERNS = ("MMM d HH:mm:ss Z yyyy", "d MMM yyyy HH:mm:ss Z", "d MMM yyyy HH:mm:ss z")

# A leading weekday ('Sun ' before a month name, or 'Sun, '); its value is never checked.
WEEKDAY = r"^[A-Za-z]{3}(,\\s*|\\s+(?=[A-Za-z]))"

# A character that is neither white space nor an ASCII separator control; text made
# only of those counts as blank.
CONTENT_CHAR = r"(?U)[^\\s\\x1c-\\x1f]"


def col(sql: str) -> Column:
    return F.expr(sql)


def get(n: str, path: str, typ: str) -> str:
    return f"try_variant_get({n}, '{path}', '{typ}')"


def text(n: str, path: str) -> str:
    return get(n, path, "string")


def sub(n: str, path: str) -> str:
    """The sub-document at ``path``; NULL when missing or JSON null."""
    v = get(n, path, "variant")
    return f"CASE WHEN NOT is_variant_null({v}) THEN {v} END"


def present(n: str, path: str) -> str:
    v = get(n, path, "variant")
    return f"coalesce({v} IS NOT NULL AND NOT is_variant_null({v}), false)"


def typename(n: str) -> str:
    return text(n, "$.__typename")


def has_legacy(n: str) -> str:
    """The node carries a non-empty ``legacy`` object: it is a live post."""
    return f"coalesce(size({get(n, '$.legacy', 'map<string,variant>')}) > 0, false)"


def followed(n: str) -> str:
    """An embedded child is expanded only when typed exactly ``Tweet`` with a live body."""
    return f"(coalesce({typename(n)} = 'Tweet', false) AND {has_legacy(n)})"


def wrapped(r: str) -> str:
    """A visibility wrapper at the root: a non-``Tweet`` node holding ``tweet``."""
    return f"({sub(r, '$.tweet')} IS NOT NULL AND coalesce({typename(r)} <> 'Tweet', true))"


def unwrap_root(r: str) -> str:
    """Open a root visibility wrapper once."""
    return f"CASE WHEN {wrapped(r)} THEN {sub(r, '$.tweet')} ELSE {r} END"


def post_id(n: str) -> str:
    return text(n, "$.legacy.id_str")


def author_id(n: str) -> str:
    return f"coalesce({text(n, '$.legacy.user_id_str')}, 'unknown')"


def author_fields(n: str) -> tuple[str, str]:
    """(handle, name) from the user tiers ``.core``, ``.legacy`` and the user object.

    The first tier with a handle decides the handle; the name comes from that tier,
    else from the earlier tiers that were consulted. Empty strings count as missing.
    """
    user = "$.core.user_results.result"

    def part(tier: str, key: str) -> str:
        return f"nullif({text(n, user + tier + '.' + key)}, '')"
    h1, n1 = part(".core", "screen_name"), part(".core", "name")
    h2, n2 = part(".legacy", "screen_name"), part(".legacy", "name")
    h3, n3 = part("", "screen_name"), part("", "name")
    handle = f"coalesce({h1}, {h2}, {h3}, 'unknown')"
    name = (f"CASE WHEN {h1} IS NOT NULL THEN coalesce({n1}, 'unknown') "
            f"WHEN {h2} IS NOT NULL THEN coalesce({n2}, {n1}, 'unknown') "
            f"ELSE coalesce({n3}, {n2}, {n1}, 'unknown') END")
    return handle, name


def created_at_text(n: str) -> str:
    return text(n, "$.legacy.created_at")


def rfc2822_seconds(s: str) -> str:
    """Whole epoch seconds of an RFC 2822 date; 0 for empty, ISO 8601 or impossible dates."""
    body = f"regexp_replace(trim({s}), '{WEEKDAY}', '')"
    tries = ", ".join(f"try_to_timestamp({body}, '{p}')" for p in DATE_PATTERNS)
    return f"CAST(coalesce(unix_seconds(coalesce({tries})), 0) AS BIGINT)"


def publish_timestamp(n: str) -> str:
    return rfc2822_seconds(created_at_text(n))


def media_urls(n: str) -> str:
    """``entities`` URLs in order with repeats, then unseen ``extended_entities`` URLs."""
    def urls(path: str, var: str) -> str:
        items = f"coalesce({get(n, path, 'array<variant>')}, CAST(array() AS array<variant>))"
        return (f"filter(transform({items}, {var} -> {text(var, '$.media_url_https')}), "
                f"{var}u -> {var}u IS NOT NULL)")
    first = urls("$.legacy.entities.media", "m1")
    extra = urls("$.legacy.extended_entities.media", "m2")
    return f"concat({first}, array_except({extra}, {first}))"


def is_article(n: str) -> str:
    return f"({sub(n, '$.article.article_results.result')} IS NOT NULL)"


def own_text(n: str) -> str:
    """The node's own text, before any repost inheritance.

    First match wins: article blocks with content; any other article result (title,
    newline, preview); a long-form note; the plain ``full_text``.
    """
    art = sub(n, "$.article.article_results.result")
    blocks = get(art, "$.content_state.blocks", "array<variant>")
    joined = f"array_join(transform({blocks}, b -> coalesce({text('b', '$.text')}, '')), '\\n')"
    has_blocks = f"coalesce({joined} rlike '{CONTENT_CHAR}', false)"
    title_preview = (f"concat(coalesce({text(art, '$.title')}, ''), '\\n', "
                     f"coalesce({text(art, '$.preview_text')}, ''))")
    note = sub(n, "$.note_tweet.note_tweet_results.result")
    full = text(n, "$.legacy.full_text")
    return (f"CASE WHEN {art} IS NOT NULL AND {has_blocks} THEN {joined} "
            f"WHEN {art} IS NOT NULL THEN {title_preview} "
            f"WHEN {note} IS NOT NULL THEN coalesce({text(note, '$.text')}, {full}, '') "
            f"ELSE coalesce({full}, '') END")


def kind_tag(n: str) -> str:
    """``retweet``, ``quote``, ``tweet`` or NULL (a repost whose child is not a ``Tweet``)."""
    child_type = text(n, "$" + REPOST_STEP + ".__typename")
    quote = f"coalesce({get(n, '$.legacy.is_quote_status', 'boolean')}, false)"
    return (f"CASE WHEN {present(n, '$.legacy.retweeted_status_result')} "
            f"THEN CASE WHEN coalesce({child_type} = 'Tweet', false) THEN 'retweet' END "
            f"WHEN {quote} THEN 'quote' ELSE 'tweet' END")


def tags(article: str, kind: str, tail: str | None = None) -> str:
    parts = [f"CASE WHEN {article} THEN 'article' END", kind]
    if tail is not None:
        parts.append(f"CASE WHEN {tail} THEN 'conversation_tail' END")
    return f"array_compact(array({', '.join(parts)}))"


def engagement(n: str) -> dict[str, str]:
    return {
        "views": text(n, "$.views.count"),
        "favorite_count": get(n, "$.legacy.favorite_count", "bigint"),
        "retweet_count": get(n, "$.legacy.retweet_count", "bigint"),
        "reply_count": get(n, "$.legacy.reply_count", "bigint"),
        "quote_count": get(n, "$.legacy.quote_count", "bigint"),
        "bookmark_count": get(n, "$.legacy.bookmark_count", "bigint"),
        "lang": text(n, "$.legacy.lang"),
    }


def reply_to_id(n: str) -> str:
    return f"nullif({text(n, '$.legacy.in_reply_to_status_id_str')}, '')"


def quote_tweet_id(n: str) -> str:
    return text(n, "$.legacy.quoted_status_id_str")


def epoch_seconds(ts: Column) -> Column:
    return (F.unix_micros(ts) / F.lit(1_000_000.0)).cast("double")
