"""Result nodes to posts: unwrap, keep live nodes, expand reposts and quotes, normalise.

Expansion order is a node's repost subtree, then the node, then its quote subtree,
applied recursively. Instead of recursing, every position a node can take
within ``max_depth`` levels is enumerated up front and named by a path string:
``0`` steps into the repost child, ``2`` into the quote child and a final ``1``
emits the node, so sorting paths as strings gives emission order
(``001 < 01 < 021 < 1 < 201 < 21``). One projection decides which positions exist
and one generator emits them, so expansion is a single narrow stage whatever the
depth, with no shuffle and no Python per row.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions import posts as P

MAX_DEPTH = 4

STEP_PATHS = {"0": P.REPOST_STEP, "2": P.QUOTE_STEP}
STEP_SOURCE = {"0": "retweet", "2": "quote"}


def prefixes(max_depth: int = MAX_DEPTH) -> list[str]:
    """Every tree position up to ``max_depth`` levels, root ('') included."""
    out = [""]
    for depth in range(1, max_depth + 1):
        out.extend("".join(p) for p in itertools.product("02", repeat=depth))
    return out


def emission_order(max_depth: int = MAX_DEPTH) -> list[str]:
    return sorted(prefixes(max_depth), key=lambda p: p + "1")


def json_path(prefix: str) -> str:
    return "$" + "".join(STEP_PATHS[s] for s in prefix)


def flag(prefix: str) -> str:
    return f"_e{prefix}"


def node_at(prefix: str, node: str = "node") -> str:
    """SQL text of the node at a tree position, read from the (unwrapped) root."""
    if not prefix:
        return node
    return P.get(node, json_path(prefix), "variant")


def unwrapped_roots(roots: DataFrame, root_col: str = "root") -> DataFrame:
    """Open root visibility wrappers once: adds ``node``, ``was_wrapped`` and ``is_live``.

    A root is live when the unwrapped node has a non-empty ``legacy`` body;
    tombstones, unavailable posts and empty nodes are not. Nothing is filtered here:
    a filter on ``is_live`` would be pushed below this projection and unwrap twice.
    """
    out = roots.withColumns({"node": P.col(P.unwrap_root(root_col)),
                             "was_wrapped": P.col(P.wrapped(root_col))})
    return out.withColumn("is_live", P.col(f"(node IS NOT NULL AND {P.has_legacy('node')})"))


def live_roots(roots: DataFrame, root_col: str = "root") -> DataFrame:
    """Only live roots (see :func:`unwrapped_roots`)."""
    return unwrapped_roots(roots, root_col).filter(F.col("is_live"))


def with_existence(live: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One boolean column per tree position: does that node exist and get emitted?

    The root position exists when the root is live; an embedded position exists when
    its parent does and the child there is followed.
    """
    cols = {flag(""): P.col("coalesce(is_live, false)")}
    for prefix in prefixes(max_depth)[1:]:
        cols[flag(prefix)] = P.col(f"({flag(prefix[:-1])} AND {P.followed(node_at(prefix))})")
    # Flags depend on shorter ones: add them level by level.
    out = live
    for depth in range(0, max_depth + 1):
        level = {k: v for k, v in cols.items() if len(k) - 2 == depth}
        out = out.withColumns(level)
    return out


def expand(live: DataFrame, source_col: str = "tweet_source",
           max_depth: int = MAX_DEPTH) -> DataFrame:
    """Emit every node of every live root's tree, one row each.

    Adds ``path``, ``depth``, ``node`` (this node), ``text_node`` (the node whose own
    text this one shows: the deepest repost original of its repost chain),
    ``repost_node`` (its followed repost child, if any) and sets ``tweet_source``
    to ``retweet`` or ``quote`` for embedded nodes. Other columns are carried.
    """
    flagged = with_existence(live, max_depth)
    carried = [c for c in flagged.columns
               if c not in ("node", "is_live", source_col) and not c.startswith("_e")]
    elements = []
    for prefix in emission_order(max_depth):
        chain = [prefix + "0" * k for k in range(max_depth - len(prefix), 0, -1)]
        text_node = node_at(prefix)
        if chain:
            whens = " ".join(f"WHEN {flag(c)} THEN {node_at(c)}" for c in chain)
            text_node = f"CASE {whens} ELSE {node_at(prefix)} END"
        repost = (f"CASE WHEN {flag(prefix + '0')} THEN {node_at(prefix + '0')} END"
                  if len(prefix) < max_depth else "CAST(NULL AS VARIANT)")
        source = source_col if not prefix else f"'{STEP_SOURCE[prefix[-1]]}'"
        element = (f"named_struct('path', '{prefix}1', 'depth', {len(prefix)}, "
                   f"'node', {node_at(prefix)}, 'text_node', {text_node}, "
                   f"'repost_node', {repost}, '{source_col}', {source})")
        elements.append(f"CASE WHEN {flag(prefix)} THEN {element} END")
    generator = f"inline(array_compact(array({', '.join(elements)})))"
    return flagged.selectExpr(*[f"`{c}`" for c in carried], generator)


def too_deep(live: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The first node below ``max_depth`` on each branch: its ``path`` and ``node``.

    What hangs below such a node is found by expanding it in turn (:func:`as_roots`).
    """
    flagged = with_existence(live, max_depth)
    carried = [c for c in flagged.columns if c not in ("node", "is_live") and not c.startswith("_e")]
    found = []
    for prefix in prefixes(max_depth):
        if len(prefix) != max_depth:
            continue
        for step in "02":
            child = prefix + step
            found.append(f"CASE WHEN {flag(prefix)} AND {P.followed(node_at(child))} "
                         f"THEN named_struct('path', '{child}1', 'node', {node_at(child)}) END")
    return flagged.selectExpr(*[f"`{c}`" for c in carried],
                              f"inline(array_compact(array({', '.join(found)})))")


def as_roots(below: DataFrame) -> DataFrame:
    """Nodes from :func:`too_deep` as live roots; ``above`` leads to them, and paths below follow it."""
    return below.withColumns({"above": P.col("left(path, length(path) - 1)"), "is_live": F.lit(True)}).drop("path")


def post_columns(received_col: str | None = None, tail_col: str | None = None) -> dict[str, str]:
    """SQL text of the post fields (metadata flattened) of an expanded node row."""
    handle, name = P.author_fields("node")
    tail = f"({tail_col} AND path = '1')" if tail_col else None
    received = (f"CAST(unix_micros({received_col}) / 1000000.0 AS DOUBLE)" if received_col
                else "CAST(NULL AS DOUBLE)")
    cols = {
        "id": P.post_id("node"),
        "text": P.own_text("text_node"),
        "author_id": P.author_id("node"),
        "author_handle": handle,
        "author_name": name,
        "publish_timestamp": P.publish_timestamp("node"),
        "received_timestamp": received,
        "media": P.media_urls("node"),
        "reply_to_id": P.reply_to_id("node"),
        "quote_tweet_id": P.quote_tweet_id("node"),
        "retweet_tweet_id": P.post_id("repost_node"),
        "tags": P.tags(P.is_article("node"), P.kind_tag("node"), tail),
    }
    cols.update(P.engagement("node"))
    cols["retweeted_status_id"] = P.post_id("repost_node")
    return cols


POST_OUTPUT = ["id", "text", "author_id", "author_handle", "author_name", "publish_timestamp",
               "received_timestamp", "media", "reply_to_id", "quote_tweet_id",
               "retweet_tweet_id", "tags", "tweet_source", "views", "favorite_count",
               "retweet_count", "reply_count", "quote_count", "bookmark_count", "lang",
               "retweeted_status_id"]


def normalize(expanded: DataFrame, received_col: str | None = "received_at",
              tail_col: str | None = None) -> DataFrame:
    """Add the post fields to expanded node rows and drop the node variants."""
    cols = {k: P.col(v) for k, v in post_columns(received_col, tail_col).items()}
    return expanded.withColumns(cols).drop("node", "text_node", "repost_node")
