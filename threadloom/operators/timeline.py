"""Home-timeline pages to entries, roots and ordered posts.

A page is ``data.home.<key>.instructions[]`` where ``<key>`` is the first key in
document order ending ``timeline_urt``. Only ``TimelineAddEntries`` instructions
contribute entries. Single-post entries (``tweet-`` ids) give one root; conversation
modules give one root per ``TimelineTweet`` item. Roots expand into posts
(:mod:`threadloom.operators.nodes`).

Malformed input is truncated by default (``on_error="truncate"``):
an add-entries instruction without ``entries`` loses the rest of the page; a module
item without a result loses itself, the module's later items and its tail tag; a
single entry without a result is lost. ``on_error="skip"`` drops only the bad unit.

Parsing is map-side and per response. The only shuffle is one exchange on
``response_id`` that collapses replayed copies of a response and numbers posts in
document order (``seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions import variant as V
from threadloom.functions import posts as P
from threadloom.operators import nodes as N

TIMELINE_SUFFIX = "timeline_urt"
ADD_ENTRIES = "TimelineAddEntries"
MODULE = "TimelineTimelineModule"
TAIL_MIN_LEN = 3

ON_ERROR = ("truncate", "skip")

PAGE_COLUMNS = ["response_id", "source_instance", "received_at", "status_code"]


def _timeline_key(doc: Column, body: Column) -> Column:
    """First key of ``data.home`` (document order) ending ``timeline_urt``.

    Parsed documents keep object keys sorted, so the usual single match is read
    from them; only a page with several matches re-reads the key order from text.
    """
    home_keys = F.map_keys(F.try_variant_get(doc, "$.data.home", "map<string,variant>"))
    matches = F.filter(home_keys, lambda k: k.endswith(TIMELINE_SUFFIX))
    ordered = F.map_keys(F.from_json(body, "struct<data:struct<home:map<string,string>>>")
                         .getField("data").getField("home"))
    in_order = F.filter(ordered, lambda k: k.endswith(TIMELINE_SUFFIX))
    return F.when(F.size(matches) > 1, F.get(in_order, 0)).otherwise(F.get(matches, 0))


def parse_pages(responses: DataFrame) -> DataFrame:
    """Timeline responses whose body parses, with ``doc`` and the instruction list.

    Adds ``instructions`` (ARRAY<VARIANT>, NULL when the page has none) and
    ``bad_instr``: the index of the first add-entries instruction lacking entries
    (NULL when there is none).
    """
    doc = F.try_parse_json(F.col("body"))
    # Pages whose body does not parse are not filtered here: a filter on the parsed
    # document would be pushed below this projection and parse every body twice.
    # Their instruction list is NULL and they yield no entries.
    pages = (responses
             .filter(F.col("kind") == F.lit("timeline"))
             .select(*PAGE_COLUMNS, "body", doc.alias("doc")))
    home = F.try_variant_get(F.col("doc"), "$.data.home", "map<string,variant>")
    key = _timeline_key(F.col("doc"), F.col("body"))
    timeline = F.try_element_at(home, key)
    instructions = V.array(timeline, "$.instructions")
    pages = pages.select(*PAGE_COLUMNS, instructions.alias("instructions"),
                         F.col("doc").isNotNull().alias("is_json"))
    missing = F.transform(
        F.col("instructions"),
        lambda x: F.coalesce(V.text(x, "$.type") == F.lit(ADD_ENTRIES), F.lit(False))
        & V.array(x, "$.entries").isNull())
    first_bad = F.array_position(missing, True)
    return pages.withColumn("bad_instr",
                            F.when(first_bad > 0, (first_bad - 1).cast("int")))


def _explode_entries(pages: DataFrame, on_error: str, outer: bool = False) -> DataFrame:
    """One row per entry reached, with ``instr_pos``, ``entry_pos`` and ``entry``."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    # Outer generators throughout: an inner one makes the optimizer add a non-empty
    # filter on its input and push it below the projection that builds that input,
    # evaluating the whole extraction twice. Rows the outer form adds are dropped
    # right after by a filter on the generated position.
    instr = pages.select(*PAGE_COLUMNS, "is_json", "bad_instr",
                         F.posexplode_outer("instructions").alias("instr_pos", "instr"))
    is_add = F.coalesce(V.text(F.col("instr"), "$.type") == F.lit(ADD_ENTRIES), F.lit(False))
    reached = F.col("bad_instr").isNull() | (F.col("instr_pos") < F.col("bad_instr"))
    if on_error == "skip":
        reached = F.lit(True)
    keep = is_add & reached
    if outer:
        instr = (instr.withColumn("instr", F.when(keep, F.col("instr")))
                      .withColumn("instr_pos", F.when(keep, F.col("instr_pos"))))
    else:
        instr = instr.filter(F.col("instr_pos").isNotNull() & keep)
    entries = instr.select(*PAGE_COLUMNS, "is_json", "bad_instr", "instr_pos",
                           F.posexplode_outer(V.array(F.col("instr"), "$.entries"))
                           .alias("entry_pos", "entry"))
    if not outer:
        entries = entries.filter(F.col("entry_pos").isNotNull())
    return entries


def entry_kind(entry: Column) -> Column:
    """First match: ``tweet``, ``module``, ``cursor_bottom``, ``cursor_top``, ``other``."""
    entry_id = F.coalesce(V.text(entry, "$.entryId"), F.lit(""))
    entry_type = V.text(entry, "$.content.entryType")
    return (F.when(entry_id.startswith("tweet-"), F.lit("tweet"))
            .when(F.coalesce(entry_type == F.lit(MODULE), F.lit(False)), F.lit("module"))
            .when(entry_id.startswith("cursor-bottom-"), F.lit("cursor_bottom"))
            .when(entry_id.startswith("cursor-top-"), F.lit("cursor_top"))
            .otherwise(F.lit("other")))


def entries(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Entries reached on each page: ids, kinds and the entry document (per copy)."""
    return entries_of_pages(parse_pages(responses), on_error)


def entries_of_pages(pages: DataFrame, on_error: str = "truncate") -> DataFrame:
    """:func:`entries` from pages already parsed by :func:`parse_pages`."""
    e = _explode_entries(pages, on_error)
    return e.select(*PAGE_COLUMNS, "instr_pos", "entry_pos",
                    F.coalesce(V.text(F.col("entry"), "$.entryId"), F.lit("")).alias("entry_id"),
                    entry_kind(F.col("entry")).alias("entry_kind"),
                    "entry")


ROOT_STRUCT = "struct<item_pos:int,root:variant,is_malformed:boolean,counted:boolean>"


def _module_roots(entry: str) -> str:
    """SQL text: the module's TimelineTweet items as root structs, with positions."""
    items = f"coalesce({P.get(entry, '$.content.items', 'array<variant>')}, CAST(array() AS array<variant>))"
    tagged = (f"transform({items}, (it, i) -> named_struct("
              f"'item_pos', CAST(i AS INT), "
              f"'root', {P.sub('it', '$.item.itemContent.tweet_results.result')}, "
              f"'is_tweet', coalesce({P.text('it', '$.item.itemContent.itemType')} = 'TimelineTweet', false)))")
    return (f"transform(filter({tagged}, x -> x.is_tweet), y -> named_struct("
            f"'item_pos', y.item_pos, 'root', y.root, 'is_malformed', y.root IS NULL, "
            f"'counted', y.root IS NOT NULL AND coalesce({P.text('y.root', '$.legacy.id_str')} <> '', false)))")


def _broken_items(entry: str) -> str:
    """SQL text: positions of module items that do not say what they are; parsing a module stops there."""
    items = f"coalesce({P.get(entry, '$.content.items', 'array<variant>')}, CAST(array() AS array<variant>))"
    typed = P.get("it", "$.item.itemContent.itemType", "variant")
    return f"array_compact(transform({items}, (it, i) -> CASE WHEN {typed} IS NULL THEN CAST(i AS INT) END))"


def _single_root(entry: str) -> str:
    root = P.sub(entry, "$.content.itemContent.tweet_results.result")
    return (f"array(named_struct('item_pos', CAST(NULL AS INT), 'root', {root}, "
            f"'is_malformed', {root} IS NULL, 'counted', false))")


def _entry_roots() -> str:
    return (f"CASE WHEN entry_kind = 'tweet' THEN {_single_root('entry')} "
            f"WHEN entry_kind = 'module' THEN {_module_roots('entry')} "
            f"ELSE CAST(array() AS array<{ROOT_STRUCT}>) END")


def placed_roots(responses: DataFrame) -> DataFrame:
    """Every root with the document of the entry it stands in (``entry``), malformed ones flagged."""
    return (entries(responses, on_error="skip")
            .select("response_id", "source_instance", "received_at", "entry_id", "entry", F.inline_outer(P.col(_entry_roots())))
            .filter(F.col("is_malformed").isNotNull()))


def roots(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Every root of single-post entries and module items, malformed ones included.

    Adds ``tweet_source`` (``timeline`` or ``timeline_conversation``), ``root``,
    ``is_malformed``, ``truncated`` (lost because an earlier item of its module was
    malformed or had no type, under ``on_error="truncate"``), ``is_tail`` and ``n_counted``.
    """
    return roots_of_entries(entries(responses, on_error), on_error)


def roots_of_entries(e: DataFrame, on_error: str = "truncate") -> DataFrame:
    """:func:`roots` from entries already unnested by :func:`entries_of_pages`.

    The module's truncation point, its counted roots and its tail are found inside
    the entry row, so neither needs a window.
    """
    e = e.withColumn("_roots", P.col(_entry_roots()))
    first_bad = ("CAST(NULL AS INT)" if on_error == "skip" else
                 "least(array_min(transform(filter(_roots, r -> r.is_malformed), r2 -> r2.item_pos)), "
                 f"CASE WHEN entry_kind = 'module' THEN array_min({_broken_items('entry')}) END)")
    e = e.withColumn("_first_bad", P.col(first_bad))
    counted = ("transform(filter(_roots, r -> r.counted AND (_first_bad IS NULL OR r.item_pos < _first_bad)), "
               "r2 -> r2.item_pos)")
    has_tail = f"entry_kind = 'module' AND size({counted}) >= {TAIL_MIN_LEN}"
    if on_error == "truncate":
        has_tail += " AND _first_bad IS NULL"
    e = e.withColumns({"_tail_pos": P.col(f"CASE WHEN {has_tail} THEN array_max({counted}) END"),
                       "n_counted": P.col(f"CAST(size({counted}) AS BIGINT)")})
    out = (e.select(*PAGE_COLUMNS, "instr_pos", "entry_pos", "entry_id", "entry_kind",
                    "_first_bad", "_tail_pos", "n_counted", F.inline_outer("_roots"))
             .filter(F.col("is_malformed").isNotNull()))
    return (out.withColumns({
        "tweet_source": P.col("CASE WHEN entry_kind = 'tweet' THEN 'timeline' ELSE 'timeline_conversation' END"),
        "truncated": P.col("coalesce(item_pos > _first_bad, false)"),
        "is_tail": P.col("coalesce(item_pos = _tail_pos, false)")})
        .drop("_first_bad", "_tail_pos", "counted"))


def expanded_nodes(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Expanded node rows of all usable roots (per response copy, not yet numbered)."""
    r = roots(responses, on_error).filter(~F.col("is_malformed") & ~F.col("truncated"))
    return N.expand(N.unwrapped_roots(r))


def broken_items(e: DataFrame) -> DataFrame:
    """Module items that don't say what they are, from entries unnested by :func:`entries_of_pages`.

    The first unreadable item of a module stops it; ``truncated`` marks those after it.
    """
    modules = e.filter(F.col("entry_kind") == F.lit("module")).select(
        *PAGE_COLUMNS, "instr_pos", "entry_pos", P.col(_broken_items("entry")).alias("_broken"),
        P.col(f"array_min(transform(filter({_module_roots('entry')}, r -> r.is_malformed), r2 -> r2.item_pos))").alias("_bad_root"))
    first = F.least(F.array_min("_broken"), F.col("_bad_root"))
    return (modules.select(*PAGE_COLUMNS, "instr_pos", "entry_pos", first.alias("_first"), F.explode_outer("_broken").alias("item_pos"))
            .filter(F.col("item_pos").isNotNull())
            .withColumn("truncated", F.col("item_pos") > F.col("_first")).drop("_first"))


POSITION = ["instr_pos", "entry_pos", "item_pos", "path"]


def _order() -> list[Column]:
    return [F.col("instr_pos"), F.col("entry_pos"), F.col("item_pos").asc_nulls_first(), F.col("path")]


def number_posts(rows: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Collapse replayed copies and number each response's posts in document order.

    One exchange on ``response_id``: both windows below are clustered by it, so the
    copy collapse and the numbering share that exchange and one sort.
    """
    key_cols = key_cols or POSITION
    rows = rows.repartition("response_id")
    copy_w = Window.partitionBy("response_id", *key_cols).orderBy(*[F.col(c) for c in key_cols])
    seq_w = Window.partitionBy("response_id").orderBy(*_order())
    return (rows.withColumn("_copy", F.row_number().over(copy_w))
                .filter(F.col("_copy") == 1)
                .drop("_copy")
                .withColumn("seq", (F.row_number().over(seq_w) - 1).cast("int")))


TIMELINE_POST_COLUMNS = ["response_id", "seq", "source_instance"] + N.POST_OUTPUT


def timeline_post_rows(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Numbered post rows with their positions (``instr_pos`` .. ``path``) kept."""
    posts = N.normalize(expanded_nodes(responses, on_error), "received_at", "is_tail")
    return number_posts(posts)


def timeline_posts(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Pages to the ordered list of normalised posts each yields (one row per post)."""
    return timeline_post_rows(responses, on_error).select(*TIMELINE_POST_COLUMNS)


# Structural listings and per-page reports -------------------------------------

def _per_response(df: DataFrame) -> DataFrame:
    """Cluster rows by response so that collapsing copies and per-page aggregation share
    one exchange."""
    return df.repartition("response_id")


def timeline_entries(responses: DataFrame) -> DataFrame:
    """Every entry of every add-entries instruction of the page's timeline key."""
    e = entries(responses, on_error="skip")
    out = e.select("response_id", F.col("instr_pos").cast("int").alias("instr_pos"),
                   F.col("entry_pos").cast("int").alias("entry_pos"), "entry_id",
                   F.to_json(F.col("entry")).alias("entry_json"))
    return out.dropDuplicates(["response_id", "instr_pos", "entry_pos"])


def timeline_entry_kinds(responses: DataFrame) -> DataFrame:
    e = entries(responses, on_error="skip")
    out = e.select("response_id", F.col("instr_pos").cast("int").alias("instr_pos"),
                   F.col("entry_pos").cast("int").alias("entry_pos"), "entry_id", "entry_kind")
    return out.dropDuplicates(["response_id", "instr_pos", "entry_pos"])


def timeline_roots(responses: DataFrame) -> DataFrame:
    """Every root of single-post entries and TimelineTweet module items."""
    r = roots(responses, on_error="skip")
    out = r.select("response_id", F.col("instr_pos").cast("int").alias("instr_pos"),
                   F.col("entry_pos").cast("int").alias("entry_pos"), "item_pos", "tweet_source",
                   F.when(~F.col("is_malformed"), P.col(P.post_id("root"))).alias("root_id"),
                   "is_malformed")
    return out.dropDuplicates(["response_id", "instr_pos", "entry_pos", "item_pos"])


def conversation_tails(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Modules whose last directly identified root gets the ``conversation_tail`` tag."""
    r = roots(responses, on_error).filter(F.col("is_tail"))
    out = r.select("response_id", F.col("instr_pos").cast("int").alias("instr_pos"),
                   F.col("entry_pos").cast("int").alias("entry_pos"),
                   P.col(P.post_id("root")).alias("tail_id"), F.col("n_counted").alias("n_roots"))
    return out.dropDuplicates(["response_id", "instr_pos", "entry_pos"])


STAT_COLUMNS = ["total_entries", "entries_tweet", "entries_module", "entries_cursor",
                "items_from_module", "total_items_loaded"]


def timeline_stats(responses: DataFrame) -> DataFrame:
    """The parser's per-page counters; zeros for pages with no entries."""
    e = _explode_entries(parse_pages(responses), "truncate", outer=True).filter(F.col("is_json"))
    e = e.withColumn("entry_kind", entry_kind(F.col("entry")))
    e = _per_response(e).dropDuplicates(["response_id", "instr_pos", "entry_pos"])
    reached = F.col("entry_pos").isNotNull()
    kind = F.col("entry_kind")
    counts = e.groupBy("response_id").agg(
        F.count_if(reached).alias("total_entries"),
        F.count_if(reached & (kind == F.lit("tweet"))).alias("entries_tweet"),
        F.count_if(reached & (kind == F.lit("module"))).alias("entries_module"),
        F.count_if(reached & kind.isin("cursor_top", "cursor_bottom")).alias("entries_cursor"))
    posts = timeline_post_rows(responses).groupBy("response_id").agg(
        F.count_if(F.col("item_pos").isNotNull()).alias("items_from_module"),
        F.count(F.lit(1)).alias("total_items_loaded"))
    out = counts.join(posts, "response_id", "left")
    return out.select("response_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in STAT_COLUMNS])
