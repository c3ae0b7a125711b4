"""Conversation detail responses to posts trimmed to the focal post's thread.

A detail response is ``data.threaded_conversation_with_injections_v2.instructions[]``
for one requested (focal) post. ``TimelineAddEntries`` contributes its ``entries``
and ``TimelineAddToModule`` its ``moduleItems``; an element with an ``item`` key is
one bare module item, a ``TimelineTimelineModule`` contributes its ``TimelineTweet``
items, and any other element with ``tweet_results`` is a single post. Entry ids are
not checked, so promoted posts pass. All roots get source ``detail``.

Malformed input (``on_error="truncate"``): a module item or bare item without a
result, or an instruction without its list, loses that whole entry and every later
one; a single entry with an empty ``tweet_results`` is skipped.

The trim keeps every post before the focal post (the first row whose id equals the
focal id) and, from it on, only posts by the focal post's author. Without a focal
row, or with an empty focal author id, everything is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions import posts as P
from threadloom.functions import variant as V
from threadloom.operators import nodes as N
from threadloom.operators.timeline import ON_ERROR, number_posts

ENVELOPE = "$.data.threaded_conversation_with_injections_v2.instructions"
ADD_ENTRIES = "TimelineAddEntries"
ADD_TO_MODULE = "TimelineAddToModule"
MODULE = "TimelineTimelineModule"

DETAIL_COLUMNS = ["response_id", "focal_id", "source_instance", "received_at", "status_code"]


def _instructions(responses: DataFrame) -> DataFrame:
    doc = F.try_parse_json(F.col("body"))
    return (responses
            .filter(F.col("kind") == F.lit("detail"))
            .select(*DETAIL_COLUMNS, V.array(doc, ENVELOPE).alias("instructions"),
                    doc.isNotNull().alias("is_json")))


def _elements(instr: Column) -> Column:
    kind = V.text(instr, "$.type")
    return (F.when(kind == F.lit(ADD_ENTRIES), V.array(instr, "$.entries"))
            .when(kind == F.lit(ADD_TO_MODULE), V.array(instr, "$.moduleItems")))


def _instr_fails(instr: Column) -> Column:
    kind = V.text(instr, "$.type")
    return F.coalesce(
        ((kind == F.lit(ADD_ENTRIES)) & V.array(instr, "$.entries").isNull())
        | ((kind == F.lit(ADD_TO_MODULE)) & V.array(instr, "$.moduleItems").isNull()),
        F.lit(False))


ROOT_STRUCT = "struct<item_pos:int,root:variant,is_malformed:boolean,from_item:boolean>"


def _roots_of(entry: Column) -> tuple[Column, Column]:
    """(roots array, element kind) of one element: ``item``, ``module``, ``single`` or ``none``."""
    is_item = V.present(entry, "$.item")
    item_is_tweet = F.coalesce(V.text(entry, "$.item.itemContent.itemType") == F.lit("TimelineTweet"),
                               F.lit(False))
    item_root = V.node(entry, "$.item.itemContent.tweet_results.result")
    is_content = V.present(entry, "$.content")
    is_module = F.coalesce(V.text(entry, "$.content.entryType") == F.lit(MODULE), F.lit(False))
    single_results = V.non_empty_object(entry, "$.content.itemContent.tweet_results")
    single_listed = V.present(entry, "$.content.itemContent.tweet_results")
    single_root = V.node(entry, "$.content.itemContent.tweet_results.result")
    items = F.coalesce(V.array(entry, "$.content.items"), F.array().cast("array<variant>"))
    module_roots = F.filter(
        F.transform(items, lambda it, i: F.struct(
            i.cast("int").alias("item_pos"),
            V.node(it, "$.item.itemContent.tweet_results.result").alias("root"),
            V.node(it, "$.item.itemContent.tweet_results.result").isNull().alias("is_malformed"),
            F.coalesce(V.text(it, "$.item.itemContent.itemType") == F.lit("TimelineTweet"),
                       F.lit(False)).alias("from_item"))),
        lambda r: r["from_item"])
    empty = F.array().cast(f"array<{ROOT_STRUCT}>")
    one_item = F.array(F.struct(F.lit(None).cast("int").alias("item_pos"), item_root.alias("root"),
                                item_root.isNull().alias("is_malformed"),
                                F.lit(True).alias("from_item")))
    one_single = F.array(F.struct(F.lit(None).cast("int").alias("item_pos"), single_root.alias("root"),
                                  single_root.isNull().alias("is_malformed"),
                                  F.lit(False).alias("from_item")))
    roots = (F.when(is_item, F.when(item_is_tweet, one_item).otherwise(empty))
             .when(is_content & is_module, module_roots.cast(f"array<{ROOT_STRUCT}>"))
             .when(is_content & single_listed, one_single)
             .otherwise(empty))
    kind = (F.when(is_item, F.lit("item"))
            .when(is_content & is_module, F.lit("module"))
            .when(is_content & single_results, F.lit("single"))
            .otherwise(F.lit("none")))
    return roots, kind


def _element_fails(entry: Column) -> Column:
    """A bare item or module whose TimelineTweet item has no result ends the parse."""
    roots, kind = _roots_of(entry)
    return F.coalesce(kind.isin("item", "module") & F.exists(roots, lambda r: r["is_malformed"]),
                      F.lit(False))


def _first_failure(instructions: Column) -> Column:
    """(instr_pos, entry_pos) of the first unit that ends the parse, else NULL.

    A failing instruction is reported with entry_pos -1: none of its elements count.
    Computed inside the response row, so truncation needs no window and no shuffle.
    """
    def bad_element(x: Column) -> Column:
        return F.array_position(
            F.transform(F.coalesce(_elements(x), F.array().cast("array<variant>")),
                        lambda e: _element_fails(e)), True).cast("int")

    per_instr = F.transform(instructions, lambda x, i: F.struct(
        i.cast("int").alias("instr_pos"),
        F.when(_instr_fails(x), F.lit(-1))
         .when(bad_element(x) > 0, bad_element(x) - 1)
         .otherwise(F.lit(-2)).alias("entry_pos")))
    return F.array_min(F.filter(per_instr, lambda f: f["entry_pos"] >= -1))


def entries(responses: DataFrame, on_error: str = "truncate", outer: bool = False) -> DataFrame:
    """Elements of detail responses in document order, with their roots.

    Adds ``entry_id`` (``unknown`` when missing), ``from_module_add``,
    ``element_kind`` (``item``, ``module``, ``single``, ``none``), ``roots``,
    ``element_fails``, ``reached`` (the element is processed: not after the first
    failure) and ``kept`` (its posts survive: before the first failure). Under
    ``on_error="skip"`` every element is reached and kept.
    """
    return entries_of_instructions(_instructions(responses), on_error, outer)


def entries_of_instructions(instr: DataFrame, on_error: str = "truncate",
                            outer: bool = False) -> DataFrame:
    """:func:`entries` from the parsed instruction lists of detail responses."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "truncate":
        instr = instr.withColumn("_fail", _first_failure(F.col("instructions")))
    else:
        instr = instr.withColumn("_fail", F.lit(None).cast("struct<instr_pos:int,entry_pos:int>"))
    instr = instr.select(*DETAIL_COLUMNS, "is_json", "_fail",
                         F.posexplode_outer("instructions").alias("instr_pos", "instr"))
    if not outer:
        instr = instr.filter(F.col("instr_pos").isNotNull())
    el = instr.select(*DETAIL_COLUMNS, "is_json", "_fail", "instr_pos",
                      (V.text(F.col("instr"), "$.type") == F.lit(ADD_TO_MODULE)).alias("from_module_add"),
                      F.posexplode_outer(_elements(F.col("instr"))).alias("entry_pos", "entry"))
    if not outer:
        el = el.filter(F.col("entry_pos").isNotNull())
    roots, kind = _roots_of(F.col("entry"))
    pos = F.struct(F.col("instr_pos"), F.col("entry_pos"))
    fail = F.col("_fail")
    el = (el.withColumn("entry_id", F.coalesce(V.text(F.col("entry"), "$.entryId"), F.lit("unknown")))
            .withColumn("element_kind", kind)
            .withColumn("roots", roots)
            .withColumn("element_fails", F.coalesce(
                F.col("element_kind").isin("item", "module")
                & F.exists(F.col("roots"), lambda r: r["is_malformed"]), F.lit(False)))
            .withColumn("reached", fail.isNull() | (pos <= fail))
            .withColumn("kept", fail.isNull() | (pos < fail))
            .drop("_fail"))
    return el


def placed_roots(responses: DataFrame) -> DataFrame:
    """Every root with the document of the element it stands in (``entry``), malformed ones flagged."""
    return (entries(responses, on_error="skip")
            .select("response_id", "source_instance", "received_at", "entry_id", "entry", F.inline_outer("roots"))
            .filter(F.col("is_malformed").isNotNull()))


def roots(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Root rows of reached elements, malformed ones included, source ``detail``.

    ``use`` marks roots whose posts are emitted; ``module_counted`` marks roots whose
    posts count as module items in the parser counters (a failing module's items
    before its bad item count there, though they are not emitted).
    """
    return roots_of_entries(entries(responses, on_error), on_error)


def roots_of_entries(el: DataFrame, on_error: str = "truncate") -> DataFrame:
    """:func:`roots` from elements produced by :func:`entries_of_instructions`."""
    el = el.filter(F.col("reached"))
    first_bad = F.array_min(F.transform(F.filter(F.col("roots"), lambda r: r["is_malformed"]),
                                        lambda r: r["item_pos"]))
    el = el.withColumn("_first_bad", first_bad)
    out = (el.select(*DETAIL_COLUMNS, "instr_pos", "entry_pos", "entry_id", "element_kind",
                     "element_fails", "kept", "_first_bad", F.inline_outer("roots"))
             .filter(F.col("is_malformed").isNotNull()))
    before_bad = F.col("_first_bad").isNull() | (F.col("item_pos") < F.col("_first_bad"))
    return (out.withColumn("tweet_source", F.lit("detail"))
               .withColumn("use", F.col("kept") & ~F.col("is_malformed"))
               .withColumn("module_counted", ~F.col("is_malformed") & (
                   F.col("kept") | ((F.col("element_kind") == F.lit("module")) & before_bad)))
               .withColumnRenamed("_first_bad", "first_bad_item"))


def untrimmed_post_rows(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """All emitted detail posts in document order, numbered, before the focal trim."""
    r = roots(responses, on_error).filter(F.col("use"))
    expanded = N.expand(N.unwrapped_roots(r))
    return number_posts(N.normalize(expanded, "received_at"))


def trim_to_focal(posts: DataFrame) -> DataFrame:
    """Keep posts before the focal post, then only the focal author's posts.

    The focal row is the first (by ``seq``) whose ``id`` equals ``focal_id`` as text.
    Without one, or when its ``author_id`` is empty, all rows are kept. Adds
    ``is_focal``. Idempotent: trimming a trimmed list changes nothing. The window is
    clustered by ``response_id`` like the numbering, so it reuses its exchange.
    """
    w = Window.partitionBy("response_id")
    focal = F.min(F.when(F.col("id") == F.col("focal_id"),
                         F.struct(F.col("seq").alias("s"), F.col("author_id").alias("a")))).over(w)
    p = posts.withColumn("_focal", focal)
    no_trim = F.col("_focal").isNull() | F.coalesce(F.col("_focal")["a"] == F.lit(""), F.lit(True))
    keep = (no_trim | (F.col("seq") < F.col("_focal")["s"])
            | (F.col("author_id") == F.col("_focal")["a"]))
    return (p.filter(keep)
             .withColumn("is_focal", F.coalesce(F.col("seq") == F.col("_focal")["s"], F.lit(False)))
             .drop("_focal"))


DETAIL_POST_COLUMNS = ["response_id", "seq", "focal_id", "id", "text", "author_id", "author_handle",
                       "author_name", "publish_timestamp", "media", "reply_to_id", "quote_tweet_id",
                       "retweet_tweet_id", "tags", "tweet_source", "favorite_count", "lang"]


def detail_post_rows(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Trimmed detail posts with every post field and their positions."""
    return trim_to_focal(untrimmed_post_rows(responses, on_error))


def detail_posts(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    """Detail responses to posts trimmed to the focal thread (one row per kept post)."""
    return detail_post_rows(responses, on_error).select(*DETAIL_POST_COLUMNS)


# Structural listings and per-response reports ---------------------------------

def detail_entries(responses: DataFrame) -> DataFrame:
    """Every element of add-entries and add-to-module instructions, in document order."""
    el = entries(responses, on_error="skip")
    out = el.select("response_id", "focal_id", F.col("instr_pos").cast("int").alias("instr_pos"),
                    F.col("entry_pos").cast("int").alias("entry_pos"), "entry_id",
                    F.coalesce(F.col("from_module_add"), F.lit(False)).alias("from_module_add"))
    return out.dropDuplicates(["response_id", "instr_pos", "entry_pos"])


def detail_roots(responses: DataFrame) -> DataFrame:
    """Every root of bare items, module items and single entries, malformed ones flagged."""
    r = roots(responses, on_error="skip")
    out = r.select("response_id", F.col("instr_pos").cast("int").alias("instr_pos"),
                   F.col("entry_pos").cast("int").alias("entry_pos"), "item_pos",
                   F.when(~F.col("is_malformed"), P.col(P.post_id("root"))).alias("root_id"),
                   "is_malformed")
    return out.dropDuplicates(["response_id", "instr_pos", "entry_pos", "item_pos"])


def focal_thread(responses: DataFrame, on_error: str = "truncate") -> DataFrame:
    return detail_post_rows(responses, on_error).select("response_id", "seq", "id", "author_id",
                                                         "is_focal")


DETAIL_STAT_COLUMNS = ["total_entries", "entries_tweet", "entries_module", "items_from_module",
                       "total_items_loaded"]


def detail_stats(responses: DataFrame) -> DataFrame:
    """The parser's counters per detail response, taken before the focal trim."""
    el = entries(responses, "truncate", outer=True).filter(F.col("is_json"))
    el = el.repartition("response_id").dropDuplicates(["response_id", "instr_pos", "entry_pos"])
    reached = F.col("entry_pos").isNotNull() & F.col("reached")
    kind = F.col("element_kind")
    counts = el.groupBy("response_id").agg(
        F.count_if(reached).alias("total_entries"),
        F.count_if(reached & (kind == F.lit("single"))).alias("entries_tweet"),
        F.count_if(reached & (kind == F.lit("module"))).alias("entries_module"))
    r = roots(responses, "truncate").filter(F.col("use") | F.col("module_counted"))
    nodes = N.expand(N.unwrapped_roots(r)).select(
        "response_id", "instr_pos", "entry_pos", "item_pos", "path", "use", "module_counted",
        "element_kind")
    nodes = nodes.repartition("response_id").dropDuplicates(
        ["response_id", "instr_pos", "entry_pos", "item_pos", "path"])
    from_items = F.col("module_counted") & F.col("element_kind").isin("module", "item")
    posts = nodes.groupBy("response_id").agg(
        F.count_if(from_items).alias("items_from_module"),
        F.count_if(F.col("use")).alias("total_items_loaded"))
    out = counts.join(posts, "response_id", "left")
    return out.select("response_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in DETAIL_STAT_COLUMNS])


def thread_replies(posts: DataFrame) -> DataFrame:
    """Each kept detail post with its reply parent inside the same thread, if any.

    A one-hop equi join on ``(response_id, reply_to_id = id)`` over the trimmed
    thread; both sides are clustered by ``response_id`` already. ``parent_seq`` is
    the first position of the parent in the thread; ``parent_in_thread`` tells
    whether the conversation shows the post it answers.
    """
    parents = (posts.filter(F.col("id").isNotNull())
               .groupBy("response_id", F.col("id").alias("reply_to_id"))
               .agg(F.min("seq").alias("parent_seq")))
    return (posts.join(parents, ["response_id", "reply_to_id"], "left")
            .select("response_id", "seq", "id", "author_id", "reply_to_id", "parent_seq",
                    F.col("parent_seq").isNotNull().alias("parent_in_thread"), "is_focal"))


def thread_depths(replies: DataFrame) -> DataFrame:
    """Each kept detail post's depth in its thread's reply tree, and the root it hangs from.

    Takes the rows of :func:`thread_replies`. A post whose parent is not shown in
    the same thread is a root (depth 0). Depths come from pointer doubling over
    ``(response_id, seq)``: each post points at an ancestor and the hops to it, and
    every round replaces the pointer by the ancestor's, so a reply chain of depth D
    takes about log2(D) co-partitioned joins rather than D. Posts whose chain runs
    into a cycle never reach a root; those few are walked one link per round with
    their visited positions and stop before the first repeat. Every round is
    checkpointed to the session's checkpoint folder, cutting the lineage.
    """
    from threadloom.session import checkpoint_root
    checkpoint_root(replies.sparkSession)
    nodes = replies.select("response_id", "seq", "id", "parent_seq").checkpoint()
    linked = F.col("parent_seq").isNotNull()
    state = nodes.select(
        "response_id", "seq", F.coalesce("parent_seq", "seq").alias("anc"),
        F.when(linked, 1).otherwise(0).cast("int").alias("depth"),
        (~linked).alias("done")).checkpoint()
    remaining = state.filter(~F.col("done")).count()
    while remaining:
        t = state.select("response_id", F.col("seq").alias("anc"), F.col("anc").alias("t_anc"),
                         F.col("depth").alias("t_depth"), F.col("done").alias("t_done"))
        done = F.col("done")
        state = (state.join(t, ["response_id", "anc"], "left")
                 .select("response_id", "seq",
                         F.when(done, F.col("anc")).otherwise(F.col("t_anc")).alias("anc"),
                         F.when(done, F.col("depth")).otherwise(F.col("depth") + F.col("t_depth"))
                         .alias("depth"),
                         (done | F.col("t_done")).alias("done"))
                 .checkpoint())
        left = state.filter(~F.col("done")).count()
        if left == remaining:
            break
        remaining = left
    out = state.filter(F.col("done")).select("response_id", "seq", F.col("anc").alias("root_seq"), "depth")
    if remaining:
        out = out.unionByName(_walk_thread_cycles(state.filter(~F.col("done")), nodes))
    return (nodes.join(out, ["response_id", "seq"])
            .select("response_id", "seq", "id", "parent_seq", "root_seq", "depth"))


def _walk_thread_cycles(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Walk posts whose in-thread reply chain loops, one link per round."""
    links = nodes.filter(F.col("parent_seq").isNotNull()).select(
        "response_id", F.col("seq").alias("cur"), F.col("parent_seq").alias("nxt"))
    walk = starts.select("response_id", "seq", F.col("seq").alias("cur"),
                         F.array("seq").alias("seen"), F.lit(False).alias("stop")).checkpoint()
    while walk.filter(~F.col("stop")).count():
        stop = F.col("stop") | F.col("nxt").isNull() | F.array_contains("seen", F.col("nxt"))
        walk = (walk.join(links, ["response_id", "cur"], "left")
                .select("response_id", "seq",
                        F.when(stop, F.col("cur")).otherwise(F.col("nxt")).alias("cur"),
                        F.when(stop, F.col("seen")).otherwise(F.array_append("seen", F.col("nxt")))
                        .alias("seen"),
                        stop.alias("stop"))
                .checkpoint())
    return walk.select("response_id", "seq", F.col("cur").alias("root_seq"),
                       (F.size("seen") - 1).cast("int").alias("depth"))
