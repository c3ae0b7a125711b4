"""Reports over the catalogue: engagement, authors, overlap, volume, media and redundancy.

The catalogue is skewed: a single post can hold a large share of all rows. Every
report here therefore aggregates with keys that include more than the post id
before the shuffle that groups by post, or uses aggregates that combine partially
on the map side (min, max, min_by, max_by, counts), so no task receives all the
rows of one post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OBS = ["response_id", "seq"]


def _obs() -> Column:
    return F.struct(*[F.col(c) for c in OBS])


def _fav() -> Column:
    return F.col("tweet_data.metadata.favorite_count")


def post_engagement_history(catalogue: DataFrame) -> DataFrame:
    """Per post: first and last observation times and how favourites changed between them."""
    c = catalogue.filter(F.col("created_at").isNotNull() & F.col("tweet_id").isNotNull())
    order = F.struct("created_at", "response_id", "seq")
    out = c.groupBy("tweet_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.min_by(_fav(), order).alias("favorites_first"),
        F.max_by(_fav(), order).alias("favorites_last"),
        F.count_distinct(_obs()).alias("n_observations"))
    return out.select("tweet_id", "first_at", "last_at", "favorites_first", "favorites_last",
                      (F.col("favorites_last") - F.col("favorites_first")).alias("favorites_gain"),
                      "n_observations")


def author_stats(catalogue: DataFrame) -> DataFrame:
    """Per author id: distinct posts, distinct observations, peak favourites, latest handle."""
    order = F.struct("created_at", "response_id", "seq")
    return (catalogue.groupBy(F.col("tweet_data.author_id").alias("author_id"))
            .agg(F.max_by(F.col("tweet_data.author_handle"), order).alias("handle"),
                 F.count_distinct("tweet_id").alias("n_posts"),
                 F.count_distinct(_obs()).alias("n_observations"),
                 F.max(_fav()).alias("max_favorites")))


def _pairs(names: Column) -> Column:
    """All ``(a, b)`` with ``a`` before ``b`` in a sorted array of names."""
    return F.flatten(F.transform(
        names, lambda a, i: F.transform(
            F.slice(names, i + 2, F.size(names)),
            lambda b: F.struct(a.alias("instance_a"), b.alias("instance_b")))))


def instance_pairs(instances: DataFrame) -> DataFrame:
    """Every unordered pair of distinct instances (``instance_a < instance_b``).

    Built from the instance list with array functions on one row: the list is a
    fixed, small registry of collectors, not data that grows with traffic.
    """
    names = instances.select("source_instance").distinct().agg(
        F.array_sort(F.collect_list("source_instance")).alias("n"))
    return names.select(F.explode(_pairs(F.col("n"))).alias("p")).select("p.instance_a", "p.instance_b")


def instance_overlap(catalogue: DataFrame, instances: DataFrame) -> DataFrame:
    """Per pair of instances: distinct posts each stored and posts both stored.

    Each post is reduced to the sorted set of instances that stored it (at most one
    entry per collector), then posts are counted per distinct set; pairs are formed
    only over those few sets, never over posts or rows.
    """
    per_post = (catalogue.filter(F.col("tweet_id").isNotNull()
                                 & F.col("machine_data.source_instance").isNotNull())
                .groupBy("tweet_id")
                .agg(F.array_sort(F.collect_set("machine_data.source_instance")).alias("s")))
    per_set = per_post.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    singles = (per_set.select(F.explode("s").alias("inst"), "n")
               .groupBy("inst").agg(F.sum("n").alias("posts")))
    pairs_in_sets = (per_set.select("n", F.explode(_pairs(F.col("s"))).alias("p"))
                     .groupBy(F.col("p.instance_a").alias("instance_a"),
                              F.col("p.instance_b").alias("instance_b"))
                     .agg(F.sum("n").alias("shared_posts")))
    pairs = instance_pairs(instances)
    a = singles.select(F.col("inst").alias("instance_a"), F.col("posts").alias("posts_a"))
    b = singles.select(F.col("inst").alias("instance_b"), F.col("posts").alias("posts_b"))
    return (pairs.join(a, "instance_a", "left").join(b, "instance_b", "left")
            .join(pairs_in_sets, ["instance_a", "instance_b"], "left")
            .select("instance_a", "instance_b",
                    F.coalesce("posts_a", F.lit(0)).cast("bigint").alias("posts_a"),
                    F.coalesce("posts_b", F.lit(0)).cast("bigint").alias("posts_b"),
                    F.coalesce("shared_posts", F.lit(0)).cast("bigint").alias("shared_posts")))


def catalogue_daily_counts(catalogue: DataFrame) -> DataFrame:
    """Per ingest day and post source: rows, distinct posts and distinct instances."""
    return (catalogue.groupBy("ingest_date", F.col("tweet_data.tweet_source").alias("tweet_source"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("tweet_id").alias("n_posts"),
                 F.count_distinct("machine_data.source_instance").alias("n_instances")))


def language_counts(catalogue: DataFrame) -> DataFrame:
    """Distinct posts per language code (null its own group) and their share of all posts."""
    lang = F.col("tweet_data.metadata.lang")
    per_lang = (catalogue.filter(F.col("tweet_id").isNotNull())
                .groupBy(lang.alias("lang")).agg(F.count_distinct("tweet_id").alias("n_posts")))
    total = (catalogue.filter(F.col("tweet_id").isNotNull())
             .agg(F.count_distinct("tweet_id").alias("total")).withColumn("_k", F.lit(1)))
    return (per_lang.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("lang", "n_posts", (F.col("n_posts") / F.col("total")).alias("share")))


def media_inventory(catalogue: DataFrame) -> DataFrame:
    """Per media URL: distinct posts carrying it, the least such id, and rows carrying it."""
    rows = (catalogue.select("tweet_id", *OBS,
                             F.explode(F.array_distinct("tweet_data.media")).alias("url"))
            .filter(F.col("url").isNotNull()))
    return (rows.groupBy("url")
            .agg(F.count_distinct("tweet_id").alias("n_posts"),
                 F.min("tweet_id").alias("first_post"),
                 F.count_distinct(_obs()).alias("n_rows")))


def post_edges(catalogue: DataFrame) -> DataFrame:
    """Distinct reply, quote and repost links between stored posts, with whether the
    target is itself stored."""
    t = F.col("tweet_data")
    links = catalogue.select(F.col("tweet_id").alias("src_id"), F.explode(F.array(
        F.struct(t["reply_to_id"].alias("dst_id"), F.lit("reply").alias("kind")),
        F.struct(t["quote_tweet_id"].alias("dst_id"), F.lit("quote").alias("kind")),
        F.struct(t["retweet_tweet_id"].alias("dst_id"), F.lit("retweet").alias("kind")))).alias("l"))
    edges = (links.select("src_id", "l.dst_id", "l.kind")
             .filter(F.col("src_id").isNotNull() & F.coalesce(F.col("dst_id") != F.lit(""), F.lit(False)))
             .distinct())
    known = (catalogue.select(F.col("tweet_id").alias("dst_id")).filter(F.col("dst_id").isNotNull())
             .distinct().withColumn("dst_known", F.lit(True)))
    return (edges.join(known, "dst_id", "left")
            .select("src_id", "dst_id", "kind", F.coalesce("dst_known", F.lit(False)).alias("dst_known")))


def top_posts_daily(catalogue: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` most-favourited posts stored each ingest day (ties by id, ascending).

    A day is ranked in two steps so that no task holds a whole day: first within
    ``spread`` hash buckets of the post id, keeping each bucket's top ``k``, then
    over the at most ``k × spread`` survivors of the day.
    """
    best = (catalogue.filter(F.col("ingest_date").isNotNull() & _fav().isNotNull()
                             & F.col("tweet_id").isNotNull())
            .groupBy("ingest_date", "tweet_id").agg(F.max(_fav()).alias("favorite_count")))
    order = [F.col("favorite_count").desc(), F.col("tweet_id").asc()]
    bucket = F.pmod(F.xxhash64("tweet_id"), F.lit(spread))
    local = (best.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("ingest_date", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("ingest_date").orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("ingest_date", "rank", "tweet_id", "favorite_count")


def duplicate_observations(catalogue: DataFrame) -> DataFrame:
    """Per post with redundancy: exact repeated rows, repeats within a batch, and clock
    hours in which several instances stored it."""
    whole = [F.col(c) for c in catalogue.columns]
    c = catalogue.filter(F.col("tweet_id").isNotNull())
    exact = (c.groupBy("tweet_id", F.struct(*whole).alias("_row"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("tweet_id").agg(F.sum(F.col("_n") - 1).alias("exact_repeats")))
    batch = (c.groupBy("tweet_id", "batch_id").agg(F.count_distinct(_obs()).alias("_n"))
             .groupBy("tweet_id").agg(F.sum(F.col("_n") - 1).alias("same_batch")))
    hours = (c.filter(F.col("created_at").isNotNull())
             .groupBy("tweet_id", F.date_trunc("hour", "created_at").alias("_h"))
             .agg(F.count_distinct("machine_data.source_instance").alias("_n"))
             .groupBy("tweet_id").agg(F.count_if(F.col("_n") >= 2).alias("cross_instance_hour")))
    out = exact.join(batch, "tweet_id", "full").join(hours, "tweet_id", "full")
    cols = ["exact_repeats", "same_batch", "cross_instance_hour"]
    out = out.select("tweet_id", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in cols])
    return out.filter((F.col("exact_repeats") > 0) | (F.col("same_batch") > 0)
                      | (F.col("cross_instance_hour") > 0))


def article_full_text(catalogue: DataFrame) -> DataFrame:
    """Per article post: the longest detail text (latest, then least response on ties),
    else the longest text among its other observations."""
    c = catalogue.filter(F.array_contains("tweet_data.tags", "article") & F.col("tweet_id").isNotNull())
    text = F.coalesce(F.col("tweet_data.text"), F.lit(""))
    is_detail = F.coalesce(F.col("tweet_data.tweet_source") == F.lit("detail"), F.lit(False))
    micros = F.unix_micros("created_at")
    order = F.struct((~is_detail).alias("d"), (-F.char_length(text)).alias("l"),
                     F.coalesce(-micros, F.lit(2**62)).alias("t"), F.col("response_id").alias("r"))
    best = F.min_by(F.struct(text.alias("full_text"), is_detail.alias("from_detail")), order)
    return (c.groupBy("tweet_id").agg(best.alias("_b"))
            .select("tweet_id", "_b.full_text", "_b.from_detail",
                    F.char_length("_b.full_text").cast("bigint").alias("n_chars")))


def approx_daily_reach(catalogue: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct posts and authors per ingest day and instance.

    HyperLogLog sketches (DataSketches, ``2**lg_k`` buckets, about 0.8% relative
    error at lg_k 14). Sketches combine partially on the map side, so a hot day or
    instance costs one sketch per task; small counts stay in the sketch's exact
    coupon mode.
    """
    return (catalogue.filter(F.col("ingest_date").isNotNull())
            .groupBy("ingest_date", F.col("machine_data.source_instance").alias("source_instance"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tweet_id", lg_k)).alias("approx_posts"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("tweet_data.author_id", lg_k))
                 .alias("approx_authors")))


# Expected-result SQL (DuckDB, over views named after the tables) -------------------
# Plain statements of what each report returns, used to check the Spark jobs.

POST_ENGAGEMENT_HISTORY_SQL = """
WITH c AS (
  SELECT DISTINCT response_id, seq, tweet_id, created_at,
         tweet_data.metadata.favorite_count AS fav
  FROM catalogue WHERE created_at IS NOT NULL AND tweet_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY created_at, response_id, seq) AS rf,
            row_number() OVER (PARTITION BY tweet_id ORDER BY created_at DESC, response_id DESC,
                                                      seq DESC) AS rl
  FROM c)
SELECT tweet_id, min(created_at) AS first_at, max(created_at) AS last_at,
       max(fav) FILTER (WHERE rf = 1) AS favorites_first,
       max(fav) FILTER (WHERE rl = 1) AS favorites_last,
       max(fav) FILTER (WHERE rl = 1) - max(fav) FILTER (WHERE rf = 1) AS favorites_gain,
       count(*) AS n_observations
FROM r GROUP BY tweet_id
"""

AUTHOR_STATS_SQL = """
WITH c AS (SELECT tweet_data.author_id AS author_id, tweet_data.author_handle AS handle, tweet_id,
                  response_id, seq, created_at, tweet_data.metadata.favorite_count AS fav
           FROM catalogue),
h AS (SELECT author_id, handle,
             row_number() OVER (PARTITION BY author_id
                                ORDER BY created_at DESC NULLS LAST, response_id DESC, seq DESC) AS r
      FROM c)
SELECT a.author_id, any_value(h.handle) AS handle, count(DISTINCT a.tweet_id) AS n_posts,
       count(DISTINCT (a.response_id, a.seq)) AS n_observations, max(a.fav) AS max_favorites
FROM c a JOIN h ON a.author_id IS NOT DISTINCT FROM h.author_id AND h.r = 1
GROUP BY a.author_id
"""

INSTANCE_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT machine_data.source_instance AS inst, tweet_id FROM catalogue
           WHERE tweet_id IS NOT NULL AND machine_data.source_instance IS NOT NULL),
i AS (SELECT DISTINCT source_instance FROM instances),
pairs AS (SELECT a.source_instance AS instance_a, b.source_instance AS instance_b
          FROM i a JOIN i b ON a.source_instance < b.source_instance),
cnt AS (SELECT inst, count(*) AS n FROM p GROUP BY inst),
sh AS (SELECT x.inst AS a, y.inst AS b, count(*) AS n FROM p x JOIN p y
       ON x.tweet_id = y.tweet_id AND x.inst < y.inst GROUP BY x.inst, y.inst)
SELECT instance_a, instance_b, coalesce(ca.n, 0) AS posts_a, coalesce(cb.n, 0) AS posts_b,
       coalesce(sh.n, 0) AS shared_posts
FROM pairs LEFT JOIN cnt ca ON ca.inst = instance_a LEFT JOIN cnt cb ON cb.inst = instance_b
LEFT JOIN sh ON sh.a = instance_a AND sh.b = instance_b
"""

CATALOGUE_DAILY_COUNTS_SQL = """
SELECT ingest_date, tweet_data.tweet_source AS tweet_source, count(*) AS n_rows,
       count(DISTINCT tweet_id) AS n_posts,
       count(DISTINCT machine_data.source_instance) AS n_instances
FROM catalogue GROUP BY ingest_date, tweet_data.tweet_source
"""

LANGUAGE_COUNTS_SQL = """
WITH t AS (SELECT count(DISTINCT tweet_id) AS total FROM catalogue WHERE tweet_id IS NOT NULL)
SELECT tweet_data.metadata.lang AS lang, count(DISTINCT tweet_id) AS n_posts,
       count(DISTINCT tweet_id) / any_value(t.total) AS share
FROM catalogue, t WHERE tweet_id IS NOT NULL GROUP BY tweet_data.metadata.lang
"""

MEDIA_INVENTORY_SQL = """
WITH m AS (SELECT DISTINCT response_id, seq, tweet_id, unnest(tweet_data.media) AS url FROM catalogue)
SELECT url, count(DISTINCT tweet_id) AS n_posts, min(tweet_id) AS first_post,
       count(DISTINCT (response_id, seq)) AS n_rows
FROM m WHERE url IS NOT NULL GROUP BY url
"""

POST_EDGES_SQL = """
WITH l AS (
  SELECT tweet_id AS src_id, tweet_data.reply_to_id AS dst_id, 'reply' AS kind FROM catalogue
  UNION ALL SELECT tweet_id, tweet_data.quote_tweet_id, 'quote' FROM catalogue
  UNION ALL SELECT tweet_id, tweet_data.retweet_tweet_id, 'retweet' FROM catalogue),
e AS (SELECT DISTINCT src_id, dst_id, kind FROM l
      WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND dst_id <> '')
SELECT src_id, dst_id, kind,
       dst_id IN (SELECT tweet_id FROM catalogue WHERE tweet_id IS NOT NULL) AS dst_known
FROM e
"""

TOP_POSTS_DAILY_SQL = """
WITH b AS (SELECT ingest_date, tweet_id, max(tweet_data.metadata.favorite_count) AS favorite_count
           FROM catalogue WHERE ingest_date IS NOT NULL AND tweet_id IS NOT NULL
             AND tweet_data.metadata.favorite_count IS NOT NULL
           GROUP BY ingest_date, tweet_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ingest_date ORDER BY favorite_count DESC, tweet_id)
                AS rank FROM b)
SELECT ingest_date, CAST(rank AS INTEGER) AS rank, tweet_id, favorite_count FROM r WHERE rank <= 10
"""

DUPLICATE_OBSERVATIONS_SQL = """
WITH c AS (SELECT * FROM catalogue WHERE tweet_id IS NOT NULL),
ex AS (SELECT tweet_id, CAST(sum(n - 1) AS BIGINT) AS exact_repeats FROM (
         SELECT tweet_id, count(*) AS n FROM c
         GROUP BY response_id, seq, tweet_id, tweet_data, machine_data, created_at, ingest_date,
                  batch_id) GROUP BY tweet_id),
sb AS (SELECT tweet_id, CAST(sum(n - 1) AS BIGINT) AS same_batch FROM (
         SELECT tweet_id, batch_id, count(DISTINCT (response_id, seq)) AS n FROM c
         GROUP BY tweet_id, batch_id) GROUP BY tweet_id),
ci AS (SELECT tweet_id, count(*) FILTER (WHERE n >= 2) AS cross_instance_hour FROM (
         SELECT tweet_id, date_trunc('hour', created_at) AS h,
                count(DISTINCT machine_data.source_instance) AS n
         FROM c WHERE created_at IS NOT NULL GROUP BY tweet_id, h) GROUP BY tweet_id),
a AS (SELECT ex.tweet_id, ex.exact_repeats, coalesce(sb.same_batch, 0) AS same_batch,
             coalesce(ci.cross_instance_hour, 0) AS cross_instance_hour
      FROM ex LEFT JOIN sb USING (tweet_id) LEFT JOIN ci USING (tweet_id))
SELECT * FROM a WHERE exact_repeats > 0 OR same_batch > 0 OR cross_instance_hour > 0
"""

ARTICLE_FULL_TEXT_SQL = """
WITH c AS (SELECT tweet_id, coalesce(tweet_data.text, '') AS full_text,
                  coalesce(tweet_data.tweet_source = 'detail', false) AS from_detail,
                  created_at, response_id
           FROM catalogue WHERE list_contains(tweet_data.tags, 'article') AND tweet_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY from_detail DESC,
                                   length(full_text) DESC, created_at DESC NULLS LAST,
                                   response_id) AS rn FROM c)
SELECT tweet_id, full_text, from_detail, length(full_text) AS n_chars FROM r WHERE rn = 1
"""


def reply_parents(catalogue: DataFrame) -> DataFrame:
    """Per stored post: its reply parent (least non-empty one) and whether that is stored."""
    per_post = (catalogue.filter(F.col("tweet_id").isNotNull())
                .groupBy("tweet_id")
                .agg(F.min(F.nullif(F.col("tweet_data.reply_to_id"), F.lit(""))).alias("parent")))
    stored = per_post.select(F.col("tweet_id").alias("parent")).withColumn("parent_stored", F.lit(True))
    return (per_post.join(stored, "parent", "left")
            .select("tweet_id", "parent", F.coalesce("parent_stored", F.lit(False)).alias("parent_stored")))


def reply_thread_roots(catalogue: DataFrame) -> DataFrame:
    """Follow reply links through stored posts to each post's thread root and depth.

    Pointer doubling: every post points at an ancestor and the distance to it; each
    round replaces the pointer by the ancestor's pointer, doubling the distance, so
    a chain of depth D needs about log2(D) rounds. A post is done when its pointer
    reaches a post without a stored parent. A round in which no post finishes leaves
    only posts whose walk runs into a cycle; those few are walked one link per round
    with their visited path, stopping at the first repeated post. Each round's state
    is checkpointed to the session's checkpoint folder, cutting the lineage.
    """
    spark = catalogue.sparkSession
    from threadloom.session import checkpoint_root
    checkpoint_root(spark)
    parents = reply_parents(catalogue).checkpoint()
    linked = F.col("parent_stored")
    state = parents.select(
        "tweet_id", F.when(linked, F.col("parent")).otherwise(F.col("tweet_id")).alias("anc"),
        F.when(linked, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("dist"),
        (~linked).alias("done")).checkpoint()
    remaining = state.filter(~F.col("done")).count()
    while remaining:
        t = state.select(F.col("tweet_id").alias("anc"), F.col("anc").alias("t_anc"),
                         F.col("dist").alias("t_dist"), F.col("done").alias("t_done"))
        stepped = state.join(t, "anc", "left")
        state = stepped.select(
            "tweet_id",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("t_anc")).alias("anc"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            (F.col("done") | F.col("t_done")).alias("done")).checkpoint()
        left = state.filter(~F.col("done")).count()
        if left == remaining:
            break
        remaining = left
    finished = state.filter(F.col("done")).join(
        parents.select(F.col("tweet_id").alias("anc"), F.col("parent").alias("root_parent")), "anc")
    out = finished.select("tweet_id", F.col("anc").alias("root_id"), F.col("dist").alias("depth"),
                          F.col("root_parent").isNotNull().alias("root_missing"))
    if remaining:
        out = out.unionByName(_walk_cycles(state.filter(~F.col("done")).select("tweet_id"), parents))
    return out


def author_reply_links(catalogue: DataFrame) -> DataFrame:
    """Who answers whom: per (author, parent author), replies between stored posts.

    Each stored post is reduced to one author (least non-null id) and one reply
    parent (least non-empty id, as in :func:`reply_parents`); a reply counts when
    its parent is stored with a known author. ``n_replies`` counts distinct
    replying posts, ``n_parents`` distinct posts answered. The join is many-to-one
    on the parent post id, so one heavily answered post is a skewed probe key that
    adaptive execution can split; pair counts then combine on the map side.
    """
    per_post = (catalogue.filter(F.col("tweet_id").isNotNull())
                .groupBy("tweet_id")
                .agg(F.min("tweet_data.author_id").alias("author_id"),
                     F.min(F.nullif(F.col("tweet_data.reply_to_id"), F.lit(""))).alias("parent")))
    parents = per_post.filter(F.col("author_id").isNotNull()).select(
        F.col("tweet_id").alias("parent"), F.col("author_id").alias("parent_author_id"))
    replies = per_post.filter(F.col("author_id").isNotNull() & F.col("parent").isNotNull())
    return (replies.join(parents, "parent")
            .groupBy("author_id", "parent_author_id")
            .agg(F.count(F.lit(1)).alias("n_replies"), F.count_distinct("parent").alias("n_parents")))


def thread_sizes(roots: DataFrame) -> DataFrame:
    """Per thread root: posts in the thread (root included) and its deepest reply.

    Takes the rows of :func:`reply_thread_roots`. A viral thread can hold a large
    share of the catalogue under one root; count and max combine on the map side,
    so only one partial row per root and partition is shuffled.
    """
    return (roots.groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.max("depth").alias("max_depth"),
                 F.bool_or("root_missing").alias("root_missing")))


def _walk_cycles(starts: DataFrame, parents: DataFrame) -> DataFrame:
    """Walk posts whose reply chain runs into a cycle, one link per round."""
    links = parents.filter(F.col("parent_stored")).select(F.col("tweet_id").alias("cur"), "parent")
    walk = starts.select("tweet_id", F.col("tweet_id").alias("cur"),
                         F.array("tweet_id").alias("seen"), F.lit(False).alias("stop")).checkpoint()
    while walk.filter(~F.col("stop")).count():
        nxt = walk.join(links, "cur", "left")
        repeat = F.col("parent").isNull() | F.array_contains("seen", F.col("parent"))
        walk = nxt.select(
            "tweet_id",
            F.when(F.col("stop") | repeat, F.col("cur")).otherwise(F.col("parent")).alias("cur"),
            F.when(F.col("stop") | repeat, F.col("seen"))
             .otherwise(F.array_append("seen", F.col("parent"))).alias("seen"),
            (F.col("stop") | repeat).alias("stop")).checkpoint()
    return walk.select("tweet_id", F.col("cur").alias("root_id"),
                       (F.size("seen") - 1).cast("int").alias("depth"), F.lit(False).alias("root_missing"))


REPLY_THREAD_ROOTS_SQL = """
WITH RECURSIVE p AS (
  SELECT tweet_id, min(nullif(tweet_data.reply_to_id, '')) AS parent FROM catalogue
  WHERE tweet_id IS NOT NULL GROUP BY tweet_id),
s AS (SELECT p.tweet_id, p.parent, coalesce(p.parent IN (SELECT tweet_id FROM p), false) AS stored
      FROM p),
w(start, cur, depth, seen) AS (
  SELECT tweet_id, tweet_id, 0, [tweet_id] FROM s
  UNION ALL
  SELECT w.start, s.parent, w.depth + 1, list_append(w.seen, s.parent)
  FROM w JOIN s ON s.tweet_id = w.cur
  WHERE s.stored AND NOT list_contains(w.seen, s.parent)),
f AS (SELECT start, arg_max(cur, depth) AS root, max(depth) AS depth FROM w GROUP BY start)
SELECT f.start AS tweet_id, f.root AS root_id, CAST(f.depth AS INTEGER) AS depth,
       coalesce(r.parent IS NOT NULL AND NOT r.stored, false) AS root_missing
FROM f JOIN s r ON r.tweet_id = f.root
"""

THREAD_SIZES_SQL = f"""
SELECT root_id, count(*) AS n_posts, max(depth) AS max_depth, bool_or(root_missing) AS root_missing
FROM ({REPLY_THREAD_ROOTS_SQL}) t GROUP BY root_id
"""

AUTHOR_REPLY_LINKS_SQL = """
WITH p AS (SELECT tweet_id, min(tweet_data.author_id) AS author_id,
                  min(nullif(tweet_data.reply_to_id, '')) AS parent
           FROM catalogue WHERE tweet_id IS NOT NULL GROUP BY tweet_id)
SELECT r.author_id, q.author_id AS parent_author_id, count(*) AS n_replies,
       count(DISTINCT r.parent) AS n_parents
FROM p r JOIN p q ON q.tweet_id = r.parent
WHERE r.author_id IS NOT NULL AND q.author_id IS NOT NULL
GROUP BY r.author_id, q.author_id
"""
