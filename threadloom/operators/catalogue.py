"""The catalogue: an append-only store of post observations, one row per post per response.

Layout on disk is Parquet partitioned by ``ingest_date`` and ``batch``, so that
retention drops whole days and a retried batch replaces only its own partitions.
Finished batches that are copied into a table lie together, one partition per day: their
number grows with the table, and a folder for each would cost more than its rows.
Rows are never updated in place; the same post seen by two instances is two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.functions import posts as P

PARTITIONS = ["ingest_date", "batch"]
SOURCES = ("timeline", "timeline_conversation", "retweet", "quote", "detail")
TAGS = ("article", "retweet", "quote", "tweet", "conversation_tail")
RETENTION_DAYS = 30


def post_struct(posts: DataFrame) -> Column:
    """The fourteen post fields of a flat post row as the catalogue's ``tweet_data``."""
    metadata = F.struct(*[F.col(c).cast(schemas.METADATA[c].dataType).alias(c)
                          for c in schemas.METADATA_FIELDS])
    fields = []
    for f in schemas.POST.fields:
        if f.name == "metadata":
            fields.append(metadata.alias("metadata"))
        else:
            fields.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def encode(posts: DataFrame, batch_id: int | Column) -> DataFrame:
    """Timeline or detail post rows to catalogue rows ready to append.

    ``posts`` carries the flat post fields plus ``response_id``, ``seq``,
    ``source_instance`` and ``received_at``. The observation time is the response's
    capture time, so replays produce identical rows. Posts without an id are left
    out (the reject report lists them).
    """
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return (posts.filter(F.col("id").isNotNull())
            .select(F.col("response_id"), F.col("seq").cast("int").alias("seq"),
                    F.col("id").alias("tweet_id"), post_struct(posts).alias("tweet_data"),
                    F.struct(F.col("source_instance").alias("source_instance"),
                             P.epoch_seconds(F.col("received_at")).alias("ingested_at"))
                    .alias("machine_data"),
                    F.col("received_at").alias("created_at"),
                    F.to_date("received_at").alias("ingest_date"),
                    bid.cast("bigint").alias("batch_id")))


def _ordered(rows: DataFrame, batch: Column) -> DataFrame:
    """Rows in the order in which partitions are written, then by ``tweet_id`` so that lookups by post prune row groups."""
    return (rows.select(*[f.name for f in schemas.CATALOGUE.fields], batch.cast("bigint").alias("batch"))
            .sortWithinPartitions(*PARTITIONS, "tweet_id"))


def write_batch(rows: DataFrame, target: str, replace_batch: bool = False) -> None:
    """Add catalogue rows to the table at ``target``.

    ``replace_batch=False`` appends. ``replace_batch=True`` overwrites only the
    ``(ingest_date, batch)`` partitions present in ``rows``: retrying a failed
    batch with the same id then leaves exactly one copy and other batches untouched.
    """
    writer = _ordered(rows, F.col("batch_id")).write.partitionBy(*PARTITIONS)
    if replace_batch:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(target)


def write_finished(rows: DataFrame, target: str) -> None:
    """Add the rows of any number of finished batches, kept together by day.

    Rows keep their ``batch_id``, but none of these batches can be replaced any more.
    """
    _ordered(rows, F.lit(None)).write.partitionBy(*PARTITIONS).mode("append").parquet(target)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue table written by :func:`write_batch` or :func:`write_finished` (declared schema)."""
    return spark.read.schema(schemas.CATALOGUE).parquet(path).select(*[f.name for f in schemas.CATALOGUE.fields])


def create_table(spark: SparkSession, path: str) -> None:
    """An empty catalogue table at ``path``, readable with all its columns."""
    write_finished(spark.createDataFrame([], schemas.CATALOGUE), path)


FLAT_COLUMNS = ["response_id", "seq", "id", "text", "author_id", "author_handle", "author_name",
                "publish_timestamp", "received_timestamp", "media", "reply_to_id", "quote_tweet_id",
                "retweet_tweet_id", "tags", "tweet_source", "views", "favorite_count", "lang"]


def flat_posts(catalogue: DataFrame) -> DataFrame:
    """Stored observations as a flat post table, repeats and null members kept."""
    cols = [F.col("response_id"), F.col("seq")]
    for f in schemas.POST_FIELDS:
        if f != "metadata":
            cols.append(F.col(f"tweet_data.{f}").alias(f))
    for f in schemas.METADATA_FIELDS:
        cols.append(F.col(f"tweet_data.metadata.{f}").alias(f))
    return catalogue.select(*cols)


def catalogue_posts(catalogue: DataFrame) -> DataFrame:
    return flat_posts(catalogue).select(*FLAT_COLUMNS)


def json_export(catalogue: DataFrame) -> DataFrame:
    """``tweet_json`` and ``machine_json`` with every key present, nulls written as null."""
    opts = {"ignoreNullFields": "false"}
    return catalogue.select("response_id", "seq", "tweet_id",
                            F.to_json("tweet_data", opts).alias("tweet_json"),
                            F.to_json("machine_data", opts).alias("machine_json"))


def write_json_lines(exported: DataFrame, target: str) -> None:
    """One JSON document per line: the row's keys with the two documents nested."""
    doc = F.to_json(F.struct(
        "response_id", "seq", "tweet_id",
        F.parse_json("tweet_json").alias("tweet_data"),
        F.parse_json("machine_json").alias("machine_data")), {"ignoreNullFields": "false"})
    exported.select(doc.alias("value")).write.mode("errorifexists").text(target)


def validate(catalogue: DataFrame) -> DataFrame:
    """Rows breaking the catalogue's rules, with the first failing reason.

    Reasons in order: ``id_mismatch``, ``null_created_at``, ``date_mismatch``,
    ``bad_source``, ``bad_tag``, ``duplicate`` (second or later copy of an identical
    row). Copies are found with one window over the row's natural key.
    """
    key = ["response_id", "seq"]
    content = [F.col(c) for c in catalogue.columns]
    w = Window.partitionBy(*key, F.xxhash64(*content)).orderBy(*[F.lit(1)])
    tags_ok = F.forall(F.coalesce(F.col("tweet_data.tags"), F.array().cast("array<string>")),
                       lambda t: F.coalesce(t.isin(*TAGS), F.lit(False)))
    reason = (F.when(~F.col("tweet_id").eqNullSafe(F.col("tweet_data.id")), F.lit("id_mismatch"))
              .when(F.col("created_at").isNull(), F.lit("null_created_at"))
              .when(~F.col("ingest_date").eqNullSafe(F.to_date("created_at")), F.lit("date_mismatch"))
              .when(~F.coalesce(F.col("tweet_data.tweet_source").isin(*SOURCES), F.lit(False)),
                    F.lit("bad_source"))
              .when(~tags_ok, F.lit("bad_tag"))
              .when(F.col("_copy") > 1, F.lit("duplicate")))
    return (catalogue.withColumn("_copy", F.row_number().over(w))
            .select("response_id", "seq", "tweet_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def retention_split(catalogue: DataFrame, as_of: Column, days: int = RETENTION_DAYS) -> Column:
    """True for rows to delete: ingested strictly more than ``days`` before ``as_of``."""
    return F.coalesce(F.col("created_at") < as_of - F.expr(f"INTERVAL {days} DAYS"), F.lit(False))


def retention_counts(catalogue: DataFrame, as_of: Column, days: int = RETENTION_DAYS) -> DataFrame:
    expired = retention_split(catalogue, as_of, days)
    return catalogue.agg(F.count_if(~expired).cast("bigint").alias("kept_rows"),
                         F.count_if(expired).cast("bigint").alias("deleted_rows"),
                         F.count(F.lit(1)).cast("bigint").alias("input_rows"))


def apply_retention(catalogue: DataFrame, target: str, as_of: Column,
                    days: int = RETENTION_DAYS) -> None:
    """Write the kept rows of ``catalogue`` to a new table version at ``target``.

    Only ``created_at`` decides. A row's day partition may differ from it, so no partition
    is skipped; row groups that hold only expired rows are, by their statistics.
    """
    write_finished(catalogue.filter(~retention_split(catalogue, as_of, days)), target)


def retained(catalogue: DataFrame, as_of: Column, days: int = RETENTION_DAYS) -> DataFrame:
    """The catalogue as of a retention run: rows not older than ``days`` before ``as_of``.

    Rows without a ``created_at`` are kept, whatever day partition they lie in.
    """
    return catalogue.filter(~retention_split(catalogue, as_of, days))


def observation_counts(catalogue: DataFrame) -> DataFrame:
    """(tweet_id, n_observations): distinct stored observations of each post, from the three key columns alone."""
    return catalogue.select("tweet_id", "response_id", "seq").distinct().groupBy("tweet_id").agg(F.count("*").alias("n_observations"))


def distinct_posts(catalogue: DataFrame) -> DataFrame:
    """One row per post: its first observation by ``(created_at, response_id, seq)``.

    ``min_by`` over a struct is a partial aggregate: a post stored millions of times
    reduces to one row per task before the shuffle. Observations are counted apart, since
    a distinct count in the same aggregation would shuffle every stored post.
    """
    catalogue = catalogue.filter(F.col("tweet_id").isNotNull())
    order = F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at"),
                     F.col("response_id"), F.col("seq"))
    fields = [F.col(f"tweet_data.{x}").alias(x) for x in ("text", "author_id", "publish_timestamp", "tweet_source", "tags")]
    return (catalogue.groupBy("tweet_id").agg(F.min_by(F.struct("response_id", "seq", *fields), order).alias("_f"))
            .select("tweet_id", "_f.*").join(observation_counts(catalogue), "tweet_id"))


def previews(catalogue: DataFrame) -> DataFrame:
    """A four-line summary per stored row (UTC times; text cut to 100 characters)."""
    d = catalogue.dropDuplicates(["response_id", "seq"])
    t = F.col("tweet_data")

    def none(c: Column) -> Column:
        return F.coalesce(c, F.lit("None"))
    ts = t["publish_timestamp"]
    time = F.when(F.coalesce(ts, F.lit(0)) == 0, F.lit("N/A")) \
        .otherwise(F.date_format(F.timestamp_seconds(ts), "yyyy-MM-dd HH:mm:ss"))
    text = F.coalesce(t["text"], F.lit(""))
    cut = F.when(F.char_length(text) > 100, F.concat(F.substring(text, 1, 100), F.lit("..."))) \
        .otherwise(text)
    preview = F.concat_ws(
        "\n",
        F.concat(F.lit("ID: "), none(t["id"]), F.lit(" | Author: @"), none(t["author_handle"]),
                 F.lit(" ("), none(t["author_name"]), F.lit(")")),
        F.concat(F.lit("Time: "), time),
        F.concat(F.lit("Text: "), cut),
        F.concat(F.lit("Reply to: "), none(t["reply_to_id"]), F.lit(" | Quote: "),
                 none(t["quote_tweet_id"]), F.lit(" | Retweet: "), none(t["retweet_tweet_id"])))
    return d.select("response_id", "seq", "tweet_id", preview.alias("preview"))


LATEST_COLUMNS = ["tweet_id", "text", "author_id", "favorite_count", "retweet_count", "views",
                  "last_seen", "first_seen", "n_observations"]


def _latest_order() -> Column:
    return F.struct(F.col("created_at").isNotNull().alias("n"), F.col("created_at"),
                    F.col("response_id"), F.col("seq"))


def latest_state(catalogue: DataFrame) -> DataFrame:
    """One row per post: its latest observation's text and counters, first and last seen.

    ``order`` (created_at with nulls first, then response_id, seq) is kept so that
    :func:`merge_latest_state` can fold later observations in.
    """
    catalogue = catalogue.filter(F.col("tweet_id").isNotNull())
    counts = [F.col(f"tweet_data.metadata.{x}").alias(x) for x in ("favorite_count", "retweet_count", "views")]
    shown = F.struct(F.col("tweet_data.text").alias("text"), F.col("tweet_data.author_id").alias("author_id"),
                     *counts, F.col("created_at").alias("last_seen"))
    latest = catalogue.groupBy("tweet_id").agg(F.max_by(shown, _latest_order()).alias("_l"), F.max(_latest_order()).alias("order"),
                                               F.min("created_at").alias("first_seen"))
    return latest.join(observation_counts(catalogue), "tweet_id").select(
        "tweet_id", "_l.*", "first_seen", "n_observations", "order")


OBSERVATION = ["tweet_id", "response_id", "seq"]


def state_update(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The state of ``rows``, counting only observations that are not among ``merged``.

    ``merged`` holds the catalogue rows already in the state table. With it, merging the
    same rows again changes nothing.
    """
    seen = merged.select(*[F.col(c).alias(f"seen_{c}") for c in OBSERVATION]).distinct()
    known = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in OBSERVATION]
    fresh = (rows.select(*OBSERVATION).distinct().join(seen, known, "left_anti")
             .groupBy("tweet_id").agg(F.count("*").alias("n_fresh")))
    state = latest_state(rows)
    return (state.join(fresh, "tweet_id", "left")
            .withColumn("n_observations", F.coalesce("n_fresh", F.lit(0).cast("long"))).select(*state.columns))


def merge_latest_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Fold a state built from new observations into an existing state table.

    An id takes the newer row by the same order used to build the state, whatever the
    order batches arrive in. Counts of observations add up, so ``update`` must count
    only new ones (:func:`state_update`).
    """
    both = state.unionByName(update)
    pick = F.max_by(F.struct(*[c for c in LATEST_COLUMNS if c not in ("tweet_id", "first_seen",
                                                                       "n_observations")]),
                    F.col("order"))
    return (both.groupBy("tweet_id")
            .agg(pick.alias("_l"), F.max("order").alias("order"),
                 F.min("first_seen").alias("first_seen"),
                 F.sum("n_observations").alias("n_observations"))
            .select("tweet_id", "_l.text", "_l.author_id", "_l.favorite_count", "_l.retweet_count",
                    "_l.views", "_l.last_seen", "first_seen", "n_observations", "order"))


# Expected-result SQL (DuckDB, over views named after the tables) -------------------

CATALOGUE_POSTS_SQL = """
SELECT response_id, seq, tweet_data.id AS id, tweet_data.text AS text,
       tweet_data.author_id AS author_id, tweet_data.author_handle AS author_handle,
       tweet_data.author_name AS author_name, tweet_data.publish_timestamp AS publish_timestamp,
       tweet_data.received_timestamp AS received_timestamp, tweet_data.media AS media,
       tweet_data.reply_to_id AS reply_to_id, tweet_data.quote_tweet_id AS quote_tweet_id,
       tweet_data.retweet_tweet_id AS retweet_tweet_id, tweet_data.tags AS tags,
       tweet_data.tweet_source AS tweet_source, tweet_data.metadata.views AS views,
       tweet_data.metadata.favorite_count AS favorite_count, tweet_data.metadata.lang AS lang
FROM catalogue
"""

CATALOGUE_VALIDATE_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY response_id, seq, tweet_id, tweet_data, machine_data,
                                            created_at, ingest_date, batch_id) AS copy
  FROM catalogue),
r AS (
  SELECT response_id, seq, tweet_id,
    CASE WHEN tweet_id IS DISTINCT FROM tweet_data.id THEN 'id_mismatch'
         WHEN created_at IS NULL THEN 'null_created_at'
         WHEN ingest_date IS DISTINCT FROM CAST(created_at AS DATE) THEN 'date_mismatch'
         WHEN NOT coalesce(tweet_data.tweet_source IN ('timeline', 'timeline_conversation',
                                                       'retweet', 'quote', 'detail'), false)
              THEN 'bad_source'
         WHEN NOT coalesce(list_bool_and(list_transform(coalesce(tweet_data.tags, []),
                  lambda t: coalesce(t IN ('article', 'retweet', 'quote', 'tweet', 'conversation_tail'),
                                false))), true) THEN 'bad_tag'
         WHEN copy > 1 THEN 'duplicate' END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CATALOGUE_RETENTION_SQL = """
SELECT count(*) FILTER (WHERE NOT coalesce(created_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
                                           - INTERVAL 30 DAY, false)) AS kept_rows,
       count(*) FILTER (WHERE coalesce(created_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
                                       - INTERVAL 30 DAY, false)) AS deleted_rows,
       count(*) AS input_rows
FROM catalogue
"""

DISTINCT_POSTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY created_at NULLS LAST, response_id,
                                                            seq) AS rn,
         count(DISTINCT (response_id, seq)) OVER (PARTITION BY tweet_id) AS n_observations
  FROM catalogue WHERE tweet_id IS NOT NULL)
SELECT tweet_id, response_id, seq, tweet_data.text AS text, tweet_data.author_id AS author_id,
       tweet_data.publish_timestamp AS publish_timestamp, tweet_data.tweet_source AS tweet_source,
       tweet_data.tags AS tags, n_observations
FROM r WHERE rn = 1
"""

POST_PREVIEWS_SQL = """
SELECT DISTINCT response_id, seq, tweet_id,
  'ID: ' || coalesce(tweet_data.id, 'None') || ' | Author: @' || coalesce(tweet_data.author_handle, 'None')
    || ' (' || coalesce(tweet_data.author_name, 'None') || ')' || chr(10)
  || 'Time: ' || CASE WHEN coalesce(tweet_data.publish_timestamp, 0) = 0 THEN 'N/A'
                 ELSE strftime(make_timestamp(tweet_data.publish_timestamp * 1000000),
                               '%Y-%m-%d %H:%M:%S') END || chr(10)
  || 'Text: ' || CASE WHEN length(coalesce(tweet_data.text, '')) > 100
                      THEN substr(tweet_data.text, 1, 100) || '...'
                      ELSE coalesce(tweet_data.text, '') END || chr(10)
  || 'Reply to: ' || coalesce(tweet_data.reply_to_id, 'None') || ' | Quote: '
  || coalesce(tweet_data.quote_tweet_id, 'None') || ' | Retweet: '
  || coalesce(tweet_data.retweet_tweet_id, 'None') AS preview
FROM catalogue
"""

POST_LATEST_STATE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY created_at DESC NULLS LAST,
                                                            response_id DESC, seq DESC) AS rn,
         min(created_at) OVER (PARTITION BY tweet_id) AS first_seen,
         count(DISTINCT (response_id, seq)) OVER (PARTITION BY tweet_id) AS n_observations
  FROM catalogue WHERE tweet_id IS NOT NULL)
SELECT tweet_id, tweet_data.text AS text, tweet_data.author_id AS author_id,
       tweet_data.metadata.favorite_count AS favorite_count,
       tweet_data.metadata.retweet_count AS retweet_count, tweet_data.metadata.views AS views,
       created_at AS last_seen, first_seen, n_observations
FROM r WHERE rn = 1
"""
