"""Reports over the captured responses themselves: collector health and latency.

Collectors are few and skewed (one can capture a third of all responses), so the
run-based reports (sessions, failure episodes) never order all of an instance's
captures in one task: captures are first grouped into runs within hourly buckets
of (instance, hour), and only those run summaries are stitched per instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions import posts as P

SESSION_GAP_MINUTES = 10
BUCKET = "hour"


def outcome(status: Column) -> Column:
    """``rate_limited`` (429), ``unavailable`` (503), ``error`` (other ≥ 400) or ``ok``."""
    return (F.when(status == 429, F.lit("rate_limited"))
            .when(status == 503, F.lit("unavailable"))
            .when(status >= 400, F.lit("error"))
            .otherwise(F.lit("ok")))


def response_metrics(responses: DataFrame) -> DataFrame:
    """Per response with a status: duration to 3 decimals, size in bytes and kB, outcome."""
    size = F.octet_length("body").cast("bigint")
    out = (responses.filter(F.col("status_code").isNotNull())
           .select("response_id", "source_instance", "kind", "status_code",
                   F.round("duration_s", 3).alias("duration_s"), size.alias("size_bytes"),
                   F.round(size / F.lit(1024.0), 1).alias("size_kb"),
                   outcome(F.col("status_code")).alias("outcome")))
    return out.dropDuplicates(["response_id"])


def _captures(responses: DataFrame) -> DataFrame:
    """Distinct captures with an instance and a time (narrow columns only)."""
    return (responses.filter(F.col("source_instance").isNotNull() & F.col("received_at").isNotNull())
            .select("response_id", "source_instance", "received_at", "status_code")
            .dropDuplicates(["response_id"]))


def instance_sessions(responses: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of each instance's captures with no gap longer than ``gap_minutes``.

    Exactly ``gap_minutes`` continues a session. Sessions are found within
    (instance, hour) buckets and then stitched across bucket boundaries from the
    bucket summaries.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    c = _captures(responses).withColumn("_b", F.date_trunc(BUCKET, "received_at"))
    w = Window.partitionBy("source_instance", "_b").orderBy("received_at", "response_id")
    prev = F.lag("received_at").over(w)
    c = c.withColumn("_new", F.when(prev.isNull() | (F.col("received_at") - gap > prev), 1).otherwise(0))
    c = c.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = c.groupBy("source_instance", "_b", "_local").agg(
        F.min("received_at").alias("s"), F.max("received_at").alias("e"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("status_code") >= 400, F.lit(False))).alias("err"))
    w2 = Window.partitionBy("source_instance").orderBy("s")
    prev_end = F.lag("e").over(w2)
    local = local.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") - gap > prev_end), 1).otherwise(0))
    local = local.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (local.groupBy("source_instance", "_sid")
            .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                 F.sum("n").cast("bigint").alias("n_responses"),
                 F.sum("err").cast("bigint").alias("n_errors"))
            .drop("_sid"))


def rate_limit_episodes(responses: DataFrame) -> DataFrame:
    """Maximal runs of consecutive 429/503 captures per instance, ordered by (time, id)."""
    c = _captures(responses).withColumn("_b", F.date_trunc(BUCKET, "received_at"))
    failed = F.coalesce(F.col("status_code").isin(429, 503), F.lit(False))
    c = c.withColumn("_f", failed)
    w = Window.partitionBy("source_instance", "_b").orderBy("received_at", "response_id")
    c = c.withColumn("_run", F.row_number().over(w)
                     - F.row_number().over(Window.partitionBy("source_instance", "_b", "_f")
                                           .orderBy("received_at", "response_id")))
    runs = c.groupBy("source_instance", "_b", "_f", "_run").agg(
        F.min(F.struct("received_at", "response_id")).alias("s"),
        F.max(F.struct("received_at", "response_id")).alias("e"),
        F.count_if(F.col("status_code") == 429).alias("n429"),
        F.count_if(F.col("status_code") == 503).alias("n503"))
    w2 = Window.partitionBy("source_instance").orderBy("s")
    prev_f = F.lag("_f").over(w2)
    runs = runs.withColumn("_new", F.when(prev_f.isNull() | (prev_f != F.col("_f")), 1).otherwise(0))
    runs = runs.withColumn("_eid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.filter(F.col("_f"))
            .groupBy("source_instance", "_eid")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"),
                 F.sum("n429").cast("bigint").alias("n_429"), F.sum("n503").cast("bigint").alias("n_503"))
            .select("source_instance", F.col("s.received_at").alias("episode_start"),
                    F.col("e.received_at").alias("episode_end"), "n_429", "n_503"))


def response_duration_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of request duration per instance and outcome.

    ``percentile_approx`` keeps mergeable sketches, so the aggregation is partial on
    the map side; ``accuracy`` 10000 bounds the rank error at 0.01% of the group.
    """
    r = (responses.filter(F.col("duration_s").isNotNull())
         .select("response_id", "source_instance", "status_code", "duration_s")
         .dropDuplicates(["response_id"]))
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (r.groupBy("source_instance", outcome(F.col("status_code")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("source_instance", "outcome", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def first_seen_latency(posts: DataFrame) -> DataFrame:
    """Per post: first capture time and instance, delay after publication, pages holding it.

    ``posts`` are numbered timeline post rows with ``received_at``.
    """
    p = posts.filter((F.col("publish_timestamp") > 0) & F.col("id").isNotNull())
    # Pages without a capture time never count as the first sighting.
    first = F.min(F.when(F.col("received_at").isNotNull(),
                         F.struct("received_at", "response_id", "source_instance", "publish_timestamp")))
    out = p.groupBy("id").agg(first.alias("_f"), F.count_distinct("response_id").alias("n_pages"))
    return out.select("id", F.col("_f.received_at").alias("first_seen"),
                      F.col("_f.source_instance").alias("first_instance"),
                      (P.epoch_seconds(F.col("_f.received_at")) - F.col("_f.publish_timestamp"))
                      .alias("delay_s"), "n_pages")


def detection_delay_by_instance(posts: DataFrame) -> DataFrame:
    """Per instance: how long after publication it first captured its posts, and how
    often it was the first instance to do so (ties count for all tied)."""
    p = posts.filter((F.col("publish_timestamp") > 0) & F.col("id").isNotNull()
                     & F.col("source_instance").isNotNull() & F.col("received_at").isNotNull()
                     & F.col("tweet_source").isin("timeline", "timeline_conversation"))
    per = p.groupBy("source_instance", "id").agg(
        F.min("received_at").alias("first"), F.max("publish_timestamp").alias("pub"))
    per = per.withColumn("delay", P.epoch_seconds(F.col("first")) - F.col("pub"))
    per = per.withColumn("_earliest", F.min("first").over(Window.partitionBy("id")))
    return (per.groupBy("source_instance")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("delay").alias("mean_delay_s"),
                 F.max("delay").alias("max_delay_s"),
                 (F.count_if(F.col("first") == F.col("_earliest")) / F.count(F.lit(1)))
                 .alias("first_share")))


# Expected-result SQL (DuckDB, over views named after the tables) -------------------

RESPONSE_METRICS_SQL = """
SELECT DISTINCT response_id, source_instance, kind, status_code, round(duration_s, 3) AS duration_s,
       CAST(strlen(body) AS BIGINT) AS size_bytes, round(strlen(body) / CAST(1024 AS DOUBLE), 1) AS size_kb,
       CASE WHEN status_code = 429 THEN 'rate_limited' WHEN status_code = 503 THEN 'unavailable'
            WHEN status_code >= 400 THEN 'error' ELSE 'ok' END AS outcome
FROM responses WHERE status_code IS NOT NULL
"""

INSTANCE_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT response_id, source_instance, received_at, status_code FROM responses
           WHERE source_instance IS NOT NULL AND received_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                       OR received_at - lag(received_at) OVER w > INTERVAL 10 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM c WINDOW w AS (PARTITION BY source_instance ORDER BY received_at, response_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY source_instance ORDER BY received_at, response_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT source_instance, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS n_responses, count(*) FILTER (WHERE status_code >= 400) AS n_errors
FROM s GROUP BY source_instance, sid
"""

RATE_LIMIT_EPISODES_SQL = """
WITH c AS (SELECT DISTINCT response_id, source_instance, received_at, status_code FROM responses
           WHERE source_instance IS NOT NULL AND received_at IS NOT NULL),
f AS (SELECT *, coalesce(status_code IN (429, 503), false) AS failed,
             row_number() OVER (PARTITION BY source_instance ORDER BY received_at, response_id)
             - row_number() OVER (PARTITION BY source_instance, coalesce(status_code IN (429, 503), false)
                                  ORDER BY received_at, response_id) AS grp
      FROM c)
SELECT source_instance, min(received_at) AS episode_start, max(received_at) AS episode_end,
       count(*) FILTER (WHERE status_code = 429) AS n_429,
       count(*) FILTER (WHERE status_code = 503) AS n_503
FROM f WHERE failed GROUP BY source_instance, grp
"""


def capture_gaps(sessions: DataFrame) -> DataFrame:
    """Downtime of each collector: the gap between one session's end and the next start.

    Works on the session table, which holds a few rows per instance and hour at most,
    so the per-instance window is small whatever the capture volume.
    """
    w = Window.partitionBy("source_instance").orderBy("session_start")
    nxt = F.lead("session_start").over(w)
    return (sessions.withColumn("gap_end", nxt)
            .filter(F.col("gap_end").isNotNull())
            .select("source_instance", F.col("session_end").alias("gap_start"), "gap_end",
                    ((F.unix_micros("gap_end") - F.unix_micros("session_end"))
                     / F.lit(1_000_000.0)).alias("gap_s")))


CAPTURE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT response_id, source_instance, received_at FROM responses
           WHERE source_instance IS NOT NULL AND received_at IS NOT NULL),
g AS (SELECT source_instance, lag(received_at) OVER w AS prev, received_at FROM c
      WINDOW w AS (PARTITION BY source_instance ORDER BY received_at, response_id))
SELECT source_instance, prev AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(prev)) / CAST(1000000 AS DOUBLE) AS gap_s
FROM g WHERE prev IS NOT NULL AND received_at - prev > INTERVAL 10 MINUTE
"""


def failure_gap_overlap(gaps: DataFrame, episodes: DataFrame) -> DataFrame:
    """Each capture gap with the failure episode that last ended at or before it began.

    An as-of join per instance: an episode precedes a gap when ``episode_end <=
    gap_start``; the latest such episode is attached (ties on the end broken by the
    later start). ``ends_in_failure`` marks gaps whose last capture before the
    silence was itself a failed one, the signature of a collector that stopped after
    being rate limited. Gaps with no earlier episode keep null episode columns.

    Gaps and episodes are merged into one event list and scanned with a window per
    (instance, day), so a busy instance is spread over its days; a gap whose day has
    no earlier episode takes the last episode of the nearest earlier day from a
    one-row-per-(instance, day) summary.
    """
    day = "day"
    ep = F.struct("episode_end", "episode_start", "n_429", "n_503")
    ev_cols = ["source_instance", "_d", "_t", "_k", "_ep", "gap_start", "gap_end", "gap_s"]
    ep_events = episodes.select(
        "source_instance", F.date_trunc(day, "episode_end").alias("_d"),
        F.col("episode_end").alias("_t"), F.lit(0).alias("_k"), ep.alias("_ep"),
        F.lit(None).cast("timestamp").alias("gap_start"), F.lit(None).cast("timestamp").alias("gap_end"),
        F.lit(None).cast("double").alias("gap_s"))
    gap_events = gaps.select(
        "source_instance", F.date_trunc(day, "gap_start").alias("_d"),
        F.col("gap_start").alias("_t"), F.lit(1).alias("_k"),
        F.lit(None).cast(ep_events.schema["_ep"].dataType).alias("_ep"),
        "gap_start", "gap_end", "gap_s")
    # Read twice below (in-day scan and day summary): computed once and checkpointed.
    # It holds one row per gap or episode, far fewer than the captures behind them.
    from threadloom.session import checkpoint_root
    checkpoint_root(gaps.sparkSession)
    events = ep_events.select(ev_cols).unionByName(gap_events.select(ev_cols)).checkpoint()
    w = (Window.partitionBy("source_instance", "_d").orderBy("_t", "_k", "_ep.episode_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (events.withColumn("_in_day", F.last("_ep", ignorenulls=True).over(w))
             .filter(F.col("_k") == 1))
    days = (events.groupBy("source_instance", "_d")
            .agg(F.max_by("_ep", F.when(F.col("_ep").isNotNull(),
                                        F.struct("_ep.episode_end", "_ep.episode_start")))
                 .alias("_day_ep")))
    wd = (Window.partitionBy("source_instance").orderBy("_d")
          .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("source_instance", "_d", F.last("_day_ep", ignorenulls=True).over(wd).alias("_before"))
    joined = local.join(days, ["source_instance", "_d"], "left")
    e = F.coalesce("_in_day", "_before")
    return joined.select(
        "source_instance", "gap_start", "gap_end", "gap_s",
        e.episode_start.alias("episode_start"), e.episode_end.alias("episode_end"),
        e.n_429.alias("n_429"), e.n_503.alias("n_503"),
        ((F.unix_micros("gap_start") - F.unix_micros(e.episode_end)) / F.lit(1_000_000.0)).alias("lead_s"),
        F.coalesce(e.episode_end == F.col("gap_start"), F.lit(False)).alias("ends_in_failure"))


FAILURE_GAP_OVERLAP_SQL = f"""
WITH g AS ({CAPTURE_GAPS_SQL}),
e AS ({RATE_LIMIT_EPISODES_SQL}),
m AS (SELECT g.*, e.episode_start, e.episode_end, e.n_429, e.n_503,
             row_number() OVER (PARTITION BY g.source_instance, g.gap_start, g.gap_end
                                ORDER BY e.episode_end DESC NULLS LAST,
                                         e.episode_start DESC NULLS LAST) AS rn
      FROM g LEFT JOIN e ON e.source_instance = g.source_instance AND e.episode_end <= g.gap_start)
SELECT source_instance, gap_start, gap_end, gap_s, episode_start, episode_end, n_429, n_503,
       (epoch_us(gap_start) - epoch_us(episode_end)) / CAST(1000000 AS DOUBLE) AS lead_s,
       coalesce(episode_end = gap_start, false) AS ends_in_failure
FROM m WHERE rn = 1
"""
