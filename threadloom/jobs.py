"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``responses``, ``catalogue``, ``pending`` and ``instances`` as
Parquet (``<name>.parquet``). Jobs that write (work lists, catalogue versions,
exports, state tables) write under a fresh folder inside the session's
checkpoint root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.session import checkpoint_root, run_folder, stored
from threadloom.sources.saved_documents import broken_documents, import_saved_documents
from threadloom.sources.tables import load_responses, read_table, read_responses as _read_responses, spread
from threadloom.operators import activity as A
from threadloom.operators import analytics as AN
from threadloom.operators import catalogue as C
from threadloom.operators import coordination as CO
from threadloom.operators import coverage as CV
from threadloom.operators import detail as DT
from threadloom.operators import enrich as E
from threadloom.operators import entry as EN
from threadloom.operators import fields as FL
from threadloom.operators import forecast as FC
from threadloom.operators import format_drift as FD
from threadloom.operators import hashtags as HT
from threadloom.operators import influence as IN
from threadloom.operators import page_summary as PS
from threadloom.operators import rejects as RJ
from threadloom.operators import release as RL
from threadloom.operators import reply_context as RC
from threadloom.operators import seen_posts as SP
from threadloom.operators import timeline as TL
from threadloom.operators import withdrawal as W
from threadloom.plans import day_table as D

RETENTION_AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
FORECAST_FROM = dt.datetime(2026, 3, 2)
RELEASE_SECRET = "spark.threadloom.releaseSecret"
UPKEEP_RUNS = (dt.datetime(2026, 3, 7, 12), dt.datetime(2026, 3, 8, 12))


def _utc(spark: SparkSession) -> SparkSession:
    """Dates, capture hours and preview times are defined in UTC; jobs compute in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_responses(_utc(spark), data_dir)


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(_utc(spark), data_dir, "catalogue")


# Reading --------------------------------------------------------------------

def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured responses, one per response_id, with ``is_json`` and ``body_bytes``.

    Bodies that do not parse are also written to a quarantine table (with a reason)
    under the checkpoint root.
    """
    loaded = _read_responses(_utc(spark), data_dir)
    bad = loaded.filter(~F.col("is_json")).select(
        "response_id", "kind", "source_instance", "received_at", "body_bytes",
        F.lit("invalid_json").alias("reason"))
    bad.write.mode("errorifexists").parquet(run_folder(spark, "responses-quarantine"))
    return loaded


def response_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.response_metrics(_responses(spark, data_dir))


def payload_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.payload_format_drift(spread(_read_responses(_utc(spark), data_dir)))


# Timeline pages ---------------------------------------------------------------

def timeline_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_posts(_responses(spark, data_dir))


def timeline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_entries(_responses(spark, data_dir))


def timeline_entry_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_entry_kinds(_responses(spark, data_dir))


def timeline_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_roots(_responses(spark, data_dir))


def conversation_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.conversation_tails(_responses(spark, data_dir))


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return PS.page_cursors(_responses(spark, data_dir))


def timeline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_stats(_responses(spark, data_dir))


def _detail_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialised(DT.detail_post_rows(_responses(spark, data_dir)))


def entry_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.entry_posts(_responses(spark, data_dir))


SAVED_POST_COLUMNS = [x for x in EN.ENTRY_POST_COLUMNS if x != "received_timestamp"]


def saved_document_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the JSON documents saved in ``folder``: whole timeline pages and single entries.

    Files that aren't JSON, and documents of another kind, are listed with their paths in a
    table of their own under the checkpoint root; they don't stop the job.
    """
    root = run_folder(_utc(spark), "saved-documents")
    imported = import_saved_documents(spark, folder, f"{root}/responses")
    broken_documents(imported).write.mode("errorifexists").parquet(f"{root}/broken")
    return (TL.timeline_posts(imported).select(*SAVED_POST_COLUMNS)
            .unionByName(EN.entry_posts(imported).select(*SAVED_POST_COLUMNS)))


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return RJ.parse_rejects(_responses(spark, data_dir))


# Nodes and fields ---------------------------------------------------------------

def live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.live_results(_responses(spark, data_dir))


def expand_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.expand_embedded(_responses(spark, data_dir))


def repost_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.repost_text(_responses(spark, data_dir))


def post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.post_authors(_responses(spark, data_dir))


def post_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.post_timestamps(_responses(spark, data_dir))


def post_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.post_media(_responses(spark, data_dir))


def post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.post_text(_responses(spark, data_dir))


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.post_engagement(_responses(spark, data_dir))


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.post_tags(_responses(spark, data_dir))


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.normalize_posts(_responses(spark, data_dir))


# Detail responses ---------------------------------------------------------------

def detail_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.detail_posts(_responses(spark, data_dir))


def detail_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.detail_entries(_responses(spark, data_dir))


def detail_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.detail_roots(_responses(spark, data_dir))


def focal_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.focal_thread(_responses(spark, data_dir))


def detail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.detail_stats(_responses(spark, data_dir))


def thread_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.thread_replies(_detail_post_rows(spark, data_dir))


def thread_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.thread_depths(DT.thread_replies(_detail_post_rows(spark, data_dir)))


# Enrichment planning --------------------------------------------------------------

def _materialised(df: DataFrame) -> DataFrame:
    """Compute once and cut the lineage: a reliable checkpoint in the shared folder.

    Planning jobs read the parsed post list several times (self joins, unions);
    without this each read would parse the responses again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


PLANNING_COLUMNS = ["response_id", "received_at", "id", "reply_to_id", "tags"]


def _timeline_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.timeline_post_rows(_responses(spark, data_dir))


def _planning_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What planning needs of the posts; texts and other fields are neither shuffled nor written."""
    return _materialised(_timeline_post_rows(spark, data_dir).select(*PLANNING_COLUMNS))


def _candidates_with_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _planning_posts(spark, data_dir)
    pages = posts.select("response_id", "received_at").dropDuplicates(["response_id"])
    return _materialised(E.with_as_of(E.detail_candidates(posts), pages))


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.missing_parents(_planning_posts(spark, data_dir))


def detail_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detail_candidates(_planning_posts(spark, data_dir))


def candidate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _planning_posts(spark, data_dir)
    return E.candidate_stats(posts, E.detail_candidates(posts))


def recent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.recent_details(_candidates_with_as_of(spark, data_dir), _catalogue(spark, data_dir))


def pending_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work list, written as a table and read back."""
    work = E.pending_details(_candidates_with_as_of(spark, data_dir), _catalogue(spark, data_dir))
    target = run_folder(spark, "pending")
    work.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def detail_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detail_run_stats(_candidates_with_as_of(spark, data_dir), _catalogue(spark, data_dir))


def resolve_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the work list with captured detail responses.

    Returns the resolved threads; also writes them as one new catalogue batch (its
    own ``(ingest_date, batch_id)`` partitions, ready to add to the catalogue) and
    writes the work list of still-unmatched posts.
    """
    responses = _responses(spark, data_dir)
    pending = read_table(spark, data_dir, "pending").dropDuplicates()
    matched = stored(E.match_details(pending, responses), "matched-details")
    threads = _materialised(DT.detail_post_rows(E.matched_responses(matched, responses)))
    resolved = E.resolve_details(matched, threads)
    root = run_folder(spark, "resolve")
    C.write_batch(C.encode(threads, _next_batch_id(_catalogue(spark, data_dir))), f"{root}/catalogue-batch")
    (pending.join(resolved.select("tweet_id").distinct(), "tweet_id", "left_anti")
     .write.mode("errorifexists").parquet(f"{root}/pending"))
    return resolved


def pending_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the carried-over work list with new candidates; written and read back."""
    responses = _responses(spark, data_dir)
    old = read_table(spark, data_dir, "pending")
    new = E.pending_details(_candidates_with_as_of(spark, data_dir), _catalogue(spark, data_dir))
    resolved = E.match_details(old, responses)
    merged = E.pending_merge(old, new, resolved)
    target = run_folder(spark, "pending-merged")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def instance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instance's cursor, written as a state table keyed by instance and read back."""
    cursors = E.instance_cursors(PS.page_cursors(_responses(spark, data_dir)))
    target = run_folder(spark, "cursors")
    cursors.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# Catalogue -------------------------------------------------------------------------

def _encoded(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    return C.encode(_timeline_post_rows(spark, data_dir), batch_id)


def catalogue_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.encode(TL.timeline_post_rows(_responses(spark, data_dir)), 1)
    return rows.select("response_id", "seq", "tweet_id", F.col("tweet_data.text").alias("text"),
                       F.col("tweet_data.tweet_source").alias("tweet_source"),
                       F.col("machine_data.source_instance").alias("source_instance"),
                       F.col("machine_data.ingested_at").alias("ingested_at"),
                       "created_at", "ingest_date")


def catalogue_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the catalogue into a partitioned table, append one batch, summarise per day."""
    existing = _catalogue(spark, data_dir)
    target = run_folder(spark, "catalogue")
    C.write_finished(existing, target)
    # Counted now: a lazy count would run after the append and see the new rows as old ones.
    before = C.read(spark, target).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    C.write_batch(_encoded(spark, data_dir, batch_id=1), target)
    after = C.read(spark, target).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_after"))
    j = after.join(before, after["ingest_date"].eqNullSafe(before["ingest_date"]), "left")
    return j.select(after["ingest_date"],
                    F.coalesce(before["n"], F.lit(0)).cast("bigint").alias("rows_before"),
                    (F.col("n_after") - F.coalesce(before["n"], F.lit(0))).cast("bigint").alias("rows_added"),
                    F.col("n_after").cast("bigint").alias("rows_after"))


def catalogue_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.catalogue_posts(_catalogue(spark, data_dir))


def catalogue_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    exported = C.json_export(_catalogue(spark, data_dir))
    C.write_json_lines(exported, run_folder(spark, "catalogue-json"))
    return exported


def catalogue_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows with their reason, written to a quarantine table and read back."""
    bad = C.validate(_catalogue(spark, data_dir))
    target = run_folder(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def catalogue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the catalogue without rows older than 30 days; report the counts."""
    as_of = F.lit(RETENTION_AS_OF).cast("timestamp")
    cat = _catalogue(spark, data_dir)
    target = run_folder(spark, "catalogue-retained")
    C.apply_retention(cat, target, as_of)
    kept = C.read(spark, target).agg(F.count(F.lit(1)).alias("kept_rows"))
    total = cat.agg(F.count(F.lit(1)).alias("input_rows"))
    return (kept.withColumn("_k", F.lit(1))
            .join(total.withColumn("_k", F.lit(1)), "_k")
            .select(F.col("kept_rows").cast("bigint"),
                    (F.col("input_rows") - F.col("kept_rows")).cast("bigint").alias("deleted_rows"),
                    F.col("input_rows").cast("bigint")))


def catalogue_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two upkeep runs, a day apart, over a copy of the catalogue as its writers left it: a file per day and instance."""
    root = run_folder(_utc(spark), "catalogue-upkeep")
    D.create(_catalogue(spark, data_dir), root, F.col("machine_data.source_instance"))
    reports = [D.upkeep(spark, root, as_of).select(F.lit(run).alias("run"), "*") for run, as_of in enumerate(UPKEEP_RUNS, 1)]
    return reports[0].unionByName(reports[1])


def withdrawn_post_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove withdrawn posts and their reposts from a copy of the catalogue; returns the removed rows.

    Only days that hold such a row are rewritten.
    """
    root = run_folder(_utc(spark), "catalogue-purged")
    D.create(_catalogue(spark, data_dir), root)
    gone = W.with_reposts(W.withdrawn_posts(W.shown_posts(_responses(spark, data_dir))), D.read(spark, root))
    return D.remove_posts(spark, root, gone)


def regional_withholding(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.regional_withholding(W.shown_posts(_responses(spark, data_dir)), read_table(spark, data_dir, "instances"))


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_posts(_catalogue(spark, data_dir))


def post_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.previews(_catalogue(spark, data_dir))


def post_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table from all catalogue batches but the last, then merge that one in."""
    rows = _catalogue(spark, data_dir)
    last = F.coalesce(F.col("batch_id") == F.lit(rows.agg(F.max("batch_id")).first()[0]), F.lit(False))
    earlier, later = rows.filter(~last), rows.filter(last)
    before, after = run_folder(spark, "latest-state"), run_folder(spark, "latest-state")
    C.latest_state(earlier).write.mode("errorifexists").parquet(before)
    merged = C.merge_latest_state(spark.read.parquet(before), C.state_update(later, earlier))
    merged.write.mode("errorifexists").parquet(after)
    return spark.read.parquet(after).select(*C.LATEST_COLUMNS)


# Catalogue analytics --------------------------------------------------------------

def post_engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.post_engagement_history(_catalogue(spark, data_dir))


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.author_stats(_catalogue(spark, data_dir))


def instance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.instance_overlap(_catalogue(spark, data_dir), read_table(spark, data_dir, "instances"))


def catalogue_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.catalogue_daily_counts(_catalogue(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.language_counts(_catalogue(spark, data_dir))


def media_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.media_inventory(_catalogue(spark, data_dir))


def post_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.post_edges(_catalogue(spark, data_dir))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.reply_thread_roots(_catalogue(spark, data_dir))


def reply_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.reply_context(_catalogue(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.author_influence(_catalogue(spark, data_dir))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.coordinated_accounts(_catalogue(spark, data_dir))


def research_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts under pseudonyms, keyed by the session setting RELEASE_SECRET.

    Without the setting a secret is made for this run only, and its pseudonyms match those of no other.
    """
    secret = spark.conf.get(RELEASE_SECRET, None) or secrets.token_hex(32)
    return RL.research_release(_catalogue(spark, data_dir), secret)


def instance_coverage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.instance_coverage_order(_catalogue(spark, data_dir), read_table(spark, data_dir, "instances"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return HT.trending_hashtags(_catalogue(spark, data_dir))


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for posts published from FORECAST_FROM on, learned from what was stored before."""
    return FC.engagement_forecast(_catalogue(spark, data_dir), FORECAST_FROM)


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.thread_sizes(AN.reply_thread_roots(_catalogue(spark, data_dir)))


def author_reply_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.author_reply_links(_catalogue(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.top_posts_daily(_catalogue(spark, data_dir))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.duplicate_observations(_catalogue(spark, data_dir))


def article_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.article_full_text(_catalogue(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.approx_daily_reach(_catalogue(spark, data_dir))


# Collector activity ----------------------------------------------------------------

def instance_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.instance_sessions(_responses(spark, data_dir))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.capture_gaps(A.instance_sessions(_responses(spark, data_dir)))


def rate_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rate_limit_episodes(_responses(spark, data_dir))


def failure_gap_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _responses(spark, data_dir)
    return A.failure_gap_overlap(A.capture_gaps(A.instance_sessions(responses)),
                                 A.rate_limit_episodes(responses))


def seen_post_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _responses(spark, data_dir)
    return SP.seen_post_savings(responses, TL.timeline_posts(responses))


def response_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.response_duration_quantiles(_responses(spark, data_dir))


def first_seen_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_seen_latency(_timeline_post_rows(spark, data_dir))


def detection_delay_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.detection_delay_by_instance(_timeline_post_rows(spark, data_dir))


# Pipelines -----------------------------------------------------------------------

def _next_batch_id(catalogue) -> int:
    top = catalogue.agg(F.max("batch_id").alias("m")).collect()[0]["m"]
    return int(top or 0) + 1


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ingest cycle over all captured responses, into a copy of the catalogue.

    The copy is seeded with the stored catalogue and the carried-over work list;
    returns per-step row counts.
    """
    from threadloom.plans import ingest as I
    existing = _catalogue(spark, data_dir)
    root = run_folder(spark, "ingest")
    targets = I.Targets(f"{root}/catalogue", f"{root}/pending", f"{root}/cursors")
    I.seed_catalogue(spark, existing, targets.catalogue)
    I.write_snapshot(read_table(spark, data_dir, "pending").dropDuplicates(), targets.pending, 0)
    batch_id = _next_batch_id(existing)
    return I.ingest_batch(spark, _responses(spark, data_dir), targets, batch_id)


def batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all timeline posts as one batch to a catalogue copy, then write it again."""
    from threadloom.plans import ingest as I
    existing = _catalogue(spark, data_dir)
    root = run_folder(spark, "replay")
    I.seed_catalogue(spark, existing, f"{root}/catalogue")
    batch_id = _next_batch_id(existing)
    return I.replay_batch(spark, _materialised(_timeline_post_rows(spark, data_dir)), f"{root}/catalogue", batch_id,
                          f"{root}/first-run")
