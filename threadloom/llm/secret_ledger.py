"""Secret scanning over every version of every file, reading each distinct content once.

A version's content is addressed by its SHA-256. The ledger lists which contents were
scanned under which version of which rule, and what was found. A scan reads only contents
with a rule version that the ledger lacks; findings are joined back to all paths that
hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.tables import load, saved

LEDGER = "blob string, rule string, version int, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when their ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def matches(text: Column, rule: Rule) -> Column:
    """Array of (rule, n, gap, length, kept): the text before each match since the last one, and the match."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    found = F.transform(F.arrays_zip(whole.alias("whole"), judged.alias("judged"), gaps.alias("gap")), lambda x, n: F.struct(
        F.lit(rule.name).alias("rule"), n.alias("n"), F.length(x["gap"]).alias("gap"),
        F.length(x["whole"]).alias("length"), (F.length(x["judged"]) >= rule.least).alias("kept")))
    return F.when(text.rlike(rule.pattern), F.slice(found, 1, F.size(whole)))


def scan(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the contents in ``versions`` (columns blob, text) that need a scan.

    Positions are code points, end exclusive. Contents without a secret get rows with no
    spans, so that they are not read again.
    """
    current = F.lit(False)
    for rule in rules:
        current = current | ((F.col("rule") == rule.name) & (F.col("version") == rule.version))
    done = ledger.where(current).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    unseen = (versions.join(done, "blob", "left")
              .withColumn("todo", F.array_except(F.array(*[F.lit(x.name) for x in rules]),
                                                 F.coalesce("done", F.array().cast("array<string>"))))
              .where(F.size("todo") > 0)
              .groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo")))
    none = F.array().cast("array<struct<rule: string, n: int, gap: int, length: int, kept: boolean>>")
    found = [F.when(F.array_contains("todo", x.name), F.coalesce(matches(F.col("text"), x), none)).otherwise(none)
             for x in rules]
    scanned = saved(unseen.select("blob", "todo", F.concat(*found).alias("found")), "scanned-blobs")
    order = Window.partitionBy("blob", "rule").orderBy("n")
    hits = (scanned.select("blob", F.inline("found"))
            .withColumn("end", F.sum(F.col("gap").cast("long") + F.col("length")).over(order))
            .where("kept").groupBy("blob", "rule")
            .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("length")).alias("start"), "end"))).alias("spans")))
    version = reduce(lambda rest, x: F.when(F.col("rule") == x.name, x.version).otherwise(rest), rules, F.lit(0))
    return (scanned.select("blob", F.explode("todo").alias("rule")).join(hits, ["blob", "rule"], "left")
            .select("blob", "rule", version.cast("int").alias("version"),
                    F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans")))


def blob_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """blob and its spans under the current rules, by start and then in the rules' order."""
    rank = reduce(lambda rest, x: F.when((F.col("rule") == x[1].name) & (F.col("version") == x[1].version), x[0])
                  .otherwise(rest), enumerate(rules), F.lit(None).cast("int"))
    return (ledger.select("blob", "rule", rank.alias("rank"), F.inline("spans")).where(F.col("rank").isNotNull())
            .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "rule"))).alias("found")))


def content(text: Column) -> Column:
    """The address of a content; a null text is an empty one."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found by scanning each distinct text once."""
    documents = load(spark, data_dir, "documents")
    versions = documents.select(content(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    ledger = saved(scan(versions, spark.createDataFrame([], LEDGER)), "secret-ledger")
    count = lambda rule: F.size(F.filter("found", lambda x: x["rule"] == rule.name)).cast("long")
    listed = F.array_join(F.transform("found", lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    digests = blob_findings(ledger).select(
        "blob", *[count(x).alias(f"n_{x.name}") for x in RULES], listed.alias("spans"))
    spans = F.coalesce("spans", F.lit(""))
    return (documents.select("doc_id", content(F.col("text")).alias("blob")).join(digests, "blob", "left")
            .select("doc_id", *[F.coalesce(f"n_{x.name}", F.lit(0).cast("long")).alias(f"n_{x.name}") for x in RULES],
                    F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans")))
