"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet, so a failed stage can be
run again by itself and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.decontamination import contained_items
from threadloom.llm.language_id import language_of, learned_languages
from threadloom.llm.packing import VOCABULARY, pack
from threadloom.llm.secret_ledger import LEDGER, blob_findings, content, scan
from threadloom.llm.similarity_join import similar_documents
from threadloom.llm.tables import load, saved
from threadloom.llm.tokenizing import vocabulary
from threadloom.session import run_folder

MASK = "[secret]"


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {x.lower() for x in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter. ``lang`` becomes
    the language that the text is closest to, whatever its label: labels are only learned from."""
    languages = learned_languages(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not languages:  # nothing labelled to learn from
        return lettered
    return lettered.withColumn("lang", language_of(F.col("text"), languages)["lang"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are alike on five-word shingles (0.8 or more), keep the one with the smallest doc_id.

    Repeated rows count as copies. Texts without words are alike with nothing and stay.
    """
    digest = free_name(docs, "digest")
    keyed = docs.withColumn(digest, F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    rows = saved(similar_documents(keyed.select("doc_id", F.col(digest).alias("digest"), "text"), keys=("doc_id", "digest")), "similar-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    kept = (rows.where("group is not null").groupBy("group").agg(first).select("first.doc_id", "first.digest")
            .unionByName(rows.where("group is null").select("doc_id", "digest")).toDF("kept_id", "kept_digest").distinct())
    return (keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[digest] == kept["kept_digest"]), "left_semi")
            .dropDuplicates(["doc_id", digest]).drop(digest))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    digest = free_name(docs, "digest")
    keyed = docs.withColumn(digest, F.md5(F.col("text").cast("binary")))
    leaks = contained_items(keyed.select(F.col(digest).alias("digest"), "text"), load(spark, data_dir, "benchmark"), "digest")
    leaked = saved(leaks.select(F.col("digest").alias("leaked")).distinct(), "contaminated")
    return keyed.join(leaked, keyed[digest] == leaked["leaked"], "left_anti").drop(digest)


def masked(text: Column, found: Column) -> Column:
    """``text`` with MASK in place of each span; overlapping spans get one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    between = lambda s, x: F.substr(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
    return F.aggregate(
        found, start,
        lambda s, x: F.when(x["start"] >= s["at"], F.struct(F.concat(s["out"], between(s, x), F.lit(MASK)).alias("out"), x["end"].alias("at")))
        .otherwise(F.struct(s["out"].alias("out"), F.greatest(s["at"], x["end"]).alias("at"))),
        lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int"))))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask. All documents stay."""
    blob, found = free_name(docs, "blob"), free_name(docs, "found")
    ledger = saved(scan(docs.select(content(F.col("text")).alias("blob"), "text"), spark.createDataFrame([], LEDGER)), "secret-ledger")
    spans = blob_findings(ledger).toDF(blob, found)
    clean = F.when(F.col(found).isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col(found)))
    joined = docs.withColumn(blob, content(F.col("text"))).join(spans, blob, "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(found).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return joined.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 2048 tokens that hold one language each.

    So a training run can weigh the languages. Documents are packed language by language; ``lang``
    says which.
    """
    languages = [x["lang"] for x in docs.select("lang").distinct().orderBy("lang").collect()]
    packed = [pack(docs.where(F.col("lang").eqNullSafe(F.lit(x))), vocabulary(VOCABULARY))
              .withColumn("sequence_id", F.col("sequence_id") * len(languages) + k).withColumn("lang", F.lit(x).cast("string"))
              for k, x in enumerate(languages)]
    return reduce(DataFrame.unionByName, packed) if packed else pack(docs, vocabulary(VOCABULARY)).withColumn("lang", F.lit(None).cast("string"))


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
