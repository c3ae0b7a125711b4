"""Documents saved by hand: a folder of text files, each one JSON document.

Whole timeline pages and single entries may lie side by side, in subfolders too. White space
between JSON tokens doesn't matter. A document's name, its path below the folder without the
extension, becomes its ``response_id``; what else a capture records (instance, time, status)
is unknown and null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.functions import variant as V

INVALID, UNKNOWN = "invalid_json", "unknown_document"


def document_name(path: Column, folder: str) -> Column:
    """The name of a file given its full path: its path below ``folder``, without the extension."""
    top = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    below = F.when(F.instr(path, top) > 0, F.substr(path, F.instr(path, top) + len(top))).otherwise(F.substring_index(path, "/", -1))
    return F.regexp_replace(below, r"\.[^./]*$", "")


def read_saved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(path, response_id, body), one row per file. Small files share tasks; Spark passes over empty ones."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", document_name(F.col("path"), folder).alias("response_id"),
                        F.regexp_replace(F.col("content").cast("string"), r"^\uFEFF", "").alias("body"))


def document_kind(document: Column) -> Column:
    """``timeline`` for a page, ``entry`` for a single entry, else null."""
    return (F.when(V.present(document, "$.data.home"), F.lit("timeline"))
            .when(V.present(document, "$.entryId"), F.lit("entry")))


def import_saved_documents(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the folder's documents as a table of responses at ``target``, and read it back.

    Next to the columns of ``responses`` it has ``path`` and ``problem``: INVALID for files
    that aren't JSON, UNKNOWN for documents of no known kind. Neither gives posts.
    """
    documents = read_saved_documents(spark, folder).withColumn("document", F.try_parse_json("body"))
    documents = documents.withColumn("kind", document_kind(F.col("document")))
    problem = F.when(F.col("document").isNull(), F.lit(INVALID)).when(F.col("kind").isNull(), F.lit(UNKNOWN))
    known = {"response_id": F.col("response_id"), "kind": F.coalesce("kind", F.lit("unknown")), "body": F.col("body")}
    columns = [known.get(x.name, F.lit(None)).cast(x.dataType).alias(x.name) for x in schemas.RESPONSES.fields]
    documents.select(*columns, "path", problem.alias("problem")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def broken_documents(imported: DataFrame) -> DataFrame:
    """The files of an imported folder that gave no document of a known kind, and why."""
    return imported.where(F.col("problem").isNotNull()).select("path", "response_id", "problem")
