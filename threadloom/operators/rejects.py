"""Everything parsing skipped or lost, with its position and a reason.

Reasons: ``invalid_json`` (the body is not one complete JSON document),
``missing_entries`` (an add-entries or add-to-module instruction without its list),
``missing_result`` (a single entry or item without a result),
``missing_id`` (an emitted post without an id), ``too_deep`` (a node below the
expansion depth limit) and ``truncated`` (lost only because another unit of the
same page or module failed). Tombstones, unavailable posts, promoted and unknown
entries are not rejects. Positions follow the truncating parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.session import checkpoint_root
from threadloom.functions import posts as P
from threadloom.functions import variant as V
from threadloom.operators import detail as DT
from threadloom.operators import entry as EN
from threadloom.operators import nodes as N
from threadloom.operators import timeline as TL

KEY = ["response_id", "instr_pos", "entry_pos", "item_pos", "path", "reason"]


def _rows(df: DataFrame, reason: str | Column, instr: str | None = "instr_pos",
          entry: str | None = "entry_pos", item: str | None = "item_pos",
          path: str | None = None) -> DataFrame:
    def pos(c):
        return (F.col(c) if c else F.lit(None)).cast("int")
    return df.select(
        "response_id", pos(instr).alias("instr_pos"), pos(entry).alias("entry_pos"),
        pos(item).alias("item_pos"),
        (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
        (reason if isinstance(reason, Column) else F.lit(reason)).alias("reason"))


def _invalid_json(responses: DataFrame) -> DataFrame:
    bad = responses.filter(F.try_parse_json(F.col("body")).isNull())
    return _rows(bad, "invalid_json", None, None, None)


def _materialised(df: DataFrame) -> DataFrame:
    """Parse once for all the branches below: a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _timeline(responses: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    pages = _materialised(TL.parse_pages(responses))
    instr = pages.select("response_id", "bad_instr",
                         F.posexplode_outer("instructions").alias("instr_pos", "instr"))
    missing = instr.filter(F.col("instr_pos") == F.col("bad_instr"))
    out = [_rows(missing, "missing_entries", entry=None, item=None)]
    later = TL._explode_entries(pages, on_error="skip").filter(
        F.col("bad_instr").isNotNull() & (F.col("instr_pos") > F.col("bad_instr")))
    out.append(_rows(later, "truncated", item=None))
    e = TL.entries_of_pages(pages, "truncate")
    broken = F.when(F.col("truncated"), F.lit("truncated")).otherwise(F.lit("missing_result"))
    out.append(_rows(TL.broken_items(e), broken))
    r = _materialised(TL.roots_of_entries(e, "truncate"))
    out.append(_rows(r.filter(F.col("is_malformed") & ~F.col("truncated")), "missing_result"))
    out.append(_rows(r.filter(F.col("truncated")), "truncated"))
    usable = r.filter(~F.col("is_malformed") & ~F.col("truncated"))
    return out, usable


def _detail(responses: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    parsed = _materialised(DT._instructions(responses))
    el = _materialised(DT.entries_of_instructions(parsed, on_error="truncate"))
    instr = parsed.select("response_id", F.posexplode_outer("instructions").alias("instr_pos", "instr"))
    missing = instr.filter(F.coalesce(DT._instr_fails(F.col("instr")), F.lit(False)))
    out = [_rows(missing, "missing_entries", entry=None, item=None)]
    out.append(_rows(el.filter(~F.col("reached")), "truncated", item=None))
    r = DT.roots_of_entries(el, on_error="truncate")
    first_seen = F.col("item_pos").isNull() | (F.col("item_pos") == F.col("first_bad_item"))
    bad = r.filter(F.col("is_malformed") & (F.col("kept") | first_seen))
    out.append(_rows(bad, "missing_result"))
    lost = r.filter(F.col("element_fails") & ~(F.col("is_malformed") & first_seen))
    out.append(_rows(lost, "truncated"))
    return out, r.filter(F.col("use"))


def _entries(responses: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    r = EN.roots(responses).filter(F.col("qualifies"))
    return [_rows(r.filter(F.col("is_malformed")), "missing_result")], r.filter(~F.col("is_malformed"))


def _without_id(roots: DataFrame) -> DataFrame:
    nodes = N.expand(N.unwrapped_roots(roots))
    return _rows(nodes.filter(P.col(P.post_id("node")).isNull()), "missing_id", path="path")


def _too_deep(roots: list[DataFrame]) -> list[DataFrame]:
    """Every node below the depth limit, some levels at a time until no branch goes on."""
    def place(name: str) -> Column:
        return F.col(name).cast("int").alias(name)

    below = None
    for r in roots:
        found = N.too_deep(N.unwrapped_roots(r)).select(
            "response_id", place("instr_pos"), place("entry_pos"), place("item_pos"), "tweet_source", "path", "node")
        below = found if below is None else below.unionByName(found)
    out = []
    below = _materialised(below)
    while not below.isEmpty():
        live = N.as_roots(below)
        out.append(_rows(N.expand(live).withColumn("path", F.concat("above", "path")), "too_deep", path="path"))
        below = _materialised(N.too_deep(live).withColumn("path", F.concat("above", "path")).drop("above"))
    return out


def parse_rejects(responses: DataFrame) -> DataFrame:
    """One row per rejected unit of every response kind."""
    out, usable = _invalid_json(responses), []
    for units, roots in (_timeline(responses), _detail(responses), _entries(responses)):
        for p in [*units, _without_id(roots)]:
            out = out.unionByName(p)
        usable.append(roots)
    for p in _too_deep(usable):
        out = out.unionByName(p)
    return out.dropDuplicates(KEY).select(*[F.col(f.name).cast(f.dataType) for f in schemas.REJECTS])
