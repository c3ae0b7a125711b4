"""Column helpers for reading parsed JSON documents held as VARIANT values.

Presence rules follow the documents: a key that is missing and a key whose value
is JSON null both read as absent, so every getter here returns SQL NULL for both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def node(v: Column, path: str) -> Column:
    """The sub-document at ``path`` as a VARIANT; NULL when missing or JSON null."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(~F.is_variant_null(sub), sub)


def text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def array(v: Column, path: str) -> Column:
    """ARRAY<VARIANT> at ``path``; NULL unless the value there is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def present(v: Column, path: str) -> Column:
    """True when ``path`` holds a non-null value."""
    sub = F.try_variant_get(v, path, "variant")
    return F.coalesce(sub.isNotNull() & ~F.is_variant_null(sub), F.lit(False))


def non_empty_object(v: Column, path: str) -> Column:
    """True when ``path`` holds a JSON object with at least one member."""
    fields = F.try_variant_get(v, path, "map<string,variant>")
    return F.coalesce(F.size(fields) > 0, F.lit(False))


def non_empty_text(c: Column) -> Column:
    return F.coalesce(c != F.lit(""), F.lit(False))
