"""Each page's paging cursor, computed inside the page's own row.

The same rules as :func:`threadloom.operators.timeline.page_cursors` (first
timeline key, add-entries only, nothing after a missing entries list, last
non-empty top cursor), evaluated with array functions over the page's instruction
list. Nothing is generated per entry and nothing is shuffled, so it applies to a
stream as a plain projection and feeds a keyed streaming aggregation directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadloom.functions import posts as P
from threadloom.operators import timeline as TL


def _cursor_sql() -> str:
    reached = ("CASE WHEN bad_instr IS NULL THEN coalesce(instructions, CAST(array() AS array<variant>)) "
               "ELSE slice(instructions, 1, bad_instr) END")
    entries = (f"flatten(transform(filter({reached}, i -> coalesce({P.text('i', '$.type')} = "
               f"'TimelineAddEntries', false)), i2 -> coalesce({P.get('i2', '$.entries', 'array<variant>')}, "
               f"CAST(array() AS array<variant>))))")
    eid = f"coalesce({P.text('e', '$.entryId')}, '')"
    module = f"coalesce({P.text('e', '$.content.entryType')} = 'TimelineTimelineModule', false)"
    top = f"(startswith({eid}, 'cursor-top-') AND NOT {module})"
    values = f"transform({entries}, e -> CASE WHEN {top} THEN {P.text('e', '$.content.value')} END)"
    return f"try_element_at(filter({values}, v -> v IS NOT NULL AND v <> ''), -1)"


def page_cursor_rows(responses: DataFrame) -> DataFrame:
    """Per delivered timeline page with a parseable body: its cursor (NULL when none)."""
    pages = TL.parse_pages(responses).filter("is_json")
    return pages.select("response_id", "source_instance", "received_at",
                        P.col(_cursor_sql()).alias("cursor"))


def page_cursors(responses: DataFrame) -> DataFrame:
    """One row per timeline page with a parseable body; copies collapse in one narrow shuffle."""
    return page_cursor_rows(responses).dropDuplicates(["response_id"])
