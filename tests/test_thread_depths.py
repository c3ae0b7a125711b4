"""Reply depths inside detail threads, against a plain walk of the parent links."""

from __future__ import annotations

import pytest

from threadloom.operators import detail as DT
from threadloom.sources.tables import read_table


def _walk(rows):
    """Per (response_id, seq): follow parent_seq until a root or the first repeat."""
    parent = {(r[0], r[1]): r[3] for r in rows}
    out = {}
    for (rid, seq) in parent:
        cur, seen = seq, [seq]
        while parent[(rid, cur)] is not None and parent[(rid, cur)] not in seen:
            cur = parent[(rid, cur)]
            seen.append(cur)
        out[(rid, seq)] = (cur, len(seen) - 1)
    return out


def _check(replies):
    got = {(r.response_id, r.seq): (r.root_seq, r.depth)
           for r in DT.thread_depths(replies).collect()}
    rows = [tuple(r) for r in replies.select("response_id", "seq", "id", "parent_seq").collect()]
    assert got == _walk(rows)


def test_thread_depths_hand_built(spark):
    rows = [
        ("r1", 0, "a", None), ("r1", 1, "b", 0), ("r1", 2, "c", 1), ("r1", 3, "d", 2),
        ("r1", 4, "e", 0),
        ("r2", 0, "s", 0),                          # answers itself
        ("r2", 1, "x", 2), ("r2", 2, "y", 1),       # two posts answering each other
        ("r2", 3, "z", 1),                          # hangs off that loop
        ("r3", 0, "a", None), ("r3", 1, "b", 0),    # same ids in another response
    ]
    replies = spark.createDataFrame(rows, "response_id string, seq int, id string, parent_seq int")
    got = {(r.response_id, r.seq): (r.root_seq, r.depth)
           for r in DT.thread_depths(replies).collect()}
    assert got[("r1", 3)] == (0, 3)
    assert got[("r2", 0)] == (0, 0)
    assert got[("r2", 3)] == (2, 2)
    assert got[("r3", 1)] == (0, 1)
    assert got == _walk(rows)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_thread_depths_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    replies = DT.thread_replies(DT.detail_post_rows(read_table(spark, data_dir, "responses")))
    _check(replies)
