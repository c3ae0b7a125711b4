"""Gaps joined to their preceding failure episode, against a brute-force scan."""

from __future__ import annotations

import datetime as dt

from threadloom.operators import activity as A


def _t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


GAPS = [
    ("a", _t(1, 1), _t(1, 2)),      # no episode before it
    ("a", _t(1, 5), _t(1, 6)),      # an episode ends exactly at its start
    ("a", _t(3, 9), _t(3, 10)),     # latest episode lies two days earlier
    ("b", _t(2, 0, 30), _t(2, 3)),  # episode the previous evening; a later one is ignored
    ("c", _t(4, 4), _t(4, 5)),      # instance with no episodes at all
]
EPISODES = [
    ("a", _t(1, 3), _t(1, 4), 2, 0),
    ("a", _t(1, 4, 30), _t(1, 5), 1, 1),
    ("a", _t(1, 7), _t(1, 8), 0, 3),
    ("b", _t(1, 22), _t(1, 23), 4, 0),
    ("b", _t(2, 1), _t(2, 2), 1, 0),
]


def _brute():
    out = set()
    for inst, gs, ge in GAPS:
        before = [e for e in EPISODES if e[0] == inst and e[2] <= gs]
        e = max(before, key=lambda x: (x[2], x[1]), default=None)
        if e is None:
            out.add((inst, gs, ge, None, None, None, None, None, False))
        else:
            lead = (gs - e[2]).total_seconds()
            out.add((inst, gs, ge, e[1], e[2], e[3], e[4], lead, e[2] == gs))
    return out


def test_failure_gap_overlap_matches_brute_force(spark):
    gaps = spark.createDataFrame(
        [(i, s, e, (e - s).total_seconds()) for i, s, e in GAPS],
        "source_instance string, gap_start timestamp, gap_end timestamp, gap_s double")
    episodes = spark.createDataFrame(
        EPISODES, "source_instance string, episode_start timestamp, episode_end timestamp, "
                  "n_429 bigint, n_503 bigint")
    got = A.failure_gap_overlap(gaps, episodes)
    rows = {(r.source_instance, r.gap_start, r.gap_end, r.episode_start, r.episode_end,
             r.n_429, r.n_503, r.lead_s, r.ends_in_failure) for r in got.collect()}
    assert got.count() == len(GAPS)
    assert rows == _brute()
