"""Approximate reports against exact answers computed by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from threadloom import jobs


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("responses", "catalogue"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_daily_reach_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(d, i): (p, a) for d, i, p, a in _duck(data_dir, """
        SELECT ingest_date, machine_data.source_instance, count(DISTINCT tweet_id),
               count(DISTINCT tweet_data.author_id)
        FROM catalogue WHERE ingest_date IS NOT NULL GROUP BY 1, 2""")}
    got = {(r["ingest_date"], r["source_instance"]): (r["approx_posts"], r["approx_authors"])
           for r in jobs.approx_daily_reach(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        for approx, true in zip(got[key], values):
            if true < 100:
                assert approx == true, key
            else:
                assert abs(approx - true) <= 0.05 * true, key


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_duration_quantiles_rank_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = _duck(data_dir, """
        SELECT DISTINCT response_id, source_instance, duration_s,
          CASE WHEN status_code = 429 THEN 'rate_limited' WHEN status_code = 503 THEN 'unavailable'
               WHEN status_code >= 400 THEN 'error' ELSE 'ok' END
        FROM responses WHERE duration_s IS NOT NULL""")
    groups = {}
    for _, inst, dur, outcome in rows:
        groups.setdefault((inst, outcome), []).append(dur)
    got = {(r["source_instance"], r["outcome"]): r for r in
           jobs.response_duration_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            v = got[key][name]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1, (key, name)
