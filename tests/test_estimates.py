"""Approximate queries stay within their stated error against exact answers
computed by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from learnlytics.plans.estimates import (
    run_approx_daily_active_users,
    run_approx_distinct_users_per_course,
    run_approx_read_percentiles,
    run_heavy_hitter_users,
    run_stratified_log_sample,
)


@pytest.fixture(scope="module")
def con():
    return duckdb.connect()


def log_of(folder):
    return f"read_parquet('{folder}/mdl_logstore_standard_log.parquet')"


def test_distinct_users_per_course(spark, odd, con):
    exact = dict(con.execute(
        f"SELECT courseid, count(DISTINCT userid) FILTER (WHERE userid <> 0) AS n FROM {log_of(odd)} "
        f"GROUP BY 1 HAVING n >= 1").fetchall())
    got = {r[0]: r[1] for r in run_approx_distinct_users_per_course(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= max(0.05 * n, 2) for c, n in exact.items())


def test_daily_active_users(spark, odd, con):
    exact = dict(con.execute(
        f"SELECT CAST(make_timestamp(timecreated * 1000000) AS DATE), "
        f"count(DISTINCT userid) FILTER (WHERE userid <> 0) FROM {log_of(odd)} GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in run_approx_daily_active_users(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= max(0.03 * n, 2) for d, n in exact.items())


def test_read_percentiles(spark, odd, con):
    values = {}
    for c, v in con.execute(f"SELECT courseid, statsreads FROM read_parquet('{odd}/mdl_stats_user_weekly.parquet') "
                            "WHERE statsreads IS NOT NULL").fetchall():
        values.setdefault(c, []).append(v)
    rows = run_approx_read_percentiles(spark, odd).collect()
    assert {r.courseid for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.courseid])
        assert r.rows == len(v)
        for q, found in ((0.5, r.p50), (0.9, r.p90)):
            target, tol = math.ceil(q * len(v)), max(1, 0.01 * len(v))
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(v) if x == found)


def test_heavy_hitters(spark, odd, con):
    total = con.execute(f"SELECT count(DISTINCT id) FROM {log_of(odd)} WHERE userid <> 0").fetchone()[0]
    counts = dict(con.execute(f"SELECT userid, count(DISTINCT id) FROM {log_of(odd)} WHERE userid <> 0 "
                              "GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in run_heavy_hitter_users(spark, odd).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[u] >= 0.005 * total and abs(e - counts[u]) <= 0.001 * total for u, e in got.items())


def test_stratified_sample_is_repeatable_and_balanced(spark, odd, con):
    per_component = dict(con.execute(f"SELECT component, count(DISTINCT id) FROM {log_of(odd)} GROUP BY 1").fetchall())
    sample = run_stratified_log_sample(spark, odd)
    rows = sample.collect()
    assert len({r.id for r in rows}) == len(rows)
    taken = {}
    for r in rows:
        taken[r.component] = taken.get(r.component, 0) + 1
    for component, n in per_component.items():
        assert abs(taken.get(component, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sorted(r.id for r in run_stratified_log_sample(spark, odd).collect()) == sorted(r.id for r in rows)
    other = {r.id for r in run_stratified_log_sample(spark, odd, seed=1).collect()}
    assert other != {r.id for r in rows}
