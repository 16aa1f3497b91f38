"""The bucketed ordering operators agree with a plain per-key window on rows
with a hot key, ties in time, empty buckets and repeated ids."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlytics.operators.events import sessionize
from learnlytics.operators.ordering import neighbour_in_order, prior_running_max, running_max_in_order


def events(spark, seed=7, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 12)   # user 1 holds ~40% of rows
        t = 1_700_000_000 + rng.choice([0, 1, 1799, 1800, 1801, 3600, 7200, 90_000]) * rng.randint(0, 40)
        rows.append((i + 1, user, rng.randint(1, 4), t))
    rows.append((n + 1, 1, 1, rows[0][3]))                        # same time as another row
    return spark.createDataFrame(rows, "id long, userid long, courseid long, timecreated long")


def test_neighbour_matches_plain_window(spark):
    df = events(spark)
    w = Window.partitionBy("userid").orderBy("timecreated", "id")
    expected = {(r.id, r.p, r.n) for r in df.select(
        "id", F.lag("timecreated").over(w).alias("p"), F.lead("timecreated").over(w).alias("n")).collect()}
    for width in (60, 3600, 86_400):
        prev = neighbour_in_order(df, ["userid"], "timecreated", "id", ["timecreated"], "previous", width)
        both = neighbour_in_order(prev, ["userid"], "timecreated", "id", ["timecreated"], "next", width)
        got = {(r.id, r.prev_timecreated, r.next_timecreated) for r in both.collect()}
        assert got == expected


def test_running_max_matches_plain_window(spark):
    df = events(spark).withColumn("v", F.when(F.col("id") % 5 == 0, F.col("id")))
    w = Window.partitionBy("userid").orderBy("timecreated", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = {(r.id, r.m) for r in df.select("id", F.max("v").over(w).alias("m")).collect()}
    got = {(r.id, r.m) for r in running_max_in_order(df, ["userid"], "timecreated", "id", "v", "m", 600).collect()}
    assert got == expected


def test_prior_running_max_matches_global_window(spark):
    df = events(spark, seed=3)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected = {(r.id, r.p) for r in df.select("id", F.max("timecreated").over(w).alias("p")).collect()}
    for block in (1, 7, 1000):
        got = {(r.id, r.prior_max) for r in prior_running_max(df, "id", "timecreated", block_size=block).collect()}
        assert got == expected


def brute_sessions(rows, gap=1800):
    out = {}
    by_user = {}
    for i, u, c, t in rows:
        by_user.setdefault(u, []).append((t, i, c))
    for u, evs in by_user.items():
        evs.sort()
        start = None
        for k, (t, i, c) in enumerate(evs):
            if k == 0 or t - evs[k - 1][0] > gap:
                start = t
                out[(u, start)] = [t, 0, set()]
            s = out[(u, start)]
            s[0] = t
            s[1] += 1
            s[2].add(c)
    return {(u, s, v[0], v[1], len(v[2])) for (u, s), v in out.items()}


@pytest.mark.parametrize("width", [60, 900, 86_400])
def test_sessions_match_brute_force(spark, width):
    df = events(spark, seed=11)
    rows = [tuple(r) for r in df.collect()]
    got = {(r.userid, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.events, r.courses)
           for r in sessionize(df, width=width).select(
               "userid", F.col("session_start").cast("timestamp").alias("session_start"),
               F.col("session_end").cast("timestamp").alias("session_end"), "events", "courses").collect()}
    assert got == brute_sessions(rows)


def test_interval_merge_of_events_matches_brute_force(spark):
    from learnlytics.operators.events import merge_intervals
    df = events(spark, seed=5)
    rows = [tuple(r) for r in df.collect()]
    intervals = df.select("userid", F.col("timecreated").alias("_start"), F.col("timecreated").alias("_end"),
                          F.col("id").alias("_tie"), "courseid")
    merged = (merge_intervals(intervals, width=700).groupBy("userid", "_session")
              .agg(F.max("_end").alias("e"), F.count(F.lit(1)).alias("n"), F.countDistinct("courseid").alias("c")))
    assert {(r.userid, r._session, r.e, r.n, r.c) for r in merged.collect()} == brute_sessions(rows)
