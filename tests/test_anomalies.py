"""Course-day volume anomalies against a direct computation on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from learnlytics.plans.logs import log_volume_anomalies

DAY = 86400
START = 1704067200   # 2024-01-01 00:00 UTC


def brute(counts, baseline=28):
    out = set()
    for course, per_day in counts.items():
        first = min(per_day)
        for d, n in per_day.items():
            if n < 20 or d < first + baseline:
                continue
            window = [per_day.get(d - k, 0) for k in range(1, baseline + 1)]
            mean = sum(window) / baseline
            sd = math.sqrt(max(sum(x * x for x in window) / baseline - mean * mean, 0.0))
            if n > mean + 3 * sd:
                out.add((course, d, n, round(mean, 6), round(sd, 6)))
    return out


def test_spikes_are_flagged(spark):
    rng = random.Random(2)
    rows, counts, next_id = [], {}, 1
    for course in (1, 2, 3):
        for day in range(60):
            if course == 3 and day % 2:
                continue                                   # days without events count as 0
            n = rng.randint(15, 25)
            if day in (35, 50) and course != 2:
                n = 200                                    # spikes
            counts.setdefault(course, {})[day] = n
            for _ in range(n):
                rows.append((next_id, course, 7, START + day * DAY + rng.randint(0, DAY - 1)))
                next_id += 1
    rows += rows[:50]                                      # copies of some events
    log = spark.createDataFrame(rows, "id long, courseid long, userid long, timecreated long")
    got = {(r.courseid, (r.day - dt.date(2024, 1, 1)).days, r.events, round(r.baseline_mean, 6),
            round(r.baseline_sd, 6)) for r in log_volume_anomalies(log).collect()}
    expected = brute(counts)
    assert got == expected and {(c, d) for c, d, *_ in expected} >= {(1, 35), (1, 50), (3, 50)}
