"""Graph operators against brute force on a small enrolment graph with a hub
user (enrolled in most courses), isolated courses and single-course users."""

from __future__ import annotations

import random

import numpy as np

from pyspark.sql import functions as F

from learnlytics.operators.graph import co_enrolled_course_counts, connected_courses, weighted_course_rank


def graph(spark):
    rng = random.Random(4)
    edges = {(1, c) for c in range(1, 15)}                 # hub user 1
    for u in range(2, 40):
        for _ in range(rng.randint(1, 3)):
            edges.add((u, rng.randint(1, 30)))
    edges |= {(50, 40), (51, 40), (51, 41), (52, 45)}      # a small separate component and a lone course
    return sorted(edges), spark.createDataFrame(sorted(edges), "userid long, courseid long")


def brute(edges):
    by_user = {}
    for u, c in edges:
        by_user.setdefault(u, set()).add(c)
    w = {}
    for cs in by_user.values():
        for a in cs:
            for b in cs:
                if a != b:
                    w[(a, b)] = w.get((a, b), 0) + 1
    return by_user, w


def test_components(spark):
    edges, df = graph(spark)
    by_user, _ = brute(edges)
    parent = {c: c for _, c in edges}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for cs in by_user.values():
        cs = sorted(cs)
        for c in cs[1:]:
            ra, rb = find(cs[0]), find(c)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {c: min(x for x in parent if find(x) == find(c)) for c in parent}
    got = {r.courseid: r.component for r in connected_courses(df).collect()}
    assert got == expected


def test_rank_and_neighbours(spark):
    edges, df = graph(spark)
    _, w = brute(edges)
    nodes = sorted({a for a, _ in w})
    idx = {c: i for i, c in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), x in w.items():
        m[idx[b], idx[a]] += x
    m /= m.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(3000):
        r = 0.15 / len(nodes) + 0.85 * m @ r
    got = {row.courseid: row.rank for row in weighted_course_rank(df).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[c] - r[idx[c]]) for c in nodes) < 1e-9
    neighbours = {row.courseid: row.neighbours for row in co_enrolled_course_counts(df).collect()}
    for c in nodes:
        assert neighbours[c] == sum(1 for (a, _) in w if a == c)


def test_similar_users_recall_and_precision(spark):
    from learnlytics.plans.graphs import similar_users_by_courses
    rng = random.Random(9)
    sets = {}
    user = 0
    for base in range(12):                                   # groups of near-identical course sets
        core = rng.sample(range(1, 200), 8)
        for _ in range(4):
            user += 1
            s = set(core)
            if rng.random() < 0.5:
                s.discard(core[0])
            sets[user] = s
    for _ in range(60):                                      # unrelated users, some with 1-2 courses
        user += 1
        sets[user] = set(rng.sample(range(1, 200), rng.randint(1, 9)))
    edges = spark.createDataFrame([(u, c) for u, s in sets.items() for c in s], "userid long, courseid long")
    got = {(r.user_a, r.user_b): r.jaccard for r in similar_users_by_courses(edges).collect()}
    eligible = sorted(u for u, s in sets.items() if len(s) >= 3)
    truth = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
             for i, a in enumerate(eligible) for b in eligible[i + 1:]}
    high = [p for p, j in truth.items() if j >= 0.8]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
    assert all(truth[p] >= 0.6 and abs(truth[p] - j) < 1e-12 for p, j in got.items())


def test_users_with_equal_courses_are_compared_as_one(spark):
    from learnlytics.operators.similarity import similar_pairs
    sets = {u: set(range(10)) for u in range(0, 60, 2)} | {u: set(range(9)) for u in range(1, 60, 2)} | {99: {77}}
    rows = spark.createDataFrame([(u, c) for u, s in sets.items() for c in s], "userid long, courseid long")
    got = sorted(tuple(r) for r in similar_pairs(rows, "userid", "courseid", 0.6).collect())
    assert got == [(a, b, 1.0 if (a - b) % 2 == 0 else 0.9) for a in range(60) for b in range(a + 1, 60)]


def test_a_long_chain_of_courses_is_one_component(spark):
    edges = spark.createDataFrame([(u, c) for u in range(300) for c in (u, u + 1)], "userid long, courseid long")
    assert {r.component for r in connected_courses(edges).collect()} == {0}


def test_graph_without_links(spark):
    edges = spark.createDataFrame([(u, u) for u in range(5)], "userid long, courseid long")
    assert weighted_course_rank(edges).count() == 0
    assert {r.neighbours for r in co_enrolled_course_counts(edges).collect()} == {0}
    assert {(r.courseid, r.component) for r in connected_courses(edges).collect()} == {(u, u) for u in range(5)}


def test_neighbours_are_exact_for_many_courses(spark):
    edges = spark.range(40_000).select(F.lit(1).alias("userid"), F.col("id").alias("courseid"))
    counts = co_enrolled_course_counts(edges).groupBy("neighbours").count().collect()
    assert [(r.neighbours, r["count"]) for r in counts] == [(39_999, 40_000)]


def test_rank_of_a_chain_needs_few_rounds(spark, monkeypatch):
    """Along a chain, ranks even out slowly: repeating the step until nothing moves takes over a hundred rounds."""
    edges = spark.createDataFrame([(u, c) for u in range(24) for c in (u, u + 1)], "userid long, courseid long")
    rounds, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda self, *a, **k: rounds.append(1) or checkpoint(self, *a, **k))
    got = {row.courseid: row.rank for row in weighted_course_rank(edges).collect()}
    links = np.eye(25, k=1) + np.eye(25, k=-1)
    expected = np.linalg.solve(np.eye(25) - 0.85 * links / links.sum(axis=0), np.full(25, 0.15 / 25))
    assert max(abs(got[c] - expected[c]) for c in range(25)) < 1e-9
    assert len(rounds) < 40
