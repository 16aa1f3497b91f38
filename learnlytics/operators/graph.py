"""Graph algorithms: connected components, and PageRank over the user-course graph.

The course algorithms work on the bipartite edge list ``(userid, courseid)`` and
never build the course-course graph: a user enrolled in ``k`` courses would add
``k * k`` pairs, so one prolific user would dominate the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _link_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Move each node's neighbours to its smallest neighbour (or itself, if smaller)."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn(
        "least", F.least("least", "node"))
    moved = edges.join(smallest, "node")
    if larger_only:
        moved = moved.where("other > node")
    links = moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not larger_only:
        links = links.union(smallest.select("node", "least"))
    return links.where("node != other").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Rounds grow with the logarithm
    of the longest path, and the edge list never grows. Nodes linked only to themselves
    and null nodes are left out.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = _link_to_smallest(_link_to_smallest(both, larger_only=True), larger_only=False).checkpoint()
        after = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if after == state:
            break
        state = after
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.union(roots).select("node", F.col("other").alias("component"))


def connected_courses(edges: DataFrame) -> DataFrame:
    """``(courseid, component)``: the smallest course id connected through shared users.

    Each user's courses are linked to the user's smallest course, which connects the
    same courses as all their pairs would.
    """
    hubs = edges.groupBy("userid").agg(F.min("courseid").alias("hub"))
    found = connected_components(edges.join(hubs, "userid"), "courseid", "hub")
    return (edges.select("courseid").distinct()
            .join(found.withColumnRenamed("node", "courseid"), "courseid", "left")
            .select("courseid", F.coalesce("component", "courseid").alias("component")))


def weighted_course_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank on courses, with edge weight = number of users shared by two courses.

    With ``W(a)`` the total weight out of course ``a`` (the sum over its users
    of their other enrolments), one step is
    ``rank(b) = (1 - d)/N + d * sum_u_in_U(b) (S(u) - rank(b)/W(b))`` where
    ``S(u) = sum_a_in_C(u) rank(a)/W(a)``: the co-enrolment weights are summed
    through the users, never materialised. Nodes are courses with ``W > 0``.
    Returns ``(courseid, rank)``, without rows if no two courses share a user.

    The weights are symmetric, so the ranks solve a symmetric positive definite system in
    ``rank(b)/W(b)``. Conjugate gradients need far fewer rounds for it than repeating the
    step does. It ends when a further step would move no rank by ``tolerance``.
    """
    per_user = edges.groupBy("userid").agg(F.count(F.lit(1)).alias("_k"))
    weighted = edges.join(per_user, "userid")
    out_weight = (weighted.groupBy("courseid")
                  .agg((F.sum("_k") - F.count(F.lit(1))).alias("_w"),
                       F.count(F.when(F.col("_k") > 1, 1)).alias("_users"))
                  .where(F.col("_w") > 0)).checkpoint(eager=True)
    links = (weighted.where(F.col("_k") > 1).select("userid", "courseid")
             .join(out_weight.select("courseid"), "courseid").checkpoint(eager=True))
    nodes = out_weight.count()
    if not nodes:
        return out_weight.select("courseid", F.lit(0.0).alias("rank"))

    # _share is rank/W, _off what a step would add to the rank, _way the search direction.
    base = F.lit((1.0 - damping) / nodes)
    state = out_weight.select("*", F.lit(0.0).alias("_share"), base.alias("_off"), (base / F.col("_w")).alias("_way"))

    def distance(rows: DataFrame) -> tuple[float, float]:
        return rows.agg(F.sum(F.col("_off") * F.col("_off") / F.col("_w")), F.max(F.abs("_off"))).first()

    squares, largest = distance(state)
    while largest >= tolerance:
        incoming = (links.join(state.select("courseid", "_way"), "courseid")
                    .select("courseid", F.sum("_way").over(Window.partitionBy("userid")).alias("_s"))
                    .groupBy("courseid").agg(F.sum("_s").alias("_pull")))
        # Each round reads the state several times, so it is cut from its lineage
        # every round to keep the plan from growing.
        moved = state.join(incoming, "courseid", "left").withColumn(
            "_pull", F.col("_w") * F.col("_way") - F.lit(damping) * (F.coalesce("_pull", F.lit(0.0)) - F.col("_users") * F.col("_way"))
        ).checkpoint(eager=True)
        length = squares / moved.agg(F.sum(F.col("_way") * F.col("_pull"))).first()[0]
        state = moved.select("courseid", "_w", "_users", (F.col("_share") + F.lit(length) * F.col("_way")).alias("_share"),
                             (F.col("_off") - F.lit(length) * F.col("_pull")).alias("_off"), "_way")
        before, (squares, largest) = squares, distance(state)
        state = state.withColumn("_way", F.col("_off") / F.col("_w") + F.lit(squares / before) * F.col("_way"))
    return state.select("courseid", (F.col("_share") * F.col("_w")).alias("rank"))


def co_enrolled_course_counts(edges: DataFrame) -> DataFrame:
    """``(courseid, neighbours)``: the exact number of other courses sharing a user.

    A user's courses become numbers of 64 bits, each for a range of course ids, and a course
    unites those of its users. So a user with many courses gives far fewer rows than pairs,
    and one with few courses only short ones.
    """
    word = F.shiftright("courseid", 6)
    bit = F.expr("shiftleft(1L, CAST(courseid & 63 AS INT))")
    held = edges.groupBy("userid", word.alias("word")).agg(F.bit_or(bit).alias("courses"))
    united = edges.join(held, "userid").groupBy("courseid", "word").agg(F.bit_or("courses").alias("courses"))
    return united.groupBy("courseid").agg((F.sum(F.bit_count("courses")) - 1).alias("neighbours"))
