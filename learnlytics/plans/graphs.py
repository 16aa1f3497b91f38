"""Course graph analyses: connected components and PageRank of co-enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.enrolments import method_enrolments, of_active_users
from learnlytics.operators.graph import co_enrolled_course_counts, connected_courses, weighted_course_rank
from learnlytics.session import shared_dir
from learnlytics.sources.tables import JdbcSource, read_table


def enrolment_edges(users: DataFrame, enrolments: DataFrame, methods: DataFrame) -> DataFrame:
    """Distinct ``(userid, courseid)``: active users and the courses of the methods
    their enrolment rows (any status) match."""
    rows = of_active_users(method_enrolments(enrolments, methods), users)
    return rows.select("userid", F.col("method_courseid").alias("courseid")).distinct()


def _edges(spark, source) -> DataFrame:
    shared_dir(spark)
    edges = enrolment_edges(read_table(spark, source, "mdl_user"),
                            read_table(spark, source, "mdl_user_enrolments"),
                            read_table(spark, source, "mdl_enrol"))
    return edges.checkpoint(eager=True)


def co_enrolment_components(edges: DataFrame) -> DataFrame:
    components = connected_courses(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("courseid", "component", "component_size")


def run_co_enrolment_components(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Courses grouped into components linked by shared active users."""
    return co_enrolment_components(_edges(spark, source))


def course_co_enrolment_rank(edges: DataFrame) -> DataFrame:
    ranks = weighted_course_rank(edges)
    return ranks.join(co_enrolled_course_counts(edges), "courseid", "left").select(
        "courseid", "rank", F.col("neighbours").cast("long"))


def run_course_co_enrolment_rank(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Weighted PageRank of courses on the co-enrolment graph."""
    return course_co_enrolment_rank(_edges(spark, source))


def similar_users_by_courses(edges: DataFrame, min_courses: int = 3, threshold: float = 0.6) -> DataFrame:
    """Pairs of users (with at least ``min_courses`` courses) enrolled in nearly
    the same courses; ``jaccard`` is exact, and pairs at or above 0.8 are found
    with high probability."""
    from learnlytics.operators.similarity import similar_pairs
    counts = edges.groupBy("userid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_courses)
    kept = edges.join(counts.select("userid"), "userid", "left_semi")
    pairs = similar_pairs(kept, "userid", "courseid", threshold)
    return pairs.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "jaccard")


def run_similar_users_by_courses(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return similar_users_by_courses(_edges(spark, source))
