"""The individual steps of the report jobs, runnable on their own.

Each function applies one step of a report job to the raw tables and returns
its intermediate result, so a step can be inspected or debugged in isolation
on real data. The report jobs themselves compose the same operators.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions import (
    decode_context_level,
    epoch_to_local_time,
    epoch_to_timestamp,
    epoch_to_timestamp_or_null,
    lookback_cutoff,
    path_length,
    split_path,
    text_to_integer,
)
from learnlytics.functions.paths import ancestor_level
from learnlytics.operators.enrolments import active_users
from learnlytics.plans.activity import DEFAULT_AS_OF, DEFAULT_DAYS, activity_totals, run_course_activity
from learnlytics.plans.conference import conference_events, conference_rows
from learnlytics.plans.courses import COURSE_TIME_COLUMNS, DROPPED_COURSE_COLUMNS, run_course_dimension
from learnlytics.plans.enrolments import ENROLMENT_COLUMNS, users_with_enrolments
from learnlytics.session import scratch_path
from learnlytics.sinks.publish import conform_by_name, publish, read_published
from learnlytics.sources.tables import PLATFORM_TABLES, JdbcSource, read_table

LOG = "mdl_logstore_standard_log"


def _scratch(spark, name):
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def run_table_scan(spark: SparkSession, source: str | JdbcSource, table: str = "mdl_course") -> DataFrame:
    """A whole raw table with the schema the source declares."""
    return read_table(spark, source, table)


# The monthly activity totals as one SQL statement over the raw tables.
MONTHLY_TOTALS_QUERY = """
SELECT courseid, timeend, stattype, count(userid) AS total_users,
       sum(statsreads) AS statsreads, sum(statswrites) AS statswrites
FROM mdl_stats_user_monthly WHERE timeend > {cutoff}
GROUP BY courseid, timeend, stattype
"""


def run_query_scan(spark: SparkSession, source: str | JdbcSource, query: str | None = None) -> DataFrame:
    """The result of a SQL query over the raw tables: evaluated by the database
    for a JDBC source, by Spark SQL over the tables of a Parquet folder. These are
    temporary views of a session of their own."""
    query = query or MONTHLY_TOTALS_QUERY.format(cutoff=lookback_cutoff(DEFAULT_AS_OF, DEFAULT_DAYS))
    if isinstance(source, JdbcSource):
        return source.query(spark, query)
    session = spark.newSession()
    for table in PLATFORM_TABLES:
        if re.search(rf"\b{table}\b", query):
            read_table(session, source, table).createOrReplaceTempView(table)
    return session.sql(query)


def run_published_table_scan(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The course dimension published (all text) and read back as the activity job uses it."""
    target = _scratch(spark, "published-scan")
    publish(conform_by_name(run_course_dimension(spark, source), "courses"), target, "course_dimension")
    back = read_published(spark, target, "course_dimension")
    return back.select(text_to_integer("id").alias("id"), "fullname", "category_lvl1", "category_lvl2")


def run_batched_write(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The conference report written once and read back."""
    target = _scratch(spark, "write")
    publish(conform_by_name(conference_events(read_table(spark, source, LOG)), "conference"),
            target, "conference_events", "append")
    return read_published(spark, target, "conference_events")


def run_replace_table(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The course report written twice with replace: the table holds one copy."""
    target = _scratch(spark, "replace")
    report = conform_by_name(run_course_dimension(spark, source), "courses")
    publish(report, target, "course_dimension", "overwrite")
    publish(report, target, "course_dimension", "overwrite")
    return read_published(spark, target, "course_dimension")


def run_append_table(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The conference report written twice with append: every row twice."""
    target = _scratch(spark, "append")
    report = conform_by_name(conference_events(read_table(spark, source, LOG)), "conference")
    publish(report, target, "conference_events", "append")
    publish(report, target, "conference_events", "append")
    return read_published(spark, target, "conference_events")


def run_project_alias(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Enrolment rows with the roster's column names (repeated source names separated)."""
    ue = read_table(spark, source, "mdl_user_enrolments")
    return ue.select("userid", *[F.col(s).alias(d) for s, d in ENROLMENT_COLUMNS.items()])


def run_rename_columns(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Categories with the dimension's column names."""
    return read_table(spark, source, "mdl_course_categories").withColumnsRenamed(
        {"id": "categoryid", "name": "category_name", "visible": "category_visible"})


def run_drop_columns(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Courses without the columns the dimension leaves out."""
    return read_table(spark, source, "mdl_course").drop(*DROPPED_COURSE_COLUMNS)


def run_tag_literal(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Monthly totals tagged with their grain."""
    return activity_totals(read_table(spark, source, "mdl_stats_user_monthly"),
                           lookback_cutoff(DEFAULT_AS_OF, DEFAULT_DAYS), "monthly")


def run_filter_active_users(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Users neither deleted nor suspended (a NULL flag excludes)."""
    return active_users(read_table(spark, source, "mdl_user"))


def run_filter_component(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Log rows of the web-conference component."""
    return conference_rows(read_table(spark, source, LOG))


def run_filter_lookback(spark: SparkSession, source: str | JdbcSource,
                        as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Monthly counter rows of periods ending after the look-back cutoff."""
    return read_table(spark, source, "mdl_stats_user_monthly").where(
        F.col("timeend") > lookback_cutoff(as_of, days))


def run_left_join_chain(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Active users with their enrolments, methods and roles, before defaults."""
    return users_with_enrolments(*[read_table(spark, source, t) for t in (
        "mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role")])


def run_fill_defaults(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The join chain with a missing role named ``no_enroled`` and a missing course 0."""
    return run_left_join_chain(spark, source).fillna({"role_name": "no_enroled", "enrol_courseid": 0})


def run_cross_source_join(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Course activity joined to the course names read back from the published table."""
    return run_course_activity(spark, source, dimension=run_published_table_scan(spark, source))


def run_activity_totals(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Monthly and weekly totals per course, period end and type (before the course lookup)."""
    cutoff = lookback_cutoff(DEFAULT_AS_OF, DEFAULT_DAYS)
    return activity_totals(read_table(spark, source, "mdl_stats_user_monthly"), cutoff, "monthly").unionByName(
        activity_totals(read_table(spark, source, "mdl_stats_user_weekly"), cutoff, "weekly"))


def run_split_path(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return read_table(spark, source, "mdl_course_categories").select("id", "path", split_path("path").alias("lvl"))


def run_path_length(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return read_table(spark, source, "mdl_course_categories").select(
        "id", "path", path_length("path").cast("int").alias("lenght"))


def run_ancestor_levels(spark: SparkSession, source: str | JdbcSource, levels: int = 3) -> DataFrame:
    return read_table(spark, source, "mdl_course_categories").select(
        "id", "path", *[ancestor_level("path", i).alias(f"lvl_{i}") for i in range(1, levels + 1)])


def run_epoch_to_timestamp(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    courses = read_table(spark, source, "mdl_course")
    return courses.select("id", *[epoch_to_timestamp(c).alias(c) for c in COURSE_TIME_COLUMNS])


def run_zero_epoch_to_null(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    users = read_table(spark, source, "mdl_user")
    return users.select("id", *[epoch_to_timestamp_or_null(c).alias(f"{c}time")
                                for c in ("firstaccess", "lastaccess", "lastlogin", "currentlogin")])


def run_epoch_to_local_time(spark: SparkSession, source: str | JdbcSource, tz: str = "America/Bogota") -> DataFrame:
    log = read_table(spark, source, LOG)
    return log.select("id", "timecreated", epoch_to_local_time("timecreated", tz).alias("time"))


def run_decode_context_level(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    log = read_table(spark, source, LOG)
    return log.select("id", "contextlevel", decode_context_level("contextlevel").alias("event_context"))


def run_lookback_cutoff(spark: SparkSession, source: str | JdbcSource,
                        as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per counter table: the cutoff and how many rows it keeps and drops."""
    cutoff = lookback_cutoff(as_of, days)
    parts = []
    for grain, table in (("monthly", "mdl_stats_user_monthly"), ("weekly", "mdl_stats_user_weekly")):
        parts.append(read_table(spark, source, table).agg(
            F.lit(grain).alias("grain"), F.lit(cutoff).alias("cutoff"),
            F.count(F.when(F.col("timeend") > cutoff, 1)).alias("kept"),
            F.count(F.when(~(F.col("timeend") > cutoff), 1)).alias("dropped")))
    return parts[0].unionByName(parts[1])


def run_conform_by_name(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The course dimension with its published, name-driven column types."""
    return conform_by_name(run_course_dimension(spark, source), "courses")
