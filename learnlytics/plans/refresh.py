"""The publishing run: the five report jobs in dependency order.

``course_dimension`` is published before ``course_activity``, which reads the
course names back from the published course table. Every report is conformed
to its name-driven published types before writing. The conference report is
appended (the classic behaviour: reruns repeat rows); the others replace their
table. A failing job leaves the reports already written in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from learnlytics.plans.activity import DEFAULT_AS_OF, DEFAULT_DAYS, run_course_activity
from learnlytics.plans.conference import run_conference_events
from learnlytics.plans.courses import run_course_dimension, run_course_dimension_v2
from learnlytics.plans.enrolments import run_enrolment_roster
from learnlytics.session import scratch_path
from learnlytics.sinks.publish import (TIMESTAMP, JdbcTarget, PublishTypeError, published_types, read_published,
                                       reports_folder, type_problems)
from learnlytics.sources.schema import check_sources, require_sources
from learnlytics.sources.tables import JdbcSource

# Report label -> published table name.
REPORT_TABLES = {
    "courses": "course_dimension",
    "courses_v2": "course_dimension_v2",
    "users": "enrolment_roster",
    "stats": "course_activity",
    "conference": "conference_events",
}
WRITE_MODES = {"courses": "overwrite", "courses_v2": "overwrite", "users": "overwrite",
               "stats": "overwrite", "conference": "append"}


# The raw tables each report reads.
REPORT_SOURCES = {
    "courses": ("mdl_course", "mdl_course_categories"),
    "courses_v2": ("mdl_course", "mdl_course_categories"),
    "users": ("mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role"),
    "stats": ("mdl_stats_user_monthly", "mdl_stats_user_weekly", "mdl_course", "mdl_course_categories"),
    "conference": ("mdl_logstore_standard_log",),
}


def report_frames(spark: SparkSession, source: str | JdbcSource, tz: str = "UTC",
                  as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                  dimension: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five report DataFrames (unpublished types)."""
    return {
        "courses": run_course_dimension(spark, source),
        "courses_v2": run_course_dimension_v2(spark, source),
        "users": run_enrolment_roster(spark, source),
        "stats": run_course_activity(spark, source, as_of, days, dimension),
        "conference": run_conference_events(spark, source, tz),
    }


def require_publishable(frames: dict[str, DataFrame]) -> None:
    """Raise :class:`PublishTypeError` if a column of any report can't take the type its name calls for."""
    bad = [f"{report}.{column}: holds {found}, is published as a timestamp"
           for report, frame in frames.items() for column, found in type_problems(frame, report)]
    if bad:
        raise PublishTypeError("; ".join(bad))


def run_source_schema_check(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Whether the reports can be built and published: one row for each column needed of a raw
    table and, once those are all usable, one for each report column named as a timestamp.

    The publishing jobs make the same checks of what they read and stop before they write.
    """
    found = check_sources(spark, source)
    if found.where("status != 'ok'").isEmpty():
        rows = []
        for report, frame in report_frames(spark, source).items():
            bad, types = dict(type_problems(frame, report)), dict(frame.dtypes)
            rows += [(REPORT_TABLES[report], column, kind, types[column], "incompatible" if column in bad else "ok")
                     for column, kind in published_types(frame.columns, report) if kind == TIMESTAMP]
        found = found.union(spark.createDataFrame(rows, found.schema))
    return found


def refresh(spark: SparkSession, source: str | JdbcSource, target: str | JdbcTarget,
            tz: str = "UTC", as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
            conference_mode: str = "append") -> list[tuple[str, int, str]]:
    """Run and publish the five reports; return ``(report, rows, write_mode)``. Nothing is
    written unless all of them can be published."""
    require_sources(spark, source)
    require_publishable(report_frames(spark, source, tz, as_of, days))
    modes = dict(WRITE_MODES, conference=conference_mode)
    jobs = [
        ("courses", lambda: run_course_dimension(spark, source, target=target)),
        ("courses_v2", lambda: run_course_dimension_v2(spark, source, target=target)),
        ("users", lambda: run_enrolment_roster(spark, source, target=target)),
        # Reads the course names from the course table published just above.
        ("stats", lambda: run_course_activity(spark, source, as_of, days, target=target)),
        ("conference", lambda: run_conference_events(spark, source, tz, target=target, mode=conference_mode)),
    ]
    for _, run in jobs:
        run()
    counts = []
    for report, _ in jobs:
        rows = read_published(spark, target, REPORT_TABLES[report]).count()
        counts.append((report, rows, "append" if modes[report] == "append" else "replace"))
    return counts


def publish_course_dimension(spark: SparkSession, source: str | JdbcSource,
                             target: str | JdbcTarget | None = None) -> DataFrame:
    """Replace the published course table and return its rows. This and the other reports
    below go to the source's own reports folder (:func:`reports_folder`) by default."""
    require_sources(spark, source, REPORT_SOURCES["courses"])
    return run_course_dimension(spark, source, target=target or reports_folder(spark, source))


def publish_course_dimension_v2(spark: SparkSession, source: str | JdbcSource,
                                target: str | JdbcTarget | None = None) -> DataFrame:
    """Replace the published course table with three ancestor levels and return its rows."""
    require_sources(spark, source, REPORT_SOURCES["courses_v2"])
    return run_course_dimension_v2(spark, source, target=target or reports_folder(spark, source))


def publish_enrolment_roster(spark: SparkSession, source: str | JdbcSource,
                             target: str | JdbcTarget | None = None) -> DataFrame:
    """Replace the published roster and return its rows."""
    require_sources(spark, source, REPORT_SOURCES["users"])
    return run_enrolment_roster(spark, source, target=target or reports_folder(spark, source))


def publish_course_activity(spark: SparkSession, source: str | JdbcSource,
                            target: str | JdbcTarget | None = None) -> DataFrame:
    """Replace the published activity report, with names from the published course table,
    and return its rows."""
    require_sources(spark, source, REPORT_SOURCES["stats"])
    return run_course_activity(spark, source, target=target or reports_folder(spark, source))


def publish_conference_events(spark: SparkSession, source: str | JdbcSource,
                              target: str | JdbcTarget | None = None, mode: str = "append") -> DataFrame:
    """Append the log's conference events to the published table and return them."""
    require_sources(spark, source, REPORT_SOURCES["conference"])
    return run_conference_events(spark, source, target=target or reports_folder(spark, source), mode=mode)


def run_analytics_refresh(spark: SparkSession, source: str | JdbcSource,
                          target: str | JdbcTarget | None = None) -> DataFrame:
    """Publish the five reports into ``target`` (a new folder under the shared
    folder by default) and return the row count of each report table."""
    target = target or scratch_path(spark, f"reports-{uuid.uuid4().hex}")
    counts = refresh(spark, source, target)
    return spark.createDataFrame(counts, "report string, rows bigint, write_mode string")


def run_published_column_types(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The published type of every report column, by each report's name rule."""
    rows = []
    for report, frame in report_frames(spark, source).items():
        for position, (name, kind) in enumerate(published_types(frame.columns, report), start=1):
            rows.append((report, position, name, kind))
    return spark.createDataFrame(
        rows, "report string, position int, column_name string, published_type string")
