"""Plan properties of the report jobs: filters reach the Parquet scan, only the
needed columns are read, no Python code runs per row, and results do not
depend on the session time zone."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from helpers import find_runner
from learnlytics.functions.time import lookback_cutoff
from learnlytics.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["course_dimension", "course_dimension_v2", "enrolment_roster",
                                  "course_activity", "conference_events", "user_sessions",
                                  "daily_log_volume", "heavy_hitter_users"])
def test_no_python_in_plans(spark, odd, name):
    plan = plan_of(find_runner(name)(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, odd):
    activity = plan_of(find_runner("course_activity")(spark, odd))
    assert "GreaterThan(timeend,1712102400)" in activity
    assert "ReadSchema" in activity and "summary:string" not in activity
    conference = plan_of(find_runner("conference_events")(spark, odd))
    assert "EqualTo(component,mod_bigbluebuttonbn)" in conference
    assert "other:string" not in conference


@pytest.mark.parametrize("name", ["course_dimension", "enrolment_roster", "course_activity",
                                  "conference_events", "daily_active_users", "login_activity_by_hour",
                                  "user_sessions"])
def test_results_ignore_session_time_zone(spark, odd, name):
    utc = rows_of_spark(find_runner(name)(spark, odd))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = rows_of_spark(find_runner(name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted


def test_activity_sums_equal_filtered_input(spark, odd):
    report = find_runner("course_activity")(spark, odd)
    cutoff = lookback_cutoff("2024-09-30", 180)
    for grain, table in (("monthly", "mdl_stats_user_monthly"), ("weekly", "mdl_stats_user_weekly")):
        source = read_table(spark, odd, table).where(F.col("timeend") > cutoff)
        want = source.agg(F.sum("statsreads"), F.sum("statswrites"), F.count("userid")).first()
        got = (report.where(F.col("type_stat") == grain)
               .agg(F.sum("statsreads"), F.sum("statswrites"), F.sum("total_users")).first())
        assert tuple(want) == tuple(got)


def test_course_dimension_keeps_every_course(spark, odd):
    assert find_runner("course_dimension")(spark, odd).count() == read_table(spark, odd, "mdl_course").count()
