"""Hand-sized cases that pin the semantics of the five report jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from learnlytics.operators.hierarchy import flatten_hierarchy, max_path_length
from learnlytics.plans.activity import course_activity
from learnlytics.plans.conference import conference_events
from learnlytics.plans.courses import course_dimension
from learnlytics.plans.enrolments import enrolment_roster

CATEGORY_SCHEMA = "id long, name string, parent long, depth long, path string, visible int"
CATEGORIES = [
    (1, "Faculty", 0, 1, "/1", 1),
    (5, "Engineering", 1, 2, "/1/5", 1),
    (9, "Systems", 5, 3, "/1/5/9", 0),
    (12, "Term 1", 9, 4, "/1/5/9/12", 1),
    (14, "Group A", 12, 5, "/1/5/9/12/14", 1),
    (20, "Orphan", 77, 2, "/77/20", 1),
]
COURSE_SCHEMA = ("id long, category long, fullname string, summary string, summaryformat int, "
                 "startdate long, enddate long, relativedatesmode int, timecreated long, "
                 "timemodified long, showactivitydates int")
COURSES = [
    (1, 0, "Site", "s", 1, 0, 0, 0, 0, 0, 0),
    (2, 1, "Welcome", "s", 1, 0, 0, 0, 0, 0, 0),
    (3, 9, "Databases", "s", 1, 0, 1688169600, 0, 0, 0, 1),
    (4, 14, "Lab", "s", 1, 0, 1688169600, 0, 0, 0, 0),
]


def categories(spark):
    return spark.createDataFrame(CATEGORIES, CATEGORY_SCHEMA)


def test_hierarchy_three_levels(spark):
    flat = flatten_hierarchy(categories(spark), 3)
    got = {r.categoryid: r for r in flat.collect()}
    assert [(got[i].lenght, got[i].lvl_1, got[i].lvl_2, got[i].lvl_3) for i in (1, 5, 9, 12, 14, 20)] == [
        (2, None, None, None), (3, 1, None, None), (4, 1, 5, None), (5, 1, 5, 9), (6, 1, 5, 9),
        (3, 77, None, None)]
    assert (got[12].category_lvl1, got[12].category_lvl2, got[12].category_lvl3) == (
        "Faculty", "Engineering", "Systems")
    assert (got[20].category_lvl1, got[20].category_lvl2) == (None, None)


def test_hierarchy_of_a_single_root_and_malformed_path(spark):
    single = spark.createDataFrame([CATEGORIES[0]], CATEGORY_SCHEMA)
    assert flatten_hierarchy(single, 3).count() == 1
    assert max_path_length(single).first().levels == 0
    # A malformed path, made up for the test.
    bad = spark.createDataFrame([(2, "Bad", 0, 1, "/x/2", 1)], CATEGORY_SCHEMA)
    with pytest.raises(Exception):
        flatten_hierarchy(bad, 3).collect()


def test_course_dimension(spark):
    courses = spark.createDataFrame(COURSES, COURSE_SCHEMA)
    v1 = course_dimension(courses, categories(spark), 2)
    assert "summary" not in v1.columns and "relativedatesmode" not in v1.columns
    got = {r.id: r for r in v1.collect()}
    assert got[1].enddate == dt.datetime(1970, 1, 1) and got[1].category_name is None
    assert (got[2].category_name, got[2].category_lvl1) == ("Faculty", None)
    assert (got[3].enddate, got[3].category_name, got[3].category_lvl1, got[3].category_lvl2) == (
        dt.datetime(2023, 7, 1), "Systems", "Faculty", "Engineering")
    assert (got[4].category_name, got[4].category_lvl1, got[4].category_lvl2) == ("Group A", "Faculty", "Engineering")
    v2 = course_dimension(courses, categories(spark), 3)
    assert {r.id: r.category_lvl3 for r in v2.collect()} == {1: None, 2: None, 3: None, 4: "Systems"}
    assert v2.drop("lvl_3", "category_lvl3").collect() == v1.collect()


def test_enrolment_roster(spark):
    users = spark.createDataFrame(
        [(i, d, s, fa) for i, d, s, fa in [(1, 0, 0, 1672531200), (2, 0, 0, 0), (3, 1, 0, 0), (4, 0, 1, 0), (5, None, 0, 0)]],
        "id long, deleted int, suspended int, firstaccess long")
    for c in ("confirmed", "mnethostid", "lastaccess", "lastlogin", "currentlogin", "timecreated", "timemodified"):
        users = users.withColumn(c, F.lit(0).cast("long"))
    for c in ("idnumber", "username", "firstname", "lastname", "email"):
        users = users.withColumn(c, F.lit("x"))
    enrolments = spark.createDataFrame([(1, 10, 0), (1, 11, 1688169600), (1, 99, 0), (3, 10, 0)],
                                       "userid long, enrolid long, timeend long")
    for c in ("status", "timestart", "modifierid", "timecreated", "timemodified"):
        enrolments = enrolments.withColumn(c, F.lit(0).cast("long"))
    methods = spark.createDataFrame([(10, 3, 5), (11, 4, 0)], "id long, courseid long, roleid long")
    for c in ("status", "enrolperiod", "enrolstartdate", "enrolenddate"):
        methods = methods.withColumn(c, F.lit(0).cast("long"))
    for c in ("enrol", "name"):
        methods = methods.withColumn(c, F.lit("m"))
    roles = spark.createDataFrame([(5, "student")], "id long, shortname string")
    roster = enrolment_roster(users, enrolments, methods, roles)
    assert len(roster.columns) == 32
    got = sorted((r.id, r.firstaccesstime, r.enrol_user_enrolid, r.enrol_user_timeend, r.enrol_courseid, r.role_name)
                 for r in roster.collect())
    jan1, jul1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1)
    assert got == [(1, jan1, 10, None, 3, "student"), (1, jan1, 11, jul1, 4, "no_enroled"),
                   (1, jan1, 99, None, 0, "no_enroled"), (2, None, None, None, 0, "no_enroled")]


def stats(spark, rows):
    return spark.createDataFrame(rows, "courseid long, userid long, timeend long, stattype string, "
                                       "statsreads long, statswrites long")


def test_course_activity(spark):
    dim = course_dimension(spark.createDataFrame(COURSES, COURSE_SCHEMA), categories(spark), 2)
    monthly = stats(spark, [(3, 1, 978307200, "activity", 9, 9), (3, 1, 980985600, "activity", 10, 1),
                            (3, 1, 980985600, "activity", 5, None), (3, None, 980985600, "activity", 1, 2)])
    weekly = stats(spark, [(2, 1, 978912000, "logins", 4, None), (99, 2, 978912000, "activity", 7, 0)])
    report = course_activity(monthly, weekly, dim, as_of="2001-06-30", days=180)
    got = sorted(tuple(r) for r in report.collect())
    assert got == [
        (2, dt.datetime(2001, 1, 8), "logins", 1, 4, None, "weekly", 2, "Welcome", None, None),
        (3, dt.datetime(2001, 2, 1), "activity", 2, 16, 3, "monthly", 3, "Databases", "Faculty", "Engineering"),
        (99, dt.datetime(2001, 1, 8), "activity", 1, 7, 0, "weekly", None, None, None, None),
    ]


def test_conference_events_in_two_zones(spark):
    log = spark.createDataFrame(
        [(1674808214, "mod_bigbluebuttonbn", 70), (1674808214, "mod_bigbluebuttonbn", 70),
         (0, "mod_bigbluebuttonbn", 60), (1674808214, "core", 50)],
        "timecreated long, component string, contextlevel long")
    for c in ("eventname", "action", "origin", "ip"):
        log = log.withColumn(c, F.lit("v"))
    log = log.withColumn("courseid", F.lit(1).cast("long")).withColumn("userid", F.lit(2).cast("long"))
    utc = sorted((r.time, r.event_context) for r in conference_events(log).collect())
    assert utc == [(dt.datetime(1970, 1, 1), None), (dt.datetime(2023, 1, 27, 8, 30, 14), "activity"),
                   (dt.datetime(2023, 1, 27, 8, 30, 14), "activity")]
    bogota = conference_events(log, "America/Bogota").where(F.col("event_context") == "activity")
    assert {r.time for r in bogota.collect()} == {dt.datetime(2023, 1, 27, 3, 30, 14)}


def test_missing_column_fails_before_running(spark):
    with pytest.raises(AnalysisException):
        course_dimension(spark.createDataFrame([(1,)], "id long"), categories(spark), 2)
