"""Peak load, research export, recommendations and publishing, on small rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from learnlytics.plans import refresh
from learnlytics.plans.conference import conference_peak_load
from learnlytics.plans.export import log_research_export, padded_keys, run_log_research_export
from learnlytics.plans.retention import enrolment_cohort_retention
from learnlytics.sinks.publish import JdbcTarget, conform_by_name, publish, read_published, reports_folder
from learnlytics.sources.streams import LOG_SCHEMA


def test_peak_load_is_cut_at_midnight(spark):
    day = dt.datetime(2024, 3, 1)

    def attended(start: int, seconds: int):
        return day + dt.timedelta(seconds=start), seconds
    rows = [attended(100, 50), attended(120, 30), attended(150, 10), attended(86_390, 20), attended(86_399, 86_400),
            attended(86_500, 0), attended(5, 90_000), attended(86_405, 5)]
    found = conference_peak_load(spark.createDataFrame(rows, "joined_at timestamp_ntz, seconds long")).orderBy("day").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2024, 3, 1), 2, day + dt.timedelta(seconds=120), 50 + 30 + 10 + 10 + 1),
        (dt.date(2024, 3, 2), 3, day + dt.timedelta(seconds=86_405), 10 + 86_399 + 5)]


@pytest.mark.parametrize("secret", ["made-up secret", "é" * 70])
def test_export_has_keyed_hashes_and_no_secret(spark, tmp_path, secret):
    events = [(1, 70, 42, 5, 8), (1, 70, 42, 5, 8), (2, 30, 5, 5, None), (3, 10, 0, 0, 5), (4, 10, 0, 6, 0)]
    names = ("id", "contextlevel", "contextinstanceid", "userid", "relateduserid")
    log = spark.createDataFrame([tuple(({"timecreated": 60, "ip": "10.0.0.1"} | dict(zip(names, e))).get(n) for n in LOG_SCHEMA.names)
                                 for e in events], LOG_SCHEMA)
    log.write.parquet(str(tmp_path / "source" / "mdl_logstore_standard_log.parquet"))

    def key(user: int | None):
        return hmac.new(secret.encode(), str(user).encode(), hashlib.sha256).hexdigest() if user else None
    for _ in range(2):
        found = run_log_research_export(spark, str(tmp_path / "source"), secret, str(tmp_path / "out"))
        rows = {(r.activity, r.user_key, r.related_user_key) for r in found.collect()}
        assert found.count() == 4 and rows == {(42, key(5), key(8)), (None, key(5), None), (None, None, key(5)), (None, key(6), None)}
    keys = padded_keys(spark, secret)
    plan = log_research_export(log, keys)._jdf.queryExecution().toString()
    inner = bytes(keys.first().key.inner)
    assert not any(text.lower() in plan.lower() for text in (secret, inner.hex(), repr(list(inner))[1:30], inner.decode("latin-1")))
    other = run_log_research_export(spark, str(tmp_path / "source"), None, str(tmp_path / "other"))
    assert not {r.user_key for r in other.collect()} & {key(5), key(6)}


def test_retention_counts_inactive_enrolments_in_the_cohort(spark):
    def at(*date: int) -> int:
        return int(dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp())
    columns = "id long, status long, enrolid long, userid long, timecreated long"
    enrolments = spark.createDataFrame([(1, 0, 7, 1, at(2024, 1, 31, 23)), (2, 1, 8, 1, at(2024, 2, 3)), (3, 0, 7, 2, at(2024, 1, 2)),
                                        (4, 0, 7, 3, at(2024, 1, 9)), (5, 0, 7, 0, at(2024, 1, 9)), (6, 0, 99, 4, at(2024, 1, 9))], columns)
    methods = spark.createDataFrame([(7, 50, 0, 5), (8, 50, 0, 5)], "id long, courseid long, status long, roleid long")
    log = spark.createDataFrame([(1, 50, at(2024, 1, 31, 22)), (1, 50, at(2024, 3, 1)), (2, 50, at(2024, 1, 31)), (2, 50, at(2024, 3, 9)),
                                 (2, 50, at(2024, 3, 10)), (2, 51, at(2024, 4, 1))], "userid long, courseid long, timecreated long")
    found = sorted(map(tuple, enrolment_cohort_retention(enrolments, methods, log).collect()))
    assert found == [(dt.date(2024, 1, 1), 0, 3, 1, pytest.approx(1 / 3)), (dt.date(2024, 1, 1), 2, 3, 2, pytest.approx(2 / 3))]


REPLACED = {"course_dimension": "courses", "course_dimension_v2": "courses_v2", "enrolment_roster": "users", "course_activity": "stats"}


def test_reports_are_published_on_every_run(spark, odd):
    folder = reports_folder(spark, odd)
    assert folder == reports_folder(spark, odd + "/") != reports_folder(spark, odd + "2")
    for table, report in REPLACED.items():
        for _ in range(2):
            result = getattr(refresh, f"publish_{table}")(spark, odd)
        assert rows_of_spark(read_published(spark, folder, table)) == rows_of_spark(conform_by_name(result, report)), table
    rows = refresh.publish_conference_events(spark, odd, mode="overwrite").count()
    refresh.publish_conference_events(spark, odd)
    assert read_published(spark, folder, "conference_events").count() == 2 * rows


def test_activity_report_reads_names_from_the_published_courses(spark, odd, tmp_path):
    target = str(tmp_path)
    refresh.publish_course_activity(spark, odd, target)
    courses = read_published(spark, target, "course_dimension").withColumn("fullname", F.lit("renamed")).checkpoint()
    publish(courses, target, "course_dimension")
    names = refresh.publish_course_activity(spark, odd, target).where("id IS NOT NULL").select("course_name").distinct()
    assert [r.course_name for r in names.collect()] == ["renamed"]


def test_database_writer_gets_batches_and_few_connections():
    """A stand-in for a DataFrame records what the writer is told."""
    told = []

    class Recorder:
        def __getattr__(self, name):
            if name == "write":
                return self

            def call(*values):
                told.append((name, *values))
                return self
            return call

    target = JdbcTarget("jdbc:none", "reports", {"user": "made-up"}, batchsize=500, max_connections=3)
    publish(Recorder(), target, "stats", "append")
    assert told == [("repartition", 3), ("format", "jdbc"), ("option", "url", "jdbc:none"), ("option", "dbtable", "reports.stats"),
                    ("option", "batchsize", 500), ("option", "truncate", "false"), ("option", "user", "made-up"), ("mode", "append"), ("save",)]
