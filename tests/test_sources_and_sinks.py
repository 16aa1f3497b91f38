"""Landing, profiling and schema checks of the raw tables; publishing semantics."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnlytics.plans.conference import CONFERENCE_TABLE, MERGED_TABLE, merge_conference_events, run_conference_events
from learnlytics.plans.refresh import (REPORT_TABLES, publish_course_activity, publish_course_dimension,
                                       publish_enrolment_roster, refresh, run_source_schema_check)
from learnlytics.sinks.publish import PublishTypeError, conform_by_name, read_published
from learnlytics.sources.schema import REQUIRED_COLUMNS, SourceSchemaError, require_sources, schema_problems
from learnlytics.sources.snapshot import COLUMNS_AT_ONCE, land_snapshot, profile_table
from learnlytics.sources.tables import PLATFORM_TABLES, read_table


def test_snapshot_lands_every_row_and_column(spark, odd, tmp_path):
    counts = {r.table_name: (r.rows, r.columns) for r in land_snapshot(spark, odd, str(tmp_path)).collect()}
    assert set(counts) == set(PLATFORM_TABLES)
    for table in PLATFORM_TABLES:
        src, landed = read_table(spark, odd, table), read_table(spark, str(tmp_path), table)
        assert landed.schema == src.schema
        assert counts[table] == (src.count(), len(src.columns))
        assert src.exceptAll(landed).isEmpty() and landed.exceptAll(src).isEmpty()


def test_profile_matches_pandas(spark, odd):
    for table in ("mdl_role", "mdl_course_categories", "mdl_user_enrolments"):
        path = os.path.join(odd, f"{table}.parquet")
        pdf = pd.read_parquet(path)
        got = {r.column_name: r for r in profile_table(spark.read.parquet(path), table).collect()}
        for position, column in enumerate(pdf.columns, start=1):
            values = pdf[column].dropna()
            row = got[column]
            assert (row.position, row.rows, row.nulls, row.distinct_values) == (
                position, len(pdf), int(pdf[column].isna().sum()), values.nunique())
            if len(values):
                assert (row.min_value, row.max_value) == (str(values.min()), str(values.max()))
            else:
                assert row.min_value is None


def test_schema_check_names_missing_and_incompatible_columns(spark, tmp_path):
    bad = spark.createDataFrame([(1, 2)], "id long, shortname long")
    problems = {r[1]: r[4] for r in schema_problems("mdl_role", bad.schema)}
    assert problems == {"id": "ok", "shortname": "incompatible"}
    folder = str(tmp_path)
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{folder}/mdl_role.parquet")
    with pytest.raises(SourceSchemaError, match="shortname: missing"):
        require_sources(spark, folder, ["mdl_role"])


def test_nothing_is_published_from_an_unusable_source(spark, odd, tmp_path):
    source, target = tmp_path / "source", tmp_path / "reports"
    for table in REQUIRED_COLUMNS:
        rows = read_table(spark, odd, table)
        (rows.drop("path") if table == "mdl_course_categories" else rows).write.parquet(f"{source}/{table}.parquet")
    for job in (publish_course_dimension, publish_course_activity, refresh):
        with pytest.raises(SourceSchemaError, match="mdl_course_categories.path: missing"):
            job(spark, str(source), str(target))
    assert not target.exists()
    publish_enrolment_roster(spark, str(source), str(target))  # doesn't read the categories
    assert [folder.name for folder in target.iterdir()] == [REPORT_TABLES["users"]]
    assert [(r.column_name, r.status) for r in run_source_schema_check(spark, str(source)).where("status != 'ok'").collect()] == [
        ("path", "missing")]


def test_report_columns_named_as_times_must_hold_them(spark, odd, tmp_path, monkeypatch):
    found = run_source_schema_check(spark, odd)
    assert found.where("status != 'ok'").isEmpty()
    assert {r.table_name for r in found.where("needed = 'timestamp'").collect()} >= {REPORT_TABLES["courses"], REPORT_TABLES["stats"]}
    monkeypatch.setattr("learnlytics.plans.refresh.run_conference_events",
                        lambda *args, **options: spark.createDataFrame([(1,)], "timecreated long"))
    assert [(r.table_name, r.column_name) for r in run_source_schema_check(spark, odd).where("status != 'ok'").collect()] == [
        (REPORT_TABLES["conference"], "timecreated")]
    with pytest.raises(PublishTypeError, match="conference.timecreated"):
        refresh(spark, odd, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_conform_by_name_rules(spark):
    df = spark.createDataFrame([(1, 2, dt.datetime(2023, 1, 1), 5, 7)],
                               "courseid long, total_users long, timeend timestamp_ntz, startdate long, showactivitydates int")
    stats = conform_by_name(df.drop("startdate", "showactivitydates"), "stats")
    assert dict(stats.dtypes) == {"courseid": "string", "total_users": "bigint", "timeend": "timestamp_ntz"}
    assert stats.first().courseid == "1"
    with pytest.raises(PublishTypeError):
        conform_by_name(df, "courses")
    courses = conform_by_name(df.drop("startdate"), "courses")
    assert dict(courses.dtypes)["showactivitydates"] == "string"


def test_replace_is_idempotent_and_append_accumulates(spark, odd, tmp_path):
    target = str(tmp_path)
    first = {r[0]: r[1] for r in refresh(spark, odd, target)}
    second = {r[0]: r[1] for r in refresh(spark, odd, target)}
    for report in ("courses", "courses_v2", "users", "stats"):
        assert first[report] == second[report]
    assert second["conference"] == 2 * first["conference"]
    stats = read_published(spark, target, REPORT_TABLES["stats"])
    assert dict(stats.dtypes)["total_users"] == "bigint" and dict(stats.dtypes)["courseid"] == "string"


def test_merge_adds_only_new_ids(spark, odd, tmp_path):
    target = str(tmp_path)
    log = read_table(spark, odd, "mdl_logstore_standard_log")
    part = log.where(F.col("id") % 2 == 0)
    added_first = merge_conference_events(spark, part, target)
    assert merge_conference_events(spark, part, target) == 0
    added_rest = merge_conference_events(spark, log, target)
    table = read_published(spark, target, MERGED_TABLE).drop("id_block")
    expected = log.where(F.col("component") == "mod_bigbluebuttonbn").select("id").distinct().count()
    assert added_first + added_rest == table.count() == expected
    assert table.select("event_id").distinct().count() == expected


def test_merge_stands_beside_the_published_report(spark, odd, tmp_path):
    target = str(tmp_path)
    log = read_table(spark, odd, "mdl_logstore_standard_log")
    rows = run_conference_events(spark, odd, target=target).count()
    assert merge_conference_events(spark, log, target) > 0
    assert merge_conference_events(spark, log, target) == 0
    run_conference_events(spark, odd, target=target)
    assert read_published(spark, target, CONFERENCE_TABLE).count() == 2 * rows
    with pytest.raises(ValueError, match="event_id"):
        merge_conference_events(spark, log, target, CONFERENCE_TABLE)


def test_profile_holds_distinct_values_of_a_few_columns_at_a_time(spark):
    columns = [f"c{i}" for i in range(2 * COLUMNS_AT_ONCE + 1)]
    table = spark.range(40).selectExpr(*[f"nullif(id % {i + 2}, 0) AS {c}" for i, c in enumerate(columns)])
    found = profile_table(table, "wide")
    assert {r.column_name: (r.position, r.distinct_values) for r in found.collect()} == {
        c: (i + 1, i + 1) for i, c in enumerate(columns)}
    unpivoted = [line for line in found._jdf.queryExecution().analyzed().toString().splitlines() if "Expand" in line]
    assert len(unpivoted) == 3
