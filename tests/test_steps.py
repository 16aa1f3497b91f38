"""Single steps of the report jobs against answers worked out by other means."""

from __future__ import annotations

from conftest import assert_same_rows
from learnlytics.plans.activity import run_sort_by_reads
from learnlytics.plans.steps import run_fill_defaults, run_left_join_chain, run_query_scan


def test_query_scan_reads_any_raw_table(spark, odd):
    query = ("SELECT c.id, count(e.id) AS methods FROM mdl_course c LEFT JOIN mdl_enrol e ON e.courseid = c.id "
             "GROUP BY c.id")
    assert_same_rows(run_query_scan(spark, odd, query), query, odd)


def test_join_chain_keeps_every_active_user(spark, odd):
    chain = """SELECT u.id, ue.enrolid AS method, e.courseid, r.shortname FROM mdl_user u
               LEFT JOIN mdl_user_enrolments ue ON ue.userid = u.id LEFT JOIN mdl_enrol e ON e.id = ue.enrolid
               LEFT JOIN mdl_role r ON r.id = e.roleid
               WHERE CAST(u.deleted AS INT) <> 1 AND CAST(u.suspended AS INT) <> 1"""
    columns = ["id", "enrol_user_enrolid AS method", "enrol_courseid AS courseid", "role_name AS shortname"]
    assert_same_rows(run_left_join_chain(spark, odd).selectExpr(*columns), chain, odd)
    filled = chain.replace("e.courseid,", "coalesce(e.courseid, 0) AS courseid,").replace(
        "r.shortname FROM", "coalesce(r.shortname, 'no_enroled') AS shortname FROM")
    assert_same_rows(run_fill_defaults(spark, odd).selectExpr(*columns), filled, odd)


def test_report_is_ordered_by_reads(spark, odd):
    reads = [row.statsreads for row in run_sort_by_reads(spark, odd).select("statsreads").collect()]
    known = [value for value in reads if value is not None]
    assert reads == sorted(known) + [None] * (len(reads) - len(known)) and len(set(known)) > 1
