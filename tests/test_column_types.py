"""Published column types follow each report's name rule."""

from __future__ import annotations

from learnlytics.plans.refresh import run_published_column_types


def test_published_types(spark, odd):
    rows = run_published_column_types(spark, odd).collect()
    kinds = {(r.report, r.column_name): r.published_type for r in rows}
    assert kinds[("courses", "startdate")] == "timestamp"
    assert kinds[("courses", "showactivitydates")] == "text"
    assert kinds[("courses_v2", "category_lvl3")] == "text"
    assert kinds[("users", "enrol_user_timestart")] == "timestamp"
    assert kinds[("users", "enrol_startdate")] == "text"
    assert kinds[("stats", "total_users")] == "bigint"
    assert kinds[("stats", "courseid")] == "text"
    assert kinds[("stats", "timeend")] == "timestamp"
    assert kinds[("conference", "time")] == "timestamp"
    for report, width in (("courses", 44), ("courses_v2", 46), ("users", 32), ("stats", 11), ("conference", 9)):
        positions = sorted(r.position for r in rows if r.report == report)
        assert positions == list(range(1, width + 1))
