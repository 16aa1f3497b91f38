"""Erasing accounts, time spent and course editions, on small rows that the tests make up."""

from __future__ import annotations

from conftest import rows_of_spark
from learnlytics.operators.events import time_spent
from learnlytics.operators.hierarchy import chain_ends
from learnlytics.operators.ordering import position_in_order
from learnlytics.plans.event_logs import LOGS, run_personal_data_erasure
from learnlytics.sources.snapshot import land_table
from learnlytics.sources.tables import read_table

DAY = 86_400


def test_erasing_landed_tables_in_place(spark, odd, tmp_path):
    landed = str(tmp_path)
    for table in (*LOGS.values(), "mdl_user"):
        land_table(spark, odd, table, landed)
    gone = [r.id for r in read_table(spark, odd, "mdl_user").where("deleted = 1").collect()]
    first = rows_of_spark(run_personal_data_erasure(spark, landed, landed))
    assert gone and not read_table(spark, landed, "mdl_user").where("deleted = 1").count()
    for table in LOGS.values():
        log = read_table(spark, landed, table)
        assert log.count() == read_table(spark, odd, table).select("id").distinct().count()
        assert not log.where(log["userid"].isin(gone) | log["relateduserid"].isin(gone) | log["realuserid"].isin(gone)).count()
    assert rows_of_spark(run_personal_data_erasure(spark, landed, landed)) == first


def test_time_spent_runs_on_past_midnight(spark):
    rows = [(1, 5, 10, DAY - 900), (2, 5, 11, DAY + 900), (2, 5, 11, DAY + 900), (3, 5, 10, DAY + 2701), (4, 5, 11, 3 * DAY - 1),
            (5, 5, 10, 5 * DAY), (6, 6, 10, DAY), (7, 0, 10, DAY)]
    log = spark.createDataFrame(rows, "id long, userid long, courseid long, timecreated long")
    found = {tuple(r) for r in time_spent(log).collect()}
    assert found == {(5, 10, 1800, 3, 3), (5, 11, 0, 2, 2), (6, 10, 0, 1, 1)}


def test_chains_of_any_length_and_circles(spark):
    chain = [(i, i - 1) for i in range(2, 301)] + [(1, None)]
    others = [(400, 999), (500, 501), (501, 502), (502, 500), (503, 502), (504, 504)]
    nodes = spark.createDataFrame(chain + others, "id long, link long")
    found = {tuple(r) for r in chain_ends(nodes, "id", "link").collect()}
    assert found == {(i, 1, i - 1) for i in range(1, 301)} | {(400, 400, 0)}
    assert chain_ends(nodes.where("false"), "id", "link").count() == 0


def test_positions_are_counted_across_time_buckets(spark):
    rows = [(key, i * 7 % 50 // 2, i) for key in (1, 2) for i in range(50)]
    found = position_in_order(spark.createDataFrame(rows, "key long, t long, id long"), ["key"], "t", "id", width=5).collect()
    for key in (1, 2):
        ordered = sorted((r for r in found if r.key == key), key=lambda r: (r.t, r.id))
        assert [(r.position, r.total) for r in ordered] == [(i, 50) for i in range(1, 51)]
