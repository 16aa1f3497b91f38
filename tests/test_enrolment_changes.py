"""Enrolment history and the roster kept from changes, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from learnlytics.plans.enrolments import ROSTER_QUERY, enrolment_roster, run_enrolment_roster, users_with_enrolments
from learnlytics.plans.history import enrolment_history
from learnlytics.sources.streams import ENROLMENT_CHANGES_SCHEMA
from learnlytics.sources.tables import JdbcSource, read_table
from learnlytics.streaming.roster import run_enrolment_roster_incremental
from test_streaming import stage

CHANGES = "mdl_user_enrolments_changes"
ENROLMENT = "id long, status long, enrolid long, userid long, timestart long, timeend long, modifierid long, " \
            "timecreated long, timemodified long"


def change(seq: int, deleted: int, key: int, status: int = 0, user: int = 5, modified: int = 0) -> tuple:
    return seq, 1000 + seq, deleted, key, status, 9, user, 0, 0, 2, 100, modified


def at(seconds: int | None) -> dt.datetime | None:
    return None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_history_of_changes_deletions_and_returns(spark):
    enrolments = spark.createDataFrame([(1, 0, 9, 5, 0, 0, 2, 100, 0), (2, 0, 9, 5, 0, 0, 2, 200, 0)], ENROLMENT)
    changes = [change(10, 0, 1, modified=7), change(20, 0, 1, status=1), change(20, 0, 1, status=1), change(30, 1, 1),
               change(31, 1, 1), change(40, 0, 1, status=1), change(50, 0, 3), change(60, 1, 3), change(5, 1, 4)]
    found = enrolment_history(enrolments, spark.createDataFrame(changes[::-1], ENROLMENT_CHANGES_SCHEMA).repartition(3))
    rows = sorted((r.id, r.version, r.status, r.valid_from, r.valid_to) for r in found.collect())
    assert rows == [(1, 1, 0, at(100), at(1020)), (1, 2, 1, at(1020), at(1030)), (1, 3, 1, at(1040), None),
                    (2, 1, 0, at(200), None), (3, 1, 0, at(1050), at(1060))]


@pytest.mark.parametrize("cuts", [[6], [1, 2, 3]])
def test_roster_follows_changes_in_any_order(spark, odd, tmp_path, cuts):
    """The result is that of the last change of each enrolment, however changes are cut into
    batches, delivered again or interrupted."""
    folder = str(tmp_path / "source")
    for table in ("mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role"):
        read_table(spark, odd, table).write.parquet(os.path.join(folder, f"{table}.parquet"))
    changes = read_table(spark, odd, CHANGES).checkpoint()
    paths = []
    for piece in range(6):
        rows = changes.where(F.pmod(F.hash("seq"), F.lit(6)) == piece).union(changes.where(F.col("seq") % 50 == piece))
        paths.append(str(tmp_path / f"part-{piece}"))
        rows.coalesce(1).write.parquet(paths[-1])
    target, done = str(tmp_path / "roster"), 0
    for cut in cuts:
        stage(spark, paths[done:done + cut], folder, CHANGES)
        done += cut
        result = run_enrolment_roster_incremental(spark, folder, target, files_per_batch=cut, user_block=300)
    last = changes.groupBy("id").agg(F.max_by(F.struct("*"), "seq").alias("last")).select("last.*")
    snapshot = read_table(spark, odd, "mdl_user_enrolments")
    now = (snapshot.join(last, "id", "left_anti")
           .unionByName(last.where("deleted <> 1").drop("seq", "changed_at", "deleted")))
    expected = enrolment_roster(read_table(spark, odd, "mdl_user"), now, *[read_table(spark, odd, t) for t in ("mdl_enrol", "mdl_role")])
    assert done == 6 and rows_of_spark(result) == rows_of_spark(expected)


def test_database_gets_one_statement_for_the_roster(spark, odd):
    """The tables of a folder stand in for the database, which would evaluate the statement."""
    asked = []

    class Database(JdbcSource):
        def query(self, spark, sql):
            asked.append(sql)
            return spark.sql(sql)

        def read(self, spark, table):
            raise AssertionError(f"{table} was read by itself")

    tables = ("mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role")
    for table in tables:
        read_table(spark, odd, table).createOrReplaceTempView(table)
    assert rows_of_spark(run_enrolment_roster(spark, Database("jdbc:none"))) == rows_of_spark(run_enrolment_roster(spark, odd))
    assert asked == [ROSTER_QUERY]
    assert spark.sql(ROSTER_QUERY).columns == users_with_enrolments(*[read_table(spark, odd, t) for t in tables]).columns
