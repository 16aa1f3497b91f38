"""Streaming jobs give the batch answer when the input arrives in several
files, out of id order, with repeated rows, and across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of_spark
from learnlytics.plans.activity import run_course_activity
from learnlytics.plans.conference import keyed_conference_events
from learnlytics.plans.logs import daily_active_users
from learnlytics.streaming import jobs
from learnlytics.sources.streams import read_table_stream
from learnlytics.sources.tables import read_table

LOG = "mdl_logstore_standard_log"


def split_into_files(spark, df, folder, table, pieces, key="id"):
    """Write ``df`` as ``pieces`` files, cut by ranges of ``key``; returns the file paths."""
    bounded = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(key)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, "parts", f"{table}-{i:03d}")
        bounded.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


_delivered = [0]


def stage(spark, paths, stream_folder, table):
    """Deliver the given part folders into ``<stream_folder>/<table>.parquet``.

    The stream reads new files in order of modification time, so each delivered
    file gets a later time than the one before, as files arriving one by one would.
    """
    target = os.path.join(stream_folder, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dest = os.path.join(target, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(dest):
                    with open(os.path.join(p, name), "rb") as src, open(dest, "wb") as out:
                        out.write(src.read())
                    _delivered[0] += 1
                    stamp = 1_700_000_000 + _delivered[0] * 10
                    os.utime(dest, (stamp, stamp))


@pytest.fixture()
def log_stream_folder(spark, odd, tmp_path):
    log = read_table(spark, odd, LOG)
    # Repeat some rows so copies arrive in different files.
    log = log.unionByName(log.where(F.col("id") % 97 == 0))
    paths = split_into_files(spark, log, str(tmp_path), LOG, 6)
    return log, paths, str(tmp_path / "stream")


def test_log_ingest_and_conference_survive_restart(spark, log_stream_folder, tmp_path):
    log, paths, folder = log_stream_folder
    target, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    conf_target, conf_checkpoint = str(tmp_path / "conf"), str(tmp_path / "conf-cp")
    stage(spark, paths[:3], folder, LOG)
    jobs.run_log_stream_ingest(spark, folder, target, checkpoint)
    jobs.run_conference_events_stream(spark, folder, conf_target, conf_checkpoint)
    stage(spark, paths[3:], folder, LOG)
    landed = jobs.run_log_stream_ingest(spark, folder, target, checkpoint)
    conference = jobs.run_conference_events_stream(spark, folder, conf_target, conf_checkpoint)
    assert rows_of_spark(landed) == rows_of_spark(log.dropDuplicates(["id"]))
    assert rows_of_spark(conference) == rows_of_spark(keyed_conference_events(log))


def test_daily_counts_survive_restart(spark, log_stream_folder, tmp_path):
    log, paths, folder = log_stream_folder
    target, checkpoint = str(tmp_path / "dau"), str(tmp_path / "dau-cp")
    stage(spark, paths[:2], folder, LOG)
    jobs.run_daily_active_users_stream(spark, folder, target, checkpoint)
    stage(spark, paths[2:], folder, LOG)
    result = jobs.run_daily_active_users_stream(spark, folder, target, checkpoint)
    assert rows_of_spark(result) == rows_of_spark(daily_active_users(log))


def test_incremental_activity_matches_rebuild(spark, odd, tmp_path):
    folder = str(tmp_path / "stream")
    parts = {}
    for table in ("mdl_stats_user_monthly", "mdl_stats_user_weekly"):
        parts[table] = split_into_files(spark, read_table(spark, odd, table), str(tmp_path), table, 4)
        stage(spark, parts[table][:2], folder, table)
    for table in ("mdl_course", "mdl_course_categories"):
        read_table(spark, odd, table).write.parquet(os.path.join(folder, f"{table}.parquet"))
    target, checkpoint = str(tmp_path / "act"), str(tmp_path / "act-cp")
    jobs.run_course_activity_incremental(spark, folder, target, checkpoint)
    for table, paths in parts.items():
        stage(spark, paths[2:], folder, table)
    result = jobs.run_course_activity_incremental(spark, folder, target, checkpoint)
    assert rows_of_spark(result) == rows_of_spark(run_course_activity(spark, odd))


def test_sessions_stream_matches_batch_after_restart(spark, log_stream_folder, tmp_path):
    from learnlytics.plans.logs import user_sessions
    log, paths, folder = log_stream_folder
    target, checkpoint = str(tmp_path / "sess"), str(tmp_path / "sess-cp")
    # Sessions that straddle the stop are bridged by the second run.
    stage(spark, paths[:3], folder, LOG)
    jobs.run_user_sessions_stream(spark, folder, target, checkpoint)
    stage(spark, paths[3:], folder, LOG)
    result = jobs.run_user_sessions_stream(spark, folder, target, checkpoint)
    assert rows_of_spark(result) == rows_of_spark(user_sessions(log))


def test_closed_sessions_are_emitted_once_and_final(spark, log_stream_folder, tmp_path):
    from learnlytics.plans.logs import user_sessions
    log, paths, folder = log_stream_folder
    target, checkpoint = str(tmp_path / "sess"), str(tmp_path / "sess-cp")
    stage(spark, paths[:4], folder, LOG)
    jobs.run_user_sessions_stream(spark, folder, target, checkpoint)
    stage(spark, paths[4:], folder, LOG)
    jobs.run_user_sessions_stream(spark, folder, target, checkpoint)
    closed = spark.read.parquet(os.path.join(target, "closed_sessions")).drop("batch")
    keys = [(r.userid, r._start) for r in closed.collect()]
    assert keys and len(keys) == len(set(keys))
    epoch = dt.datetime(1970, 1, 1)
    final = {(r.userid, int((r.session_start - epoch).total_seconds())): r.events
             for r in user_sessions(log).collect()}
    assert all(final.get((r.userid, r._start)) == r.events for r in closed.collect())


def test_small_files_share_a_batch_and_blocks_stay_in_few_files(spark, log_stream_folder, tmp_path):
    log, paths, folder = log_stream_folder
    stage(spark, paths, folder, LOG)
    target, checkpoint = tmp_path / "out", tmp_path / "cp"
    landed = jobs.run_log_stream_ingest(spark, folder, str(target), str(checkpoint))
    assert landed.count() == log.select("id").distinct().count()
    assert [p.name for p in (checkpoint / "commits").iterdir() if p.name.isdigit()] == ["0"]
    blocks = list((target / "log").glob("id_block=*"))
    assert blocks and all(len(list(block.glob("*.parquet"))) == 1 for block in blocks)


def test_only_the_columns_asked_for_pass_through_the_state(spark, odd):
    events = jobs.counted_events(read_table_stream(spark, odd, LOG), "component")
    assert events.columns == ["id", "timecreated", "component", "_ts"]


def test_events_bridge_and_extend_stored_sessions(spark):
    stored = spark.createDataFrame([(1, 1000, 2000, 3, [7]), (1, 5000, 6000, 2, [8]), (2, 0, 10, 2, [7])], jobs.SESSION_SCHEMA)
    events = spark.createDataFrame([(1, 1, 9, 3500), (2, 1, 7, 1500), (3, 1, 8, 90_000), (4, 3, 7, 50)],
                                   "id long, userid long, courseid long, timecreated long")
    found = {(r.userid, r._start, r._end, r.events, tuple(sorted(r.course_set)))
             for r in jobs._merge_session_batch(stored, events, 1800).collect()}
    assert found == {(1, 1000, 6000, 7, (7, 8, 9)), (1, 90_000, 90_000, 1, (8,)), (2, 0, 10, 2, (7,)), (3, 50, 50, 1, (7,))}
