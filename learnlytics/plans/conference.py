"""Web-conference (BigBlueButton) events from the event log.

The published conference table holds the log rows of the conference component
with a readable time and a decoded context level. The classic job appends every
matching row on each run (so reruns repeat rows; ``mode="overwrite"`` replaces
instead); :func:`merge_conference_events` upserts by log id so that reruns and
re-delivered rows add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.codes import decode_context_level
from learnlytics.functions.time import epoch_to_local_time, epoch_to_timestamp, month_start, timestamp_to_epoch, utc_day
from learnlytics.operators.events import distinct_events, known_user
from learnlytics.operators.ordering import neighbour_in_order
from learnlytics.plans.activity import course_names
from learnlytics.plans.courses import course_dimension
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sinks.publish import JdbcTarget, publish, read_published, table_exists, target_path
from learnlytics.sources.tables import JdbcSource, read_table

# The log component of web-conference activities.
CONFERENCE_COMPONENT = "mod_bigbluebuttonbn"
JOIN_ACTION = "joined"
LEAVE_ACTION = "left"
CONFERENCE_TABLE = "conference_events"
# The merged table has a key, which the published report lacks, so it stands beside it.
MERGED_TABLE = "conference_events_by_id"
LOG = "mdl_logstore_standard_log"


def conference_rows(log: DataFrame) -> DataFrame:
    return log.where(F.col("component") == CONFERENCE_COMPONENT)


def conference_columns(tz: str = "UTC") -> list:
    return [epoch_to_local_time("timecreated", tz).alias("time"), F.col("component"),
            F.col("eventname"), decode_context_level("contextlevel").alias("event_context"),
            F.col("action"), F.col("origin"), F.col("ip").alias("ip_address"),
            F.col("courseid").alias("course_id"), F.col("userid").alias("user_id")]


def conference_events(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every conference log row (copies kept) with its wall-clock time in ``tz``."""
    return conference_rows(log).select(*conference_columns(tz))


def run_conference_events(spark: SparkSession, source: str | JdbcSource, tz: str = "UTC",
                          target: str | JdbcTarget | None = None, mode: str = "append") -> DataFrame:
    """Conference events; with ``target``, also written there as
    ``conference_events``, appended by default (``mode="overwrite"`` replaces)."""
    from learnlytics.sinks.publish import publish_report
    events = conference_events(read_table(spark, source, LOG), tz)
    return publish_report(events, "conference", target, CONFERENCE_TABLE, mode)


def keyed_conference_events(log: DataFrame) -> DataFrame:
    """Conference events once per log id, with ``event_id`` (UTC times)."""
    rows = conference_rows(log)
    return distinct_events(rows).select(F.col("id").alias("event_id"), *conference_columns("UTC"))


# Width of the id ranges the merged conference table is partitioned by.
ID_BLOCK = 1_000_000


def merge_conference_events(spark: SparkSession, log: DataFrame, target: str | JdbcTarget,
                            table: str = MERGED_TABLE) -> int:
    """Upsert conference events into ``target.table`` by ``event_id``.

    Only ids the table lacks are appended, so merging the same rows again adds
    nothing. A folder target is partitioned by ranges of ``ID_BLOCK`` ids, and a merge
    reads back only ranges between its smallest and its largest id. Returns the number
    of rows added. A table without ``event_id``, such as the published report, is refused.
    """
    shared_dir(spark)
    fresh = keyed_conference_events(log)
    folder = not isinstance(target, JdbcTarget)
    keys = ["event_id"]
    if folder:
        keys = ["id_block", "event_id"]
        fresh = fresh.withColumn("id_block", F.floor(F.col("event_id") / F.lit(ID_BLOCK)))
    if table_exists(spark, target, table):
        present = read_published(spark, target, table)
        if missing := set(keys) - set(present.columns):
            raise ValueError(f"table {table} can't be merged into: it has no {', '.join(sorted(missing))}")
        first, last = conference_rows(log).agg(F.min("id"), F.max("id")).first()
        present = present.where(F.col("event_id").between(first, last))
        if folder and first is not None:
            present = present.where(F.col("id_block").between(first // ID_BLOCK, last // ID_BLOCK))
        fresh = fresh.join(present.select(*keys), keys, "left_anti")
    fresh = fresh.checkpoint()
    if folder:
        fresh.write.mode("append").partitionBy("id_block").parquet(target_path(target, table))
    else:
        publish(fresh, target, table, "append")
    return fresh.count()


def read_merged_conference_events(spark: SparkSession, target: str | JdbcTarget,
                                  table: str = MERGED_TABLE) -> DataFrame:
    """The merged conference table in its published columns."""
    return read_published(spark, target, table).drop("id_block")


def run_conference_events_merge(spark: SparkSession, source: str | JdbcSource,
                                target: str | JdbcTarget | None = None) -> DataFrame:
    """Merge the log's conference events into ``target`` and return the table.

    Without ``target`` a new folder under the shared folder is used.
    """
    target = target or scratch_path(spark, f"conference-merge-{uuid.uuid4().hex}")
    merge_conference_events(spark, read_table(spark, source, LOG), target)
    return read_merged_conference_events(spark, target)


def conference_attendance(log: DataFrame) -> DataFrame:
    joins = conference_rows(log).where(F.col("action") == JOIN_ACTION)
    return (joins.groupBy("courseid", "contextinstanceid", utc_day("timecreated").alias("day"))
            .agg(F.countDistinct("id").alias("joins"), F.countDistinct(known_user()).alias("attendees")))


def run_conference_attendance(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return conference_attendance(read_table(spark, source, LOG))


def conference_meeting_durations(log: DataFrame, width: int = 86_400) -> DataFrame:
    """Each join paired with the same user's next event in that activity, when it is a leave."""
    events = distinct_events(
        conference_rows(log)
        .where(F.col("action").isin(JOIN_ACTION, LEAVE_ACTION) & (F.col("userid") != 0))
        .select("id", "userid", "contextinstanceid", "courseid", "action", "timecreated"))
    paired = neighbour_in_order(events, ["userid", "contextinstanceid"], "timecreated", "id",
                                ["action", "timecreated"], direction="next", width=width)
    return (paired.where((F.col("action") == JOIN_ACTION) & (F.col("next_action") == LEAVE_ACTION))
            .select(F.col("id").alias("join_id"), "userid", "contextinstanceid", "courseid",
                    epoch_to_timestamp("timecreated").alias("joined_at"),
                    epoch_to_timestamp("next_timecreated").alias("left_at"),
                    (F.col("next_timecreated") - F.col("timecreated")).alias("seconds")))


def run_conference_meeting_durations(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return conference_meeting_durations(read_table(spark, source, LOG))


DAY = 86_400


def conference_peak_load(durations: DataFrame, longest: int = DAY) -> DataFrame:
    """The most people in meetings at once on each UTC day, when that was first so, and the
    time spent in meetings.

    ``durations`` has one attendance a row, from ``joined_at`` up to but not including
    ``left_at``. Those of more than ``longest`` seconds lack their true leave and are left
    out. An attendance counts in every day that it touches, with its part of it.

    Arrivals and departures are first added up for each second, so the sweep over a day
    passes at most 86,400 rows, however many people meet.
    """
    start = timestamp_to_epoch("joined_at")
    spans = (durations.where((F.col("seconds") > 0) & (F.col("seconds") <= longest))
             .select(start.alias("_from"), (start + F.col("seconds")).alias("_to")))
    first, last = F.floor(F.col("_from") / DAY), F.floor((F.col("_to") - 1) / DAY)
    parts = (spans.select("*", F.explode(F.sequence(first, last)).alias("_day"))
             .select("_day", F.greatest("_from", F.col("_day") * DAY).alias("_from"),
                     F.least("_to", (F.col("_day") + 1) * DAY).alias("_to")))
    moves = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("_to").alias("at"), F.lit(-1).alias("change"))))
    by_second = (parts.select("_day", moves.alias("_move")).groupBy("_day", F.col("_move.at").alias("_at"))
                 .agg(F.sum("_move.change").alias("_change"), F.sum(F.col("_move.change") * F.col("_move.at")).alias("_time")))
    present = F.sum("_change").over(Window.partitionBy("_day").orderBy("_at"))
    return (by_second.withColumn("_present", present).groupBy("_day")
            .agg(F.max(F.struct("_present", (-F.col("_at")).alias("_before"))).alias("_peak"), F.sum("_time").alias("_time"))
            .select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), F.col("_peak._present").alias("peak"),
                    epoch_to_timestamp(-F.col("_peak._before")).alias("peak_at"), (-F.col("_time")).alias("attendance_seconds")))


def run_conference_peak_load(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return conference_peak_load(run_conference_meeting_durations(spark, source))


def conference_usage_by_category(log: DataFrame, dimension: DataFrame) -> DataFrame:
    """Conference events, users and courses per top-level category and month."""
    names = course_names(dimension).select(F.col("id").alias("_cid"), "principal_category")
    rows = conference_rows(log).select("id", "userid", "courseid", "timecreated")
    joined = rows.join(names, rows["courseid"] == names["_cid"], "left")
    return (joined.groupBy("principal_category", month_start(utc_day("timecreated")).alias("month"))
            .agg(F.countDistinct("id").alias("events"), F.countDistinct(known_user()).alias("users"),
                 F.countDistinct("courseid").alias("courses")))


def run_conference_usage_by_category(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    dimension = course_dimension(read_table(spark, source, "mdl_course"),
                                 read_table(spark, source, "mdl_course_categories"), 2)
    return conference_usage_by_category(read_table(spark, source, LOG), dimension)
