"""Streaming jobs over the event log and the activity counters."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.functions.time import epoch_to_timestamp, lookback_cutoff, timestamp_to_epoch, utc_day
from learnlytics.operators.events import daily_sessions, known_user, with_session
from learnlytics.plans.activity import DEFAULT_AS_OF, DEFAULT_DAYS, course_names
from learnlytics.plans.conference import merge_conference_events, read_merged_conference_events
from learnlytics.plans.courses import course_dimension
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sinks.publish import read_published, table_exists
from learnlytics.sinks.batches import read_batches, replace_partitions, write_batch
from learnlytics.sources.streams import read_table_stream
from learnlytics.sources.tables import read_table

LOG = "mdl_logstore_standard_log"
# How late an event may arrive (behind the newest event seen) and still count. Spark also
# drops what lies right at a watermark, so the bound of eight days gets a second more.
LATENESS = "8 days 1 second"
LANDED_TABLE = "log"
QUARANTINE_TABLE = "log_quarantine"
ID_BLOCK = 1_000_000


def _folders(spark: SparkSession, name: str, target: str | None, checkpoint: str | None):
    shared_dir(spark)
    run = uuid.uuid4().hex
    target = target or scratch_path(spark, f"{name}-{run}/table")
    checkpoint = checkpoint or f"{target.rstrip('/')}-checkpoint"
    return target, checkpoint


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Give every micro-batch of the input that is there now to ``handler``.

    A handler may read a batch of plain rows several times, each time only the columns it
    needs. One that comes out of a stateful step should be read once, since every reading
    runs that step again.
    """
    query = (stream.writeStream.outputMode("append").foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_ts", F.timestamp_seconds("timecreated"))


# -- conference events ---------------------------------------------------------

def stream_conference_events(spark: SparkSession, log_stream: DataFrame, target: str,
                             checkpoint: str) -> None:
    """Merge each micro-batch of log rows into the conference table by log id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_conference_events(spark, batch, target)
    run_batches(log_stream, handle, checkpoint)


def run_conference_events_stream(spark: SparkSession, source: str, target: str | None = None,
                                 checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    target, checkpoint = _folders(spark, "conference-stream", target, checkpoint)
    stream_conference_events(spark, read_table_stream(spark, source, LOG, files_per_batch), target, checkpoint)
    return read_merged_conference_events(spark, target)


# -- landing the log -----------------------------------------------------------

def stream_log_ingest(spark: SparkSession, log_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Land log batches so each event id is stored once.

    Rows without an id or time go to the quarantine table (one partition per
    batch, rewritten when a batch is replayed). Valid rows are de-duplicated
    within the batch and against the landed table, which is partitioned by
    blocks of ids so that only blocks between the batch's smallest and largest id are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("id").isNull() | F.col("timecreated").isNull())
        write_batch(bad, f"{target}/{QUARANTINE_TABLE}", batch_id)
        valid = (batch.where(F.col("id").isNotNull() & F.col("timecreated").isNotNull())
                 .withColumn("id_block", F.floor(F.col("id") / ID_BLOCK)))
        good = valid.dropDuplicates(["id_block", "id"])
        if table_exists(spark, target, LANDED_TABLE):
            first, last = valid.agg(F.min("id_block"), F.max("id_block")).first()
            present = (read_published(spark, target, LANDED_TABLE)
                       .where(F.col("id_block").between(first, last)).select("id_block", "id"))
            good = good.join(present, ["id_block", "id"], "left_anti")
        good.hint("rebalance", "id_block").write.mode("append").partitionBy("id_block").parquet(f"{target}/{LANDED_TABLE}")
    run_batches(log_stream, handle, checkpoint)


def run_log_stream_ingest(spark: SparkSession, source: str, target: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    target, checkpoint = _folders(spark, "log-ingest", target, checkpoint)
    stream_log_ingest(spark, read_table_stream(spark, source, LOG, files_per_batch), target, checkpoint)
    landed = read_published(spark, target, LANDED_TABLE)
    return landed.select(*[c for c in read_table(spark, source, LOG).columns])


# -- counts --------------------------------------------------------------------

def counted_events(log_stream: DataFrame, *columns: str) -> DataFrame:
    """Each event once, without those that arrive too late to count: its id, time and the
    given columns."""
    events = _event_time(log_stream.select("id", "timecreated", *columns))
    return events.withWatermark("_ts", LATENESS).dropDuplicates(["id", "_ts"])


HOURLY_SCHEMA = "window_start timestamp_ntz, component string, events long"


def stream_hourly_counts(spark: SparkSession, log_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Write each batch's new events per UTC hour and component."""
    hour = epoch_to_timestamp(F.floor(F.col("timecreated") / 3600) * 3600).alias("window_start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(hour, "component").agg(F.count(F.lit(1)).alias("events")), target, batch_id)
    run_batches(counted_events(log_stream, "component"), handle, checkpoint)


def run_log_stream_hourly_counts(spark: SparkSession, source: str, target: str | None = None,
                                 checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Events per hour and component, added up over all batches so far."""
    target, checkpoint = _folders(spark, "hourly-counts", target, checkpoint)
    stream_hourly_counts(spark, read_table_stream(spark, source, LOG, files_per_batch), target, checkpoint)
    return (read_batches(spark, target, HOURLY_SCHEMA).groupBy("window_start", "component")
            .agg(F.sum("events").alias("events")))


DAILY_SCHEMA = "day date, userid long, events long"


def stream_daily_activity(spark: SparkSession, log_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Write each batch's new events per UTC day and user."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(utc_day("timecreated").alias("day"), "userid")
                    .agg(F.count(F.lit(1)).alias("events")), target, batch_id)
    run_batches(counted_events(log_stream, "userid"), handle, checkpoint)


def run_daily_active_users_stream(spark: SparkSession, source: str, target: str | None = None,
                                  checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily distinct known users and events. Both come from the same events, each of which
    counts or is too late once and for all."""
    target, checkpoint = _folders(spark, "daily-active", target, checkpoint)
    stream_daily_activity(spark, read_table_stream(spark, source, LOG, files_per_batch), target, checkpoint)
    return (read_batches(spark, target, DAILY_SCHEMA).groupBy("day")
            .agg(F.countDistinct(known_user()).alias("users"), F.sum("events").alias("events")))


# -- course activity, incrementally --------------------------------------------

ACTIVITY_KEYS = ["type_stat", "courseid", "timeend", "stattype"]
COUNTER_COLUMNS = ["total_users", "reads_sum", "reads_n", "writes_sum", "writes_n"]
COUNTER_SCHEMA = ("type_stat string, courseid long, timeend long, stattype string, "
                  + ", ".join(f"{c} long" for c in COUNTER_COLUMNS))


def _activity_deltas(batch: DataFrame, cutoff: int) -> DataFrame:
    return (batch.where(F.col("timeend") > cutoff)
            .groupBy(*ACTIVITY_KEYS)
            .agg(F.count("userid").alias("total_users"),
                 F.sum(F.coalesce("statsreads", F.lit(0))).alias("reads_sum"),
                 F.count("statsreads").alias("reads_n"),
                 F.sum(F.coalesce("statswrites", F.lit(0))).alias("writes_sum"),
                 F.count("statswrites").alias("writes_n")))


def report_rows(counters: DataFrame, dimension: DataFrame) -> DataFrame:
    """The activity report: counters with today's course names, and NULL sums where every
    summed value was NULL."""
    names = course_names(dimension)
    joined = counters.join(names, counters["courseid"] == names["id"], "left")
    return joined.select(
        counters["courseid"], epoch_to_timestamp(counters["timeend"]).alias("timeend"), "stattype", "total_users",
        F.when(F.col("reads_n") > 0, F.col("reads_sum")).alias("statsreads"),
        F.when(F.col("writes_n") > 0, F.col("writes_sum")).alias("statswrites"),
        "type_stat", names["id"], "course_name", "principal_category", "main_category")


STATS_TABLE = "course_activity"


def stream_course_activity(spark: SparkSession, stats_stream: DataFrame, dimension: DataFrame, root: str,
                           checkpoint: str, as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> None:
    """Keep the published course activity report under ``root`` current.

    Each batch's rows are totalled per group and kept as counters. Sums and counts are
    additive, so backfilled rows for old periods simply update their group. The report is
    partitioned by period (the day that ends it); a batch replaces only the periods that
    it has rows of, with the course names of the moment.
    """
    cutoff = lookback_cutoff(as_of, days)
    folder = f"{root}/counters"
    report = StructType([*report_rows(spark.createDataFrame([], COUNTER_SCHEMA), dimension).schema]).add("period", "long")
    replace_partitions(spark.createDataFrame([], report), f"{root}/{STATS_TABLE}", "period")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_activity_deltas(batch, cutoff), folder, batch_id)
        periods = [row.timeend for row in batch.where(F.col("timeend") > cutoff).select("timeend").distinct().collect()]
        same_days = sorted({period // 86400 for period in periods})
        counters = (read_batches(spark, folder, COUNTER_SCHEMA).where(F.floor(F.col("timeend") / 86400).isin(same_days))
                    .groupBy(*ACTIVITY_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTER_COLUMNS]))
        period = F.floor(timestamp_to_epoch("timeend") / 86400)
        replace_partitions(report_rows(counters, dimension).withColumn("period", period).hint("rebalance", "period"),
                           f"{root}/{STATS_TABLE}", "period")
    run_batches(stats_stream, handle, checkpoint)


def run_course_activity_incremental(spark: SparkSession, source: str, target: str | None = None,
                                    checkpoint: str | None = None, files_per_batch: int | None = None,
                                    as_of: str | dt.date = DEFAULT_AS_OF,
                                    days: int = DEFAULT_DAYS) -> DataFrame:
    """Bring the published activity report up to date with new counter rows, and return it."""
    target, checkpoint = _folders(spark, "activity-incremental", target, checkpoint)
    monthly = read_table_stream(spark, source, "mdl_stats_user_monthly", files_per_batch).withColumn(
        "type_stat", F.lit("monthly"))
    weekly = read_table_stream(spark, source, "mdl_stats_user_weekly", files_per_batch).withColumn(
        "type_stat", F.lit("weekly"))
    dimension = course_dimension(read_table(spark, source, "mdl_course"),
                                 read_table(spark, source, "mdl_course_categories"), 2)
    stream_course_activity(spark, monthly.unionByName(weekly), dimension, target, checkpoint, as_of, days)
    schema = report_rows(spark.createDataFrame([], COUNTER_SCHEMA), dimension).schema
    return spark.read.schema(schema).parquet(f"{target}/{STATS_TABLE}").select(*schema.names)


# -- user sessions -------------------------------------------------------------

SESSION_SCHEMA = "userid long, _start long, _end long, events long, course_set array<long>"
LATENESS_SECONDS = 8 * 86400 + 1
CLOSED_SESSIONS = "closed_sessions"


def _merge_session_batch(stored: DataFrame, events: DataFrame, gap: int) -> DataFrame:
    """The stored sessions with the batch's events merged into them. Events are first put
    together within each day, so what is sorted by user is a table of sessions."""
    fresh = daily_sessions(events, gap).select("userid", "_start", "_end", "events", F.col("_courses").alias("course_set"))
    return (with_session(stored.unionByName(fresh), gap).groupBy("userid", "_session")
            .agg(F.max("_end").alias("_end"), F.sum("events").alias("events"),
                 F.array_distinct(F.flatten(F.collect_list("course_set"))).alias("course_set"))
            .select("userid", F.col("_session").alias("_start"), "_end", "events", "course_set"))


OPEN_SCHEMA = f"{SESSION_SCHEMA}, written long"


def _open_sessions(spark: SparkSession, root: str, batch_id: int | None = None) -> tuple[DataFrame, int | None]:
    """The sessions left open by the batch before ``batch_id``, by default by the newest, and
    the time of the newest event so far.

    Open sessions lie in two folders that batches write in turn, so the state that a batch
    started from is there until the batch after it. A row without a user marks which batch
    a folder is from, and the newest time.
    """
    marks = {}
    for turn in (0, 1):
        if table_exists(spark, root, f"open_sessions_{turn}"):
            rows = spark.read.schema(OPEN_SCHEMA).parquet(f"{root}/open_sessions_{turn}")
            mark = rows.where("userid IS NULL").first()
            if mark and (batch_id is None or mark.written < batch_id):
                marks[mark.written] = rows.where("userid IS NOT NULL").drop("written"), mark["_end"]
    return marks[max(marks)] if marks else (spark.createDataFrame([], SESSION_SCHEMA), None)


def stream_user_sessions(spark: SparkSession, log_stream: DataFrame, root: str, checkpoint: str,
                         gap: int = 1800) -> DataFrame:
    """Keep every user's sessions current as events arrive, and return them all.

    Events are de-duplicated by id within the lateness bound; each batch's events are
    merged with the open sessions of their users, so a late event can extend, bridge or
    add sessions. Spark drops late events by the watermark of the batch before, so a
    session that ended more than the lateness bound plus ``gap`` before the newest event
    of earlier batches can't change any more. It moves to ``<root>/closed_sessions``,
    once. What a batch writes again is thus bounded by the sessions of some eight days.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored, newest = _open_sessions(spark, root, batch_id)
        sessions = _merge_session_batch(stored, batch, gap).persist()
        closed = F.lit(False) if newest is None else F.col("_end") < newest - LATENESS_SECONDS - gap
        write_batch(sessions.where(closed), f"{root}/{CLOSED_SESSIONS}", batch_id)
        latest = max(t for t in (newest, sessions.agg(F.max("_end")).first()[0], 0) if t is not None)
        mark = spark.createDataFrame([(None, None, latest, None, None)], SESSION_SCHEMA)
        (sessions.where(~closed).unionByName(mark).withColumn("written", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{root}/open_sessions_{batch_id % 2}"))
        sessions.unpersist()
    run_batches(counted_events(log_stream.where(F.col("userid") != 0), "userid", "courseid"), handle, checkpoint)
    return _open_sessions(spark, root)[0].unionByName(read_batches(spark, f"{root}/{CLOSED_SESSIONS}", SESSION_SCHEMA))


def run_user_sessions_stream(spark: SparkSession, source: str, target: str | None = None,
                             checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    target, checkpoint = _folders(spark, "user-sessions", target, checkpoint)
    sessions = stream_user_sessions(spark, read_table_stream(spark, source, LOG, files_per_batch), target, checkpoint)
    return sessions.select("userid", epoch_to_timestamp("_start").alias("session_start"),
                           epoch_to_timestamp("_end").alias("session_end"), "events",
                           F.size("course_set").cast("long").alias("courses"))
