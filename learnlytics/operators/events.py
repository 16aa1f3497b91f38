"""Operators over the event log.

The log may deliver an event more than once; copies share the event ``id`` and
all values. Counting distinct ids counts events. Per-user and per-course work
is split so that a user or course holding a large share of all events never
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_to_timestamp, utc_day
from learnlytics.operators.ordering import running_max_in_order

SESSION_GAP = 1800


def distinct_events(log: DataFrame) -> DataFrame:
    """The log with each event id once (copies of an id are identical)."""
    return log.dropDuplicates(["id"])


def known_user(col: str = "userid"):
    """``userid`` where it names a user (0 is anonymous or the system), else NULL."""
    return F.when(F.col(col) != 0, F.col(col))


def _opened(start: Column, previous_end: Column, gap: int) -> Column:
    """``start`` where it opens a session, else NULL."""
    return F.when(F.coalesce(start - previous_end > gap, F.lit(True)), start)


def daily_sessions(events: DataFrame, gap: int = SESSION_GAP, width: int = 86_400) -> DataFrame:
    """Sessions of each user within time buckets of ``width`` seconds: ``userid, _bucket,
    _start, _end, events, _courses``. Copies of an event count once.

    Events are dealt out once, by user and bucket, so a user with a large share of all
    events is spread over many tasks.
    """
    time = F.col("timecreated")
    bucket = Window.partitionBy("userid", "_bucket").orderBy("timecreated", "id")
    return (events.select("id", "userid", "courseid", "timecreated", F.floor(time / F.lit(width)).alias("_bucket"))
            .repartition("userid", "_bucket").dropDuplicates(["userid", "_bucket", "id"])
            .withColumn("_open", _opened(time, F.lag(time).over(bucket), gap))
            .withColumn("_start", F.max("_open").over(bucket.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("userid", "_bucket", "_start")
            .agg(F.max(time).alias("_end"), F.count(F.lit(1)).alias("events"),
                 F.collect_set("courseid").alias("_courses")))


def with_session(pieces: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add ``_session``, the start of the session that a user's piece ``[_start, _end]``
    belongs to. Pieces may overlap; one joins the session before it unless it starts more
    than ``gap`` seconds after the latest end so far."""
    user = Window.partitionBy("userid").orderBy("_start", "_end")
    reach = F.max("_end").over(user.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("_open", _opened(F.col("_start"), reach, gap))
            .withColumn("_session", F.max("_open").over(user.rowsBetween(Window.unboundedPreceding, 0))).drop("_open"))


def sessionize(events: DataFrame, gap: int = SESSION_GAP, width: int = 86_400) -> DataFrame:
    """Sessions of each user: a new one starts when the gap to the user's previous
    event exceeds ``gap`` seconds (a gap of exactly ``gap`` stays in the session).

    ``events`` holds ``id, userid, courseid, timecreated``; copies of an event count once.
    Returns ``userid, session_start, session_end, events, courses``.

    Sessions are found within each bucket of ``width`` seconds; neighbours that lie close
    enough across a bucket's edge are then joined in the much smaller table of these sessions.
    """
    return (with_session(daily_sessions(events, gap, width), gap)
            .groupBy("userid", "_session")
            .agg(F.max("_end").alias("_end"), F.sum("events").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_courses")))).cast("long").alias("courses"))
            .select("userid", epoch_to_timestamp("_session").alias("session_start"),
                    epoch_to_timestamp("_end").alias("session_end"), "events", "courses"))


def longest_streaks(user_days: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive active days.

    ``user_days`` holds distinct ``(userid, day)``. Runs are found by the
    gaps-and-islands rule (day minus its rank is constant within a run); a
    user's window holds at most one row per calendar day.
    """
    by_day = Window.partitionBy("userid").orderBy("day")
    runs = (user_days.withColumn("_island", F.date_sub("day", F.row_number().over(by_day)))
            .groupBy("userid", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start")))
    best = Window.partitionBy("userid").orderBy(F.desc("_len"), F.asc("_start"))
    totals = Window.partitionBy("userid")
    return (runs.withColumn("_rank", F.row_number().over(best))
            .withColumn("active_days", F.sum("_len").over(totals))
            .where(F.col("_rank") == 1)
            .select("userid", F.col("_len").cast("int").alias("longest_streak"),
                    F.col("_start").alias("streak_start"),
                    F.col("active_days").cast("int").alias("active_days")))


def event_days(log: DataFrame) -> DataFrame:
    """Distinct ``(userid, day)`` of events by known users."""
    return (log.where(F.col("userid") != 0)
            .select("userid", utc_day("timecreated").alias("day")).distinct())


def merge_intervals(rows: DataFrame, gap: int = SESSION_GAP, width: int = 86_400) -> DataFrame:
    """Group each user's time intervals ``[_start, _end]`` into sessions.

    Intervals (sorted by ``_start``, then ``_tie``) join the current session
    while their start is at most ``gap`` seconds after the latest end seen so
    far. Adds ``_session``: the start of the session the row belongs to. Single
    events are intervals with ``_start == _end``; stored sessions are longer ones,
    so new events can extend, bridge or add sessions.
    """
    prior = running_max_in_order(rows, ["userid"], "_start", "_tie", "_end", "_reach", width,
                                 inclusive=False)
    opened = prior.withColumn("_open", F.when(
        F.col("_reach").isNull() | (F.col("_start") - F.col("_reach") > gap), F.col("_start")))
    return running_max_in_order(opened, ["userid"], "_start", "_tie", "_open", "_session", width)


def time_spent(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Seconds that each known user spent in each course, with their events and active days.

    An event lasts until the user's next one, in whatever course, unless that is more than
    ``gap`` seconds away (at most a day); then it lasts no time. Events are dealt out once,
    by user and UTC day. A day's last event looks for the first of the day after in the
    table of daily sums.
    """
    time = F.col("timecreated")
    in_day = Window.partitionBy("userid", "_day").orderBy("timecreated", "id")
    tomorrow = Window.partitionBy("userid").orderBy("_day").rangeBetween(1, 1)
    wait = F.col("_next") - time
    daily = (log.where(F.col("userid") != 0)
             .select("id", "userid", "courseid", "timecreated", F.floor(time / F.lit(86_400)).alias("_day"))
             .repartition("userid", "_day").dropDuplicates(["userid", "_day", "id"])
             .withColumn("_next", F.lead(time).over(in_day))
             .groupBy("userid", "_day", "courseid")
             .agg(F.sum(F.when(wait <= gap, wait).otherwise(0)).alias("_seconds"), F.count(F.lit(1)).alias("_events"),
                  F.min(time).alias("_first"), F.max(F.when(F.col("_next").isNull(), time)).alias("_last")))
    overnight = F.min("_first").over(tomorrow) - F.col("_last")
    return (daily.withColumn("_overnight", overnight).groupBy("userid", "courseid")
            .agg(F.sum(F.col("_seconds") + F.when(F.col("_overnight") <= gap, F.col("_overnight")).otherwise(0)).alias("seconds"),
                 F.sum("_events").alias("events"), F.count(F.lit(1)).alias("active_days")))
