"""Analyses of the event log (``mdl_logstore_standard_log``).

Copies of an event share its ``id``, so counts of events are counts of
distinct ids; user counts skip ``userid`` 0 (anonymous and system events).
Times are UTC unless a job takes a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.codes import decode_context_level
from learnlytics.functions.time import epoch_to_local_time, epoch_to_timestamp, month_start, utc_day, week_start
from learnlytics.operators.events import (distinct_events, event_days, known_user, longest_streaks, sessionize,
                                          time_spent)
from learnlytics.operators.ordering import neighbour_in_order, prior_running_max
from learnlytics.sinks.publish import publish, read_published, reports_folder
from learnlytics.sources.tables import JdbcSource, read_table

LOG = "mdl_logstore_standard_log"
# Event names and actions the analyses look for.
LOGIN_EVENT = "\\core\\event\\user_loggedin"
FORUM_POST_EVENT = "\\mod_forum\\event\\post_created"
QUIZ_STARTED_EVENT = "\\mod_quiz\\event\\attempt_started"
QUIZ_SUBMITTED_EVENT = "\\mod_quiz\\event\\attempt_submitted"
VIEW_ACTION = "viewed"
ACTIVITY_CONTEXT = 70
LATE_AFTER_SECONDS = 3600


def _log(spark, source) -> DataFrame:
    return read_table(spark, source, LOG)


def daily_log_volume(log: DataFrame) -> DataFrame:
    return (log.groupBy(utc_day("timecreated").alias("day"), "component")
            .agg(F.countDistinct("id").alias("events"), F.countDistinct(known_user()).alias("users")))


def run_daily_log_volume(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return daily_log_volume(_log(spark, source))


def daily_active_users(log: DataFrame) -> DataFrame:
    return (log.groupBy(utc_day("timecreated").alias("day"))
            .agg(F.countDistinct(known_user()).alias("users"), F.countDistinct("id").alias("events")))


def run_daily_active_users(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return daily_active_users(_log(spark, source))


def course_weekly_active_users(log: DataFrame) -> DataFrame:
    return (log.where(F.col("courseid") != 0)
            .groupBy("courseid", week_start(utc_day("timecreated")).alias("week"))
            .agg(F.countDistinct(known_user()).alias("users"), F.countDistinct("id").alias("events")))


def run_course_weekly_active_users(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return course_weekly_active_users(_log(spark, source))


def login_activity_by_hour(log: DataFrame, tz: str = "America/Bogota") -> DataFrame:
    """Logins by local hour of day and weekday (1 Monday to 7 Sunday)."""
    local = epoch_to_local_time("timecreated", tz)
    return (log.where(F.col("eventname") == LOGIN_EVENT)
            .groupBy((F.weekday(local) + 1).cast("int").alias("weekday"),
                     F.hour(local).cast("int").alias("hour"))
            .agg(F.countDistinct("id").alias("logins"), F.countDistinct(known_user()).alias("users")))


def run_login_activity_by_hour(spark: SparkSession, source: str | JdbcSource,
                               tz: str = "America/Bogota") -> DataFrame:
    return login_activity_by_hour(_log(spark, source), tz)


def with_lateness(log: DataFrame) -> DataFrame:
    """Each event once, with ``prior_max``: the latest ``timecreated`` of events with a smaller id."""
    return prior_running_max(log.select("id", "timecreated", "origin", "userid"), "id", "timecreated")


def log_by_origin_monthly(log: DataFrame) -> DataFrame:
    events = with_lateness(log)
    late = (F.col("prior_max") - F.col("timecreated")) > LATE_AFTER_SECONDS
    return (events.groupBy(month_start(utc_day("timecreated")).alias("month"), "origin")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(known_user()).alias("users"),
                 F.count(F.when(late, 1)).alias("late")))


def run_log_by_origin_monthly(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return log_by_origin_monthly(_log(spark, source))


def late_log_events(log: DataFrame) -> DataFrame:
    events = with_lateness(log)
    lateness = F.col("prior_max") - F.col("timecreated")
    return (events.where(lateness > LATE_AFTER_SECONDS)
            .select("id", "timecreated", "prior_max", lateness.alias("lateness_seconds"),
                    "origin", "userid"))


def run_late_log_events(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return late_log_events(_log(spark, source))


def event_context_counts(log: DataFrame) -> DataFrame:
    return (log.groupBy("component", decode_context_level("contextlevel").alias("event_context"))
            .agg(F.countDistinct("id").alias("events"), F.countDistinct("courseid").alias("courses")))


def run_event_context_counts(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return event_context_counts(_log(spark, source))


def course_first_last_activity(courses: DataFrame, log: DataFrame) -> DataFrame:
    """Every course with its event count and first and last event (NULL if none)."""
    per_course = (log.groupBy(F.col("courseid").alias("_cid"))
                  .agg(F.countDistinct("id").alias("events"), F.min("timecreated").alias("_first"),
                       F.max("timecreated").alias("_last")))
    joined = courses.select("id", "fullname").join(per_course, F.col("id") == F.col("_cid"), "left")
    return joined.select("id", "fullname", F.coalesce("events", F.lit(0)).alias("events"),
                         epoch_to_timestamp("_first").alias("first_event"),
                         epoch_to_timestamp("_last").alias("last_event"))


def run_course_first_last_activity(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return course_first_last_activity(read_table(spark, source, "mdl_course"), _log(spark, source))


def user_course_last_access(log: DataFrame) -> DataFrame:
    return (log.where(F.col("userid") != 0).groupBy("userid", "courseid")
            .agg(epoch_to_timestamp(F.min("timecreated")).alias("first_access"),
                 epoch_to_timestamp(F.max("timecreated")).alias("last_access"),
                 F.countDistinct("id").alias("events")))


def run_user_course_last_access(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return user_course_last_access(_log(spark, source))


def forum_post_counts(log: DataFrame) -> DataFrame:
    return (log.where(F.col("eventname") == FORUM_POST_EVENT).groupBy("courseid", "userid")
            .agg(F.countDistinct("id").alias("posts"),
                 epoch_to_timestamp(F.max("timecreated")).alias("last_post")))


def run_forum_post_counts(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return forum_post_counts(_log(spark, source))


def quiz_attempt_completion(log: DataFrame) -> DataFrame:
    started = F.countDistinct(F.when(F.col("eventname") == QUIZ_STARTED_EVENT, F.col("id")))
    submitted = F.countDistinct(F.when(F.col("eventname") == QUIZ_SUBMITTED_EVENT, F.col("id")))
    return (log.where(F.col("eventname").isin(QUIZ_STARTED_EVENT, QUIZ_SUBMITTED_EVENT))
            .groupBy("courseid").agg(started.alias("started"), submitted.alias("submitted"))
            .withColumn("submit_ratio", F.when(F.col("started") > 0,
                                               F.col("submitted") / F.col("started"))))


def run_quiz_attempt_completion(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return quiz_attempt_completion(_log(spark, source))


def activity_transitions(log: DataFrame, width: int = 86_400) -> DataFrame:
    """Which activity users open after which in each course, with the share that each step
    has of all steps from its first activity.

    A user's views in a course are ordered by time, then id; a view and the next one of
    another activity are a step. Views are cut into time buckets of ``width`` seconds, so a
    user with many events is spread over tasks.
    """
    views = distinct_events(
        log.where((F.col("contextlevel") == ACTIVITY_CONTEXT) & (F.col("action") == VIEW_ACTION) & (F.col("userid") != 0))
        .select("id", "userid", "courseid", "timecreated", F.col("contextinstanceid").alias("activity")))
    followed = neighbour_in_order(views, ["userid", "courseid"], "timecreated", "id", ["activity"], "next", width)
    steps = (followed.where(F.col("activity") != F.col("next_activity"))
             .groupBy("courseid", F.col("activity").alias("from_activity"), F.col("next_activity").alias("to_activity"), "userid")
             .agg(F.count(F.lit(1)).alias("steps"))
             .groupBy("courseid", "from_activity", "to_activity")
             .agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("users")))
    leaving = Window.partitionBy("courseid", "from_activity")
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(leaving))


def run_activity_transitions(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return activity_transitions(_log(spark, source))


def resource_popularity(log: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most viewed activities of each course."""
    views = (log.where((F.col("contextlevel") == ACTIVITY_CONTEXT) & (F.col("action") == VIEW_ACTION))
             .groupBy("courseid", "contextinstanceid")
             .agg(F.min("component").alias("component"), F.countDistinct("id").alias("views"),
                  F.countDistinct(known_user()).alias("viewers")))
    order = Window.partitionBy("courseid").orderBy(F.desc("views"), F.asc("contextinstanceid"))
    return (views.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("courseid", F.col("rank").cast("int").alias("rank"), "contextinstanceid",
                    "component", "views", "viewers"))


def run_resource_popularity(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return resource_popularity(_log(spark, source))


def log_volume_anomalies(log: DataFrame, baseline_days: int = 28, min_events: int = 20,
                         sigmas: float = 3.0) -> DataFrame:
    """Course days whose events exceed the previous ``baseline_days`` days' mean by
    more than ``sigmas`` population standard deviations (missing days count 0).

    Works on a table of (course, day) counts: each course's window holds at
    most one row per calendar day, however many events the course has.
    """
    daily = (log.where(F.col("courseid") != 0)
             .groupBy("courseid", utc_day("timecreated").alias("day"))
             .agg(F.countDistinct("id").alias("events")))
    day_num = F.unix_date("day")
    course = Window.partitionBy("courseid")
    trailing = Window.partitionBy("courseid").orderBy(day_num).rangeBetween(-baseline_days, -1)
    n = float(baseline_days)
    stats = (daily.withColumn("_first", F.min("day").over(course))
             .withColumn("_sum", F.coalesce(F.sum("events").over(trailing), F.lit(0)))
             .withColumn("_sumsq", F.coalesce(F.sum(F.col("events") * F.col("events")).over(trailing), F.lit(0)))
             .withColumn("baseline_mean", F.col("_sum") / n)
             .withColumn("baseline_sd", F.sqrt(F.greatest(
                 F.col("_sumsq") / n - F.col("baseline_mean") * F.col("baseline_mean"), F.lit(0.0)))))
    return (stats.where((F.col("events") >= min_events)
                        & (F.col("day") >= F.date_add("_first", baseline_days))
                        & (F.col("events") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
            .select("courseid", "day", "events", "baseline_mean", "baseline_sd"))


def run_log_volume_anomalies(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return log_volume_anomalies(_log(spark, source))


def user_sessions(log: DataFrame, gap: int = 1800) -> DataFrame:
    return sessionize(log.where(F.col("userid") != 0), gap)


def run_user_sessions(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return user_sessions(_log(spark, source))


def run_course_dedication_time(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """How long each user spent in each course, from the gaps between their events."""
    return time_spent(_log(spark, source))


def user_activity_streaks(log: DataFrame) -> DataFrame:
    return longest_streaks(event_days(log))


def run_user_activity_streaks(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return user_activity_streaks(_log(spark, source))


def log_dedup(log: DataFrame) -> DataFrame:
    """The log with each event once, all columns unchanged."""
    return distinct_events(log)


def run_log_dedup(spark: SparkSession, source: str | JdbcSource, target: str | None = None) -> DataFrame:
    """Write the de-duplicated log as table ``log_dedup`` under ``target``
    (the source's reports folder by default), replacing the previous copy, and return it."""
    result = log_dedup(_log(spark, source))
    target = target or reports_folder(spark, source)
    publish(result, target, "log_dedup", "overwrite")
    return read_published(spark, target, "log_dedup")
