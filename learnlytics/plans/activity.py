"""Course activity: monthly and weekly read, write and user totals per course.

The platform's statistics task writes one counter row per user, course, role,
period and statistic type into a monthly and a weekly table. The report keeps
periods ending after a look-back cutoff, totals them per course, period end and
statistic type, tags the grain, and attaches the course's name and top two
category names from the course dimension.

The totals are plain aggregations (partial aggregation before the shuffle, so a
hot course costs one row per map task), and the course lookup is a left join
against the course dimension, which adaptive execution broadcasts when small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.text import text_to_integer
from learnlytics.functions.time import (epoch_to_local_time, epoch_to_timestamp, lookback_cutoff, month_start,
                                        timestamp_to_epoch, utc_day, week_start)
from learnlytics.operators.ordering import prior_running_max
from learnlytics.plans.courses import course_dimension, run_course_dimension
from learnlytics.sources.tables import JdbcSource, read_table

# Reports are pinned to this as-of date unless the caller passes another one
# (for a live run, pass ``datetime.date.today()``).
DEFAULT_AS_OF = "2024-09-30"
DEFAULT_DAYS = 180

ACTIVITY_COLUMNS = ("courseid", "timeend", "stattype", "total_users", "statsreads",
                    "statswrites", "type_stat", "id", "course_name",
                    "principal_category", "main_category")


def activity_totals(stats: DataFrame, cutoff: int, grain: str) -> DataFrame:
    """Totals per (courseid, timeend, stattype) of periods ending after ``cutoff``.

    ``total_users`` counts rows with a user (not distinct users); the sums
    ignore NULLs and are NULL when every value is NULL.
    """
    return (stats.where(F.col("timeend") > F.lit(cutoff))
            .groupBy("courseid", "timeend", "stattype")
            .agg(F.count("userid").alias("total_users"),
                 F.sum("statsreads").alias("statsreads"),
                 F.sum("statswrites").alias("statswrites"))
            .withColumn("type_stat", F.lit(grain)))


def course_names(dimension: DataFrame) -> DataFrame:
    """``(id, course_name, principal_category, main_category)`` from a course dimension.

    Accepts the dimension as built or as read back from its published all-text
    table, where ids are text such as ``"5"`` or ``"5.0"``.
    """
    id_col = F.col("id")
    if dict(dimension.dtypes)["id"] == "string":
        id_col = text_to_integer("id")
    return dimension.select(id_col.alias("id"), F.col("fullname").alias("course_name"),
                            F.col("category_lvl1").alias("principal_category"),
                            F.col("category_lvl2").alias("main_category"))


def attach_courses(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    names = course_names(dimension)
    joined = totals.join(names, totals["courseid"] == names["id"], "left")
    return joined.select(
        totals["courseid"], epoch_to_timestamp(totals["timeend"]).alias("timeend"),
        totals["stattype"], "total_users", "statsreads", "statswrites", "type_stat",
        names["id"], "course_name", "principal_category", "main_category")


def course_activity(monthly: DataFrame, weekly: DataFrame, dimension: DataFrame,
                    as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The course activity report (unordered)."""
    cutoff = lookback_cutoff(as_of, days)
    totals = activity_totals(monthly, cutoff, "monthly").unionByName(
        activity_totals(weekly, cutoff, "weekly"))
    return attach_courses(totals, dimension)


def _dimension(spark, source, dimension):
    if dimension is not None:
        return dimension
    return course_dimension(read_table(spark, source, "mdl_course"),
                            read_table(spark, source, "mdl_course_categories"), 2)


def run_course_activity(spark: SparkSession, source: str | JdbcSource,
                        as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                        dimension: DataFrame | None = None, target=None) -> DataFrame:
    """The course activity report. ``dimension`` is the course dimension to use,
    such as the published course table; by default it is built from ``source``.
    With ``target``, the course names are read from the course table published
    there (which is published first if it is missing) and the report is published as
    ``course_activity`` (replacing it)."""
    from learnlytics.sinks.publish import publish_report, read_published, table_exists
    if dimension is None and target is not None:
        if not table_exists(spark, target, "course_dimension"):
            run_course_dimension(spark, source, target=target)
        dimension = read_published(spark, target, "course_dimension")
    report = course_activity(read_table(spark, source, "mdl_stats_user_monthly"),
                             read_table(spark, source, "mdl_stats_user_weekly"),
                             _dimension(spark, source, dimension), as_of, days)
    return publish_report(report, "stats", target, "course_activity")


def log_totals(log: DataFrame, cutoff: int, tz: str) -> DataFrame:
    """Totals like those of the platform's own counters, from the events themselves.

    A month or week ends at midnight in ``tz``; those ending after ``cutoff`` count whole.
    Events are dealt out once, by course, user and day, and added up there before they
    count for their month and week. ``total_users`` counts distinct known users.
    """
    day = F.to_date(epoch_to_local_time("timecreated", tz))
    longest_period = 32 * 86_400
    daily = (log.where((F.col("courseid") != 0) & (F.col("timecreated") > cutoff - longest_period))
             .select("id", "userid", "courseid", "crud", day.alias("day"))
             .repartition("courseid", "userid", "day").distinct()
             .groupBy("courseid", "userid", "day")
             .agg(F.count_if(F.col("crud") == "r").alias("reads"),
                  F.count_if(F.col("crud").isin("c", "u", "d")).alias("writes")))
    ends = {"monthly": F.add_months(month_start("day"), 1), "weekly": F.date_add(week_start("day"), 7)}
    periods = F.explode(F.array(*[F.struct(F.lit(grain).alias("type_stat"), end.alias("end")) for grain, end in ends.items()]))
    midnight = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("period.end").cast("timestamp_ntz"))
    return (daily.withColumn("period", periods)
            .groupBy("courseid", "userid", timestamp_to_epoch(midnight).alias("timeend"), F.col("period.type_stat").alias("type_stat"))
            .agg(F.sum("reads").alias("reads"), F.sum("writes").alias("writes"))
            .where(F.col("timeend") > cutoff).groupBy("courseid", "timeend", "type_stat")
            .agg(F.count_if(F.col("userid") != 0).alias("total_users"), F.sum("reads").alias("statsreads"),
                 F.sum("writes").alias("statswrites"))
            .withColumn("stattype", F.lit("activity")))


def run_course_activity_from_log(spark: SparkSession, source: str | JdbcSource, as_of: str | dt.date = DEFAULT_AS_OF,
                                 days: int = DEFAULT_DAYS, tz: str = "America/Bogota") -> DataFrame:
    """The activity report for sites or periods without the platform's own counters."""
    totals = log_totals(read_table(spark, source, "mdl_logstore_standard_log"), lookback_cutoff(as_of, days), tz)
    return attach_courses(totals, _dimension(spark, source, None))


def sort_by_reads(report: DataFrame) -> DataFrame:
    """The report in ascending order of ``statsreads``, NULLs last."""
    return report.orderBy(F.asc_nulls_last("statsreads"))


def run_sort_by_reads(spark: SparkSession, source: str | JdbcSource,
                      as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    return sort_by_reads(run_course_activity(spark, source, as_of, days))


def activity_by_category(report: DataFrame) -> DataFrame:
    """Roll the report up to grain, top-level category, period end and statistic type."""
    return (report.groupBy("type_stat", "principal_category", "timeend", "stattype")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.sum("total_users").alias("total_users"),
                 F.sum("statsreads").alias("statsreads"),
                 F.sum("statswrites").alias("statswrites")))


def run_activity_by_category(spark: SparkSession, source: str | JdbcSource,
                             as_of: str | dt.date = DEFAULT_AS_OF,
                             days: int = DEFAULT_DAYS) -> DataFrame:
    return activity_by_category(run_course_activity(spark, source, as_of, days))


def top_courses_by_reads(report: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-read courses of each top-level category, from monthly rows.

    The rank filter lets Spark keep only ``top`` rows per category in each map
    task before the shuffle, so a category with most of the courses stays cheap.
    """
    per_course = (report.where(F.col("type_stat") == "monthly")
                  .groupBy("courseid", "principal_category", "course_name")
                  .agg(F.sum(F.coalesce(F.col("statsreads"), F.lit(0))).alias("reads")))
    order = Window.partitionBy("principal_category").orderBy(F.desc("reads"), F.asc("courseid"))
    return (per_course.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("principal_category", F.col("rank").cast("int").alias("rank"),
                    "courseid", "course_name", "reads"))


def run_top_courses_by_reads(spark: SparkSession, source: str | JdbcSource,
                             as_of: str | dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                             top: int = 10) -> DataFrame:
    cutoff = lookback_cutoff(as_of, days)
    monthly = activity_totals(read_table(spark, source, "mdl_stats_user_monthly"), cutoff, "monthly")
    report = attach_courses(monthly, _dimension(spark, source, None))
    return top_courses_by_reads(report, top)


def course_activity_trend(report: DataFrame) -> DataFrame:
    """Monthly ``activity`` reads of each course beside its previous reported month."""
    rows = report.where((F.col("type_stat") == "monthly") & (F.col("stattype") == "activity"))
    prev = Window.partitionBy("courseid").orderBy("timeend")
    return (rows.select("courseid", "timeend", F.col("statsreads").alias("reads"),
                        F.lag("timeend").over(prev).alias("prev_timeend"),
                        F.lag("statsreads").over(prev).alias("prev_reads"))
            .withColumn("change", F.col("reads") - F.col("prev_reads")))


def run_course_activity_trend(spark: SparkSession, source: str | JdbcSource,
                              as_of: str | dt.date = DEFAULT_AS_OF,
                              days: int = DEFAULT_DAYS) -> DataFrame:
    cutoff = lookback_cutoff(as_of, days)
    monthly = activity_totals(
        read_table(spark, source, "mdl_stats_user_monthly").where(F.col("stattype") == "activity"),
        cutoff, "monthly")
    return course_activity_trend(attach_courses(monthly, _dimension(spark, source, None)))


def weekly_monthly_reconciliation(monthly: DataFrame, weekly: DataFrame,
                                  stattype: str = "activity") -> DataFrame:
    """Monthly reads against the summed weekly reads of the same course and month.

    A row's month is the calendar month of the day before its period end: the
    month a monthly period covers, or the month of a week's last day. Both
    tables go through one aggregation, so there is no join.
    """
    def tagged(df, grain):
        return (df.where(F.col("stattype") == stattype)
                .select("courseid",
                        month_start(utc_day(F.col("timeend") - F.lit(86400))).alias("month"),
                        F.lit(grain).alias("grain"), "statsreads"))

    both = tagged(monthly, "monthly").unionByName(tagged(weekly, "weekly"))
    reads = F.coalesce(F.col("statsreads"), F.lit(0))
    return (both.groupBy("courseid", "month")
            .agg(F.sum(F.when(F.col("grain") == "monthly", reads).otherwise(0)).alias("monthly_reads"),
                 F.sum(F.when(F.col("grain") == "weekly", reads).otherwise(0)).alias("weekly_reads"))
            .withColumn("difference", F.col("monthly_reads") - F.col("weekly_reads")))


def run_weekly_monthly_reconciliation(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return weekly_monthly_reconciliation(read_table(spark, source, "mdl_stats_user_monthly"),
                                         read_table(spark, source, "mdl_stats_user_weekly"))


STATS_VALUE_COLUMNS = ("courseid", "userid", "roleid", "timeend", "statsreads",
                       "statswrites", "stattype")


def stats_duplicate_rows(stats: DataFrame, grain: str) -> DataFrame:
    """Groups of counter rows equal in everything but their id (NULL equals NULL)."""
    return (stats.groupBy(*STATS_VALUE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
            .where(F.col("copies") > 1)
            .select(F.lit(grain).alias("grain"), *STATS_VALUE_COLUMNS, "copies", "first_id"))


def run_stats_duplicate_rows(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return stats_duplicate_rows(read_table(spark, source, "mdl_stats_user_monthly"), "monthly").unionByName(
        stats_duplicate_rows(read_table(spark, source, "mdl_stats_user_weekly"), "weekly"))


def stats_backfill_rows(stats: DataFrame, grain: str) -> DataFrame:
    """Rows whose period ends before that of some row with a smaller id."""
    with_prior = prior_running_max(stats.select("id", "timeend"), "id", "timeend",
                                   out="prior_max_timeend")
    return (with_prior.where(F.col("timeend") < F.col("prior_max_timeend"))
            .select(F.lit(grain).alias("grain"), "id", "timeend", "prior_max_timeend"))


def run_stats_backfill_rows(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return stats_backfill_rows(read_table(spark, source, "mdl_stats_user_monthly"), "monthly").unionByName(
        stats_backfill_rows(read_table(spark, source, "mdl_stats_user_weekly"), "weekly"))
