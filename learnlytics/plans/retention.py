"""How long new enrolments stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import month_start, utc_day
from learnlytics.operators.enrolments import method_enrolments
from learnlytics.sources.tables import JdbcSource, read_table


def enrolment_cohort_retention(enrolments: DataFrame, methods: DataFrame, log: DataFrame) -> DataFrame:
    """For each month's new enrolments, how many are active in each month from then on.

    An enrolment is a user and a course, from the first time that the user was enrolled
    there in any way. It is active in a month with an event of the user in the course.

    The log is reduced to the last event of each user, course and month before it meets
    the enrolments: if that one isn't before the enrolment, the month counts.
    """
    begun = (method_enrolments(enrolments, methods).where(F.col("userid") != 0)
             .groupBy("userid", F.col("method_courseid").alias("courseid")).agg(F.min("timecreated").alias("begins"))
             .withColumn("cohort", month_start(utc_day("begins"))))
    sizes = begun.groupBy("cohort").agg(F.count(F.lit(1)).alias("enrolments"))
    months = (log.where(F.col("userid") != 0)
              .groupBy("userid", "courseid", month_start(utc_day("timecreated")).alias("month"))
              .agg(F.max("timecreated").alias("last_event")))
    since = F.months_between("month", "cohort").cast("int")
    active = (months.join(begun, ["userid", "courseid"]).where(F.col("last_event") >= F.col("begins"))
              .groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "enrolments", "active", (F.col("active") / F.col("enrolments")).alias("retention"))


def run_enrolment_cohort_retention(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return enrolment_cohort_retention(*[read_table(spark, source, t) for t in (
        "mdl_user_enrolments", "mdl_enrol", "mdl_logstore_standard_log")])
