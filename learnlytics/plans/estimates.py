"""Approximate analyses of the event log and activity counters, and sampling.

Estimates trade a stated error for fixed memory per group: the distinct-user
counts stay within a few percent, quantiles within a rank error of
``n / 10_000``, and heavy hitters are exact counts above a share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import utc_day
from learnlytics.operators.events import distinct_events, known_user
from learnlytics.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters, stratified_sample
from learnlytics.sources.tables import JdbcSource, read_table

LOG = "mdl_logstore_standard_log"
DEFAULT_SEED = 20240930


def approx_distinct_users_per_course(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known users per course (about 1% standard error)."""
    return (log.groupBy("courseid").agg(approx_distinct(known_user(), rsd).alias("users_estimate"))
            .where(F.col("users_estimate") > 0))


def run_approx_distinct_users_per_course(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return approx_distinct_users_per_course(read_table(spark, source, LOG))


def approx_daily_active_users(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct known users per UTC day (about 0.5% standard error)."""
    return log.groupBy(utc_day("timecreated").alias("day")).agg(
        approx_distinct(known_user(), rsd).alias("users_estimate"))


def run_approx_daily_active_users(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return approx_daily_active_users(read_table(spark, source, LOG))


def approx_read_percentiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per course: the number of non-NULL weekly reads, and their median and 90th percentile."""
    q = approx_quantiles(F.col("statsreads"), [0.5, 0.9], accuracy)
    return (weekly.where(F.col("statsreads").isNotNull()).groupBy("courseid")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("courseid", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def run_approx_read_percentiles(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return approx_read_percentiles(read_table(spark, source, "mdl_stats_user_weekly"))


def heavy_hitter_users(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Known users generating at least ``share`` of all events of known users.

    Counts are exact: one partial aggregation per (user, event) and then per
    user, so a user holding a third of the log costs one row per map task.
    """
    per_user = (log.where(F.col("userid") != 0).groupBy("userid")
                .agg(F.countDistinct("id").alias("events_estimate")))
    return heavy_hitters(per_user, "events_estimate", share)


def run_heavy_hitter_users(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return heavy_hitter_users(read_table(spark, source, LOG))


def stratified_log_sample(log: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable sample of ``fraction`` of the events of every component."""
    return distinct_events(stratified_sample(log, fraction, seed, "id", "component"))


def run_stratified_log_sample(spark: SparkSession, source: str | JdbcSource,
                              fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    return stratified_log_sample(read_table(spark, source, LOG), fraction, seed)
