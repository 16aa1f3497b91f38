"""Jobs over both event logs: that of the platform and that of its mobile app."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_to_timestamp
from learnlytics.operators.enrolments import method_enrolments, role_names
from learnlytics.operators.events import distinct_events
from learnlytics.session import scratch_path
from learnlytics.sinks.publish import JdbcTarget, publish, read_published, reports_folder
from learnlytics.sources.tables import JdbcSource, read_table, read_tables, table_path

# What each log is called in the joint tables.
LOGS = {"standard": "mdl_logstore_standard_log", "mobile": "mdl_logstore_mobile_log"}
USER_CONTEXT = 30


def enrolment_periods(enrolments: DataFrame, methods: DataFrame, roles: DataFrame) -> DataFrame:
    """Per user and course, the list of periods of enrolment with the role held in each.

    Enrolments of the same period count as the one with the greatest id, so a list is as
    long as the user has different periods in the course.
    """
    rows = method_enrolments(enrolments, methods)
    named = role_names(roles)
    found = F.struct(F.col("id").alias("enrolment_id"), F.coalesce("role_name", F.lit("no_enroled")).alias("role_name"))
    begins = F.when(F.col("timestart") == 0, F.col("timecreated")).otherwise(F.col("timestart"))
    return (rows.join(named, rows["method_roleid"] == named["_role_id"], "left")
            .groupBy("userid", F.col("method_courseid").alias("courseid"), begins.alias("begins"), F.col("timeend").alias("ends"))
            .agg(F.max(found).alias("found"))
            .groupBy("userid", "courseid").agg(F.collect_list(F.struct("begins", "ends", "found")).alias("periods")))


def with_roles(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``enrolment_id`` and ``role_name``: of the enrolments of the event's user and
    course that were running at the time, those of the latest. Each event stays one row."""
    def running(period):
        return (period["begins"] <= F.col("timecreated")) & (
            (period["ends"] == 0) | (F.col("timecreated") < period["ends"]))
    latest = F.array_max(F.transform(F.filter("periods", running), lambda period: period["found"]))
    return (events.join(periods, ["userid", "courseid"], "left").withColumn("_latest", latest)
            .withColumn("enrolment_id", F.col("_latest.enrolment_id"))
            .withColumn("role_name", F.coalesce("_latest.role_name", F.lit("no_enroled"))).drop("_latest", "periods"))


def log_with_roles(logs: dict[str, DataFrame], periods: DataFrame) -> DataFrame:
    """The events of all ``logs`` (by name), each once, with the role that its user had."""
    columns = ("id", "userid", "courseid", "component", "eventname", "action")
    joint = None
    for name, log in logs.items():
        events = distinct_events(log.select(*columns, "timecreated")).withColumn("source", F.lit(name))
        joint = events if joint is None else joint.unionByName(events)
    return with_roles(joint, periods).select(
        "source", "id", epoch_to_timestamp("timecreated").alias("time"), *columns[1:], "enrolment_id", "role_name")


def run_log_with_roles(spark: SparkSession, source: str | JdbcSource,
                       target: str | JdbcTarget | None = None) -> DataFrame:
    """Publish both logs with roles as ``log_with_roles`` under ``target`` (the source's
    reports folder by default), replacing the previous table."""
    target = target or reports_folder(spark, source)
    periods = enrolment_periods(*read_tables(spark, source, "mdl_user_enrolments", "mdl_enrol", "mdl_role"))
    logs = {name: read_table(spark, source, table) for name, table in LOGS.items()}
    publish(log_with_roles(logs, periods), target, "log_with_roles")
    return read_published(spark, target, "log_with_roles")


def erase_accounts(log: DataFrame, erased: DataFrame) -> DataFrame:
    """The log's events, each once, without traces of the accounts in ``erased`` (id).

    An erased account's id becomes 0 wherever the event names it, and the event loses
    its address and details. Only the ids that events name meet the erased accounts; what
    is found there returns to the log by event id, which it is shuffled by anyway.
    """
    in_context, in_object = F.col("contextlevel") == USER_CONTEXT, F.col("objecttable") == "user"
    named = F.array("userid", "relateduserid", "realuserid", F.when(in_context, F.col("contextinstanceid")),
                    F.when(in_object, F.col("objectid")))
    mentions = log.select("id", F.explode(F.array_distinct(named)).alias("account")).where(F.col("account") != 0)
    accounts = erased.select(F.col("id").alias("account")).distinct()
    hits = (mentions.join(accounts, "account").groupBy(F.col("id").alias("_event"))
            .agg(F.collect_set("account").alias("_gone")))
    events = distinct_events(log)

    def gone(name: str):
        return F.coalesce(F.array_contains("_gone", F.col(name)), F.lit(False))

    def cleared(name: str, found):
        return F.when(found, F.lit(0)).otherwise(F.col(name)).cast(log.schema[name].dataType).alias(name)
    own_context = F.coalesce(in_context, F.lit(False)) & gone("contextinstanceid")
    changed = {name: cleared(name, gone(name)) for name in ("userid", "relateduserid", "realuserid")}
    changed |= {name: cleared(name, own_context) for name in ("contextinstanceid", "contextid")}
    changed["objectid"] = cleared("objectid", F.coalesce(in_object, F.lit(False)) & gone("objectid"))
    changed |= {name: F.when(F.col("_gone").isNull(), F.col(name)).alias(name) for name in ("ip", "other")}
    return (events.join(hits, events["id"] == hits["_event"], "left")
            .select(*[changed.get(name, F.col(name)) for name in log.columns]))


def run_personal_data_erasure(spark: SparkSession, source: str | JdbcSource, landed: str | None = None) -> DataFrame:
    """Erase deleted accounts from the landed logs and user table; return both logs.

    ``landed`` is the folder of landed tables whose copies are replaced: by default the
    one that snapshots of ``source`` are landed in. It may be the source itself; all tables
    are then written elsewhere before the first is replaced, and stay there for a job that
    is stopped on the way. The user table comes last, as it says who is to be erased.
    """
    landed = landed or f"{reports_folder(spark, source)}-snapshot"
    users = read_table(spark, source, "mdl_user")
    is_erased = F.coalesce(F.col("deleted").cast("int") == 1, F.lit(False))
    tables = {table: erase_accounts(read_table(spark, source, table), users.where(is_erased)) for table in LOGS.values()}
    tables["mdl_user"] = users.where(~is_erased)
    if isinstance(source, str) and source.rstrip("/") == landed.rstrip("/"):
        aside = scratch_path(spark, f"erased-{uuid.uuid4().hex}")
        for table, rows in tables.items():
            rows.write.parquet(table_path(aside, table))
        tables = {table: read_table(spark, aside, table) for table in tables}
    for table, rows in tables.items():
        rows.write.mode("overwrite").parquet(table_path(landed, table))
    standard, mobile = (read_table(spark, landed, table).select(F.lit(name).alias("source"), "*")
                        for name, table in LOGS.items())
    return standard.unionByName(mobile)
