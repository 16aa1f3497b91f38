"""The enrolment roster and analyses of users, enrolments and roles.

The roster holds every active user with each of their enrolments, the
enrolment method and its course, and the role the method grants. Users
without an enrolment keep one row with empty enrolment fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_of, epoch_to_timestamp, epoch_to_timestamp_or_null
from learnlytics.operators.enrolments import (
    active_users,
    method_enrolments,
    of_active_users,
    role_names,
)
from learnlytics.sinks.publish import JdbcTarget, conform_by_name, publish, publish_report, read_published, reports_folder
from learnlytics.sources.tables import JdbcSource, read_table

# User columns of the roster, with their published names.
USER_COLUMNS = {
    "id": "id", "confirmed": "confirmed", "deleted": "deleted", "suspended": "suspended",
    "mnethostid": "mnethostid", "idnumber": "idnumber", "username": "username",
    "firstname": "firstname", "lastname": "lastname", "email": "email",
    "firstaccess": "firstaccesstime", "lastaccess": "lastaccesstime",
    "lastlogin": "lastlogintime", "currentlogin": "currentlogintime",
    "timecreated": "timecreated", "timemodified": "timemodified",
}
# Enrolment columns of the roster, with their published names.
ENROLMENT_COLUMNS = {
    "status": "enrol_user_status", "enrolid": "enrol_user_enrolid",
    "timestart": "enrol_user_timestart", "timeend": "enrol_user_timeend",
    "modifierid": "enrol_user_modifierid", "timecreated": "enrol_user_timecreated",
    "timemodified": "enrol_user_timemodified",
}
# Enrolment-method columns of the roster, with their published names.
METHOD_COLUMNS = {
    "enrol": "enrol_enrol", "status": "enrol_status", "courseid": "enrol_courseid",
    "name": "enrol_name", "enrolperiod": "enrol_period", "enrolstartdate": "enrol_startdate",
    "enrolenddate": "enrol_enddate", "roleid": "enrol_roleid",
}
# Label of enrolments whose method grants no known role.
NO_ROLE = "no_enroled"
# Role short names that mark teaching enrolments.
TEACHING_ROLES = ("editingteacher", "teacher")
STUDENT_ROLE = "student"

DEFAULT_AS_OF = "2024-10-01"


def _renamed(df: DataFrame, mapping: dict[str, str]) -> list:
    return [df[src].alias(dst) for src, dst in mapping.items()]


def users_with_enrolments(users: DataFrame, enrolments: DataFrame, methods: DataFrame,
                          roles: DataFrame) -> DataFrame:
    """Every active user with each enrolment, its method, course and role name.

    Enrolments are joined to their methods and roles first; the result is
    inner-joined to active users (adaptive execution can split a hot user on
    either side), and active users with no enrolment row at all are added back
    with NULL enrolment fields.
    """
    ue = enrolments.select(F.col("userid").alias("_userid"), *_renamed(enrolments, ENROLMENT_COLUMNS))
    m = methods.select(F.col("id").alias("_method_id"), *_renamed(methods, METHOD_COLUMNS))
    r = role_names(roles)
    enriched = (ue.join(m, ue["enrol_user_enrolid"] == m["_method_id"], "left")
                .join(r, F.col("enrol_roleid") == r["_role_id"], "left")
                .drop("_method_id", "_role_id"))
    people = active_users(users).select(*_renamed(users, USER_COLUMNS))
    enrolled = people.join(enriched, people["id"] == enriched["_userid"], "inner").drop("_userid")
    with_none = people.join(enriched.select("_userid").distinct(),
                            people["id"] == F.col("_userid"), "left_anti")
    for fld in enriched.schema.fields:
        if fld.name != "_userid":
            with_none = with_none.withColumn(fld.name, F.lit(None).cast(fld.dataType))
    return enrolled.unionByName(with_none)


def enrolment_roster(users: DataFrame, enrolments: DataFrame, methods: DataFrame,
                     roles: DataFrame) -> DataFrame:
    """:func:`users_with_enrolments` with a name for missing roles and 0 for missing courses.

    Epochs in columns named ``*time*`` become UTC timestamps with 0 as NULL;
    ``enrol_startdate`` / ``enrol_enddate`` stay epochs.
    """
    return with_defaults(users_with_enrolments(users, enrolments, methods, roles))


def with_defaults(roster: DataFrame) -> DataFrame:
    roster = roster.fillna({"role_name": NO_ROLE, "enrol_courseid": 0})
    return roster.select(*[epoch_to_timestamp_or_null(c).alias(c) if "time" in c else F.col(c)
                           for c in roster.columns])


def _selected(table: str, mapping: dict[str, str]) -> str:
    return ", ".join(f"{table}.{column} AS {name}" for column, name in mapping.items())


# The joins of users_with_enrolments as one statement, so that a database answers from one
# consistent state of its four tables, even while people enrol.
ROSTER_QUERY = f"""
SELECT {_selected("u", USER_COLUMNS)}, {_selected("ue", ENROLMENT_COLUMNS)},
       {_selected("en", METHOD_COLUMNS)}, r.shortname AS role_name
FROM mdl_user u
LEFT JOIN mdl_user_enrolments ue ON ue.userid = u.id
LEFT JOIN mdl_enrol en ON en.id = ue.enrolid
LEFT JOIN mdl_role r ON r.id = en.roleid
WHERE u.deleted <> 1 AND u.suspended <> 1
"""


def run_enrolment_roster(spark: SparkSession, source: str | JdbcSource,
                         target: str | JdbcTarget | None = None) -> DataFrame:
    """The roster; with ``target``, also published there as ``enrolment_roster``
    (replacing it). A database gets one statement for all four tables; a folder of landed
    tables is a snapshot already."""
    if isinstance(source, JdbcSource):
        roster = with_defaults(source.query(spark, ROSTER_QUERY))
    else:
        roster = enrolment_roster(*[read_table(spark, source, t) for t in (
            "mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role")])
    return publish_report(roster, "users", target, "enrolment_roster")


def run_enrolment_roster_legacy(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The roster in its published all-text layout (timestamps kept)."""
    return conform_by_name(run_enrolment_roster(spark, source), "users")


def course_enrolment_summary(users, enrolments, methods, roles) -> DataFrame:
    """Users and enrolments per course and role granted by the method."""
    rows = of_active_users(method_enrolments(enrolments, methods), users)
    r = role_names(roles)
    rows = rows.join(r, rows["method_roleid"] == r["_role_id"], "left")
    live = (F.col("status") == 0) & (F.col("method_status") == 0)
    return (rows.withColumn("role_name", F.coalesce("role_name", F.lit(NO_ROLE)))
            .groupBy(F.col("method_courseid").alias("courseid"), "role_name")
            .agg(F.countDistinct("userid").alias("users"),
                 F.count(F.lit(1)).alias("enrolments"),
                 F.count(F.when(live, 1)).alias("active_enrolments")))


def run_course_enrolment_summary(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return course_enrolment_summary(*[read_table(spark, source, t) for t in (
        "mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role")])


def user_enrolment_counts(users, enrolments, methods) -> DataFrame:
    """Per active user: matched enrolments, distinct courses and dangling rows."""
    known = methods.select(F.col("id").alias("_mid"), F.col("courseid").alias("method_courseid"),
                           F.lit(True).alias("_matched"))
    rows = enrolments.join(known, enrolments["enrolid"] == known["_mid"], "left")
    matched = F.col("_matched").isNotNull()
    per_user = (rows.groupBy("userid")
                .agg(F.count(F.when(matched, 1)).alias("enrolments"),
                     F.countDistinct(F.when(matched, F.col("method_courseid"))).alias("courses"),
                     F.count(F.when(~matched, 1)).alias("dangling")))
    people = active_users(users).select("id")
    joined = people.join(per_user, people["id"] == per_user["userid"], "left")
    return joined.select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("enrolments", "courses", "dangling")])


def run_user_enrolment_counts(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return user_enrolment_counts(*[read_table(spark, source, t) for t in (
        "mdl_user", "mdl_user_enrolments", "mdl_enrol")])


def never_accessed_enrolled_users(users, enrolments) -> DataFrame:
    """Active users who never accessed the platform but hold enrolments."""
    counts = enrolments.groupBy("userid").agg(F.count(F.lit(1)).alias("enrolments"))
    never = active_users(users).where(F.col("firstaccess") == 0).select("id", "username")
    return never.join(counts, never["id"] == counts["userid"], "inner").select(
        "id", "username", "enrolments")


def run_never_accessed_enrolled_users(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return never_accessed_enrolled_users(read_table(spark, source, "mdl_user"),
                                         read_table(spark, source, "mdl_user_enrolments"))


def enrolment_expiry_window(users, enrolments, methods, as_of: str | dt.datetime = DEFAULT_AS_OF,
                            days: int = 30) -> DataFrame:
    """Live enrolments of active users ending in ``[as_of, as_of + days)``."""
    start = epoch_of(as_of)
    end = start + days * 86400
    ending = enrolments.where((F.col("status") == 0) & (F.col("timeend") >= start)
                              & (F.col("timeend") < end))
    rows = of_active_users(method_enrolments(ending, methods), users)
    return rows.where(F.col("method_status") == 0).select(
        "id", "userid", F.col("method_courseid").alias("courseid"),
        epoch_to_timestamp("timeend").alias("ends"))


def run_enrolment_expiry_window(spark: SparkSession, source: str | JdbcSource,
                                as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return enrolment_expiry_window(read_table(spark, source, "mdl_user"),
                                   read_table(spark, source, "mdl_user_enrolments"),
                                   read_table(spark, source, "mdl_enrol"), as_of, days)


def role_methods(methods: DataFrame, roles: DataFrame, shortnames) -> DataFrame:
    """Methods granting a role whose short name is one of ``shortnames`` (exact)."""
    wanted = roles.where(F.col("shortname").isin(list(shortnames))).select(F.col("id").alias("_rid"))
    return methods.join(wanted, methods["roleid"] == wanted["_rid"], "left_semi")


def course_teachers(users, enrolments, methods, roles) -> DataFrame:
    """Per course, the distinct active users enrolled through a teaching method."""
    teaching = role_methods(methods, roles, TEACHING_ROLES)
    rows = of_active_users(method_enrolments(enrolments, teaching), users)
    pairs = rows.select(F.col("method_courseid").alias("courseid"), "userid").distinct()
    return (pairs.groupBy("courseid")
            .agg(F.count(F.lit(1)).alias("teachers"),
                 F.array_sort(F.collect_list("userid")).alias("teacher_ids")))


def run_course_teachers(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return course_teachers(*[read_table(spark, source, t) for t in (
        "mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role")])


def inactive_students(users, enrolments, methods, roles, log,
                      as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active students with no event in their course during ``[as_of - days, as_of)``.

    The log is reduced to the latest event before ``as_of`` per (user, course)
    by one partial aggregation; a student is inactive when that is missing or
    older than the window.
    """
    end = epoch_of(as_of)
    start = end - days * 86400
    students = role_methods(methods, roles, [STUDENT_ROLE])
    rows = of_active_users(method_enrolments(enrolments.where(F.col("status") == 0), students), users)
    pairs = (rows.where(F.col("method_status") == 0)
             .select("userid", F.col("method_courseid").alias("courseid")).distinct())
    last = (log.where(F.col("timecreated") < end)
            .groupBy(F.col("userid").alias("_u"), F.col("courseid").alias("_c"))
            .agg(F.max("timecreated").alias("_last")))
    joined = pairs.join(last, (pairs["userid"] == last["_u"]) & (pairs["courseid"] == last["_c"]), "left")
    return (joined.where(F.col("_last").isNull() | (F.col("_last") < start))
            .select("userid", "courseid", epoch_to_timestamp("_last").alias("last_event")))


def run_inactive_students(spark: SparkSession, source: str | JdbcSource,
                          as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return inactive_students(*[read_table(spark, source, t) for t in (
        "mdl_user", "mdl_user_enrolments", "mdl_enrol", "mdl_role", "mdl_logstore_standard_log")],
        as_of=as_of, days=days)


def dangling_enrolments(enrolments, methods, users) -> DataFrame:
    """Enrolment rows whose method or user does not exist."""
    m = methods.select(F.col("id").alias("_mid"), F.lit(True).alias("_has_method"))
    u = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_has_user"))
    rows = (enrolments.select("id", "enrolid", "userid")
            .join(m, F.col("enrolid") == m["_mid"], "left")
            .join(u, F.col("userid") == u["_uid"], "left"))
    has_m = F.col("_has_method").isNotNull()
    has_u = F.col("_has_user").isNotNull()
    missing = (F.when(~has_m & ~has_u, "both").when(~has_m, "method").when(~has_u, "user"))
    return rows.where(~has_m | ~has_u).select("id", "enrolid", "userid", missing.alias("missing"))


def run_dangling_enrolments(spark: SparkSession, source: str | JdbcSource,
                            target: str | JdbcTarget | None = None) -> DataFrame:
    """Write the dangling enrolment rows to the quarantine table
    ``dangling_enrolments`` under ``target`` (the source's reports folder by default),
    replacing it, and return the table."""
    flagged = dangling_enrolments(read_table(spark, source, "mdl_user_enrolments"),
                                  read_table(spark, source, "mdl_enrol"),
                                  read_table(spark, source, "mdl_user"))
    target = target or reports_folder(spark, source)
    publish(flagged, target, "dangling_enrolments", "overwrite")
    return read_published(spark, target, "dangling_enrolments")


def duplicate_enrolment_pairs(enrolments: DataFrame) -> DataFrame:
    """(enrolid, userid) pairs enrolled more than once, with the rows' ids."""
    return (enrolments.groupBy("enrolid", "userid")
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") > 1))


def run_duplicate_enrolment_pairs(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return duplicate_enrolment_pairs(read_table(spark, source, "mdl_user_enrolments"))


def unknown_method_roles(methods: DataFrame, roles: DataFrame) -> DataFrame:
    """Methods granting a role id (other than 0) that the role table lacks."""
    known = roles.select(F.col("id").alias("_rid"))
    return (methods.where(F.col("roleid") != 0)
            .join(known, methods["roleid"] == known["_rid"], "left_anti")
            .select("id", "courseid", "enrol", "roleid"))


def run_unknown_method_roles(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return unknown_method_roles(read_table(spark, source, "mdl_enrol"), read_table(spark, source, "mdl_role"))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """E-mail addresses shared by accounts that are not deleted, ignoring case and
    surrounding white space."""
    norm = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    live = users.where(F.col("deleted").isNull() | (F.col("deleted") != 1))
    return (live.select(norm.alias("email_norm"), "id")
            .where(F.col("email_norm") != "")
            .groupBy("email_norm")
            .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("id")).alias("user_ids"))
            .where(F.col("users") > 1))


def run_duplicate_user_emails(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return duplicate_user_emails(read_table(spark, source, "mdl_user"))
