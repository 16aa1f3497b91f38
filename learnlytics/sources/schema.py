"""Checks that the raw tables carry the columns and types the jobs need.

:func:`check_sources` reports, per required column, whether it is present with
a compatible type; :func:`require_sources` raises before anything is written
when one is not. Report columns whose name calls for a timestamp but which do
not hold one are caught separately by :func:`~learnlytics.sinks.publish.conform_by_name`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from learnlytics.sources.tables import JdbcSource, read_table

INTEGER, TEXT, FLAG = "integer", "text", "flag"

# Columns each job reads from the raw tables, with the kind of value they hold.
REQUIRED_COLUMNS = {
    "mdl_course_categories": {"id": INTEGER, "name": TEXT, "parent": INTEGER, "depth": INTEGER,
                              "path": TEXT, "visible": INTEGER},
    "mdl_course": {"id": INTEGER, "category": INTEGER, "fullname": TEXT, "startdate": INTEGER,
                   "enddate": INTEGER, "timecreated": INTEGER, "timemodified": INTEGER,
                   "showactivitydates": INTEGER},
    "mdl_user": {"id": INTEGER, "confirmed": FLAG, "deleted": FLAG, "suspended": FLAG,
                 "mnethostid": INTEGER, "idnumber": TEXT, "username": TEXT, "firstname": TEXT,
                 "lastname": TEXT, "email": TEXT, "firstaccess": INTEGER, "lastaccess": INTEGER,
                 "lastlogin": INTEGER, "currentlogin": INTEGER, "timecreated": INTEGER,
                 "timemodified": INTEGER},
    "mdl_user_enrolments": {"id": INTEGER, "status": INTEGER, "enrolid": INTEGER, "userid": INTEGER,
                            "timestart": INTEGER, "timeend": INTEGER, "modifierid": INTEGER,
                            "timecreated": INTEGER, "timemodified": INTEGER},
    "mdl_enrol": {"id": INTEGER, "enrol": TEXT, "status": INTEGER, "courseid": INTEGER, "name": TEXT,
                  "enrolperiod": INTEGER, "enrolstartdate": INTEGER, "enrolenddate": INTEGER,
                  "roleid": INTEGER},
    "mdl_role": {"id": INTEGER, "shortname": TEXT},
    "mdl_stats_user_monthly": {"id": INTEGER, "courseid": INTEGER, "userid": INTEGER, "roleid": INTEGER,
                               "timeend": INTEGER, "statsreads": INTEGER, "statswrites": INTEGER,
                               "stattype": TEXT},
    "mdl_stats_user_weekly": {"id": INTEGER, "courseid": INTEGER, "userid": INTEGER, "roleid": INTEGER,
                              "timeend": INTEGER, "statsreads": INTEGER, "statswrites": INTEGER,
                              "stattype": TEXT},
    "mdl_logstore_standard_log": {"id": INTEGER, "eventname": TEXT, "component": TEXT, "action": TEXT,
                                  "contextlevel": INTEGER, "contextinstanceid": INTEGER,
                                  "userid": INTEGER, "courseid": INTEGER, "timecreated": INTEGER,
                                  "origin": TEXT, "ip": TEXT},
}


class SourceSchemaError(ValueError):
    """A raw table lacks a needed column or holds it with an unusable type."""


def _compatible(kind: str, dtype: T.DataType) -> bool:
    integral = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) or (
        isinstance(dtype, T.DecimalType) and dtype.scale == 0)
    if kind == INTEGER:
        return integral
    if kind == FLAG:
        return integral or isinstance(dtype, T.BooleanType)
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def schema_problems(table: str, schema: T.StructType) -> list[tuple[str, str, str, str, str]]:
    """``(table, column, needed, found, status)`` for every required column."""
    found = {f.name: f.dataType for f in schema.fields}
    rows = []
    for column, kind in REQUIRED_COLUMNS.get(table, {}).items():
        if column not in found:
            rows.append((table, column, kind, None, "missing"))
        else:
            status = "ok" if _compatible(kind, found[column]) else "incompatible"
            rows.append((table, column, kind, found[column].simpleString(), status))
    return rows


def check_sources(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    rows = []
    for table in REQUIRED_COLUMNS:
        rows.extend(schema_problems(table, read_table(spark, source, table).schema))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, needed string, found string, status string")


def require_sources(spark: SparkSession, source: str | JdbcSource, tables=None) -> None:
    """Raise :class:`SourceSchemaError` listing every unusable required column."""
    bad = []
    for table in tables or REQUIRED_COLUMNS:
        bad.extend(r for r in schema_problems(table, read_table(spark, source, table).schema)
                   if r[4] != "ok")
    if bad:
        raise SourceSchemaError("; ".join(f"{t}.{c}: {s} (needs {k}, found {f})" for t, c, k, f, s in bad))
