"""Operators over users, enrolments, enrolment methods and roles.

Enrolments (``mdl_user_enrolments``) are the large, skewed table: a few users
hold many rows and about a third hold none. Methods (``mdl_enrol``) and roles
are dimensions. Joins are arranged so that the large side is the one adaptive
execution may split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_users(users: DataFrame) -> DataFrame:
    """Users neither deleted nor suspended; a NULL flag excludes the user.

    Flags are compared as integers, so sources that deliver them as booleans work too.
    """
    deleted = F.col("deleted").cast("int")
    suspended = F.col("suspended").cast("int")
    return users.where((deleted != 1) & (suspended != 1))


def method_enrolments(enrolments: DataFrame, methods: DataFrame, how: str = "inner") -> DataFrame:
    """Enrolment rows with their method's ``courseid``, ``status`` and ``roleid``
    (as ``method_courseid``, ``method_status``, ``method_roleid``)."""
    m = methods.select(F.col("id").alias("_method_id"), F.col("courseid").alias("method_courseid"),
                       F.col("status").alias("method_status"), F.col("roleid").alias("method_roleid"))
    return enrolments.join(m, enrolments["enrolid"] == m["_method_id"], how).drop("_method_id")


def of_active_users(rows: DataFrame, users: DataFrame, user_col: str = "userid") -> DataFrame:
    """Keep rows whose user is active (a semi join; the rows side may be split when skewed)."""
    active = active_users(users).select(F.col("id").alias("_active_id"))
    return rows.join(active, rows[user_col] == active["_active_id"], "left_semi")


def role_names(roles: DataFrame) -> DataFrame:
    return roles.select(F.col("id").alias("_role_id"), F.col("shortname").alias("role_name"))
