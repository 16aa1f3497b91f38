"""Jobs over the raw tables themselves: landing snapshots and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.sinks.publish import reports_folder
from learnlytics.sources.snapshot import land_snapshot, profile_source
from learnlytics.sources.tables import JdbcSource


def run_source_snapshot_load(spark: SparkSession, source: str | JdbcSource,
                             target: str | None = None) -> DataFrame:
    """Land all raw tables under ``target`` (by default a folder beside the source's
    reports), replacing those landed before; one row per table with the rows and columns landed."""
    target = target or f"{reports_folder(spark, source)}-snapshot"
    return land_snapshot(spark, source, target)


def run_source_profile(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Per column of every raw table: type, NULLs, distinct values, min and max."""
    return profile_source(spark, source)
