"""Editions of a course: copies traced back to the course they were first made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.hierarchy import chain_ends
from learnlytics.operators.ordering import position_in_order
from learnlytics.session import shared_dir
from learnlytics.sources.tables import JdbcSource, read_tables


def course_editions(courses: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each course with its origin, its place among the origin's courses by start date,
    and its reads beside those of the edition before. Courses copied in a circle have no
    origin and are left out."""
    reads = (monthly.where(F.col("stattype") == "activity").groupBy(F.col("courseid").alias("id"))
             .agg(F.sum("statsreads").alias("reads")))
    origins = chain_ends(courses, "id", "originalcourseid").select(
        "id", F.col("end").alias("origin"), F.col("steps").cast("int").alias("copies_back"))
    dated = courses.select("id", "startdate").join(origins, "id")
    placed = (position_in_order(dated, ["origin"], "startdate", "id", "edition", "editions")
              .join(reads, "id", "left").withColumn("reads", F.coalesce("reads", F.lit(0))).checkpoint())
    before = placed.select("origin", (F.col("edition") + 1).alias("edition"), F.col("reads").alias("previous_reads"))
    return placed.join(before, ["origin", "edition"], "left").select(
        "id", "origin", "copies_back", F.col("edition").cast("int").alias("edition"),
        F.col("editions").cast("int").alias("editions"), "reads", "previous_reads")


def run_course_editions(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    shared_dir(spark)
    return course_editions(*read_tables(spark, source, "mdl_course", "mdl_stats_user_monthly"))
