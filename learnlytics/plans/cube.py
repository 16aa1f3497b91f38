"""Activity totals for every selection that a dashboard offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_to_timestamp
from learnlytics.operators.hierarchy import path_pieces
from learnlytics.sinks.publish import JdbcTarget, publish, read_published, reports_folder
from learnlytics.sources.tables import JdbcSource, read_tables

SELECTIONS = ("category", "roleid", "timeend")


def course_categories(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Per course the list of existing categories that it lies in, its own and those above."""
    above = (categories.select(F.col("id").alias("_own"), F.explode(F.array_distinct(path_pieces("path"))).alias("category"))
             .join(categories.select(F.col("id").alias("category")).distinct(), "category")
             .groupBy("_own").agg(F.collect_set("category").alias("within")))
    return (courses.select(F.col("id").alias("courseid"), F.col("category").alias("_own"))
            .join(above, "_own").select("courseid", "within"))


def activity_cube(monthly: DataFrame, courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Totals per category with all below it, role and month, where NULL stands for all.

    Reads and writes add up, so they are summed per course first and only these few rows
    are repeated for each selection. Users don't: each counts once in every total, so they
    are reduced to distinct users per category, role and month before they are repeated.
    """
    active = monthly.where(F.col("stattype") == "activity")
    within = course_categories(courses, categories)
    whole = F.array(F.lit(None).cast("long"))

    def by_category(rows: DataFrame) -> DataFrame:
        lists = F.coalesce(F.concat(whole, F.col("within")), whole)
        return rows.join(within, "courseid", "left").withColumn("category", F.explode(lists)).drop("within")

    def selections(rows: DataFrame):
        kept = [F.col(c) for c in SELECTIONS]
        return rows.groupingSets([kept, kept[:2], [kept[0], kept[2]], kept[:1]], *kept)

    per_course = active.groupBy("courseid", "roleid", "timeend").agg(
        F.sum("statsreads").alias("statsreads"), F.sum("statswrites").alias("statswrites"))
    sums = selections(by_category(per_course)).agg(
        F.sum("statsreads").alias("statsreads"), F.sum("statswrites").alias("statswrites"),
        F.countDistinct("courseid").alias("courses"))
    people = active.where(F.col("userid") != 0).select("courseid", "roleid", "timeend", "userid").distinct()
    users = selections(by_category(people).drop("courseid").distinct()).agg(F.countDistinct("userid").alias("users"))
    measures = ("statsreads", "statswrites", "users", "courses")
    return (sums.unionByName(users, allowMissingColumns=True).groupBy(*SELECTIONS)
            .agg(*[F.max(m).alias(m) for m in measures])
            .select("category", "roleid", epoch_to_timestamp("timeend").alias("timeend"), "statsreads", "statswrites",
                    F.coalesce("users", F.lit(0)).alias("users"), "courses"))


def run_activity_cube(spark: SparkSession, source: str | JdbcSource,
                      target: str | JdbcTarget | None = None) -> DataFrame:
    """Publish the totals as ``activity_cube`` under ``target`` (the source's reports
    folder by default), replacing the previous table."""
    target = target or reports_folder(spark, source)
    result = activity_cube(*read_tables(spark, source, "mdl_stats_user_monthly", "mdl_course", "mdl_course_categories"))
    publish(result, target, "activity_cube")
    return read_published(spark, target, "activity_cube")
