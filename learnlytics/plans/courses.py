"""The course dimension: every course with its category and ancestor categories.

Categories are flattened once (see :func:`~learnlytics.operators.hierarchy.flatten_hierarchy`)
and attached to courses with a left lookup join on ``course.category = categoryid``.
Courses whose category does not exist keep their row with NULL category data.
Course columns pass through in their source order, so columns added to the
source table later are published too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_to_timestamp
from learnlytics.operators.hierarchy import flatten_hierarchy, max_path_length
from learnlytics.sources.tables import JdbcSource, read_table

# Course columns left out of the dimension.
DROPPED_COURSE_COLUMNS = ("summary", "summaryformat", "relativedatesmode")
# Course columns holding epoch seconds, published as UTC timestamps.
COURSE_TIME_COLUMNS = ("startdate", "enddate", "timecreated", "timemodified")


def course_dimension(courses: DataFrame, categories: DataFrame, levels: int = 2) -> DataFrame:
    """Courses joined to their flattened category with ``levels`` ancestor levels."""
    flat = flatten_hierarchy(categories, levels)
    kept = [c for c in courses.columns if c not in DROPPED_COURSE_COLUMNS]
    course_cols = [epoch_to_timestamp(c).alias(c) if c in COURSE_TIME_COLUMNS else F.col(c)
                   for c in kept]
    joined = courses.join(flat, courses["category"] == flat["categoryid"], "left")
    return joined.select(*course_cols, *[flat[c] for c in flat.columns])


def run_course_dimension(spark: SparkSession, source: str | JdbcSource,
                         levels: int = 2, target=None) -> DataFrame:
    """The course dimension (two ancestor levels). With ``target``, it is also
    published there as ``course_dimension``, replacing the previous table."""
    from learnlytics.sinks.publish import publish_report
    result = course_dimension(read_table(spark, source, "mdl_course"),
                              read_table(spark, source, "mdl_course_categories"), levels)
    table, report = ("course_dimension", "courses") if levels == 2 else ("course_dimension_v2", "courses_v2")
    return publish_report(result, report, target, table)


def run_course_dimension_v2(spark: SparkSession, source: str | JdbcSource, target=None) -> DataFrame:
    """The course dimension with three ancestor levels, published as its own
    ``course_dimension_v2`` table when given a ``target``."""
    return run_course_dimension(spark, source, levels=3, target=target)


def run_category_hierarchy(spark: SparkSession, source: str | JdbcSource,
                           levels: int = 3) -> DataFrame:
    """The flattened category tree on its own."""
    return flatten_hierarchy(read_table(spark, source, "mdl_course_categories"), levels)


def run_category_tree_depth(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """The longest category path and the ancestor levels a full flattening needs."""
    return max_path_length(read_table(spark, source, "mdl_course_categories"))


def run_category_path_consistency(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Each category's parent chain against its stored path and depth."""
    from learnlytics.operators.hierarchy import path_consistency
    from learnlytics.session import shared_dir
    shared_dir(spark)
    return path_consistency(read_table(spark, source, "mdl_course_categories"))


def run_category_course_rollup(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Direct, subtree and child counts per category."""
    from learnlytics.operators.hierarchy import subtree_rollup
    return subtree_rollup(read_table(spark, source, "mdl_course_categories"),
                          read_table(spark, source, "mdl_course"))


def courses_without_category(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Courses whose category does not exist (the site course's 0 included)."""
    ids = categories.select(F.col("id").alias("_cid"))
    return (courses.join(ids, courses["category"] == ids["_cid"], "left_anti")
            .select("id", "category", "fullname"))


def run_courses_without_category(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return courses_without_category(read_table(spark, source, "mdl_course"),
                                    read_table(spark, source, "mdl_course_categories"))


def run_category_orphans(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Categories whose stored path or parent names a missing category."""
    from learnlytics.operators.hierarchy import orphaned_categories
    return orphaned_categories(read_table(spark, source, "mdl_course_categories"))
