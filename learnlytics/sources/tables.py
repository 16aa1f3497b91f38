"""Readers for the platform's raw tables.

A *source* is either a folder of Parquet tables (``<folder>/<table>.parquet``)
or a :class:`JdbcSource` pointing at the operational database. Every job takes
its source as an argument and reads tables through :func:`read_table`, so the
same job runs against a landed snapshot or the live database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs read.
PLATFORM_TABLES = (
    "mdl_course",
    "mdl_course_categories",
    "mdl_user",
    "mdl_user_enrolments",
    "mdl_enrol",
    "mdl_role",
    "mdl_stats_user_monthly",
    "mdl_stats_user_weekly",
    "mdl_logstore_standard_log",
)


@dataclass(frozen=True)
class JdbcSource:
    """A database reached over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``;
    such tables are read in that many parallel slices of the column's range.
    The bounds only set the stride: rows outside them land in the first or last
    slice, so every row is read exactly once.
    """

    url: str
    properties: dict = field(default_factory=dict)
    partitioning: dict = field(default_factory=dict)
    fetchsize: int = 10_000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = (spark.read.format("jdbc").option("url", self.url)
                  .option("dbtable", table).option("fetchsize", self.fetchsize))
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if table in self.partitioning:
            column, lower, upper, partitions = self.partitioning[table]
            reader = (reader.option("partitionColumn", column)
                      .option("lowerBound", lower).option("upperBound", upper)
                      .option("numPartitions", partitions))
        return reader.load()

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Rows of a query that the database evaluates."""
        reader = (spark.read.format("jdbc").option("url", self.url)
                  .option("query", sql).option("fetchsize", self.fetchsize))
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str | JdbcSource, table: str) -> DataFrame:
    """Read one raw table whole, with the schema the source declares."""
    if isinstance(source, JdbcSource):
        return source.read(spark, table)
    return spark.read.parquet(table_path(source, table))


def read_tables(spark: SparkSession, source: str | JdbcSource,
                *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, t) for t in tables]
