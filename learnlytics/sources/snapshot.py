"""Landing the raw tables as columnar snapshots, and checking them.

:func:`land_snapshot` copies each raw table whole into ``<target>/<table>.parquet``
(so the landed folder is itself a valid source for every job). JDBC tables are
read in parallel slices of their id range that together cover every row once.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources.tables import PLATFORM_TABLES, JdbcSource, read_table, table_path

COLUMNS_AT_ONCE = 6  # whose distinct values a task may hold together


def sliced_jdbc_read(spark: SparkSession, source: JdbcSource, table: str,
                     key: str = "id", slices: int = 32) -> DataFrame:
    """Read a JDBC table in ``slices`` parallel ranges of ``key``.

    The range comes from the database (``min``/``max`` of the key); bounds only
    set the stride, so rows outside them, and NULL keys, land in the end slices.
    """
    if table in source.partitioning:
        return source.read(spark, table)
    bounds = source.query(spark, f"SELECT min({key}) AS lo, max({key}) AS hi FROM {table}").first()
    if bounds is None or bounds["lo"] is None or bounds["lo"] == bounds["hi"]:
        return source.read(spark, table)
    sliced = JdbcSource(source.url, source.properties,
                        {table: (key, int(bounds["lo"]), int(bounds["hi"]) + 1, slices)}, source.fetchsize)
    return sliced.read(spark, table)


def land_table(spark: SparkSession, source: str | JdbcSource, table: str, target: str) -> DataFrame:
    df = sliced_jdbc_read(spark, source, table) if isinstance(source, JdbcSource) else read_table(spark, source, table)
    df.write.mode("overwrite").parquet(table_path(target, table))
    return spark.read.parquet(table_path(target, table))


def land_snapshot(spark: SparkSession, source: str | JdbcSource, target: str,
                  tables=PLATFORM_TABLES) -> DataFrame:
    """Land every table, replacing earlier copies; one row per table with the
    rows landed and the column count."""
    rows = []
    for table in tables:
        landed = land_table(spark, source, table, target)
        rows.append((table, landed.count(), len(landed.columns)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")


def distinct_values(df: DataFrame, columns: dict[int, str]) -> DataFrame:
    """How many distinct non-NULL values each column has, by its number: ``_pos, distinct_values``."""
    as_text = df.select(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in columns.items()])
    long = as_text.unpivot([], as_text.columns, "_col", "_value")
    return (long.where(F.col("_value").isNotNull()).groupBy("_col")
            .agg(F.countDistinct("_value").alias("distinct_values"))
            .select(F.substring("_col", 2, 10).cast("int").alias("_pos"), "distinct_values"))


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, row count, NULLs, distinct non-NULL values, min and max as text.

    Counts, NULLs, minima and maxima come from one wide aggregation; distinct
    counts from the table unpivoted to ``(column, value)`` and de-duplicated per
    column, which spreads every column's values over the cluster. Some columns are
    unpivoted at a time, so that a task holds the distinct values of these alone.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"n_{i}") for i, c in enumerate(cols)],
                  *[F.min(F.col(f"`{c}`")).cast("string").alias(f"lo_{i}") for i, c in enumerate(cols)],
                  *[F.max(F.col(f"`{c}`")).cast("string").alias(f"hi_{i}") for i, c in enumerate(cols)])
    per_column = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"n_{i}").alias("filled"), F.col(f"lo_{i}").alias("min_value"),
                 F.col(f"hi_{i}").alias("max_value"))
        for i, c in enumerate(cols)])).alias("s"))
    per_column = per_column.select("_rows", "s.*")
    groups = -(-len(cols) // COLUMNS_AT_ONCE)
    distinct = functools.reduce(DataFrame.union, [
        distinct_values(df, {i + 1: c for i, c in enumerate(cols) if i % groups == group}) for group in range(groups)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_rows = df.sparkSession.createDataFrame(
        [(i + 1, types[c]) for i, c in enumerate(cols)], "_tpos int, data_type string")
    out = (per_column.join(type_rows, per_column["position"] == type_rows["_tpos"])
           .join(distinct, per_column["position"] == distinct["_pos"], "left"))
    return out.select(F.lit(table).alias("table_name"), "column_name", F.col("position").cast("int"),
                      "data_type", F.col("_rows").alias("rows"), (F.col("_rows") - F.col("filled")).alias("nulls"),
                      F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                      "min_value", "max_value")


def profile_source(spark: SparkSession, source: str | JdbcSource, tables=PLATFORM_TABLES) -> DataFrame:
    result = None
    for table in tables:
        part = profile_table(read_table(spark, source, table), table)
        result = part if result is None else result.unionByName(part)
    return result
