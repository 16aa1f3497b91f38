"""Reading raw tables as streams of appended files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()

# The event log's columns and types, fixed up front for streaming reads.
LOG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("id", _L), ("eventname", _S), ("component", _S), ("action", _S), ("target", _S),
    ("objecttable", _S), ("objectid", _L), ("crud", _S), ("edulevel", _I), ("contextid", _L),
    ("contextlevel", _L), ("contextinstanceid", _L), ("userid", _L), ("courseid", _L),
    ("relateduserid", _L), ("anonymous", _I), ("other", _S), ("timecreated", _L), ("origin", _S),
    ("ip", _S), ("realuserid", _L)]])

# The activity counter tables' columns and types.
STATS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("id", _L), ("courseid", _L), ("userid", _L), ("roleid", _L), ("timeend", _L),
    ("statsreads", _L), ("statswrites", _L), ("stattype", _S)]])

# Changes of enrolments: their order, time and kind, then the enrolment's columns.
ENROLMENT_CHANGES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("seq", _L), ("changed_at", _L), ("deleted", _I), ("id", _L), ("status", _L), ("enrolid", _L), ("userid", _L),
    ("timestart", _L), ("timeend", _L), ("modifierid", _L), ("timecreated", _L), ("timemodified", _L)]])

TABLE_SCHEMAS = {
    "mdl_logstore_standard_log": LOG_SCHEMA,
    "mdl_logstore_mobile_log": LOG_SCHEMA,
    "mdl_user_enrolments_changes": ENROLMENT_CHANGES_SCHEMA,
    "mdl_stats_user_monthly": STATS_SCHEMA,
    "mdl_stats_user_weekly": STATS_SCHEMA,
}


# Every micro-batch costs some seconds however little it holds, so small files share one.
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None, base_path: str | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or a glob of files). A micro-batch
    takes new files of about ``BATCH_BYTES`` together, or ``files_per_batch`` of them."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table of a source folder (``<folder>/<table>.parquet``, a file or a
    folder of appended files)."""
    folder = folder.rstrip("/")
    glob = f"{folder}/{table}.parque[t]"
    return read_stream(spark, glob, TABLE_SCHEMAS[table], files_per_batch, base_path=folder)
