"""Publishing report tables.

Reports are published with column types chosen from column *names*, by a rule
per report (see :data:`TYPE_RULES`). :func:`conform_by_name` applies a rule to a
DataFrame; :func:`publish` writes it to a target folder (Parquet) or a JDBC
database, replacing or appending.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.session import shared_dir
from learnlytics.sources.tables import JdbcSource

TIMESTAMP, BIGINT, TEXT = "timestamp", "bigint", "text"

# Columns that the stats and conference rule publish as bigint.
COUNTER_COLUMNS = ("total_users", "statsreads", "statswrites")


def _course_rule(name: str) -> str:
    if ("time" in name or "date" in name) and name != "showactivitydates":
        return TIMESTAMP
    return TEXT


def _user_rule(name: str) -> str:
    return TIMESTAMP if "time" in name else TEXT


def _stats_rule(name: str) -> str:
    if "time" in name:
        return TIMESTAMP
    if name in COUNTER_COLUMNS:
        return BIGINT
    return TEXT


# Per report, the function from a column name to its published type. Name tests
# are case-sensitive substring tests and the first matching test wins.
TYPE_RULES = {
    "courses": _course_rule,
    "courses_v2": _course_rule,
    "users": _user_rule,
    "stats": _stats_rule,
    "conference": _stats_rule,
}


class PublishTypeError(ValueError):
    """A column cannot take the type its name calls for."""


def published_types(columns: list[str], report: str) -> list[tuple[str, str]]:
    rule = TYPE_RULES[report]
    return [(c, rule(c)) for c in columns]


def type_problems(df: DataFrame, report: str) -> list[tuple[str, str]]:
    """Name and type of each column whose name calls for a timestamp but which holds none."""
    kinds = dict(published_types(df.columns, report))
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields
            if kinds[f.name] == TIMESTAMP and not _holds_time(f.dataType)]


def _holds_time(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType))


def conform_by_name(df: DataFrame, report: str,
                    exceptions: dict[str, str] | None = None) -> DataFrame:
    """Cast every column to the type its name calls for under ``report``'s rule.

    Timestamp-named columns must already hold timestamps: an integer or text
    column whose name says ``time`` would be published as a broken timestamp,
    so this raises :class:`PublishTypeError` before anything is written.
    ``exceptions`` overrides the rule for named columns.
    """
    exceptions = exceptions or {}
    rule = TYPE_RULES[report]
    out = []
    for fld in df.schema.fields:
        kind = exceptions.get(fld.name) or rule(fld.name)
        col = F.col(f"`{fld.name}`")
        if kind == TIMESTAMP:
            if not _holds_time(fld.dataType):
                raise PublishTypeError(
                    f"column {fld.name!r} is published as a timestamp but holds {fld.dataType.simpleString()}")
            out.append(col.cast("timestamp_ntz").alias(fld.name))
        elif kind == BIGINT:
            out.append(col.cast("long").alias(fld.name))
        else:
            out.append(col.cast("string").alias(fld.name))
    return df.select(*out)


@dataclass(frozen=True)
class JdbcTarget:
    """A reporting database reached over JDBC; tables are schema-qualified."""

    url: str
    schema: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 1000
    max_connections: int = 8

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}"


def target_path(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def publish(df: DataFrame, target: str | JdbcTarget, table: str,
            mode: str = "overwrite") -> None:
    """Write ``df`` as ``table`` under ``target``.

    ``mode`` is ``"overwrite"`` (full refresh) or ``"append"``; both create a
    missing table. Overwriting a JDBC table from a scan of that same table
    would empty it, so callers materialise such inputs first.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    if isinstance(target, JdbcTarget):
        writer = (df.repartition(target.max_connections).write.format("jdbc")
                  .option("url", target.url).option("dbtable", target.qualified(table))
                  .option("batchsize", target.batchsize).option("truncate", "false"))
        for key, value in target.properties.items():
            writer = writer.option(key, value)
        writer.mode(mode).save()
        return
    df.write.mode(mode).parquet(target_path(target, table))


def read_published(spark: SparkSession, target: str | JdbcTarget, table: str) -> DataFrame:
    """Read a published table back."""
    if isinstance(target, JdbcTarget):
        reader = (spark.read.format("jdbc").option("url", target.url)
                  .option("dbtable", target.qualified(table))
                  .option("preferTimestampNTZ", "true"))
        for key, value in target.properties.items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.read.parquet(target_path(target, table))


def table_exists(spark: SparkSession, target: str | JdbcTarget, table: str) -> bool:
    try:
        read_published(spark, target, table).schema
        return True
    except AnalysisException:
        return False


def reports_folder(spark: SparkSession, source: str | JdbcSource) -> str:
    """Where the reports of a source are published unless a job is told otherwise: always
    the same folder beside the cluster's checkpoints, one for each source."""
    name = source.url if isinstance(source, JdbcSource) else source.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/reports-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def publish_report(df: DataFrame, report: str, target: str | JdbcTarget | None, table: str,
                   mode: str = "overwrite") -> DataFrame:
    """With a ``target``, publish ``df`` there with ``report``'s name-driven types;
    return ``df`` unchanged either way."""
    if target is not None:
        publish(conform_by_name(df, report), target, table, mode)
    return df
