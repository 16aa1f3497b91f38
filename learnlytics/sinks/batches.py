"""Results that streaming jobs write micro-batch by micro-batch.

Each batch's rows lie in a partition of their own, which a replayed batch writes anew, so
a restart neither loses nor repeats any. Readers combine the batches, for instance by
adding up partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.sinks.publish import table_exists

BATCH = "batch"


def replace_partitions(rows: DataFrame, folder: str, *columns: str) -> None:
    """Write ``rows`` over those partitions of a table that they belong to."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(folder))


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    replace_partitions(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), folder, BATCH)


def read_batches(spark: SparkSession, folder: str, schema: str, below: int | None = None) -> DataFrame:
    """The rows of all batches, or of those before ``below``; none if there are none yet."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    fields = StructType.fromDDL(schema)
    if not table_exists(spark, parent, name):
        return spark.createDataFrame([], fields)
    rows = spark.read.schema(StructType([*fields]).add(BATCH, "long")).parquet(folder)
    return (rows if below is None else rows.where(F.col(BATCH) < below)).drop(BATCH)
