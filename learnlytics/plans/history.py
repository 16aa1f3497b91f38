"""The history of enrolments, from a snapshot and the changes made after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_to_timestamp
from learnlytics.sources.tables import JdbcSource, read_table

# What makes a version: a change of anything else doesn't start a new one.
VERSION_COLUMNS = ["status", "enrolid", "userid", "timestart", "timeend"]


def enrolment_history(enrolments: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each enrolment, with the time it was valid.

    An enrolment's states are its row of the snapshot, if it has one, and its changes by
    ascending ``seq`` (copies of a change count once). Consecutive states that agree in
    VERSION_COLUMNS are one version; a deletion ends it, also where the enrolment comes
    back unchanged. ``valid_to`` is null for the version that is still valid.

    One window over the states of each enrolment finds all versions.
    """
    columns = ["id", *VERSION_COLUMNS]
    states = (enrolments.select(*columns, F.lit(None).cast("long").alias("_seq"), F.col("timecreated").alias("_at"),
                                F.lit(True).alias("_exists"))
              .unionByName(changes.dropDuplicates(["seq"]).select(
                  *columns, F.col("seq").alias("_seq"), F.col("changed_at").alias("_at"),
                  (F.col("deleted") != 1).alias("_exists"))))
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("_seq"))
    state = F.when(F.col("_exists"), F.struct(*VERSION_COLUMNS))
    # A version starts, or a deletion ends one, wherever the state is not that before it.
    turns = states.withColumn("_starts", F.col("_exists") & ~state.eqNullSafe(F.lag(state).over(in_order))).where(
        F.col("_starts") | ~F.col("_exists"))
    return (turns.withColumn("version", F.count_if("_starts").over(in_order).cast("int"))
            .withColumn("_until", F.lead("_at").over(in_order)).where("_starts")
            .select("id", "version", *VERSION_COLUMNS, epoch_to_timestamp("_at").alias("valid_from"),
                    epoch_to_timestamp("_until").alias("valid_to")))


def run_enrolment_history(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return enrolment_history(read_table(spark, source, "mdl_user_enrolments"),
                             read_table(spark, source, "mdl_user_enrolments_changes"))
