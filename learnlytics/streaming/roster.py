"""The enrolment roster, kept current from a stream of changes to enrolments."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.plans.enrolments import enrolment_roster
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sinks.batches import read_batches, replace_partitions, write_batch
from learnlytics.sinks.publish import table_exists
from learnlytics.sources.streams import ENROLMENT_CHANGES_SCHEMA, read_table_stream
from learnlytics.sources.tables import read_table
from learnlytics.streaming.jobs import run_batches

CHANGES = "mdl_user_enrolments_changes"
ROSTER_TABLE = "enrolment_roster"
ENROLMENTS_TABLE = "enrolments"
# The roster is partitioned by blocks of this many consecutive user ids.
USER_BLOCK = 10_000


class EnrolmentRoster:
    """The published roster under ``root``, and what is needed to update it.

    Beside the roster lie the snapshot that it began with and all changes so far, so that
    a batch depends on nothing that it writes itself: running it again gives the same.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, user_block: int = USER_BLOCK):
        self.spark, self.root, self.user_block = spark, root, user_block
        self.users, self.methods, self.roles = (read_table(spark, source, t) for t in ("mdl_user", "mdl_enrol", "mdl_role"))

    def block(self, user_col: str = "userid"):
        return F.floor(F.col(user_col) / F.lit(self.user_block))

    def start(self, enrolments: DataFrame) -> None:
        """Publish the roster of a snapshot, unless that has been done. The snapshot is
        landed after the roster, so a start that failed half-way is made again."""
        if table_exists(self.spark, self.root, ENROLMENTS_TABLE):
            return
        self._publish(self.users, enrolments)
        (enrolments.withColumn("user_block", self.block()).hint("rebalance", "user_block")
         .write.mode("overwrite").partitionBy("user_block").parquet(f"{self.root}/{ENROLMENTS_TABLE}"))

    def _publish(self, users: DataFrame, enrolments: DataFrame) -> None:
        roster = enrolment_roster(users, enrolments, self.methods, self.roles)
        replace_partitions(roster.withColumn("user_block", self.block("id")).hint("rebalance", "user_block"),
                           f"{self.root}/{ROSTER_TABLE}", "user_block")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the roster up to date with a batch of changes.

        Of all changes of an enrolment that were delivered so far, in any order, the one
        with the greatest ``seq`` holds. Only the blocks of users whose enrolments the
        batch names are written again: those that had them before and those that have them now.
        """
        folder = f"{self.root}/changes"
        schema = ENROLMENT_CHANGES_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
        write_batch(batch.dropDuplicates(["seq"]), folder, batch_id)
        columns = [F.col(c) for c in ENROLMENT_CHANGES_SCHEMA.names if c != "seq"]
        changes = read_batches(self.spark, folder, schema, below=batch_id + 1)
        snapshot = self.spark.read.parquet(f"{self.root}/{ENROLMENTS_TABLE}")
        named = batch.select("id").distinct()
        holders = changes.select("id", "userid").union(snapshot.select("id", "userid")).join(named, "id", "left_semi")
        blocks = [row.block for row in holders.select(self.block().alias("block")).distinct().collect()]

        latest = changes.groupBy("id").agg(F.max_by(F.struct(*columns), "seq").alias("last")).select("last.*")
        held = (snapshot.where(F.col("user_block").isin(blocks)).drop("user_block")
                .join(latest.select("id"), "id", "left_anti")
                .unionByName(latest.where((F.col("deleted") != 1) & self.block().isin(blocks)).drop("deleted", "changed_at")))
        self._publish(self.users.where(self.block("id").isin(blocks)), held)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{ROSTER_TABLE}").drop("user_block")


def run_enrolment_roster_incremental(spark: SparkSession, source: str, target: str | None = None,
                                     checkpoint: str | None = None, files_per_batch: int | None = None,
                                     user_block: int = USER_BLOCK) -> DataFrame:
    """Publish the roster of the enrolment snapshot, apply all changes delivered since, and
    return the roster. Called again with the same ``target``, it goes on from there."""
    shared_dir(spark)
    target = target or scratch_path(spark, f"roster-{uuid.uuid4().hex}/table")
    roster = EnrolmentRoster(spark, source, target, user_block)
    roster.start(read_table(spark, source, "mdl_user_enrolments"))
    run_batches(read_table_stream(spark, source, CHANGES, files_per_batch), roster.apply, checkpoint or f"{target}-checkpoint")
    return roster.read()
