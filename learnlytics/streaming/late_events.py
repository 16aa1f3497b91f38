"""Log events that arrive too late for the streaming jobs, kept for inspection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.ordering import prior_running_max
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sinks.batches import read_batches, write_batch
from learnlytics.sources.streams import LOG_SCHEMA, read_table_stream
from learnlytics.streaming.jobs import run_batches

# The logs, by the name that their events carry in the quarantine.
LOGS = {"standard": "mdl_logstore_standard_log", "mobile": "mdl_logstore_mobile_log"}
LATENESS_SECONDS = 8 * 86400
PROGRESS_SCHEMA = "last_id long, newest long"
LATE_COLUMNS = ["source", "prior_max", "lateness_seconds", *LOG_SCHEMA.names]
LATE_SCHEMA = ", ".join(["source string, prior_max long, lateness_seconds long",
                         *[f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA]])


def stream_late_events(spark: SparkSession, log_stream: DataFrame, name: str, root: str, checkpoint: str,
                       lateness: int = LATENESS_SECONDS) -> None:
    """Write the events of a log that lie more than ``lateness`` seconds behind the newest
    event with a smaller id.

    The log arrives in the order of its ids. Each batch leaves its greatest id and newest
    time; those of all batches before it tell a batch which events it has seen already and
    how new the log was, so the result doesn't depend on where the input is cut.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        last_id, newest = read_batches(spark, f"{root}/progress", PROGRESS_SCHEMA, below=batch_id).agg(
            F.max("last_id"), F.max("newest")).first()
        fresh = batch if last_id is None else batch.where(F.col("id") > last_id)
        before = F.greatest("prior_max", F.lit(newest).cast("long"))
        late = (prior_running_max(fresh, "id", "timecreated").withColumn("prior_max", before)
                .withColumn("lateness_seconds", F.col("prior_max") - F.col("timecreated"))
                .where(F.col("lateness_seconds") > lateness))
        write_batch(late.withColumn("source", F.lit(name)).select(*LATE_COLUMNS), f"{root}/late_events", batch_id)
        write_batch(batch.agg(F.max("id").alias("last_id"), F.max("timecreated").alias("newest")),
                    f"{root}/progress", batch_id)
    run_batches(log_stream, handle, checkpoint)


def run_stream_late_events_quarantine(spark: SparkSession, source: str, target: str | None = None,
                                      checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Read both logs as streams and return the quarantine of late events."""
    shared_dir(spark)
    target = target or scratch_path(spark, f"late-events-{uuid.uuid4().hex}/table")
    checkpoint = checkpoint or f"{target}-checkpoint"
    quarantine = spark.createDataFrame([], LATE_SCHEMA)
    for name, table in LOGS.items():
        stream_late_events(spark, read_table_stream(spark, source, table, files_per_batch), name,
                           f"{target}/{name}", f"{checkpoint}/{name}")
        quarantine = quarantine.union(read_batches(spark, f"{target}/{name}/late_events", LATE_SCHEMA))
    return quarantine
