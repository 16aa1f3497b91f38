"""An export of the event log for research, with pseudonyms in place of people."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.time import epoch_to_timestamp
from learnlytics.operators.events import distinct_events
from learnlytics.sinks.publish import JdbcTarget, publish, read_published, reports_folder
from learnlytics.sources.tables import JdbcSource, read_table

EXPORT_TABLE = "log_research_export"
COPIED_COLUMNS = ["component", "eventname", "action", "target", "crud", "origin", "courseid", "contextlevel"]
ACTIVITY_LEVEL = 70
HASH_BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_hash(key: Column, message: Column) -> Column:
    """HMAC-SHA256 (RFC 2104) of a binary message in hexadecimal, from a ``key`` struct of
    its inner and outer padded forms (:func:`padded_keys`)."""
    return F.sha2(F.concat(key["outer"], F.unhex(F.sha2(F.concat(key["inner"], message), 256))), 256)


def padded_keys(spark: SparkSession, secret: str) -> DataFrame:
    """The secret as the one row of a table (``key``), hashed by Spark if it is longer than a
    block. Plans show a table's columns but not its rows, so the secret isn't in them."""
    text = secret.encode()
    if len(text) > HASH_BLOCK:
        text = hashlib.sha256(text).digest()
    text = text.ljust(HASH_BLOCK, b"\0")
    row = tuple(bytearray(byte ^ pad for byte in text) for pad in (0x36, 0x5C))
    return spark.createDataFrame([(row,)], "key struct<inner binary, outer binary>")


def log_research_export(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Every event once, without names, addresses, ids of people or free text.

    A user's key is the keyed hash of the user's id: the same in both columns and in every
    export with the same secret. Without the secret no key can be computed or guessed.
    """
    def person(column: str) -> Column:
        return F.when(F.col(column) != 0, keyed_hash(F.col("key"), F.col(column).cast("string").cast("binary")))

    # ``keys`` has one row.
    return distinct_events(log).join(F.broadcast(keys)).select(
        epoch_to_timestamp("timecreated").alias("time"), *COPIED_COLUMNS,
        F.when(F.col("contextlevel") == ACTIVITY_LEVEL, F.col("contextinstanceid")).alias("activity"),
        person("userid").alias("user_key"), person("relateduserid").alias("related_user_key"))


def run_log_research_export(spark: SparkSession, source: str | JdbcSource, secret: str | None = None,
                            target: str | JdbcTarget | None = None) -> DataFrame:
    """Write the export as a table, replacing the one before, and return it.

    Keep the secret to link further exports to this one. Without one a new random secret
    is used and forgotten, so that keys hold within this export only.
    """
    target = target or reports_folder(spark, source)
    keys = padded_keys(spark, secret or secrets.token_hex(HASH_BLOCK // 2))
    publish(log_research_export(read_table(spark, source, "mdl_logstore_standard_log"), keys), target, EXPORT_TABLE)
    return read_published(spark, target, EXPORT_TABLE)
