"""Line de-duplication: remove passages of three lines that an earlier place has.

Every three consecutive lines of a document are hashed as one window. A window that
occurs more than once in the corpus keeps its first occurrence, by document id and
position; the lines under all later ones are removed. A line that goes always has an
equal line at an earlier place that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources.tables import read_table

WINDOW_LINES = 3


def window_hashes(lines: Column, filled: Column, size: int) -> Column:
    """An array with two hashes (96 bits together) of each ``size`` consecutive filled lines."""
    def hashed(i: Column) -> Column:
        texts = [F.trim(F.get(lines, F.get(filled, i + k))) for k in range(size)]
        return F.struct(F.xxhash64(*texts).alias("h1"), F.hash(*texts).alias("h2"))
    windows = F.size(filled) - size
    return F.when(windows >= 0, F.transform(F.sequence(F.lit(0), windows), hashed))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window_lines: int = WINDOW_LINES) -> DataFrame:
    """The documents with later occurrences of repeated line windows removed.

    Returns ``doc`` (the row's columns as a struct, its text replaced), ``n_lines``
    and ``n_removed``. Lines are compared without spaces at their ends. Blank lines
    are no part of a window and stay, but go with a document's last filled line.
    A text of fewer filled lines than a window, an empty and a null text are left as
    they are. Rows alike in id and text count as one document and get the same result.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text")).withColumn("lines", F.split("text", "\n"))
    filled = F.filter(F.sequence(F.lit(0), F.size("lines") - 1),
                      lambda i: F.trim(F.get(F.col("lines"), i)) != "")
    rows = rows.withColumn("filled", F.when(F.col("text").isNotNull(), filled))

    windows = (rows.select("id", "text_hash", F.posexplode(
                   window_hashes(F.col("lines"), F.col("filled"), window_lines)).alias("position", "window"))
               .select("id", "text_hash", "position", "window.h1", "window.h2"))
    place = F.struct("id", "text_hash", "position")
    repeated = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select("h1", "h2", "first"))
    later = (windows.join(repeated, ["h1", "h2"]).where(place > F.col("first"))
             .groupBy(F.col("id").alias("later_id"), F.col("text_hash").alias("later_hash"))
             .agg(F.collect_set("position").alias("positions")))

    covered = F.flatten(F.transform("positions", lambda p: F.slice("filled", p + 1, window_lines)))
    gone = F.coalesce(F.array_distinct(covered), F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = (F.when(F.size("gone") == 0, F.col("text"))
            .when(F.size("gone") == F.size("filled"), F.lit(""))
            .otherwise(F.array_join(F.transform(stay, lambda i: F.get(F.col("lines"), i)), "\n")))
    return (rows.join(later, F.col("id").eqNullSafe(F.col("later_id"))
                      & F.col("text_hash").eqNullSafe(F.col("later_hash")), "left")
            .withColumn("gone", gone)
            .select(F.col("doc").withField(f"`{text_col}`", text).alias("doc"),
                    F.coalesce(F.when(F.col("text").isNotNull(), F.size("lines")), F.lit(0)).alias("n_lines"),
                    F.size("gone").alias("n_removed")))


def run_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its text after line de-duplication and the lines removed."""
    cleaned = remove_repeated_lines(read_table(spark, source, "documents"))
    return cleaned.select("doc.doc_id", "doc.text", "n_lines", "n_removed")
