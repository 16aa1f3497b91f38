"""Helpers for operators that work on texts in Arrow batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
SCORED_BYTES = 2 << 20  # where several numbers are held for every byte
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this library to the session's Python workers, once, so that functions
    which run there can import it however the session was started."""
    context = spark.sparkContext
    if context.applicationId in _shipped_to:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    name = os.path.basename(package)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), name))
    _shipped_to.add(context.applicationId)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a row's id and text, for rows whose ids may repeat."""
    return F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in the column ``row_key`` of ``keys``.
    The rows travel as a struct, so none of their columns can clash with the key."""
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("row_key"))
    return rows.join(keys.select("row_key"), "row_key", "left_semi").select("row.*")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, whatever else the table holds."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``limit`` bytes of text, one row at least, so that
    a worker's memory does not depend on how long the texts of a batch are."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def encoded(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than space, tab, newline, vertical tab, form feed and return."""
    return text.split()
