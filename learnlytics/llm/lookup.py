"""Sorted lookup tables that tasks memory-map from the shared folder.

Some operators must look up many hashes of each text in a table that grows with the
corpus: too large to broadcast, and a join would shuffle every hash of every text.
Spark range-partitions and sorts such a table and writes each partition as plain
arrays; tasks then map these files and search them, so only touched pages are read and
the workers of a machine share them. The shared folder must be mounted on the workers.
"""

from __future__ import annotations

import functools
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.batches import ship_package
from learnlytics.session import scratch_path

FILE_ROWS = 4_000_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared one, as a path that every worker can open."""
    uri = urlparse(scratch_path(spark, f"{name}-{uuid.uuid4().hex}"))
    if uri.scheme not in ("", "file"):
        raise ValueError(f"lookup tables need a mounted shared folder, not {uri.scheme}://")
    return unquote(uri.path)


@functools.lru_cache(maxsize=256)
def _mapped(path: str, dtype: str) -> np.ndarray:
    return np.memmap(path, dtype, mode="r")


@dataclass(frozen=True)
class LookupTable:
    """Rows sorted by a 64-bit ``key``, in files of consecutive key ranges."""

    files: tuple[str, ...]
    first_keys: tuple[int, ...]
    dtypes: tuple[tuple[str, str], ...]

    def rows(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each file that may hold some of ``keys``: their indexes, the file, and the
        first and the end row of each key in it."""
        if not self.files or not len(keys):
            return
        at = np.searchsorted(np.array(self.first_keys, np.int64), keys, "right") - 1
        for number in np.unique(at[at >= 0]).tolist():
            index = np.flatnonzero(at == number) if len(self.files) > 1 or (at < 0).any() else np.arange(len(keys))
            held = _mapped(f"{self.files[number]}.key", "<i8")
            first = np.searchsorted(held, keys[index])
            yield index, self.files[number], first, held

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for index, _, first, held in self.rows(keys):
            found[index] = held[np.minimum(first, len(held) - 1)] == keys[index]
        return found

    def values(self, keys: np.ndarray, *columns: str) -> tuple[np.ndarray, ...]:
        """Whether each key is there, and its values (0 where it isn't); keys are unique."""
        found = np.zeros(len(keys), bool)
        dtypes = dict(self.dtypes)
        out = [np.zeros(len(keys), dtypes[c]) for c in columns]
        for index, file, first, held in self.rows(keys):
            first = np.minimum(first, len(held) - 1)
            hit = held[first] == keys[index]
            found[index] = hit
            for column, values in zip(columns, out):
                values[index[hit]] = _mapped(f"{file}.{column}", dtypes[column])[first[hit]]
        return found, *out

    def group(self, key: int, *columns: str) -> tuple[np.ndarray, ...]:
        """All rows' values of one key that may repeat."""
        dtypes = dict(self.dtypes)
        for _, file, first, held in self.rows(np.array([key], np.int64)):
            end = np.searchsorted(held, key, "right")
            return tuple(np.array(_mapped(f"{file}.{c}", dtypes[c])[first[0]:end]) for c in columns)
        return tuple(np.zeros(0, dtypes[c]) for c in columns)

    def between(self, first: int, end: int, *columns: str) -> list[np.ndarray]:
        """The values of all rows whose keys are from ``first`` up to ``end``, by key."""
        dtypes = {"key": "<i8"} | dict(self.dtypes)
        parts = [[np.zeros(0, dtypes[c]) for c in columns]]
        for file, first_key in zip(self.files, self.first_keys):
            if first_key < end:
                begin, stop = np.searchsorted(_mapped(f"{file}.key", "<i8"), (first, end))
                parts.append([_mapped(f"{file}.{c}", dtypes[c])[begin:stop] for c in columns])
        return [np.concatenate(column) for column in zip(*parts)]


def write_lookup(rows: DataFrame, name: str, dtypes: dict[str, str] | None = None,
                 row_count: int | None = None) -> LookupTable:
    """Write ``rows`` (a long ``key`` and the columns of ``dtypes``) as a lookup table.

    A task writes its files under a new name each time it runs, and only those of
    finished tasks are listed, so lost and repeated tasks do no harm.
    """
    spark = rows.sparkSession
    ship_package(spark)
    dtypes = dtypes or {}
    folder = shared_folder(spark, name)
    rows = rows.select("key", *dtypes)
    files = math.ceil((row_count if row_count is not None else rows.count()) / FILE_ROWS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, uuid.uuid4().hex)
        first_key = None
        handles = {c: open(f"{path}.{c}", "wb") for c in ("key", *dtypes)}
        for batch in batches:
            if batch.num_rows and first_key is None:
                first_key = batch.column("key")[0].as_py()
            for column, handle in handles.items():
                values = batch.column(column).to_numpy(zero_copy_only=False)
                handle.write(values.astype(dtypes.get(column, "<i8")).tobytes())
        for handle in handles.values():
            handle.close()
        if first_key is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_key": pa.array([first_key], pa.int64())})

    written = (rows.repartitionByRange(max(1, files), "key").sortWithinPartitions("key")
               .mapInArrow(write, "path string, first_key long").collect())
    written.sort(key=lambda row: row.first_key)
    return LookupTable(tuple(r.path for r in written), tuple(r.first_key for r in written), tuple(dtypes.items()))
