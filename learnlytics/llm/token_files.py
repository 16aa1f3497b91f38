"""Token files: documents as token ids in binary files that training jobs read.

A data set is a folder. Each of its parts is a pair of files with consecutive documents:

* ``<part>.ids``: the ids of all its documents one after the other, as little-endian
  unsigned integers of 16 bits, or 32 where the vocabulary needs them;
* ``<part>.docs``: two Elias-Fano lists (see :mod:`elias_fano`): where each document
  starts in the id array, with the array's length last, and the documents' own ids less
  the smallest. Any document's place can be read without the others'.

The Parquet table ``parts`` in the folder names the parts in order, with the number of ids
before each (``start``), its documents, those among them without an id (they come first),
the smallest id and the type of the token ids. Documents ascend by id over all parts.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from learnlytics.llm.batches import id_and_text, ship_package, text_slices
from learnlytics.llm.elias_fano import EliasFano, encode
from learnlytics.llm.lookup import shared_folder
from learnlytics.llm.packing import default_tokenizer, load_encoding
from learnlytics.sources.tables import read_table

END_ID = 2
PART_BYTES = 128 << 20
ROW_BYTES = 16  # what a document takes besides its text
READ_DOCS = 4096
READ_TOKENS = 1 << 22

PART_SCHEMA = "part string, documents long, without_id long, first_id long, tokens long, id_type string"


class TokenPart(NamedTuple):
    """The two files of a part, mapped into memory."""

    ids: np.ndarray
    bounds: EliasFano
    doc_ids: EliasFano
    first_id: int

    @classmethod
    def open(cls, path: str, id_type: str, first_id: int) -> TokenPart:
        docs = np.memmap(f"{path}.docs", np.uint8, mode="r")
        bounds = EliasFano(docs)
        return cls(np.memmap(f"{path}.ids", id_type, mode="r"), bounds, EliasFano(docs, bounds.end), first_id)

    def ids_of(self, index: np.ndarray) -> np.ndarray:
        """The document ids of some documents that have one, counted without the others."""
        return (self.doc_ids[index] + np.uint64(self.first_id & (1 << 64) - 1)).view(np.int64)

    def tokens_of(self, document: int) -> np.ndarray:
        start, end = self.bounds[np.array([document, document + 1])].astype(np.int64)
        return self.ids[start:end]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, part_bytes: int = PART_BYTES) -> None:
    """Tokenise all documents and write them to ``folder``, a new one that every worker reaches.

    Every document ends with ``end_id``; a null or empty text has this id alone. Ids must
    be integers. Rows without an id come first; rows that share an id are documents of
    their own, side by side. A table without rows gives a data set without parts.

    Parts hold about ``part_bytes`` of text each. One short row for each part passes
    through the driver. A part that a lost worker had written is written again under
    another name, and only finished parts are listed.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise ValueError(f"documents must have integers as ids, not {docs.schema[id_col].dataType.simpleString()}")
    spark = docs.sparkSession
    # Rows that share an id may be many, so the partition that they come from also deals them out.
    texts = id_and_text(docs, id_col, text_col).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().alias("source"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        id_type = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"
        name, doc_ids, lengths = uuid.uuid4().hex, [], []
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(f"{path}.ids", "wb") as file:
            for batch in text_slices(batches):
                doc_ids.append(batch.column("doc_id"))
                for text in batch.column("text").to_pylist():
                    ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id))
                    file.write(ids.astype(id_type).tobytes())
                    lengths.append(len(ids))
        if not lengths:
            os.remove(f"{path}.ids")
            return
        held = pa.chunked_array(doc_ids).drop_null().to_numpy()
        first = int(held[0]) if len(held) else 0
        with open(f"{path}.docs", "wb") as file:
            file.write(encode(np.append(0, np.cumsum(lengths))))
            file.write(encode(held.view(np.uint64) - np.uint64(first & (1 << 64) - 1)))
        yield pa.RecordBatch.from_pydict({
            "part": [name], "documents": [len(lengths)], "without_id": [len(lengths) - len(held)],
            "first_id": [first], "tokens": [sum(lengths)], "id_type": [id_type]})

    order = ["doc_id", "source"]
    written = (texts.repartitionByRange(max(1, math.ceil(size / part_bytes)), *order)
               .sortWithinPartitions(*order, F.xxhash64("text"))
               .select("doc_id", "text").mapInArrow(write, PART_SCHEMA).collect())  # in the order of the ranges
    starts = np.cumsum([0] + [row.tokens for row in written]).tolist()
    (spark.createDataFrame([(start, *row) for start, row in zip(starts, written)], f"start long, {PART_SCHEMA}")
     .coalesce(1).write.parquet(f"file://{os.path.join(folder, 'parts')}"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of a data set: doc_id, ``start`` (the number of ids of all documents
    before it), n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers)
    and, if asked for, the ids."""
    ship_package(spark)
    parts = spark.read.parquet(f"file://{os.path.join(folder, 'parts')}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = TokenPart.open(os.path.join(folder, row["part"]), row["id_type"], row["first_id"])
            for begin in range(0, row["documents"], READ_DOCS):
                index = np.arange(begin, min(begin + READ_DOCS, row["documents"]) + 1)
                bounds = part.bounds[index].astype(np.int64)
                named = part.ids_of(index[:-1][index[:-1] >= row["without_id"]] - row["without_id"]).tolist()
                doc_ids = [None] * (len(index) - 1 - len(named)) + named
                # Slices of about READ_TOKENS ids, one document at least.
                cuts = np.flatnonzero(np.diff((bounds[:-1] - bounds[0]) // READ_TOKENS, prepend=-1)).tolist()
                for low, high in zip(cuts, [*cuts[1:], len(doc_ids)]):
                    ids = part.ids[bounds[low]:bounds[high]].astype("<u4")
                    at = bounds[low:high + 1] - bounds[low]
                    columns = {"doc_id": pa.array(doc_ids[low:high], pa.int64()),
                               "start": row["start"] + bounds[low:high], "n_tokens": np.diff(at),
                               "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())}
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(at.astype(np.int32), ids.view(np.int32))
                    yield pa.RecordBatch.from_pydict(columns)

    return parts.repartitionByRange(max(1, parts.count()), "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))


def run_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies, how long it
    is and a checksum of its ids."""
    folder = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, source, "documents"), folder, default_tokenizer())
    return read_token_files(spark, folder, with_ids=False)
