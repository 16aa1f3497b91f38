"""Suffix-array de-duplication: remove passages that occur elsewhere byte for byte.

A byte goes if it lies in a string of ``length`` bytes that starts at any other place
of the corpus too. The suffix array of the whole corpus would settle this by comparing
neighbours, but has an entry for every byte. Here most suffixes are decided without
sorting them:

1. Every window of ``length`` bytes has an anchor, the smallest hash among the shorter
   strings in its first ``SPAN`` positions. Equal windows have equal anchors, so windows
   whose anchor occurs once are unique.
2. Consecutive windows with one anchor form a run. If a run's whole text occurs again
   around the same anchor, all its windows do.
3. The suffixes left, those at the edges of repeated passages, are sorted: sampled
   splitters range-partition them by their leading bytes, each partition is sorted by
   multikey quicksort, and neighbours are compared, also across partitions.

Strings are compared by their first eight bytes and a 64-bit hash, contexts by two
64-bit hashes. Runs are written once and then read instead of the texts. No step shuffles
texts, and none depends on how often a passage occurs.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.batches import encoded, row_key, ship_package, text_slices
from learnlytics.llm.lookup import LookupTable, write_lookup
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sources.tables import read_table

LENGTH = 400
SPAN = 128
# Texts are searched in blocks of this many windows, so that memory stays bounded.
BLOCK = 1 << 20
SORTED_ROWS = 1_000_000
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 22) - 1)  # bits for a place in a block


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, and a number per byte."""
    size = BLOCK + 4 * LENGTH + 1
    up = np.cumprod(np.full(size, BASE, np.uint64))
    down = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), np.uint64))
    return up, down, np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of a short text, from one running sum."""

    def __init__(self, text: np.ndarray):
        up, self.down, numbers = _powers()
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(numbers[text] * up[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])

    def of_length(self, length: int) -> np.ndarray:
        """The hashes of all substrings of this length."""
        sums = self.sums[length:] - self.sums[:-length]
        return _mix(sums * self.down[:len(sums)])


class Runs(NamedTuple):
    """Consecutive windows that share an anchor."""

    anchor: np.ndarray
    context: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def window_runs(text: bytes, length: int = LENGTH) -> Runs:
    """The runs of all ``length``-byte windows of a text; none if it is shorter."""
    span = min(SPAN, length)
    found = []
    for begin in range(0, len(text) - length + 1, BLOCK):
        block = np.frombuffer(text, np.uint8, min(len(text) - begin, BLOCK + length - 1), begin)
        hashes = Hashes(block)
        anchors = hashes.of_length(length - span + 1)
        # The hash's upper bits with the place below them: ties go to the first place.
        least = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
        width = 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        start = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        end = np.append(start[1:], len(least))
        found.append(Runs(anchors[(least[start] & PLACE).astype(np.int64)].view(np.int64),
                          hashes.of(start, end - 1 + length).view(np.int64), start + begin, end - start))
    if not found:
        return Runs(*[np.zeros(0, np.int64)] * 4)
    return Runs(*map(np.concatenate, zip(*found)))


def multikey_order(words: list[np.ndarray]) -> np.ndarray:
    """The sorted order of rows of several words: sort by the first word, then only
    what is equal so far by the next."""
    order = np.argsort(words[0], kind="quicksort")
    equal = np.diff(words[0][order]) == 0
    for word in words[1:]:
        tied = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
        if not len(tied):
            break
        group = np.cumsum(~np.append(False, equal))[tied]
        order[tied] = order[tied][np.lexsort((word[order[tied]], group))]
        equal &= np.diff(word[order]) == 0
    return order


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    ship_package(docs.sparkSession)
    text = F.col(text_col).cast("string")
    others = [c for c in docs.columns if c != text_col]
    return docs.select(row_key(id_col, text_col).alias("doc"), text.alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))


def _longs(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _written_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text, a row each with their numbers packed, so that texts are
    hashed once however often their runs are read."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [window_runs(text, length) for text in encoded(batch.column("text"))]
            packed = [pa.array([numbers.tobytes() for numbers in column], pa.binary()) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *packed], names=["doc", *Runs._fields])

    schema = ", ".join(["doc long", *(f"{name} binary" for name in Runs._fields)])
    folder = scratch_path(texts.sparkSession, f"passage-runs-{uuid.uuid4().hex}")
    texts.mapInArrow(runs, schema).write.option("compression", "zstd").parquet(folder)
    return texts.sparkSession.read.schema(schema).parquet(folder)


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), np.int64)


def _runs_of(batch: pa.RecordBatch) -> tuple[np.ndarray, Runs]:
    """The runs of all texts of a batch, and the text of each."""
    sizes = pc.binary_length(batch.column("anchor")).to_numpy() // 8
    return np.repeat(batch.column("doc").to_numpy(), sizes), Runs(*[_numbers(batch, name) for name in Runs._fields])


def _repeated_anchors(runs: DataFrame) -> LookupTable:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, count = np.unique(_numbers(batch, "anchor"), return_counts=True)
            yield _longs(key=anchor, n=count)

    counts = runs.select("anchor").mapInArrow(anchors, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return write_lookup(counts.where("n > 1").select("key").checkpoint(), "anchors")


def _contexts(runs: DataFrame, anchors: LookupTable) -> DataFrame:
    """Each distinct context of a repeated anchor: how often it occurs, and one place."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, found = _runs_of(batch)
            held = anchors.contains(found.anchor)
            yield _longs(doc=doc[held], **{name: numbers[held] for name, numbers in found._asdict().items()})

    rows = runs.mapInArrow(contexts, "doc long, anchor long, context long, start long, windows long")
    return (rows.groupBy("anchor", "context")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "windows")).alias("place"))
            .checkpoint())


def _whole_repeats(runs: DataFrame, contexts: DataFrame, length: int) -> DataFrame:
    """Where all windows of a run repeat: doc, start and end of the bytes they cover."""
    whole = write_lookup(contexts.where("n > 1").select(F.col("context").alias("key"), "anchor"),
                         "contexts", {"anchor": "<i8"})

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, found = _runs_of(batch)
            held, anchor = whole.values(found.context, "anchor")
            held &= anchor == found.anchor
            doc, start, end = doc[held], found.start[held], (found.start + found.windows)[held] - 1 + length
            # Spans that touch are joined; a start before the last one is that of a repeated row.
            first = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]) | (start[1:] < start[:-1]))[:len(doc)]
            last = np.append(first[1:], True)[:len(doc)]
            yield _longs(doc=doc[first], start=start[first], end=end[last])

    return runs.mapInArrow(covered, "doc long, start long, end long").distinct()


def _edge_suffixes(texts: DataFrame, contexts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """The suffixes of one place of each context whose anchor has other contexts too."""
    varied = write_lookup(contexts.groupBy(F.col("anchor").alias("key")).count().where("count > 1").select("key")
                          .checkpoint(), "varied-anchors")

    def of_varied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = varied.contains(batch.column("anchor").to_numpy())
            yield batch.select(["key", "start", "windows"]).filter(pa.array(held))

    places = (contexts.select("anchor", F.col("place.doc").alias("key"), "place.start", "place.windows")
              .mapInArrow(of_varied, "key long, start long, windows long").checkpoint())
    total = places.agg(F.sum("windows")).first()[0] or 0
    table = write_lookup(places, "edges", {"start": "<i8", "windows": "<i8"})

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            docs = batch.column("doc").to_numpy()
            held = table.contains(docs)
            if not held.any():
                continue
            for doc, text in zip(docs[held].tolist(), encoded(batch.column("text").filter(pa.array(held)))):
                for start, windows in zip(*(v.tolist() for v in table.group(doc, "start", "windows"))):
                    part = np.frombuffer(text, np.uint8, windows - 1 + length, start)
                    at = np.arange(windows)
                    lead = np.lib.stride_tricks.sliding_window_view(part, 8)[:windows]
                    yield _longs(lead=np.ascontiguousarray(lead).view(">i8").ravel().astype(np.int64),
                                 rest=Hashes(part).of(at, at + length).view(np.int64),
                                 doc=np.full(windows, doc), start=start + at)

    return texts.mapInArrow(suffixes, "lead long, rest long, doc long, start long"), total


def _sorted_repeats(suffixes: DataFrame, total: int) -> DataFrame:
    """The suffixes (doc, start) whose first bytes equal a neighbour's in sorted order."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        lead, rest, doc, start = (rows.column(c).to_numpy() for c in ("lead", "rest", "doc", "start"))
        order = multikey_order([lead, rest])
        lead, rest, doc, start = lead[order], rest[order], doc[order], start[order]
        same = (np.diff(lead) == 0) & (np.diff(rest) == 0)
        repeated = np.append(same, False) | np.append(False, same)
        # The first and last string may go on in a neighbouring partition.
        edge = np.zeros(len(lead), bool)
        edge[[0, -1]] = True
        out = repeated | edge
        yield _longs(lead=lead[out], rest=rest[out], doc=doc[out], start=start[out],
                     state=np.where(edge, np.where(repeated, 2, 1), 0)[out])

    partitions = max(1, math.ceil(total / SORTED_ROWS))
    compared = (suffixes.repartitionByRange(partitions, "lead", "rest", "doc", "start")
                .mapInArrow(compare, "lead long, rest long, doc long, start long, state long").checkpoint())
    edges = compared.where("state > 0")
    across = edges.groupBy("lead", "rest").count().where("count > 1").select("lead", "rest")
    return (compared.where("state != 1").select("doc", "start")
            .union(edges.where("state = 1").join(across, ["lead", "rest"]).select("doc", "start")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Every row's other columns as the struct ``doc``, with the text's bytes that occur
    nowhere else (``kept``), ``n_bytes``, ``n_removed``, ``n_spans``, the maximal
    removed runs, and ``no_text``, whether the text is null.

    Matches lie within one document each, but may be in the same one and may overlap;
    all are judged on the input. With ``whole_characters`` the rest of a character that
    is cut goes too. A null text counts as empty; texts shorter than
    ``length`` bytes stay whole. A repeated row is another document, so both lose
    their text where it is long enough.
    """
    if length < 8:
        raise ValueError("passages must have 8 bytes at least")
    shared_dir(docs.sparkSession)
    texts = _with_key(docs, id_col, text_col).drop("rest")
    runs = _written_runs(texts, length)
    contexts = _contexts(runs, _repeated_anchors(runs))
    repeats = _sorted_repeats(*_edge_suffixes(texts, contexts, length)).withColumn("end", F.col("start") + length)
    spans = _whole_repeats(runs, contexts, length).union(repeats).withColumnRenamed("doc", "key")
    removed = write_lookup(spans.checkpoint(), "repeats", {"start": "<i8", "end": "<i8"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            results = []
            docs = batch.column("doc").to_numpy()
            for doc, text, held in zip(docs.tolist(), encoded(batch.column("text")), removed.contains(docs).tolist()):
                if not held:
                    results.append((text, len(text), 0, 0))
                    continue
                starts, ends = removed.group(doc, "start", "end")
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                gone = np.cumsum(change)[:-1] > 0
                if whole_characters and gone.any():
                    first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
                    gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                results.append((kept, len(text), len(text) - len(kept), int((np.diff(gone, prepend=False) & gone).sum())))
            kept, *counts = zip(*results)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts),
                 batch.column("text").is_null()],
                names=["doc", "kept", "n_bytes", "n_removed", "n_spans", "no_text"])

    rows = _with_key(docs, id_col, text_col)
    rest_type = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc {rest_type}, kept binary, n_bytes long, n_removed long, n_spans long, "
                                 "no_text boolean")


def run_suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """What is removed from each document, the text that stays, and a checksum of its bytes.
    Characters that a cut divides are shown as U+FFFD in the text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
