"""An interpolated modified Kneser-Ney n-gram model over the bytes of texts.

A text is read as its words, joined by single spaces, between a line start and an end
mark. The units are UTF-8 bytes: no word is unknown, and the model of a language is far
smaller than one over words. An n-gram of up to seven bytes fits a 64-bit number, so
its context and its shorter n-gram are found by shifting and masking.

Spark counts the n-grams and computes all probabilities; two lookup tables of sorted
keys hold them for scoring, which memory-maps these tables in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.batches import encoded, ship_package, text_slices, words
from learnlytics.llm.lookup import LookupTable, write_lookup
from learnlytics.session import shared_dir

ORDER = 6
EDGE = 0x0A  # no word holds a newline
DISCOUNTS = (0.5, 1.0, 1.5)  # for tables too small to estimate them


def packed_ngrams(texts: list[bytes], order: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every byte of every text and at its end mark, and the
    number of n-grams of each text."""
    edge = bytes([EDGE])
    bodies = [b" ".join(words(text.lower() if lower else text)) + edge for text in texts]
    sizes = np.array([len(body) for body in bodies], np.int64)
    joined = np.frombuffer(b"".join(edge * (order - 1) + body for body in bodies), np.uint8)
    grams = np.zeros(len(joined) - order + 1, np.int64)
    for i in range(order):
        grams <<= 8
        grams |= joined[i:i + len(grams)]
    ends = np.cumsum(sizes + order - 1)
    inside = np.ones(len(grams), bool)
    for end in ends[:-1].tolist():
        inside[end - order + 1:end] = False
    return grams[inside], sizes


def ngram_counts(texts: DataFrame, order: int = ORDER, lower: bool = True) -> DataFrame:
    """How often each n-gram of ``order`` bytes occurs in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, counts = np.unique(packed_ngrams(encoded(batch.column("text")), order, lower)[0],
                                      return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": grams, "n": counts})

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(seen: tuple[int, int, int, int]) -> tuple[float, float, float]:
    """What n-grams seen once, twice and more often give up, from how many n-grams are
    seen one to four times."""
    if not all(seen):
        return DISCOUNTS
    y = seen[0] / (seen[0] + 2 * seen[1])
    return tuple(min(max(i - (i + 1) * y * seen[i] / seen[i - 1], 0.0), float(i)) for i in (1, 2, 3))


@dataclass(frozen=True)
class NgramModel:
    """Sorted tables of all n-grams of 1 to ``order`` bytes and of their contexts.

    ``grams`` holds each n-gram's discounted share of its context's count, ``contexts``
    the share that is left to the next shorter n-gram. Keys have the n-gram's length in
    their highest byte.
    """

    order: int
    lower: bool
    grams: LookupTable
    contexts: LookupTable

    def probabilities(self, grams: np.ndarray, size: int) -> np.ndarray:
        """How likely the last byte of each n-gram of ``size`` bytes is after the others.
        The n-grams are sorted and distinct, so that neighbours are looked up together."""
        if not size:
            return np.full(len(grams), 1 / 256)
        place, shorter = pd.factorize(grams & ((1 << 8 * (size - 1)) - 1), sort=True)
        probability = self.probabilities(shorter, size - 1)[place]
        share = self.grams.values(grams | (size << 56), "share")[1]
        known, rest = self.contexts.values((grams >> 8) | (size << 56), "rest")
        return np.where(known, share + rest * probability, probability)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each text, and the number of bytes it is taken over."""
        every, sizes = packed_ngrams(texts, self.order, self.lower)
        place, grams = pd.factorize(every, sort=True)  # faster than numpy.unique with an inverse
        probability = self.probabilities(grams, self.order)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return np.add.reduceat(np.log10(probability)[place], starts), sizes


def train(texts: DataFrame, order: int = ORDER, lower: bool = True) -> NgramModel:
    """Fit the model to the column ``text`` of all rows. Without rows every byte is
    equally likely.

    The longest n-grams count as often as they occur, shorter ones as often as they
    follow different bytes.
    """
    if not 1 <= order <= 6:
        raise ValueError("an n-gram has 1 to 6 bytes")
    shared_dir(texts.sparkSession)
    ship_package(texts.sparkSession)
    level = ngram_counts(texts, order, lower).checkpoint()
    levels = level.withColumn("size", F.lit(order))
    for size in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        level = level.groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        levels = levels.union(level.withColumn("size", F.lit(size)))
    levels = levels.checkpoint()

    seen = {row.size: row[1:] for row in levels.groupBy("size").agg(
        *[F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5)]).collect()}
    cut = F.lit(0.0)
    for size, counts in seen.items():
        one, two, more = discounts(counts)
        cut = F.when(F.col("size") == size, F.when(F.col("n") == 1, one).when(F.col("n") == 2, two)
                     .otherwise(more)).otherwise(cut)
    length = F.shiftleft(F.col("size").cast("long"), 56)
    levels = levels.select(F.col("gram").bitwiseOR(length).alias("key"), "n", cut.alias("cut"),
                           F.shiftright("gram", 8).bitwiseOR(length).alias("context"))
    contexts = (levels.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
                .checkpoint())
    shares = levels.join(contexts, "context").select(
        "key", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share")).checkpoint()
    return NgramModel(order, lower, write_lookup(shares, "ngrams", {"share": "<f8"}),
                      write_lookup(contexts.select(F.col("context").alias("key"), "rest"), "ngram-contexts",
                                   {"rest": "<f8"}))
