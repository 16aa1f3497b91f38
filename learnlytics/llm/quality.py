"""Quality rules: word statistics and a band of n-gram perplexity for each language.

A text fails the base rules if it has few words or repeats itself. Others are scored by
an n-gram model of all the corpus's texts. Their perplexity must lie within a band around
that of their language: above it lies noise, below it text that says the same thing over
and over. The band needs no labels. Its centre and width are
medians of the language's own texts, drawn towards those of the whole corpus where it has
few; it is wider for short texts, whose mean varies more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.batches import SCORED_BYTES, encoded, keep_rows, row_key, text_slices, words
from learnlytics.llm.ngram_model import train
from learnlytics.session import shared_dir
from learnlytics.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# The model learns from every text, noise included. Longer n-grams would learn the noise
# as well as the language, and no longer tell them apart.
ORDER = 4
# A text's mean log10 probability of a byte may lie this many widths below and above its
# language's centre. The width is the median deviation from the centre.
BAND = (7.5, 7.5)
SHORT_TEXT = 25.0  # a text of n bytes deviates by 1 + SHORT_TEXT / sqrt(n) times as much as a long one
CORPUS_WEIGHT = 50  # the corpus counts as much as so many texts of a language
LEAST_WIDTH = 0.001
RANDOM_BYTES = -2.41  # the score of random bytes; no text counts as less likely


def repeated_words(found: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of consecutive words found twice or more in the text."""
    if len(found) <= window:
        return 0
    hashes = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    windows = np.zeros(len(found) - window + 1, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(windows)]
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[place] > 1)
    change = np.zeros(len(found) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    found = words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(found), len(text.translate(None, WHITE_SPACE).decode()),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(found))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          order: int = ORDER, band: tuple[float, float] = BAND) -> DataFrame:
    """Judge every text: its ``doc_id``, ``row_key``, statistics, ``byte_score`` (mean
    log10 probability of a byte), ``base_failed`` and ``kept``.

    A null text has no words and fails; a null language is a language of its own.
    Repeated rows get the same verdict. Perplexity is 10 to the power of minus
    ``byte_score``, so a band of scores is one of perplexities.
    """
    shared_dir(docs.sparkSession)
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"),
                        F.col(lang_col).cast("string").alias("lang"), text.alias("text"))
    model = train(texts, order, lower=False)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SCORED_BYTES):
            found = encoded(batch.column("text"))
            scores, sizes = model.score(found)
            statistics = np.array([word_statistics(text) for text in found], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row_key", "lang")),
                 *(pa.array(column) for column in statistics.T), pa.array(scores / sizes), pa.array(sizes)],
                names=["doc_id", "row_key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "byte_score", "n_bytes"])

    described = texts.mapInArrow(describe, f"doc_id {id_type}, row_key long, lang string, n_words long, "
                                           "word_chars long, n_symbols long, n_dup_lines long, "
                                           "n_repeat_words long, byte_score double, n_bytes long")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    described = described.withColumn("base_failed", failed).checkpoint()
    below, above = band
    deviation = F.col("deviation")
    return (with_deviation(described).withColumn("kept", ~F.col("base_failed") & F.coalesce(
        deviation.between(-below, above), F.lit(False))).drop("lang", "deviation", "n_bytes"))


def with_deviation(described: DataFrame) -> DataFrame:
    """Add how many widths each ``byte_score`` lies above its language's centre
    (``deviation``); null in a language of which all texts fail the base rules."""
    score = F.greatest(F.col("byte_score"), F.lit(RANDOM_BYTES))
    spread = F.lit(1.0) + F.lit(SHORT_TEXT) / F.sqrt("n_bytes")

    def by_language(rows: DataFrame, value: Column, name: str, whole: float | None) -> DataFrame:
        n = F.count(F.lit(1))
        middle = (n * F.percentile_approx(value, 0.5) + CORPUS_WEIGHT * F.lit(whole)) / (n + CORPUS_WEIGHT)
        return rows.groupBy(F.col("lang").alias(f"{name}_lang")).agg(middle.alias(name))

    def joined(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
        return rows.join(found, F.col("lang").eqNullSafe(F.col(f"{name}_lang")), "left").drop(f"{name}_lang")

    passed = described.where("not base_failed")
    centre = passed.agg(F.percentile_approx(score, 0.5)).first()[0]
    width = passed.agg(F.percentile_approx(F.abs(score - F.lit(centre)) / spread, 0.5)).first()[0]
    centres = by_language(passed, score, "centre", centre).checkpoint()
    off = (score - F.col("centre")) / spread
    widths = by_language(joined(passed, centres, "centre"), F.abs(off), "width", width).checkpoint()
    return (joined(joined(described, centres, "centre"), widths, "width")
            .withColumn("deviation", off / F.greatest(F.col("width"), F.lit(LEAST_WIDTH))).drop("centre", "width"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows that :func:`judge` keeps."""
    return keep_rows(docs, judge(docs, **options).where("kept"))


def run_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return judge(read_table(spark, source, "documents")).drop("row_key")
