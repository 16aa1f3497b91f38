"""Language identification by error-correcting output codes.

Each language has a codeword of bits, and one binary classifier over hashed byte
trigrams predicts each bit. A text gets the language whose codeword its predictions
fit best, where a bit counts by how reliable its classifier is. Codewords differ in
many bits, so single wrong bits do no harm; a text near two codewords is ambiguous.

The classifiers are fitted on a bounded random sample of labelled texts
(``sample_per_language``); every text is then classified as a whole.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.batches import ship_package, text_slices
from learnlytics.session import shared_dir
from learnlytics.sources.tables import read_table

BUCKETS = 1 << 11
BLOCK_ROWS = 1024
SAMPLE_PER_LANGUAGE = 400
RIDGE = 1e-3
AMBIGUOUS_MARGIN = 0.2
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# ASCII other than letters becomes a space; bytes of other characters stay.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of the byte trigrams of a text's lower-cased words."""
    letters = b" ".join([b"", *text.lower().encode().translate(LETTERS_ONLY).split(), b""])
    values = np.frombuffer(letters, np.uint8).astype(np.uint32)
    if len(values) < 3:
        return np.zeros(BUCKETS)
    grams = (values[:-2] << 16) | (values[1:-1] << 8) | values[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS).astype(float)


def features(counts: np.ndarray) -> np.ndarray:
    """Square roots of the trigrams' shares, with a constant."""
    total = counts.sum(axis=-1, keepdims=True)
    shares = np.sqrt(counts / np.maximum(total, 1))
    return np.concatenate((shares, np.ones((*counts.shape[:-1], 1))), axis=-1)


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 for each class. Up to six classes use every way to split
    them in two; more use the best of some random codes."""
    if classes == 1:
        return np.ones((1, 1))
    if classes <= 6:
        columns = [(1, *rest) for rest in itertools.product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(columns, float).T
    bits, random = int(np.ceil(10 * np.log2(classes))), np.random.default_rng(3)
    codes = [random.choice((-1.0, 1.0), (classes, bits)) for _ in range(200)]
    return min(codes, key=lambda code: (code @ code.T - np.eye(classes) * bits).max())


class LanguageCoder:
    """One linear classifier per code bit, and the code that turns bits into languages.

    ``sample`` returns the labelled rows in blocks of trigram counts and languages, anew
    at each call. The equations solved have one unknown for each feature, so neither
    more rows nor more languages enlarge them.
    """

    def __init__(self, sample: Callable[[], Iterable[tuple[np.ndarray, list[str]]]], languages: list[str]):
        self.languages = sorted(languages)
        self.code = codewords(len(self.languages))
        place = {language: i for i, language in enumerate(self.languages)}

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for counts, labels in sample():
                yield features(counts), self.code[[place[label] for label in labels]]

        products, answers, rows = np.zeros((BUCKETS + 1, BUCKETS + 1)), np.zeros((BUCKETS + 1, self.code.shape[1])), 0
        for x, truth in blocks():
            products += x.T @ x
            answers += x.T @ truth
            rows += len(x)
        products.flat[::BUCKETS + 2] += RIDGE * rows
        inverse = np.linalg.inv(products)
        self.weights = inverse @ answers
        # The error on each row when it is left out says how far a bit can be trusted.
        wrong = np.zeros(self.code.shape[1])
        for x, truth in blocks():
            own_pull = ((x @ inverse) * x).sum(axis=1, keepdims=True)
            left_out = truth - (truth - x @ self.weights) / np.maximum(1 - own_pull, 1e-9)
            wrong += (left_out * truth <= 0).sum(axis=0)
        wrong = np.clip(wrong / rows, 1e-3, 0.49)
        self.trust = np.log((1 - wrong) / wrong)
        self.trust /= self.trust.sum()

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Each text's language, the share of belief in it, and whether it is ambiguous."""
        out = []
        for text in texts:
            if text is None or not LETTER.search(text):
                out.append((UNKNOWN, 0.0, True))
                continue
            bits = features(trigram_counts(text)) @ self.weights
            loss = (np.maximum(0, 1 - self.code * bits) ** 2) @ self.trust
            belief = np.exp(4 * (loss.min() - loss))
            near = np.sort(loss)[:2]
            out.append((self.languages[int(loss.argmin())], float(1 / belief.sum()),
                        bool(len(near) > 1 and near[1] - near[0] < AMBIGUOUS_MARGIN)))
        return tuple(map(list, zip(*out)))


def labelled_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``lang`` and trigram ``counts`` of ``per_language`` distinct texts of each language,
    or of all it has: those with the smallest hashes."""
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sizes = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").count()
    # Far more texts than needed are expected below this limit, so the smallest hashes are
    # all there, and what is sorted for a language doesn't grow with it.
    near = (labelled.join(F.broadcast(sizes), "lang").where(place * F.col("count") < 2 * per_language + 100)
            .select("lang", "text").distinct())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "text"))
    rows = near.withColumn("rank", rank).where(F.col("rank") <= per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = [trigram_counts(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "counts": [
                c.astype("<f4").tobytes() for c in counts]})

    return rows.select("lang", "text").mapInArrow(count, "lang string, counts binary")


def in_blocks(sample: DataFrame) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The rows of a sample as arrays of at most ``BLOCK_ROWS`` rows, one at a time."""
    rows = sample.toLocalIterator()
    while block := list(itertools.islice(rows, BLOCK_ROWS)):
        counts = np.frombuffer(b"".join(row.counts for row in block), "<f4").reshape(-1, BUCKETS)
        yield counts.astype(float), [row.lang for row in block]


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageCoder | None:
    """A coder for every language of ``labelled`` (lang, text), or None without rows."""
    sample = labelled_sample(labelled, per_language).checkpoint()
    sizes = {row.lang: row["count"] for row in sample.groupBy("lang").count().collect()}
    if not sizes:
        return None
    # The driver holds one partition at a time.
    sample = sample.repartition(-(-sum(sizes.values()) // BLOCK_ROWS)).checkpoint()
    return LanguageCoder(lambda: in_blocks(sample), list(sizes))


def identify(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang", sample_per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every text, learning from rows that are not ``held_out``.

    Returns doc_id, held_out, lang_pred (``und`` for a null text or one without a letter,
    or if nothing is labelled), score from 0 to 1, and ambiguous. Repeated rows get the
    same prediction.
    """
    shared_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = rows.where("not held_out and lang is not null and text is not null").select("lang", "text")
    coder = fit(labelled, sample_per_language)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            lang, score, ambiguous = coder(texts) if coder else (
                [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                              "lang_pred": lang, "score": score, "ambiguous": ambiguous})

    return rows.drop("lang").mapInArrow(predict, f"doc_id {id_type}, held_out boolean, lang_pred string, "
                                                 "score double, ambiguous boolean")


def run_language_id(spark: SparkSession, source: str) -> DataFrame:
    """All documents' languages; a quarter of them, by a hash of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(read_table(spark, source, "documents"), held_out)
