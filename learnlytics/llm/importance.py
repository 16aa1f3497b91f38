"""Importance resampling: draw the documents that look most like a target corpus.

Word features are hashed into buckets. A bucket's gain is the logarithm of how much more
often the target's texts hit it than the documents do; a document's weight is the mean
gain of its features. Random noise of the Gumbel distribution, fixed by a seed and the
document's id, turns "the highest scores" into a draw without replacement in proportion
to the weights' exponentials.

The last score to be drawn is found by a distributed quickselect: random rows serve as
pivots, counts of the rows below and at each pivot tell which two enclose the row wanted,
and the next pivots come from between these. Only the rows drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.batches import encoded, id_and_text, text_slices
from learnlytics.llm.numbering import numbered
from learnlytics.session import shared_dir
from learnlytics.sources.tables import read_table

BUCKETS = 10_000
SCALE = 1000  # weights and noise are whole thousandths
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
PIVOTS = 15

# Digits, lower-cased ASCII letters and all bytes of other characters; the rest parts words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def word_features(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every run of 1 to ``longest`` words of the texts, text by text, and
    each text's number of runs and of words."""
    hashes, sizes, n_words = [], [], []
    for text in texts:
        words = text.translate(WORD_BYTES).split()
        runs = list(words)
        for length in range(2, longest + 1):
            runs += [b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)]
        hashes.append(np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)))
        sizes.append(len(runs))
        n_words.append(len(words))
    return np.concatenate(hashes), np.array(sizes, np.int64), np.array(n_words, np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            total += np.bincount(word_features(encoded(batch.column("text")), longest)[0] % buckets, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down, from the counts of both corpora."""
    n_documents, n_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([
        math.floor(SCALE * math.log((t + 1.0) * (n_documents + buckets) / ((s + 1.0) * (n_target + buckets))))
        for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """A document's Gumbel noise in thousandths, from the hash of the seed and its id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def _literal(key: Row, like: DataFrame) -> Column:
    fields = like.schema["key"].dataType.fields
    return F.struct(*[F.lit(key[f.name]).cast(f.dataType).alias(f.name) for f in fields])


def select_key(rows: DataFrame, position: int, pivots: int = PIVOTS) -> Row:
    """The ``key`` (a struct, unique) that is at ``position``, from 1, when rows are sorted.

    ``rows`` is read again in every round, so it should be checkpointed. Each round leaves
    about one row in ``pivots``, whatever the keys are.
    """
    between, before, turn = rows.select("key"), 0, 0
    while True:
        turn += 1
        drawn = between.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).orderBy("key").collect()
        if not drawn:
            raise ValueError(f"there is no row at position {position}")
        literals = [_literal(row.key, between) for row in drawn]
        counts = between.agg(*[c for p in literals for c in (F.count_if(F.col("key") < p), F.count_if(F.col("key") == p))]).first()
        low = high = None
        for row, literal, below, equal in zip(drawn, literals, counts[::2], counts[1::2]):
            if before + below + equal < position:
                low, passed = literal, below + equal
            elif before + below < position:
                return row.key
            else:
                high = literal
                break
        if low is not None:
            between, before = between.where(F.col("key") > low), before + passed
        if high is not None:
            between = between.where(F.col("key") < high)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = 1,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more.

    ``target`` holds texts in ``text_col`` too. Returns every document's doc_id,
    n_features, weight, score and rank, which counts from 1 by descending score and then
    ascending id, and is null for those not drawn.

    A null text has no words; texts without features weigh 0. A row without an id gets
    the noise of an empty id and comes first among equal scores. Repeated rows are
    documents of their own with equal scores. Without target texts all weights are shares
    of the documents' own counts alone.
    """
    shared_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    gains = bucket_gains(bucket_counts(texts, buckets, longest),
                         bucket_counts(target.select(F.col(text_col).cast("string").alias("text")), buckets, longest))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, sizes, n_words = word_features(encoded(batch.column("text")), longest)
            sums = np.append(0, np.cumsum(gains[hashes % buckets]))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": sizes,
                "weight": (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)})

    weighed = texts.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    scored = (weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
              .withColumn("key", F.struct((-F.col("score")).alias("score"), "doc_id",
                                          F.monotonically_increasing_id().alias("row"))).checkpoint())
    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        drawn = able & (F.col("key") <= _literal(select_key(scored.where(able), wanted), scored))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = numbered(scored.where(drawn), ["key"], "rank")
    return (ranked.select(*columns, "rank")
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def run_importance_resampling(spark: SparkSession, source: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark's texts."""
    return resample(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
