"""Collocations: phrases whose words keep company more often than their parts alone.

Phrases of two to four words are counted in each language in three passes:

1. All words are counted. A phrase can only be frequent if its words are, so frequent
   words get numbers and the texts are written as these, with breaks for all else.
2. Phrases are dealt out by hash. Each share is summarised after Misra and Gries: of a
   share with ``m`` phrases in all, more than ``m / least`` counters are kept, and whatever
   this drops occurs less than ``least`` times. Tasks send summaries of their own part of
   the texts, which are merged the same way.
3. Only phrases that survived are counted exactly, by the numbers of their words.

The counts of all frequent phrases then lie in a lookup table, which gives the counts of
each phrase's parts; these are frequent too. Phrases are sets of four 32-bit numbers in
two 64-bit columns, so texts are only put together for the phrases of the report.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.batches import encoded, ship_package, text_slices
from learnlytics.llm.lookup import LookupTable, write_lookup
from learnlytics.llm.numbering import numbered
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sources.tables import read_table

LONGEST = 4  # words of a phrase; their numbers fill two columns
LEAST = 30
COVERED = 80  # per cent of a phrase's occurrences that make a longer phrase stand for it
TOP = 2000
NO_LANGUAGE = "und"
SHARE_PHRASES = 1 << 24
ROW_WORDS = 1 << 20  # numbers in one row of the written texts
KNOWN_WORDS = 1 << 20  # words whose numbers a task remembers
COUNTED_WORDS = 1 << 18

BREAK = b"\xff"  # never part of UTF-8 text
PIECES = bytes(BREAK[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in bytes(range(256)).lower())
WORD = np.uint64(32)
LAST_WORD = np.uint64((1 << 32) - 1)


def piece_words(text: bytes) -> list[bytes]:
    """The words of a text, in lower case, with BREAK wherever a piece ends."""
    return text.translate(PIECES).replace(BREAK, b" " + BREAK + b" ").split()


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            found = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != BREAK]
            langs, words, ns = zip(*found) if found else ((), (), ())
            counts.clear()
            return pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "n": pa.array(ns, pa.int64()),
                                               "word": pa.array(words, pa.binary()).cast(pa.string())})

        for batch in text_slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), encoded(batch.column("text"))):
                counts[lang].update(piece_words(text))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield rows()
        yield rows()

    return (texts.mapInArrow(count, "lang string, n long, word string")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def word_numbers(texts: DataFrame, vocabulary: LookupTable) -> DataFrame:
    """The texts as the numbers of their frequent words, many to a row; 0 parts pieces,
    documents and what lies around other words."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = defaultdict(lambda: {BREAK: 0})
        waiting, size = defaultdict(list), 0

        def rows() -> pa.RecordBatch:
            packed = []
            for parts in waiting.values():
                numbers = np.concatenate(parts)
                packed.append(numbers[np.append(True, (numbers[1:] | numbers[:-1]) != 0)].tobytes())
            return pa.RecordBatch.from_pydict({"lang": pa.array(waiting, pa.string()), "numbers": pa.array(packed, pa.binary())})

        for batch in text_slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), encoded(batch.column("text"))):
                words, numbers = piece_words(text), known[lang]
                if new := [word for word in set(words) if word not in numbers]:
                    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
                    keys = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in new), np.uint64, len(new))
                    numbers.update(zip(new, vocabulary.values(keys.view(np.int64), "number")[1].tolist()))
                words.append(BREAK)
                waiting[lang].append(np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)))
                size += len(words)
                if size > ROW_WORDS:
                    yield rows()
                    waiting.clear()
                    size = 0
            if sum(map(len, known.values())) > KNOWN_WORDS:
                known.clear()
        if waiting:
            yield rows()

    return texts.mapInArrow(number, "lang string, numbers binary")


def phrases_of(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words without a break, as two columns."""
    whole = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(numbers != 0, size).all(axis=1)) \
        if len(numbers) >= size else np.zeros(0, np.int64)
    return packed([numbers[whole + i] for i in range(size)])


def packed(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Up to four numbers for each phrase as two 64-bit columns."""
    places = [word.astype(np.uint64) for word in words] + [np.uint64(0)] * (LONGEST - len(words))
    first, second = places[0] << WORD | places[1], places[2] << WORD | places[3]
    return first, np.broadcast_to(second, first.shape)


def unpacked(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    return [first >> WORD, first & LAST_WORD, second >> WORD, second & LAST_WORD]


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each phrase."""
    value = first
    for add in (np.uint64(0x9E3779B97F4A7C15), second):
        value = value + add
        value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        value = value ^ (value >> np.uint64(31))
    return value


def slots(hashes: np.ndarray, shares: int) -> np.ndarray:
    """The share of each hash and, below it, 32 bits that stand for the phrase there.
    Phrases that agree in both are counted as one, so none is missed for it."""
    return hashes % np.uint64(shares) << WORD | hashes >> WORD


class Summary:
    """Counts of the frequent keys of a stream, after Misra and Gries.

    Counters beyond ``capacity`` are freed by lowering all by as much as the first one too
    many holds. Each such step takes that much from more than ``capacity`` keys, so no
    count is ever too low by more than the total of all counts over ``capacity + 1``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.parts, self.waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys.copy(), counts.astype(np.int64)))
        self.waiting += len(keys)
        if self.waiting > 2 * self.capacity + (1 << 18):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(column) for column in zip(*self.parts))
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
        keys, counts = keys[order][first], np.add.reduceat(counts[order], first)
        if len(keys) > self.capacity:
            cut = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
            self.lowered += int(cut)
        self.parts, self.waiting = [(keys, counts)], len(keys)
        return keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """All keys that occur ``least`` times or more, and perhaps some others."""
        keys, counts = self.merge()
        return keys[counts + self.lowered >= least]


def frequent_slots(texts: DataFrame, shares: int, least: int) -> DataFrame:
    """The slots (``key``) of all phrases that occur ``least`` times, by merged summaries."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.column("numbers")):
            numbers = np.frombuffer(row.as_buffer(), "<u4")
            for size in range(2, LONGEST + 1):
                keys, counts = np.unique(slots(mixed(*phrases_of(numbers, size)), shares), return_counts=True)
                share = (keys >> WORD).astype(np.int64)
                starts = np.flatnonzero(np.diff(share, prepend=-1))
                ends = np.append(starts[1:], len(keys))
                masses = np.add.reduceat(counts, starts) if len(starts) else counts
                packs = [[values[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)] for values in (keys, counts)]
                # The shares' masses come in rows of their own, which are sorted before the counts.
                none = [None] * len(starts)
                yield pa.RecordBatch.from_pydict({
                    "share": np.tile(share[starts], 2), "mass": np.append(masses, np.zeros_like(masses)),
                    "keys": pa.array(none + packs[0], pa.binary()), "counts": pa.array(none + packs[1], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, mass, summary = None, 0, None

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": summary.frequent(least).astype(np.int64) | share << 32})

        for row in (row for batch in batches for row in zip(*batch.columns)):
            if row[0].as_py() != share:
                if summary:
                    yield found()
                share, mass, summary = row[0].as_py(), 0, None
            mass += row[1].as_py()
            if row[2].is_valid:
                summary = summary or Summary(mass // least + 1)
                summary.add(*(np.frombuffer(column.as_buffer(), "<u4") for column in row[2:]))
        if summary:
            yield found()

    parts = texts.mapInArrow(summarise, "share long, mass long, keys binary, counts binary")
    return (parts.repartition(shares, "share").sortWithinPartitions("share", F.col("keys").isNotNull())
            .mapInArrow(merge, "key long"))


def phrase_counts(texts: DataFrame, survivors: LookupTable, shares: int) -> DataFrame:
    """Exact counts of the phrases whose slots survived: lang, first, second, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, row in zip(batch.column("lang").to_pylist(), batch.column("numbers")):
                numbers = np.frombuffer(row.as_buffer(), "<u4")
                for size in range(2, LONGEST + 1):
                    first, second = phrases_of(numbers, size)
                    places = slots(mixed(first, second), shares)
                    order = np.argsort(places)
                    places = places[order]
                    new = np.flatnonzero(np.diff(places, prepend=places[:1] ^ np.uint64(1)))
                    held = survivors.contains(places[new].view(np.int64))
                    order = order[np.repeat(held, np.diff(np.append(new, len(places))))]
                    first, second = first[order], second[order]
                    # Phrases that share a slot may alternate; their parts are summed later.
                    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[:len(first)])
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(new), pa.string()), "first": first[new].view(np.int64),
                        "second": second[new].view(np.int64), "n": np.diff(np.append(new, len(first)))})

    return (texts.mapInArrow(count, "lang string, first long, second long, n long")
            .groupBy("lang", "first", "second").agg(F.sum("n").alias("n")))


def scores(a: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Two million times ``a / parts``, rounded down, by long division in 64 bits."""
    whole, rest = np.divmod(a * 1000, parts)
    return whole * 2000 + rest * 2000 // parts


def part_counts(counts: LookupTable, keys: np.ndarray) -> np.ndarray:
    """The counts of keys that may repeat."""
    distinct, place = np.unique(keys, return_inverse=True)
    return counts.values(distinct, "n")[1][place]


def judged(phrases: DataFrame, counts: LookupTable, covered: int) -> DataFrame:
    """Every phrase with the counts ``l`` and ``r`` of the parts at its weakest cut and
    that cut's ``score``, without phrases that a longer one covers."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, a = (batch.column(c).to_numpy() for c in ("first", "second", "n"))
            words = np.stack(unpacked(first.view(np.uint64), second.view(np.uint64)))
            sizes = (words != 0).sum(axis=0)
            for size in range(2, LONGEST + 1):
                chosen = np.flatnonzero(sizes == size)
                if not len(chosen):
                    continue
                n, held = a[chosen], words[:, chosen]
                parts = {(i, j): packed(list(held[i:j])) for i in range(size) for j in range(i + 1, size + 1) if j - i < size}
                found = {at: part_counts(counts, mixed(*part).view(np.int64)) for at, part in parts.items()
                         if at[0] == 0 or at[1] == size or at[1] - at[0] > 1}
                cuts = np.stack([scores(n, found[0, k] + found[k, size]) for k in range(1, size)])
                least = cuts.argmin(axis=0)
                sides = [np.stack([found[at] for at in where])[least, np.arange(len(n))]
                         for where in ([(0, k) for k in range(1, size)], [(k, size) for k in range(1, size)])]
                lang = batch.column("lang").take(pa.array(chosen))
                yield rows(lang, first[chosen], second[chosen], False, n, *sides, cuts.min(axis=0))
                for at, count in found.items():
                    if at[1] - at[0] > 1:
                        gone = np.flatnonzero(100 * n >= covered * count)
                        zeros = np.zeros(len(gone), np.int64)
                        yield rows(lang.take(pa.array(gone)), *(part[gone].view(np.int64) for part in parts[at]), True,
                                   *[zeros] * 4)

    def rows(lang, first, second, gone, *numbers) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([lang, pa.array(first), pa.array(second), pa.array(np.full(len(first), gone)),
                                           *map(pa.array, numbers)], names=["lang", "first", "second", "gone", *values])

    values = ["a", "l", "r", "score"]
    found = phrases.mapInArrow(judge, "lang string, first long, second long, gone boolean, a long, l long, r long, score long")
    return (found.groupBy("lang", "first", "second").agg(F.max("gone").alias("gone"), *[F.max(c).alias(c) for c in values])
            .where("not gone").drop("gone"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``n`` all words of the language. Cut in two, the phrase has
    parts that occur ``l`` and ``r`` times; score is two million times ``a / (l + r)``, and
    the cut with the lowest score counts. Phrases that occur less than ``least`` times are
    left out, and so are those inside a longer phrase that has ``covered`` per cent of
    their occurrences. Equal scores are ordered by ``a``, then by the phrase.

    Phrases don't reach across punctuation or line ends. A null text is empty and a null
    language is ``und``; repeated rows count repeatedly. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words = word_counts(texts).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = numbered(words.where(F.col("n") >= least), ["lang", "word"], "number").checkpoint()
    vocabulary = write_lookup(frequent.select(F.xxhash64("lang", "word").alias("key"), "number"), "words", {"number": "<u4"})

    folder = scratch_path(spark, f"word-numbers-{uuid.uuid4().hex}")
    word_numbers(texts, vocabulary).write.option("compression", "zstd").parquet(folder)
    numbers = spark.read.parquet(folder)
    n_words = frequent.agg(F.sum("n")).first()[0] or 0
    shares = max(1, math.ceil(n_words * (LONGEST - 1) / SHARE_PHRASES))
    survivors = write_lookup(frequent_slots(numbers, shares, least).checkpoint(), "phrase-slots")
    phrases = phrase_counts(numbers, survivors, shares).where(F.col("n") >= least).checkpoint()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
            yield pa.RecordBatch.from_pydict({"key": mixed(first, second).view(np.int64), "n": batch.column("n")})

    single = frequent.select(F.shiftleft("number", 32).alias("first"), F.lit(0).cast("long").alias("second"), "n")
    counts = write_lookup(phrases.select("first", "second", "n").union(single).mapInArrow(keyed, "key long, n long")
                          .checkpoint(), "phrases", {"n": "<i8"})
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    chosen = (judged(phrases, counts, covered).withColumn("rank", F.rank().over(best))
              .where(F.col("rank") <= top).drop("rank").checkpoint())

    places = F.array(*[F.shiftrightunsigned(c, 32) if high else F.col(c).bitwiseAND(F.lit((1 << 32) - 1))
                       for c in ("first", "second") for high in (True, False)])
    spelled = (chosen.select("*", F.posexplode(places).alias("place", "number")).where("number != 0")
               .join(frequent.select("number", "word"), "number")
               .groupBy("lang", "first", "second", "a", "l", "r", "score")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))),
                                             lambda held: held["word"]), " ").alias("phrase")))
    return (spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, source, "documents"))
