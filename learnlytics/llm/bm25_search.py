"""Exact top-k search: BM25 over a sharded inverted index.

Each shard of documents gets an inverted index with the largest impact of every term. For
a query the sum of its terms' upper bounds tells the best score a shard could hold, and
only shards that can beat the k-th best score so far are searched.

Most postings belong to few common terms. In a task these become a dense matrix, so many
queries are scored at once by a matrix product in single precision, to which the postings
of rarer terms are added. Documents that may be among the best by these rough scores are
then scored exactly. Shards use the statistics of the whole corpus, so their results merge
into the exact top k.

The queries' weighted terms lie in a lookup table, which the tasks of all shards map; no
query passes through the driver.

Shards are searched in turns, each with about as many shards as all before it. The k-th
best scores so far are the least that the next turn's shards need to report, so a query
gives some ``top`` results in each turn instead of in each shard.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.llm.batches import encoded, id_and_text, text_slices, words
from learnlytics.llm.collocations import mixed
from learnlytics.llm.lookup import LookupTable, write_lookup
from learnlytics.llm.numbering import numbered
from learnlytics.session import scratch_path, shared_dir
from learnlytics.sources.tables import read_table

K1, B = 1.2, 0.75
TOP = 10
SHARD_BYTES = 16 << 20
DOC_BITS = 16  # of a document's number in its shard
DOC_MASK = (1 << DOC_BITS) - 1
COMMON = 0.04  # share of a shard's documents from which a term is common
DENSE_CELLS = 1 << 23  # of common terms times documents; more terms are left to their postings
SCORED_CELLS = 1 << 18  # of queries times documents that are scored together
ROUGH = 1e-4  # more than single precision can be wrong by
QUERIES_AT_ONCE = 1 << 16  # a task remembers the k-th best score of as many
FIRST_SHARDS = 8


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs with their counts, sorted by term and row, and each
    row's number of words. Terms are hashes of lower-cased words."""
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, words(text.lower())), np.uint64) for text in texts]
    sizes = np.array([len(found) for found in hashes], np.int64)
    terms = np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)
    order = np.argsort(terms, kind="stable")  # rows stay in order
    terms, rows = terms[order], np.repeat(np.arange(len(texts)), sizes)[order]
    first = np.flatnonzero((np.diff(terms, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0))
    if len(terms) and (not len(first) or first[0] != 0):
        first = np.append(0, first)
    return rows[first], terms[first], np.diff(np.append(first, len(terms))), sizes


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, and the range each is from."""
    counts = ends - starts
    owner = np.repeat(np.arange(len(starts)), counts)
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts), owner


class Shard:
    """The searchable index of one shard, for given corpus statistics.

    Terms that many of its documents hold also have a row each in a dense matrix."""

    def __init__(self, row, mean_words: float):
        def read(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(row[name], dtype)

        self.terms, docs, counts = read("terms", "<i8"), read("docs", "<u2").astype(np.int64), read("counts", "<u4")
        self.first = np.append(read("first", "<u4"), len(docs)).astype(np.int64)
        norm = K1 * (1 - B + B * read("sizes", "<u4") / max(mean_words, 1e-9))
        self.n_docs, held_by = len(norm), np.diff(self.first)
        self.impact = counts * (K1 + 1) / (counts + norm[docs])
        self.most = np.maximum.reduceat(self.impact, self.first[:-1]) if len(docs) else self.impact
        self.posting = np.repeat(np.arange(len(self.terms)) << DOC_BITS, held_by) | docs
        # Documents with the same words score the same, so only those with the least ids count.
        words_hash = np.zeros(self.n_docs, np.uint64)
        np.add.at(words_hash, docs, mixed(np.repeat(self.terms, held_by).view(np.uint64), counts.astype(np.uint64)))
        order = np.lexsort((np.array(row["doc_ids"]), words_hash))
        self.copy = np.zeros(self.n_docs, np.int64)
        self.copy[order] = np.arange(self.n_docs) - np.searchsorted(words_hash[order], words_hash[order])
        common = np.argsort(-held_by, kind="stable")[:DENSE_CELLS // max(1, self.n_docs)]
        common = common[held_by[common] >= COMMON * self.n_docs]
        self.dense_row = np.full(len(self.terms), -1)
        self.dense_row[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), self.n_docs), np.float32)
        postings, owner = expand(self.first[common], self.first[common + 1])
        self.dense[owner, docs[postings]] = self.impact[postings]

    def search(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, top: int,
               least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For queries numbered from 0, given as sorted numbers with a term and its weight
        each: documents that may be among a query's ``top`` best, as query, document and
        score. Those that score less than the query's ``least`` may be left out.
        Documents without a query term have no score."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        query, at, weights = query[held], at[held], weights[held]
        bound = np.bincount(query, self.most[at] * weights, len(least)) * (1 + 1e-9)
        worth = (bound > 0) & (bound >= least)
        numbers, held = np.flatnonzero(worth), worth[query]
        query, at, weights, least = (np.cumsum(worth) - 1)[query[held]], at[held], weights[held], least[worth]

        scores = self.rough_scores(query, at, weights, len(numbers))
        scores[:, self.copy >= top] = 0
        least = np.maximum(least * (1 - ROUGH), np.finfo(np.float32).tiny).astype(np.float32)
        crowded = np.flatnonzero((scores >= least[:, None]).sum(axis=1) > top)
        if len(crowded):
            least[crowded] = np.partition(scores[crowded], -top, axis=1)[:, -top] * (1 - 2 * ROUGH)
        found, docs = np.nonzero(scores >= least[:, None])
        step = max(1, SCORED_CELLS // max(1, np.bincount(query).max(initial=0)))
        exact = [self.scores(found[i:i + step], docs[i:i + step], query, at, weights) for i in range(0, len(found), step)]
        return numbers[found], docs, np.concatenate([np.zeros(0), *exact])

    def rough_scores(self, query: np.ndarray, at: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
        """Every document's score for each query, good to a share of ROUGH."""
        row = self.dense_row[at]
        common, rare = row >= 0, np.flatnonzero(row < 0)
        size = len(self.dense)
        wanted = np.bincount(query[common] * size + row[common], weights[common], count * size)
        scores = wanted.reshape(count, size).astype(np.float32) @ self.dense
        postings, owner = expand(self.first[at[rare]], self.first[at[rare] + 1])
        place = query[rare][owner] * self.n_docs + (self.posting[postings] & DOC_MASK)
        np.add.at(scores.reshape(-1), place, (self.impact[postings] * weights[rare][owner]).astype(np.float32))
        return scores

    def scores(self, found: np.ndarray, docs: np.ndarray, query: np.ndarray, at: np.ndarray,
               weights: np.ndarray) -> np.ndarray:
        """The scores of pairs of a query and a document, summed in the order of the query's
        terms, so that equal documents score the same in every shard."""
        entry, pair = expand(np.searchsorted(query, found), np.searchsorted(query, found, "right"))
        posting = at[entry] << DOC_BITS | docs[pair]
        place = np.minimum(np.searchsorted(self.posting, posting), max(len(self.posting) - 1, 0))
        held = self.posting[place] == posting
        total = np.bincount(pair[held], self.impact[place[held]] * weights[entry[held]], len(found))
        return total.astype(float)  # numpy counts in integers where there are no pairs


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of (doc_id, text): its terms, postings and text sizes as packed
    arrays, and its document ids."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SHARD_BYTES):
            for start in range(0, batch.num_rows, 1 << 16):
                part = batch.slice(start, 1 << 16)
                rows, terms, counts, sizes = term_counts(encoded(part.column("text")))
                first = np.flatnonzero(np.diff(terms, prepend=terms[0] - 1 if len(terms) else 0))
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    "n_words": [int(sizes.sum())], "terms": [terms[first].astype("<i8").tobytes()],
                    "first": [first.astype("<u4").tobytes()], "docs": [rows.astype("<u2").tobytes()],
                    "counts": [counts.astype("<u4").tobytes()], "sizes": [sizes.astype("<u4").tobytes()]})

    return docs.mapInArrow(index, f"doc_ids array<{id_type}>, n_words long, terms binary, first binary, docs binary, "
                                  "counts binary, sizes binary")


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, term, n) of every distinct term of the queries (doc_id, text)."""
    id_type = queries.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, terms, counts, _ = term_counts(encoded(batch.column("text")))
            yield pa.RecordBatch.from_pydict({
                "query_id": batch.column("doc_id").take(pa.array(rows)), "term": terms, "n": counts})

    return queries.mapInArrow(split, f"query_id {id_type}, term long, n long")


def document_frequencies(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, df) of the given distinct terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = np.append(np.frombuffer(row["first"], "<u4"), len(row["docs"]) // 2).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"term": np.frombuffer(row["terms"], "<i8"), "df": np.diff(first)})

    found = index.select("terms", "first", "docs").mapInArrow(count, "term long, df long")
    return found.join(terms, "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The ``top`` documents of every query by BM25: query_id, rank, doc_id and score.

    Equal scores are ordered by doc_id. Only documents that share a term with the query
    are found, so a null or empty query finds none. Query ids should be unique; rows
    alike in id are searched as one query. A repeated document is found repeatedly.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    # Half of the shards have turn 0, which comes last, a quarter turn 1, and so on.
    share = (F.pmod(F.xxhash64("doc_ids"), F.lit(1 << 30)) + 1) / float(1 << 30)
    folder = scratch_path(spark, f"search-index-{uuid.uuid4().hex}")
    built = build_index(id_and_text(docs, id_col, text_col))
    built.withColumn("turn", F.floor(-F.log2(share)).cast("int")).write.partitionBy("turn").parquet(folder)
    index = spark.read.schema(StructType([*built.schema]).add("turn", "integer")).parquet(folder)
    n_docs, n_words = index.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)), F.sum("n_words")).first()
    mean_words = (n_words or 0) / max(n_docs, 1)
    terms = query_terms(id_and_text(queries, id_col, text_col)).checkpoint()
    df = document_frequencies(index, terms.select("term").distinct())
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = terms.join(df, "term").select("query_id", "term", (F.col("n") * idf).alias("weight")).checkpoint()
    names = numbered(weighted.select(F.col("query_id").alias("name")).distinct(), ["name"], "key", first=0).checkpoint()
    table = write_lookup(weighted.join(names, F.col("query_id").eqNullSafe(F.col("name"))).select("key", "term", "weight")
                         .checkpoint(), "query-terms", {"term": "<i8", "weight": "<f8"})
    n_queries = names.count()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"key long, doc_id {id_type}, score double"
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")

    def search_shards(shards: DataFrame, keys: range, known: LookupTable | None) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            least = np.zeros(len(keys))
            if known:
                least = known.values(np.arange(keys.start, keys.stop), "score")[1] * (1 - 1e-9)
            for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
                shard, ids = Shard(row, mean_words), np.array(row["doc_ids"])
                step = max(1, SCORED_CELLS // max(1, shard.n_docs))
                for begin in range(0, len(keys), step):
                    part, first = least[begin:begin + step], keys.start + begin
                    key, terms, weights = table.between(first, first + len(part), "key", "term", "weight")
                    number, found, scores = shard.search(key - first, terms, weights, top, part)
                    order = np.lexsort((ids[found], -scores, number))
                    number, found, scores = number[order], found[order], scores[order]
                    place = np.arange(len(number)) - np.searchsorted(number, number)
                    last, best = place == top - 1, place < top
                    part[number[last]] = np.maximum(part[number[last]], scores[last] * (1 - 1e-9))
                    yield pa.RecordBatch.from_pydict({"key": first + number[best], "doc_id": ids[found[best]],
                                                      "score": scores[best]})

        return shards.drop("turn").mapInArrow(find, schema)

    turns = max(0, int(math.log2(max(1, index.count()) / FIRST_SHARDS)))
    results, known = spark.createDataFrame([], f"{schema}, rank int"), None
    for turn in range(turns, -1, -1):
        shards = index.where(F.col("turn") >= turn if turn == turns else F.col("turn") == turn)
        found = results.drop("rank")
        for begin in range(0, n_queries, QUERIES_AT_ONCE):
            found = found.union(search_shards(shards, range(begin, min(begin + QUERIES_AT_ONCE, n_queries)), known))
        results = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).checkpoint()
        if turn:
            known = write_lookup(results.where(F.col("rank") == top).select("key", "score"), "least-scores", {"score": "<f8"})
    return results.join(names, "key").select(F.col("name").alias("query_id"), "rank", "doc_id", "score")


def run_bm25_search(spark: SparkSession, source: str) -> DataFrame:
    """The documents most like each hundredth document, searched with its whole text."""
    docs = read_table(spark, source, "documents")
    return search(docs, docs.where("doc_id % 100 = 0"))
