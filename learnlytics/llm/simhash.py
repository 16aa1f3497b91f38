"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Every word shingle of a text votes with its hash's bits, and the majority makes the
fingerprint. Distinct fingerprints within ``max_bits`` of each other are linked, and
linked documents form one component.

Links are found by pigeonring filtering. The 64 bits are cut into a ring of segments.
If two fingerprints differ in ``max_bits`` bits at most, there is a segment from which
every chain of consecutive segments stays within its share of these bits. The longest
chain whose share is below one bit must agree exactly, which gives the join key; longer
chains are then checked against their shares before the full distance is taken.
Fingerprints crowded under one key are linked without comparing pairs: two of them
differ in one or two bits exactly if they meet after flipping one bit or none in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.batches import encoded, id_and_text, keep_rows, row_key, ship_package, text_slices, words
from learnlytics.operators.graph import connected_components
from learnlytics.session import shared_dir
from learnlytics.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 5
HASH_SEED = 42
# Keys with more fingerprints than this are linked by flipped bits instead of pairs.
CROWDED = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    Upper-case A-Z count as lower case. A text of fewer words than a shingle is one
    shingle. A bit is 1 if more than half of the shingles' hashes have it.
    """
    found = words(text.lower())
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    last = ends[min(shingle_words, len(found)) - 1:]
    first = np.concatenate(([0], ends))[:len(last)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                       for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` with the ``fingerprint`` of their ``text`` in place of it."""
    ship_package(rows.sparkSession)
    others = [field for field in rows.schema if field.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = [fingerprint(text, shingle_words) for text in encoded(batch.column("text"))]
            yield batch.drop_columns(["text"]).append_column("fingerprint", pa.array(prints, pa.int64()))

    return rows.mapInArrow(hashed, f"{schema}, fingerprint long")


def segment_bounds(segments: int) -> list[int]:
    return [round(64 * i / segments) for i in range(segments + 1)]


def chain_mask(first: int, length: int, segments: int) -> int:
    """The bits of ``length`` consecutive ring segments from ``first``, as a signed number."""
    bounds = segment_bounds(segments)
    mask = 0
    for i in range(first, first + length):
        i %= segments
        mask |= (1 << bounds[i + 1]) - (1 << bounds[i])
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
               crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) that link all distinct ``fingerprint`` values within ``max_bits``
    of each other: among crowded keys a star that connects them, else every pair."""
    if not 1 <= max_bits <= 2:
        raise ValueError("crowded keys are linked for distances of 1 or 2 bits")
    if segments <= max_bits:
        raise ValueError("more segments than differing bits are needed")
    exact = -(-segments // max_bits) - 1
    chains = F.array(*[F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(
        F.lit(chain_mask(i, exact, segments))).alias("key")) for i in range(segments)])
    keyed = prints.select("fingerprint", F.inline(chains))
    sizes = keyed.groupBy("chain", "key").count().where("count > 1")
    shared = keyed.join(sizes, ["chain", "key"])

    few = shared.where(F.col("count") <= crowded).select("chain", "key", "fingerprint")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.withColumnRenamed("fingerprint", "b"), ["chain", "key"]).where("a < b"))

    def within_shares(first: int) -> Column:
        checks = [F.bit_count(differing.bitwiseAND(F.lit(chain_mask(first, length, segments))))
                  <= length * max_bits // segments for length in range(exact + 1, segments)]
        close = F.bit_count(differing) <= max_bits
        for check in reversed(checks):
            close = check & close
        return (F.col("chain") == first) & close

    in_ring = within_shares(0)
    for first in range(1, segments):
        in_ring = in_ring | within_shares(first)

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    free = F.filter(flips, lambda flip: _chain_bits(F.col("chain"), exact, segments).bitwiseAND(flip) == 0)
    reach = 1 if max_bits == 2 else 0
    met = (shared.where(F.col("count") > crowded)
           .select("chain", "fingerprint", F.explode(free).alias("flip"))
           .select("chain", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting")))
    if not reach:
        met = met.where(F.col("fingerprint") >= F.col("meeting"))
    centres = met.groupBy("chain", "meeting").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last"))
    stars = (met.join(centres.where("a != last"), ["chain", "meeting"])
             .select("a", F.col("fingerprint").alias("b")).where("a != b"))
    return pairs.where(in_ring).select("a", "b").union(stars).distinct()


def _chain_bits(chain: Column, length: int, segments: int) -> Column:
    return F.get(F.array(*[F.lit(chain_mask(i, length, segments)) for i in range(segments)]), chain)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    segments: int = SEGMENTS) -> DataFrame:
    """doc_id, row_key, fingerprint and component_id (the smallest id that links reach)
    of every row.

    Null and empty texts have fingerprint 0 and are linked like any other; repeated
    rows share a component. No rows give no rows.
    """
    shared_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).withColumn("row_key", row_key())
    prints = with_fingerprints(texts, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_links(distinct.select("fingerprint"), max_bits, segments)
    components = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), "component")
    grouped = (distinct.join(components, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of every component: that with the smallest id, or of repeated rows any."""
    found = near_duplicates(docs, id_col, text_col, **options)
    first = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    return keep_rows(docs, first.select("first.row_key"), id_col, text_col).dropDuplicates([id_col, text_col])


def run_simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate component."""
    found = near_duplicates(read_table(spark, source, "documents"))
    return found.drop("row_key").withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
