"""Near-duplicate sets by MinHash and locality-sensitive hashing.

Each member's set gets ``bands * rows`` MinHash values (minimum of a seeded
64-bit hash over the set's items), computed by one partial aggregation per
member. Members whose signatures agree on all ``rows`` values of some band
become candidates; each candidate pair's Jaccard similarity is then computed
exactly from the two sets. A pair with similarity ``J`` is a candidate with
probability ``1 - (1 - J**rows)**bands`` (with 5 rows and 20 bands: 0.9996 at
``J = 0.8``, 0.80 at 0.6, 0.05 at 0.3), so few dissimilar pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(memberships: DataFrame, member: str, item: str,
                       hashes: int, seed: int = 7) -> DataFrame:
    """``(member, h_0 .. h_{hashes-1})``: per member, the minimum of each seeded hash."""
    return memberships.groupBy(member).agg(
        *[F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), F.col(item))).alias(f"h_{i}") for i in range(hashes)])


def lsh_candidates(signatures: DataFrame, member: str, bands: int, rows: int) -> DataFrame:
    """Distinct ``(a, b)`` with ``a < b`` whose signatures agree on some band."""
    keys = F.array(*[F.struct(F.lit(b).alias("band"),
                              F.xxhash64(*[F.col(f"h_{b * rows + j}") for j in range(rows)]).alias("key"))
                     for b in range(bands)])
    banded = signatures.select(F.col(member).alias("_m"), F.explode(keys).alias("_b")).select(
        "_m", "_b.band", "_b.key")
    left = banded.withColumnRenamed("_m", "a")
    right = banded.withColumnRenamed("_m", "b")
    return (left.join(right, ["band", "key"]).where(F.col("a") < F.col("b"))
            .select("a", "b").distinct())


def similar_pairs(memberships: DataFrame, member: str, item: str, threshold: float,
                  bands: int = 20, rows: int = 5, seed: int = 7) -> DataFrame:
    """Pairs ``(a, b)`` with exact Jaccard similarity of at least ``threshold``.

    Members with equal sets are compared as one, so that a large group of them makes
    no candidates; the pairs found are then expanded to all members.
    """
    sets = (memberships.groupBy(member).agg(F.array_sort(F.collect_set(item)).alias("_set"))
            .where(F.size("_set") > 0))
    distinct = sets.groupBy("_set").agg(F.min(member).alias("_first"))
    members = sets.join(distinct, "_set").select("_first", F.col(member).alias("_member"))

    items = distinct.select("_first", F.explode("_set").alias("_item"))
    candidates = lsh_candidates(minhash_signatures(items, "_first", "_item", bands * rows, seed),
                                "_first", bands, rows)
    sa = distinct.select(F.col("_first").alias("a"), F.col("_set").alias("_sa"))
    sb = distinct.select(F.col("_first").alias("b"), F.col("_set").alias("_sb"))
    scored = candidates.join(sa, "a").join(sb, "b").select(
        "a", "b", (F.size(F.array_intersect("_sa", "_sb")) / F.size(F.array_union("_sa", "_sb"))).alias("jaccard"))
    equal = distinct.select(F.col("_first").alias("a"), F.col("_first").alias("b"), F.lit(1.0).alias("jaccard"))

    left = members.select(F.col("_first").alias("a"), F.col("_member").alias("_left"))
    right = members.select(F.col("_first").alias("b"), F.col("_member").alias("_right"))
    return (scored.where(F.col("jaccard") >= threshold).union(equal).join(left, "a").join(right, "b")
            .where((F.col("a") != F.col("b")) | (F.col("_left") < F.col("_right")))
            .select(F.least("_left", "_right").alias("a"), F.greatest("_left", "_right").alias("b"), "jaccard"))
