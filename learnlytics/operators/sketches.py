"""Approximate answers with bounded error, and repeatable sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary (``percentile_approx``): both are merged from
per-partition partial states, so memory per group stays fixed however many
rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(col, rsd: float):
    """Estimated distinct non-NULL values with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd=rsd)


def approx_quantiles(col, quantiles: list[float], accuracy: int = 10_000):
    """Values at the given quantiles; rank error at most ``n / accuracy``."""
    return F.percentile_approx(col, quantiles, accuracy)


def hash_fraction(seed: int, *cols) -> F.Column:
    """A value in ``[0, 1)`` fixed by ``seed`` and the given columns only."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets)) / F.lit(float(buckets))


def stratified_sample(df: DataFrame, fraction: float, seed: int, key: str, stratum: str) -> DataFrame:
    """Keep each ``key`` with probability ``fraction``, decided by a hash of
    ``(seed, key, stratum)``. Every stratum is sampled at the same rate, the
    choice never depends on other values, and copies of a key are all kept or
    all dropped, so de-duplication can follow the (much smaller) sample.
    """
    return df.where(hash_fraction(seed, F.col(key), F.col(stratum)) < fraction)


def heavy_hitters(counts: DataFrame, count_col: str, share: float) -> DataFrame:
    """Rows whose ``count_col`` is at least ``share`` of its column total.

    The total is a scalar subquery, evaluated once; the rows never leave the executors.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where(F.col(count_col) >= F.lit(share) * total)
