"""Operators that look at neighbouring rows in a global or per-key order.

A plain window over a whole table (or over one hot key) runs in a single task.
These operators split the order into bounded pieces, work within each piece
with ordinary windows, and carry a small per-piece summary across pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_running_max(df: DataFrame, key: str, value: str, out: str = "prior_max",
                      block_size: int = 1_000_000) -> DataFrame:
    """Each ``key`` once, with ``out``: the greatest ``value`` among rows whose ``key`` is smaller.

    Rows that repeat a key must be copies. Rows are dealt out by blocks of
    ``block_size`` consecutive keys, once: copies are dropped and the window runs
    within a block. The running maximum of earlier blocks comes from a table with one
    row per block; copies do not change a maximum, so that table needs no such care.
    """
    blocked = df.withColumn("_block", F.floor(F.col(key) / F.lit(block_size)))
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_block_max").over(earlier).alias("_carried"))
    within = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.repartition("_block").dropDuplicates(["_block", key])
            .withColumn(out, F.max(value).over(within))
            .join(carried, "_block", "left")
            .withColumn(out, F.greatest(out, "_carried"))
            .drop("_block", "_carried"))


def time_bucket(seconds: Column | str, width: int) -> Column:
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(col / F.lit(width))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def neighbour_in_order(df: DataFrame, keys: list[str], time_col: str, tie_col: str,
                       carry: list[str], direction: str = "previous",
                       width: int = 86_400, prefix: str | None = None) -> DataFrame:
    """Add the ``carry`` columns of the previous (or next) row of the same ``keys``
    in ``(time_col, tie_col)`` order, as ``prev_<c>`` (or ``next_<c>``).

    Rows of one key are cut into time buckets of ``width`` seconds, so a key with
    a large share of all rows is spread over many window partitions. The
    neighbour of a bucket's first (last) row is the last (first) row of the
    nearest earlier (later) non-empty bucket, found in a table with one row per
    key and bucket.
    """
    previous = direction == "previous"
    prefix = prefix or ("prev_" if previous else "next_")
    order = [F.col(time_col), F.col(tie_col)]
    d = df.withColumn("_bucket", time_bucket(time_col, width))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    step = F.lag if previous else F.lead
    for c in carry:
        d = d.withColumn(prefix + c, step(c).over(in_bucket))
    edge_rank = F.row_number().over(
        in_bucket if previous else Window.partitionBy(*keys, "_bucket").orderBy(*[o.desc() for o in order]))
    d = d.withColumn("_edge", edge_rank == 1)
    record = F.struct(F.col(time_col).alias("_t"), F.col(tie_col).alias("_k"),
                      *[F.col(c).alias(f"v_{c}") for c in carry])
    edge = F.max(record) if previous else F.min(record)
    per_bucket = d.groupBy(*keys, "_bucket").agg(edge.alias("_edge_row"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
                                   step("_edge_row").over(across).alias("_neighbour"))
    renamed = per_bucket.withColumnsRenamed({f"_k_{k}": k for k in keys} | {"_k_bucket": "_bucket"})
    cond = _null_safe_on(d, renamed, [*keys, "_bucket"])
    joined = d.join(renamed, cond, "left").select(d["*"], renamed["_neighbour"])
    for c in carry:
        joined = joined.withColumn(prefix + c, F.when(F.col("_edge"), F.col("_neighbour")[f"v_{c}"])
                                   .otherwise(F.col(prefix + c)))
    return joined.drop("_bucket", "_edge", "_neighbour")


def running_max_in_order(df: DataFrame, keys: list[str], time_col: str, tie_col: str,
                         value: str, out: str, width: int = 86_400, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``keys`` up to
    this one in ``(time_col, tie_col)`` order (the row itself included unless
    ``inclusive`` is false), bucketed like :func:`neighbour_in_order`."""
    d = df.withColumn("_bucket", time_bucket(time_col, width))
    upto = (Window.partitionBy(*keys, "_bucket").orderBy(time_col, tie_col)
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    d = d.withColumn(out, F.max(value).over(upto))
    per_bucket = d.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
                                   F.max("_bucket_max").over(earlier).alias("_carried"))
    renamed = per_bucket.withColumnsRenamed({f"_k_{k}": k for k in keys} | {"_k_bucket": "_bucket"})
    cond = _null_safe_on(d, renamed, [*keys, "_bucket"])
    joined = d.join(renamed, cond, "left").select(d["*"], renamed["_carried"])
    return (joined.withColumn(out, F.greatest(F.col(out), F.col("_carried")))
            .drop("_bucket", "_carried"))


def position_in_order(df: DataFrame, keys: list[str], time_col: str, tie_col: str, out: str = "position",
                      total: str = "total", width: int = 30 * 86_400) -> DataFrame:
    """Number the rows of the same ``keys`` from 1 in ``(time_col, tie_col)`` order
    (``out``), beside how many there are (``total``). Keys and times must not be NULL.

    Rows are numbered within time buckets of ``width`` seconds; the rows of earlier buckets
    are counted in a table with one row per key and bucket.
    """
    bucketed = df.withColumn("_bucket", time_bucket(time_col, width))
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
             .select(*keys, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                     F.sum("_rows").over(every).alias(total)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(time_col, tie_col)
    return (bucketed.withColumn(out, F.row_number().over(within)).join(sizes, [*keys, "_bucket"])
            .withColumn(out, F.col(out) + F.col("_before")).drop("_bucket", "_before"))
