"""Consecutive numbers for rows in sorted order, without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.session import shared_dir

PLACE_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition below these


def numbered(rows: DataFrame, order: list[str | Column], name: str, first: int = 1) -> DataFrame:
    """``rows`` with a column ``name`` that counts from ``first`` in the given order.

    Rows that are equal in ``order`` take neighbouring numbers in no fixed order. The
    sort reads ``rows`` twice, so they should be cheap to read or checkpointed. Only a
    count for each sorted partition is brought together.
    """
    shared_dir(rows.sparkSession)
    placed = rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + place + F.lit(first)).select(*rows.columns, name))
