"""Column expressions: epoch decoding is independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from learnlytics.functions import (
    ancestor_ids,
    ancestor_level,
    decode_context_level,
    epoch_to_local_time,
    epoch_to_timestamp,
    epoch_to_timestamp_or_null,
    lookback_cutoff,
    path_length,
    text_to_integer,
    week_start,
)


def test_epoch_decoding_ignores_session_zone(spark):
    df = spark.createDataFrame([(0,), (1674808214,), (None,)], "t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(epoch_to_timestamp("t").alias("a"), epoch_to_timestamp_or_null("t").alias("b"),
                         epoch_to_local_time("t", "America/Bogota").alias("c")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0].a == dt.datetime(1970, 1, 1) and rows[0].b is None
    assert rows[1].a == dt.datetime(2023, 1, 27, 8, 30, 14) == rows[1].b
    assert rows[1].c == dt.datetime(2023, 1, 27, 3, 30, 14)
    assert rows[2].a is None


def test_lookback_cutoff():
    assert lookback_cutoff("2001-06-30", 180) == 978307200
    assert lookback_cutoff("2024-09-30", 180) == 1712102400


def test_context_levels(spark):
    df = spark.createDataFrame([(10,), (30,), (40,), (50,), (60,), (70,), (80,), (None,)], "c long")
    got = [r[0] for r in df.select(decode_context_level("c")).collect()]
    assert got == ["system", "user", "category", "course", None, "activity", "block", None]


def test_path_expressions(spark):
    df = spark.createDataFrame([("/1",), ("/1/5/9",), ("/77/20",)], "p string")
    rows = df.select(path_length("p").alias("n"), ancestor_level("p", 1).alias("l1"),
                     ancestor_level("p", 2).alias("l2"), ancestor_ids("p").alias("a")).collect()
    assert [(r.n, r.l1, r.l2, r.a) for r in rows] == [
        (2, None, None, []), (4, 1, 5, [1, 5]), (3, 77, None, [77])]


def test_text_to_integer_accepts_fractional_text(spark):
    df = spark.createDataFrame([("5",), ("5.0",), (None,), ("-12",)], "s string")
    assert [r[0] for r in df.select(text_to_integer("s")).collect()] == [5, 5, None, -12]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 29),), (dt.date(2024, 9, 30),), (dt.date(2024, 10, 2),)], "d date")
    assert [r[0] for r in df.select(week_start(F.col("d"))).collect()] == [
        dt.date(2024, 9, 23), dt.date(2024, 9, 30), dt.date(2024, 9, 30)]
