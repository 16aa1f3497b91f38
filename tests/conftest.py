"""Shared fixtures: one local Spark session, the test-data folder, and helpers
that compare a Spark result with DuckDB's answer to a reference SQL query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from learnlytics.session import build_session, shared_dir
from learnlytics.sources.tables import PLATFORM_TABLES, table_path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[4]", app_name="learnlytics-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return normalise(float(value)) if value != value.to_integral_value() else int(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in (*PLATFORM_TABLES, "mdl_user_enrolments_changes", "mdl_logstore_mobile_log",
                 "mdl_grade_categories", "mdl_grade_items", "mdl_grade_grades"):
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(normalise(v) for v in row) for row in cur.fetchall())


def assert_same_rows(df, sql: str, folder: str) -> None:
    names, expected = rows_of_duckdb(sql, folder)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
