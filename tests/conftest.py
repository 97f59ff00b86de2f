"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from checkpost.session import RECOMMENDED_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[*]").appName("checkpost-tests")
    conf = dict(RECOMMENDED_CONF)
    conf.update({"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"})
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpost-tests-"))
    return session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


TABLES = ["traffic_stops", "stop_log_csv", "stop_submissions", "post_stops", "flagged_vehicles"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return con


def _plain(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() else round(value, 6)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d") if ts == ts.normalize() else ts.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if not isinstance(value, (str, bytes, list, tuple)) and pd.isna(value):
        return None
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples: NULLs unified, integral floats as ints, dates as text."""
    return [tuple(_plain(v) for v in row) for row in frame.astype(object).itertuples(index=False)]


def assert_same_rows(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame, ordered: bool = False) -> None:
    assert list(spark_frame.columns) == list(duck_frame.columns)
    left, right = rows_of(spark_frame), rows_of(duck_frame)
    if not ordered:
        left, right = sorted(left, key=repr), sorted(right, key=repr)
    assert len(left) == len(right)
    assert left == right
