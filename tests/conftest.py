"""Shared fixtures: one local Spark session and helpers to build small input tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fundscope.session import build_session
from fundscope.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session(master="local[*]", shuffle_partitions=8, app="fundscope-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def table_dir(spark):
    """Returns a writer: write_tables({name: rows}) -> root folder with one Parquet file per table."""
    root = tempfile.mkdtemp(prefix="fundscope-test-")

    def write_tables(tables: dict[str, list[tuple]]) -> str:
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        return root

    return write_tables


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def weekdays(start: str, end: str) -> list[tuple]:
    """trading_days rows for market CN: every calendar day, trading on weekdays."""
    cur, stop, rows = d(start), d(end), []
    while cur <= stop:
        rows.append(("CN", cur, cur.weekday() < 5))
        cur += dt.timedelta(days=1)
    return rows
