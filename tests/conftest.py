"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LAKE_TABLES = ["raw_patients", "raw_encounters", "raw_observations", "landed_files",
               "audit_ingestion_log", "audit_file_registry"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("carelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="carelake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in LAKE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalise(rows, digits: int = 6):
    def cell(x):
        if isinstance(x, float) and not math.isnan(x):
            return round(x, digits)
        return x
    return sorted((tuple(cell(x) for x in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, digits: int = 6):
    a, b = normalise(actual, digits), normalise(expected, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only actual: {list(sa - sb)[:3]}; "
                             f"only expected: {list(sb - sa)[:3]}")
