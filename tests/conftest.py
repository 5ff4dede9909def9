"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "trip_records",
    "trip_records_legacy",
    "zone_entries",
    "zone_source_lines",
    "code_entries",
    "landed_files",
    "store_files",
    "run_log",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("taxilake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return repr(v)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    left = canon([tuple(r) for r in spark_rows])
    right = canon(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i} width differs: {a} vs {b}"
        assert all(close(x, y) for x, y in zip(a, b)), f"row {i} differs: spark {a} vs duckdb {b}"
