"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable. A shared folder for checkpoints and job outputs is taken
from the session; when it is unset, a fresh temporary folder is used.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return path.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quarry-tests-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="quarry-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if v is not None and not isinstance(v, (int, float, str, bool, tuple)) and hasattr(v, "as_integer_ratio"):
        return float(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if a != a or b != b:
            return a != a and b != b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_match(got, expected):
    """Equal as multisets of rows; doubles compared with a relative tolerance of 1e-9.

    Rows are grouped by their non-double values and matched within each group,
    so a mean that engines round differently in the last bit still matches.
    """
    got = [tuple(_plain(v) for v in r) for r in got]
    expected = [tuple(_plain(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))

    def key(r):
        return tuple((x is None, str(x)) for x in r if not isinstance(x, float))

    def fkey(r):
        return tuple(x if isinstance(x, float) and x == x else 0.0 for x in r)

    groups = {}
    for r in expected:
        groups.setdefault(key(r), []).append(r)
    for r in got:
        candidates = groups.get(key(r))
        assert candidates, f"row not expected: {r}"
        match = next((c for c in candidates if all(_close(a, b) for a, b in zip(r, c))), None)
        assert match is not None, f"no close match for {r} among {sorted(candidates, key=fkey)[:3]}"
        candidates.remove(match)
