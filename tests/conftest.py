"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables
(and the ``odd`` copy with nulls and repeated rows).
"""

from __future__ import annotations

import math
import os
import sys

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scadalake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def close_rows(actual, expected, tol=1e-9) -> bool:
    """Multiset equality of row tuples, floats compared with tolerance."""

    def rounded(v):
        if isinstance(v, float) and not math.isnan(v):
            return round(v, 3)
        if isinstance(v, (list, tuple)):
            return tuple(rounded(x) for x in v)
        return v

    def key(row):
        return repr(tuple(rounded(v) for v in row))

    def same(x, y):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) or math.isnan(y):
                return math.isnan(x) and math.isnan(y)
            return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
        if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            return len(x) == len(y) and all(same(a, b) for a, b in zip(x, y))
        if hasattr(x, "tzinfo") and getattr(y, "tzinfo", None) is not None and x.tzinfo is None:
            y = y.replace(tzinfo=None)
        return x == y

    a = sorted((tuple(r) for r in actual), key=key)
    b = sorted((tuple(r) for r in expected), key=key)
    return len(a) == len(b) and all(len(x) == len(y) and all(same(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))
