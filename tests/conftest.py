"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and
the small ``odd`` copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tablekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[: -len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    return con


def normalise(value, places: int = 9):
    if isinstance(value, float):
        return "NaN" if value != value else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    return value


def rows_of(rows, places: int = 9) -> list[tuple]:
    return [tuple(normalise(v, places) for v in r) for r in rows]


def same_rows(actual, expected, ordered: bool = False, places: int = 9) -> bool:
    a, b = rows_of(actual, places), rows_of(expected, places)
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    return a == b
