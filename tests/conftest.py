"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from stockflow.schemas import TABLES
from stockflow.session import apply_recommended_conf


def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("stockflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


def tables_root(name: str) -> str:
    root = os.path.join(data_dir(), name)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
