"""Shared fixtures: a local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


_CACHE: dict = {}


def read_rows(tables_dir: str, name: str) -> list[dict]:
    key = (tables_dir, name)
    if key not in _CACHE:
        _CACHE[key] = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    return _CACHE[key]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="eventflow-run-")
