"""Helpers shared by the test suites: where the test tables live, a local Spark session and DuckDB
views over the same Parquet tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the ``odd`` folder comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("arrivals", "city_temperatures", "city_demographics", "airport_codes", "residence_codes")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def local_spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("portolan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="portolan-tests-"))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    for t in (*RAW_TABLES, "arrival_files"):
        path = os.path.join(folder, f"{t}.parquet")
        if t in RAW_TABLES or os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
