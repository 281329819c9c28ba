"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one ``<name>.parquet`` per table)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` under its declared schema.

    The declared schema keeps column pruning and filter pushdown intact (``ReadSchema`` only holds
    what a query uses) and avoids a schema-merging pass over the files.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five raw tables, keyed by name."""
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
