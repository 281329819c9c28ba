"""Schemas, readers and writers."""

from portolan.sources import schemas
from portolan.sources.locations import new_location, shared_root
from portolan.sources.sinks import (
    read_parquet,
    stage_table,
    write_parquet,
)
from portolan.sources.tables import read_all_raw, read_raw, table_path
from portolan.sources.shared_csv import read_shared_csv
from portolan.sources.text import (
    parse_json_records,
    read_airports_json,
    read_csv,
    read_demographics_csv,
    read_temperatures_csv,
    write_csv,
)

__all__ = [
    "new_location",
    "parse_json_records",
    "read_airports_json",
    "read_all_raw",
    "read_csv",
    "read_demographics_csv",
    "read_parquet",
    "read_raw",
    "read_shared_csv",
    "read_temperatures_csv",
    "schemas",
    "shared_root",
    "stage_table",
    "table_path",
    "write_csv",
    "write_parquet",
]
