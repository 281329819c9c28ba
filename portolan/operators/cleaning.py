"""Cleaning of the four raw inputs before they enter the star schema.

Each step is a plain ``DataFrame -> DataFrame`` function: a column drop, a NULL filter and a
deterministic deduplication. Filters come before deduplication so Spark pushes them to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from portolan.functions.missing import any_present, is_missing
from portolan.operators.dedup import keep_first
from portolan.sources.schemas import ARRIVAL_SPARSE_COLUMNS

# Readings are unique on these columns once cleaned.
TEMPERATURE_KEY = ("dt", "City", "Country")
# Survivor order among readings sharing that key: lowest temperature first.
TEMPERATURE_ORDER = ("AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude")

# A demographics row is unusable without any of these city-level counts.
DEMOGRAPHICS_REQUIRED = (
    "Male_Population",
    "Female_Population",
    "Number_of_Veterans",
    "Foreign_born",
    "Average_Household_Size",
)
# One row per city and race.
DEMOGRAPHICS_KEY = ("City", "State", "State_Code", "Race")

# One airport per pair of codes; the wide key also separates differently named airports.
AIRPORT_KEY = ("gps_code", "local_code")
AIRPORT_WIDE_KEY = ("gps_code", "local_code", "name", "iso_country")


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``columns`` is NULL, or NaN in a floating column."""
    if not columns:
        return df
    missing = reduce(lambda a, b: a | b, [is_missing(df, c) for c in columns])
    return df.where(~missing)


def clean_arrivals(arrivals: DataFrame, besides: Sequence[str] = ()) -> DataFrame:
    """Drop the three sparse columns, then rows whose remaining columns are all NULL (NaN counts
    as a value). Repeated rows and repeated record numbers stay: no deduplication. The columns
    ``besides`` aren't part of the record: they stay, but don't make a row count as filled."""
    kept = arrivals.drop(*ARRIVAL_SPARSE_COLUMNS)
    return kept.where(any_present([c for c in kept.columns if c not in besides]))


def clean_arrival_columns(arrivals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows that :func:`clean_arrivals` keeps, without reading the others.

    A row with a record number is never empty, so only ``cicid`` and ``columns`` are read for it. The
    few rows without one are looked at in full by a second scan, whose filter lets Parquet skip every
    row group that has no NULL in ``cicid``.
    """
    kept = arrivals.drop(*ARRIVAL_SPARSE_COLUMNS)
    others = [c for c in kept.columns if c != "cicid"]
    numbered = kept.where(kept["cicid"].isNotNull()).select(*columns)
    return numbered.unionAll(kept.where(kept["cicid"].isNull() & any_present(others)).select(*columns))


def clean_temperatures(readings: DataFrame) -> DataFrame:
    """Drop readings without a temperature, then keep one per (dt, City, Country): the lowest
    temperature, then lowest uncertainty, latitude and longitude text, NULLs last."""
    valid = drop_missing(readings, ["AverageTemperature"])
    return keep_first(valid, TEMPERATURE_KEY, TEMPERATURE_ORDER)


def clean_demographics(demographics: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Drop rows missing any required count; then keep one row per (City, State, State_Code,
    Race), the smallest by the remaining columns in table order, NULLs last."""
    valid = drop_missing(demographics, DEMOGRAPHICS_REQUIRED)
    return keep_first(valid, DEMOGRAPHICS_KEY) if deduplicate else valid


def clean_airports(airports: DataFrame, key: Sequence[str] = AIRPORT_KEY) -> DataFrame:
    """One airport per distinct ``key`` (NULLs equal, so all airports lacking both codes become
    one row under the default key), the smallest ``ident`` surviving; ``iata_code`` removed."""
    return keep_first(airports, key, ["ident"]).drop("iata_code")
