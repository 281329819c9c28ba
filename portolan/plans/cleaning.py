"""Cleaning and record-level jobs over the raw tables: cleaned inputs, distinct rows, one row per
record number and a quick preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import cleaning as ops
from portolan.operators.dedup import distinct_rows, first_rows, keep_first, split_repeated
from portolan.sources.tables import read_raw


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arrivals without the three sparse columns and without rows left entirely empty."""
    return ops.clean_arrivals(read_raw(spark, data_dir, "arrivals"))


def temperatures_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """City readings with a temperature, one per (dt, City, Country)."""
    return ops.clean_temperatures(read_raw(spark, data_dir, "city_temperatures"))


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demographics with every required count present, one row per city and race."""
    return ops.clean_demographics(read_raw(spark, data_dir, "city_demographics"))


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One airport per (gps_code, local_code), NULLs equal, without the IATA code."""
    return ops.clean_airports(read_raw(spark, data_dir, "airport_codes"))


def clean_airports_wide_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One airport per (gps_code, local_code, name, iso_country): airports without codes but with
    different names or countries stay apart."""
    return ops.clean_airports(read_raw(spark, data_dir, "airport_codes"), ops.AIRPORT_WIDE_KEY)


def arrivals_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rows with identical copies removed (NULL equal to NULL, all 28 columns)."""
    return distinct_rows(read_raw(spark, data_dir, "arrivals"))


def arrivals_one_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record number: how many rows shared it, and the departure fields of the
    survivor, the row smallest by the other columns in table order (NULLs last)."""
    raw = read_raw(spark, data_dir, "arrivals")
    once, several = split_repeated(raw, ["cicid"])
    best = keep_first(several, ["cicid"], count_col="rows").select("cicid", "rows", "depdate", "entdepd")
    # adding 0.0 turns -0.0 into the equal 0.0, as grouping does
    return best.unionAll(once.select(F.col("cicid") + 0.0, F.lit(1).cast("long"), "depdate", "entdepd"))


def preview_arrivals(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` arrival records by record number, ties broken by the other columns."""
    raw = read_raw(spark, data_dir, "arrivals")
    return first_rows(raw, raw.columns, n).select("cicid", "i94port", "arrdate", "visatype")
