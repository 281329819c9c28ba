"""Star-schema builders: the arrivals fact and its calendar, country, demographics, airport and
visa-type dimensions.

Builders only transform; the load pipelines in :mod:`portolan.plans.warehouse` write. Dimensions
derived from arrivals start from the distinct link values (a few thousand rows) before any join, so
the joins to lookups and temperature means never touch fact-sized data. Dimension keys are dense
0..n-1 numbers following the natural key, repeatable for the same input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.dates import CALENDAR_PARTS, calendar_parts, sas_date
from portolan.functions.ids import ordered_id
from portolan.operators import cleaning as ops
from portolan.sources.schemas import AIRPORT_RENAMES, DEMOGRAPHICS_RENAMES, FACT_RENAMES
from portolan.sources.tables import read_raw


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by ``mapping``; unlike ``withColumnsRenamed``, an absent source column raises
    instead of being skipped silently."""
    absent = [c for c in mapping if c not in df.columns]
    if absent:
        raise ValueError(f"cannot rename absent columns: {absent}")
    return df.withColumnsRenamed(dict(mapping))


# ---------------------------------------------------------------------------------------------
# Builders


def build_fact(cleaned_arrivals: DataFrame) -> DataFrame:
    """One row per cleaned arrival: record, residence and state columns renamed, arrival offset
    decoded into a date, everything else (departure offset included) passed through."""
    return rename_columns(cleaned_arrivals, FACT_RENAMES).withColumn("arrdate", sas_date("arrdate"))


def build_calendar(dated: DataFrame, date_col: str = "arrdate") -> DataFrame:
    """One row per distinct date of ``date_col`` (a single row for NULL), with day of month, ISO
    week, month, calendar year and weekday (Sunday = 1), and ``id`` 0..n-1 by date, NULL last."""
    dates = dated.select(F.col(date_col).alias("arrdate")).distinct()
    parts = dates.withColumns(calendar_parts("arrdate"))
    with_id = ordered_id(parts, [F.col("arrdate").asc_nulls_last()])
    return with_id.select("arrdate", *CALENDAR_PARTS, "id")


def country_means(clean_readings: DataFrame, normalize: bool = False) -> DataFrame:
    """Mean of cleaned readings per country name: (``__match``, ``average_temperature``).

    The match key is the name as written, or with ``normalize`` ``upper(trim(name))``, in which
    case spellings differing only in case or surrounding blanks pool their readings.
    """
    key = F.upper(F.trim("Country")) if normalize else F.col("Country")
    return clean_readings.groupBy(key.alias("__match")).agg(
        F.avg("AverageTemperature").alias("average_temperature")
    )


def build_country(
    codes_seen: DataFrame,
    residence_codes: DataFrame,
    clean_readings: DataFrame,
    normalize: bool = False,
) -> DataFrame:
    """Country dimension over the distinct values of ``codes_seen.country_code``.

    Each code gets every listed name whose numeric code equals it (none gives a NULL name; two
    names give two rows) and the mean temperature of the country of that name, matched exactly
    or, with ``normalize``, after trimming and upper-casing both sides.
    """
    seen = codes_seen.select("country_code").distinct()
    names = residence_codes.select(
        F.col("code").cast("double").alias("__code"), F.col("Name").alias("country_name")
    )
    named = seen.join(names, seen["country_code"] == names["__code"], "left")
    match = F.upper(F.trim("country_name")) if normalize else F.col("country_name")
    means = country_means(clean_readings, normalize)
    joined = named.join(means, match == means["__match"], "left")
    return joined.select("country_code", "country_name", "average_temperature").distinct()


def build_demographics(clean_demographics: DataFrame) -> DataFrame:
    """Cleaned city-by-race rows with snake-case names and ``id`` 0..n-1 by
    (City, State, state_code, Race)."""
    renamed = rename_columns(clean_demographics, DEMOGRAPHICS_RENAMES)
    order = [F.col(c).asc_nulls_last() for c in ("City", "State", "state_code", "Race")]
    return ordered_id(renamed, order).select(*renamed.columns, "id")


def build_airport(clean_airports: DataFrame) -> DataFrame:
    """Cleaned airports with ``ident``, ``iso_country``, ``iso_region`` renamed ``id``,
    ``country``, ``region``."""
    return rename_columns(clean_airports, AIRPORT_RENAMES)


def build_visa_type(cleaned_arrivals: DataFrame) -> DataFrame:
    """One row per admission class seen (NULL one row), ``id`` 0..n-1 by class with NULL last,
    and the number of arrivals in it."""
    counts = cleaned_arrivals.groupBy("visatype").agg(F.count(F.lit(1)).alias("arrivals"))
    with_id = ordered_id(counts, [F.col("visatype").asc_nulls_last()])
    return with_id.select("visatype", "id", "arrivals")


# ---------------------------------------------------------------------------------------------
# Inputs shared by the jobs below


def cleaned_arrivals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Cleaned arrivals; with ``columns`` only those, and only those are read."""
    raw = read_raw(spark, data_dir, "arrivals")
    return ops.clean_arrival_columns(raw, columns) if columns else ops.clean_arrivals(raw)


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_temperatures(read_raw(spark, data_dir, "city_temperatures"))


def country_dimension(spark: SparkSession, data_dir: str, normalize: bool = False) -> DataFrame:
    seen = cleaned_arrivals(spark, data_dir, "i94res").select(F.col("i94res").alias("country_code"))
    codes = read_raw(spark, data_dir, "residence_codes")
    return build_country(seen, codes, cleaned_readings(spark, data_dir), normalize)


# ---------------------------------------------------------------------------------------------
# Star tables built (not written) from the raw tables in ``data_dir``. The jobs that write them
# live in :mod:`portolan.plans.warehouse`.


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrivals fact table."""
    return build_fact(cleaned_arrivals(spark, data_dir))


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival calendar dimension."""
    return build_calendar(cleaned_arrivals(spark, data_dir, "arrdate").select(sas_date("arrdate").alias("arrdate")))


def demographics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographics dimension."""
    raw = read_raw(spark, data_dir, "city_demographics")
    return build_demographics(ops.clean_demographics(raw))


def airport_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension."""
    return build_airport(ops.clean_airports(read_raw(spark, data_dir, "airport_codes")))


# ---------------------------------------------------------------------------------------------
# Jobs


def dim_country_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country dimension, names matched after trimming and upper-casing both sides."""
    return country_dimension(spark, data_dir, normalize=True)


def dim_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visa-type dimension with arrivals per class."""
    return build_visa_type(cleaned_arrivals(spark, data_dir, "visatype"))


def arrival_dates_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw arrival row's record number, raw day offset and decoded date."""
    raw = read_raw(spark, data_dir, "arrivals")
    return raw.select(
        "cicid", F.col("arrdate").alias("arrdate_raw"), sas_date("arrdate").alias("arrdate")
    )
