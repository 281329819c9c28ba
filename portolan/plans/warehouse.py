"""Load pipelines: raw inputs -> cleaned -> star schema on Parquet -> non-empty checks.

Arrivals are cleaned once: the fact is written first, and the calendar and country dimensions are
built from the fact as stored, so no cache has to hold the cleaned arrivals and a failed dimension
write can be retried from the stored fact. Every write replaces its table (Spark's commit protocol
keeps unfinished output hidden), so rerunning a load after a crash leaves exactly the tables of a
clean run. Checks read each table back from storage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portolan.operators import cleaning as ops
from portolan.operators.quality import check_non_empty, require_passed, require_unique
from portolan.plans import model
from portolan.plans.corrections import by_month
from portolan.sources import schemas, versions
from portolan.sources.locations import new_location
from portolan.sources.sinks import read_parquet, write_parquet
from portolan.sources.tables import read_all_raw, read_raw
from portolan.sources.text import read_csv, write_csv

# Folder of each star table under the output location.
TABLE_FOLDERS = {
    "immigration_fact": "immigration_fact.parquet",
    "immigration_calendar": "immigration_calendar",
    "country": "country",
    "demographics": "demographics",
    "air_traffic": "air_traffic",
}


def table_location(output_dir: str, table: str) -> str:
    return posixpath.join(output_dir.rstrip("/"), TABLE_FOLDERS[table])


def read_star_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """A written star table, read back under its declared schema."""
    return read_parquet(spark, table_location(output_dir, table), schemas.STAR_TABLES[table])


def _report(spark: SparkSession, output_dir: str, tables: list[str]) -> DataFrame:
    return check_non_empty({t: read_star_table(spark, output_dir, t) for t in tables})


# ---------------------------------------------------------------------------------------------
# Pipelines over DataFrames


def write_fact(arrivals: DataFrame, path: str) -> tuple[int, int]:
    """Clean raw arrivals, write them as the fact table at ``path`` and return (rows read, rows
    kept). The two counts are observed while the write runs, so they cost no extra pass."""
    read_rows, kept_rows = Observation("arrivals_read"), Observation("arrivals_kept")
    counted = arrivals.observe(read_rows, F.count(F.lit(1)).alias("rows"))
    fact = model.build_fact(ops.clean_arrivals(counted)).observe(
        kept_rows, F.count(F.lit(1)).alias("rows")
    )
    write_parquet(fact, path)
    return read_rows.get["rows"], kept_rows.get["rows"]


def load_arrivals_star(
    spark: SparkSession,
    arrivals: DataFrame,
    readings: DataFrame,
    residence_codes: DataFrame,
    output_dir: str,
    audit: list[tuple[str, int, int]] | None = None,
) -> DataFrame:
    """Clean arrivals once, write the fact, then build and write the calendar (laid out by year,
    month and ISO week) and the country dimension from the stored fact. Returns the non-empty
    check of the three tables as read back; ``audit``, if given, receives
    ("clean_arrivals", rows read, rows kept)."""
    read_rows, kept_rows = write_fact(arrivals, table_location(output_dir, "immigration_fact"))
    if audit is not None:
        audit.append(("clean_arrivals", read_rows, kept_rows))
    stored = read_star_table(spark, output_dir, "immigration_fact")
    write_dimensions_from_fact(spark, stored, readings, residence_codes, output_dir)
    return _report(spark, output_dir, ["immigration_fact", "immigration_calendar", "country"])


def write_dimensions_from_fact(
    spark: SparkSession,
    fact: DataFrame,
    readings: DataFrame,
    residence_codes: DataFrame,
    output_dir: str,
) -> None:
    """(Re)build the calendar and country dimensions from a stored fact table."""
    write_parquet(
        model.build_calendar(fact),
        table_location(output_dir, "immigration_calendar"),
        partition_by=schemas.CALENDAR_PARTITIONS,
    )
    seen = fact.select(F.col("country_residence_code").alias("country_code"))
    country = model.build_country(seen, residence_codes, ops.clean_temperatures(readings))
    write_parquet(country, table_location(output_dir, "country"))


def load_demographics(spark: SparkSession, demographics: DataFrame, output_dir: str) -> DataFrame:
    """Clean, rename, key and write the demographics table; return its non-empty check."""
    dim = model.build_demographics(ops.clean_demographics(demographics))
    write_parquet(dim, table_location(output_dir, "demographics"))
    return _report(spark, output_dir, ["demographics"])


def load_airports(spark: SparkSession, airports: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate, rename and write the airport table; return its non-empty check."""
    dim = model.build_airport(ops.clean_airports(airports))
    write_parquet(dim, table_location(output_dir, "air_traffic"))
    return _report(spark, output_dir, ["air_traffic"])


def load_warehouse(
    spark: SparkSession, raw: Mapping[str, DataFrame], output_dir: str, strict: bool = False
) -> DataFrame:
    """The whole load from the five raw inputs (keyed by table name): the arrivals star, then
    demographics, then airports. Returns the five-row non-empty report of the written tables.

    With ``strict`` the load raises instead of reporting: on an empty table, or on a country code
    listed under two names (its arrivals would count twice in any per-country join).
    """
    load_arrivals_star(
        spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], output_dir
    )
    load_demographics(spark, raw["city_demographics"], output_dir)
    load_airports(spark, raw["airport_codes"], output_dir)
    report = _report(spark, output_dir, list(TABLE_FOLDERS))
    if strict:
        require_passed(report)
        require_unique(read_star_table(spark, output_dir, "country"), ["country_code"], "country")
    return report


def reload_month(
    spark: SparkSession,
    arrivals: DataFrame,
    readings: DataFrame,
    residence_codes: DataFrame,
    fact_path: str,
    dims_dir: str,
    month: int,
) -> DataFrame:
    """Replace one monthly batch of the versioned fact at ``fact_path`` in a single step, leaving every
    other month as it is, then rebuild the calendar and country dimensions in ``dims_dir`` from the whole
    stored fact (built from one month they would lose the other months' rows).

    ``arrivals`` are raw records holding the batch; only rows of ``month`` are written. They replace
    all that is stored for the month, under any year or none. Raises before anything is written if
    there are none. Returns the stored fact.
    """
    batch = model.build_fact(ops.clean_arrivals(arrivals)).where(F.col("i94mon") == month)
    if batch.isEmpty():
        raise ValueError(f"no arrivals for month {month}: the stored month is left as it is")
    number, parts = versions.current_parts(spark, fact_path)
    others = {name: folder for name, folder in parts.items() if name.split("/")[1] != str(month)}
    versions.switch(spark, fact_path, others | versions.write_parts(batch, fact_path, by_month()), number)
    stored = versions.read_table(spark, fact_path, schemas.IMMIGRATION_FACT)
    write_dimensions_from_fact(spark, stored, readings, residence_codes, dims_dir)
    return stored


def register_star_views(spark: SparkSession, output_dir: str) -> list[str]:
    """Expose the written star tables as temporary views named after them, for analysts who
    query the warehouse in Spark SQL. Returns the view names."""
    for table in TABLE_FOLDERS:
        read_star_table(spark, output_dir, table).createOrReplaceTempView(table)
    return list(TABLE_FOLDERS)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder with a header and return the export read back under the same
    schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


# ---------------------------------------------------------------------------------------------
# Jobs: read the raw tables of ``data_dir`` and write under a fresh folder of the shared root.


def warehouse_full_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the five raw inputs, clean them, write the star schema and report a non-empty check
    per table."""
    output_dir = output_dir or new_location(spark, "warehouse")
    return load_warehouse(spark, read_all_raw(spark, data_dir), output_dir)


def arrivals_star_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load arrivals with temperatures and codes into the fact, calendar and country tables."""
    output_dir = output_dir or new_location(spark, "arrivals-star")
    raw = read_all_raw(spark, data_dir)
    return load_arrivals_star(
        spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], output_dir
    )


def demographics_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the demographics table."""
    output_dir = output_dir or new_location(spark, "demographics")
    return load_demographics(spark, read_raw(spark, data_dir, "city_demographics"), output_dir)


def airports_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the airport table."""
    output_dir = output_dir or new_location(spark, "airports")
    return load_airports(spark, read_raw(spark, data_dir, "airport_codes"), output_dir)


def arrivals_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export cleaned arrival records as CSV with a header and return the export read back."""
    output_dir = output_dir or new_location(spark, "arrivals-csv")
    cleaned = ops.clean_arrivals(read_raw(spark, data_dir, "arrivals"))
    return export_csv(cleaned, output_dir)


def _written(
    spark: SparkSession, df: DataFrame, output_dir: str | None, table: str, **layout
) -> DataFrame:
    output_dir = output_dir or new_location(spark, table)
    write_parquet(df, table_location(output_dir, table), **layout)
    return read_star_table(spark, output_dir, table)


def fact_arrivals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the arrivals fact, write it as Parquet (replacing an earlier fact) and return it as
    stored."""
    return _written(spark, model.fact_table(spark, data_dir), output_dir, "immigration_fact")


def dim_calendar(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the arrival calendar, write it laid out by year, month and ISO week (the NULL date
    lands in the default partition) and return it as stored."""
    return _written(
        spark,
        model.calendar_table(spark, data_dir),
        output_dir,
        "immigration_calendar",
        partition_by=schemas.CALENDAR_PARTITIONS,
    )


def dim_country(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the country dimension (names matched exactly), write it and return it as stored."""
    return _written(spark, model.country_dimension(spark, data_dir), output_dir, "country")


def dim_demographics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the demographics dimension, write it and return it as stored."""
    return _written(spark, model.demographics_table(spark, data_dir), output_dir, "demographics")


def dim_airport(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the airport dimension, write it and return it as stored."""
    return _written(spark, model.airport_table(spark, data_dir), output_dir, "air_traffic")
