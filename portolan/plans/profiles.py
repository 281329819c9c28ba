"""Profiling and quality jobs over the raw inputs and the star tables built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import cleaning as ops
from portolan.operators import profiling, quality, running_profile
from portolan.operators.key_search import minimal_keys
from portolan.functions.dates import calendar_parts, sas_date
from portolan.plans import model
from portolan.sources.locations import new_location
from portolan.sources.schemas import DEMOGRAPHICS_RENAMES
from portolan.sources.sinks import stage_table
from portolan.sources.tables import read_all_raw, read_raw

# The double columns of the raw arrivals, in table order.
ARRIVAL_NUMERIC = (
    "cicid",
    "i94yr",
    "i94mon",
    "i94cit",
    "i94res",
    "arrdate",
    "i94mode",
    "depdate",
    "i94bir",
    "i94visa",
    "count",
    "biryear",
    "admnum",
)


def _dimensions_without_ids(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four dimensions built (not written) from the raw inputs, without the generated ids, which take a
    sort and a staged table each."""
    dates = model.cleaned_arrivals(spark, data_dir, "arrdate").select(sas_date("arrdate").alias("arrdate")).distinct()
    cities = ops.clean_demographics(read_raw(spark, data_dir, "city_demographics"))
    return {
        "immigration_calendar": dates.withColumns(calendar_parts("arrdate")),
        "country": model.country_dimension(spark, data_dir),
        "demographics": model.rename_columns(cities, DEMOGRAPHICS_RENAMES),
        "air_traffic": model.airport_table(spark, data_dir),
    }


def profile_numeric_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric arrivals column."""
    return profiling.profile_numeric(read_raw(spark, data_dir, "arrivals"), ARRIVAL_NUMERIC)


def profile_numeric_arrivals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and extremes with sketch-based quartiles, for very large inputs."""
    return profiling.profile_numeric_approx(read_raw(spark, data_dir, "arrivals"), ARRIVAL_NUMERIC)


def profile_categorical_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport column: values, distinct values, most frequent value and its frequency."""
    return profiling.profile_categorical(read_raw(spark, data_dir, "airport_codes"))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every raw table."""
    return profiling.profile_nulls(read_all_raw(spark, data_dir))


def missingness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per arrivals column within each monthly batch."""
    return profiling.missingness_by_bucket(read_raw(spark, data_dir, "arrivals"), "i94mon", "i94mon")


def columns_missing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which two or three arrivals columns are missing together, for every pair and triple."""
    found = profiling.missing_together(read_raw(spark, data_dir, "arrivals"))
    return found.select(*[F.get("columns", F.lit(i)).alias(f"column_{i + 1}") for i in range(3)], "missing_together", "share")


def arrivals_profile_to_date(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile of the numeric arrivals columns after each monthly batch, over it and all before it. Records
    without a month come first. Each batch reads its own records and the profile stored before."""
    table = output_dir or new_location(spark, "arrivals-profile")
    arrivals = read_raw(spark, data_dir, "arrivals")
    month = F.when(~F.isnan("i94mon"), F.col("i94mon"))
    months = [r[0] for r in arrivals.select(month.alias("month")).distinct().orderBy(F.col("month").asc_nulls_first()).collect()]
    for m in months:
        batch = arrivals.where(F.col("i94mon") == m if m is not None else F.col("i94mon").isNull() | F.isnan("i94mon"))
        running_profile.add_batch(batch, table, str(m), ARRIVAL_NUMERIC)
    if not months:  # no batch, no profile
        return arrivals.selectExpr("i94mon", "'' AS column", "1L AS n", *[f"i94mon AS {c}" for c in ("min", "p25", "p50", "p75", "max")])
    profiles = running_profile.read_profiles(spark, table)
    return profiles.select(F.expr("try_cast(batch AS double)").alias("i94mon"), *profiles.columns[1:])


def dimension_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of a dimension, without its generated id."""
    tables = _dimensions_without_ids(spark, data_dir)
    rows = [(name, ", ".join(key), len(key)) for name, table in tables.items() for key in minimal_keys(stage_table(table, "keys"))]
    return spark.createDataFrame(rows, "table_name string, key_columns string, size int")


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals columns at least 80% missing: the ones arrivals cleaning drops."""
    return profiling.sparse_columns(read_raw(spark, data_dir, "arrivals"), 0.8)


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw input table."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in read_all_raw(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, rows)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, after and removed by each cleaning step of the load."""
    raw = read_all_raw(spark, data_dir)
    arrivals, temps = raw["arrivals"], raw["city_temperatures"]
    dem, airports = raw["city_demographics"], raw["airport_codes"]
    return quality.cleaning_audit(
        [
            ("clean_arrivals", arrivals, ops.clean_arrivals(arrivals)),
            ("clean_temperatures", temps, ops.clean_temperatures(temps)),
            ("clean_demographics", dem, ops.clean_demographics(dem)),
            ("clean_airports", airports, ops.clean_airports(airports)),
            ("clean_airports_wide_key", airports, ops.clean_airports(airports, ops.AIRPORT_WIDE_KEY)),
        ]
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty check of each star table built from the inputs."""
    return quality.check_non_empty({"immigration_fact": model.fact_table(spark, data_dir)} | _dimensions_without_ids(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL keys, repeated keys and unmatched fact rows between the fact and four dimensions.

    The fact is scanned once: a grouping-sets aggregate gives the rows per value of each link,
    and the keys of the calendar, country and visa-type dimensions are those distinct values, as
    their builders would find them in the fact. No ids are built.
    """
    fact = model.fact_table(spark, data_dir)
    link_cols = ["arrdate", "country_residence_code", "visatype", "state_code"]
    counts = stage_table(quality.fact_link_counts(fact, link_cols), "link-counts")

    def values(link: str) -> DataFrame:
        return quality.link_values(counts, link_cols, link)

    seen = values("country_residence_code").withColumnRenamed("__link", "country_code")
    country = model.build_country(
        seen, read_raw(spark, data_dir, "residence_codes"), model.cleaned_readings(spark, data_dir)
    )
    cities = ops.clean_demographics(read_raw(spark, data_dir, "city_demographics"))
    return quality.check_keys(
        fact,
        [
            ("calendar", values("arrdate"), "__link", "arrdate"),
            ("country", country, "country_code", "country_residence_code"),
            ("visa_type", values("visatype"), "__link", "visatype"),
            ("demographics", model.rename_columns(cities, DEMOGRAPHICS_RENAMES), "state_code", "state_code"),
        ],
        link_counts=counts,
    )
