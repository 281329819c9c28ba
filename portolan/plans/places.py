"""Destination states and airports: arrivals beside city demographics, and airport summaries.

Demographics hold one row per city and race, with city-level columns repeated on each race row.
Joining arrivals to them on the state code directly would multiply every arrival by cities and
races, so city figures are first reduced to one row per city, then to one row per state, and only
that is joined to the per-state arrival counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import cleaning as ops
from portolan.operators.stats import pearson
from portolan.plans.model import cleaned_arrivals
from portolan.sources.tables import read_raw


def _present(name: str):
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def cities(demographics: DataFrame) -> DataFrame:
    """One row per (State_Code, City, State) with the city's largest population, foreign-born,
    veteran count and median age across its race rows."""
    return demographics.groupBy("State_Code", "City", "State").agg(
        F.max("Total_Population").alias("population"),
        F.max("Foreign_born").alias("foreign_born"),
        F.max("Number_of_Veterans").alias("veterans"),
        F.max(_present("Median_Age")).alias("median_age"),
    )


def state_population(demographics: DataFrame) -> DataFrame:
    """Per state code: listed cities, total population, foreign-born and veterans of those cities,
    the foreign-born share and the population-weighted median age."""
    per_city = cities(demographics)
    aged = F.col("median_age").isNotNull()
    return per_city.groupBy(F.col("State_Code").alias("state_code")).agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum("veterans").cast("bigint").alias("veterans"),
        F.try_divide(F.sum("foreign_born"), F.sum("population")).alias("foreign_share"),
        F.try_divide(
            F.sum(F.when(aged, F.col("median_age") * F.col("population"))),
            F.sum(F.when(aged, F.col("population"))),
        ).alias("median_age"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs


def arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per destination state beside the population and foreign-born population of the
    state's listed cities (NULL when none is listed)."""
    arrivals = cleaned_arrivals(spark, data_dir, "i94addr").groupBy(F.col("i94addr").alias("state_code")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    dem = ops.drop_missing(read_raw(spark, data_dir, "city_demographics"), ops.DEMOGRAPHICS_REQUIRED)
    states = state_population(dem).select(
        F.col("state_code").alias("__state"), "population", "foreign_born"
    )
    joined = arrivals.join(states, F.col("state_code") == F.col("__state"), "left")
    return joined.select("state_code", "arrivals", "population", "foreign_born")


def state_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination states of arrivals that no demographics row lists, with their arrivals."""
    arrivals = (
        cleaned_arrivals(spark, data_dir, "i94addr")
        .where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94addr").alias("state_code"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    listed = (
        read_raw(spark, data_dir, "city_demographics")
        .select(F.col("State_Code").alias("__listed"))
        .distinct()
    )
    return arrivals.join(listed, F.col("state_code") == F.col("__listed"), "left_anti")


def state_demographics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state from cleaned city demographics."""
    dem = ops.clean_demographics(read_raw(spark, data_dir, "city_demographics"))
    return state_population(dem)


def state_demographics_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do arrivals go to populous, foreign-born or young states? Pearson correlation across states
    between their arrivals and each demographic measure."""
    arrivals = cleaned_arrivals(spark, data_dir, "i94addr").groupBy("i94addr").agg(F.count(F.lit(1)).cast("double").alias("arrivals"))
    states = state_demographics_summary(spark, data_dir).join(arrivals, F.col("state_code") == F.col("i94addr"))
    rows = []
    for measure in ("population", "foreign_share", "median_age"):
        x = F.col(measure).cast("double")
        correlation = pearson(x, F.when(x.isNotNull(), F.col("arrivals")))
        rows.append(F.struct(F.lit(measure).alias("measure"), F.count(x).alias("states"), correlation.alias("correlation")))
    return states.agg(F.array(*rows).alias("rows")).select(F.explode("rows").alias("row")).select("row.*")


def state_race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per race and state, with each race's share of the state's total."""
    dem = ops.clean_demographics(read_raw(spark, data_dir, "city_demographics"))
    per_race = dem.groupBy(F.col("State_Code").alias("state_code"), "Race").agg(
        F.sum("Count").cast("bigint").alias("people")
    )
    totals = per_race.groupBy(F.col("state_code").alias("__state")).agg(
        F.sum("people").alias("__total")
    )
    joined = per_race.join(totals, F.col("state_code") == F.col("__state"), "inner")
    return joined.select(
        "state_code", "Race", "people", F.try_divide(F.col("people"), F.col("__total")).alias("share")
    )


def airports_by_country_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports per country and type, how many have a GPS code, and their elevation range."""
    return read_raw(spark, data_dir, "airport_codes").groupBy("iso_country", "type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count("gps_code").alias("with_gps"),
        F.min("elevation_ft").alias("min_elevation"),
        F.max("elevation_ft").alias("max_elevation"),
    )
