"""Arrivals against the climate of the residence country, and temperature reports.

The arrivals side is always reduced first (one row per residence code, or per code and state) and
only then joined with per-code temperatures, which come from a per-country mean over the cleaned
readings. Both sides of every join are therefore bounded by the number of countries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.names import match_forms, name_form
from portolan.operators.nearest import nearest_places
from portolan.operators.stats import pearson
from portolan.operators.two_way import adjusted_means
from portolan.plans.model import cleaned_arrivals, cleaned_readings, country_means
from portolan.sources.sinks import stage_table
from portolan.sources.tables import read_raw

# Climate bands by mean temperature in degrees Celsius: cold below 10, temperate below 20, warm
# from 20; a code without a temperature is unknown.
CLIMATE_BANDS = ("cold", "temperate", "warm", "unknown")
DEFAULT_BOUNDS = (10.0, 20.0)


def code_temperatures(
    residence_codes: DataFrame, clean_readings: DataFrame, normalize: bool = False
) -> DataFrame:
    """Per listed residence code (as double ``__code``): ``temperature``, the mean of the distinct
    non-NULL mean temperatures of its names, each name matched to readings exactly (or, with
    ``normalize``, after trimming and upper-casing both sides); NULL if none."""
    means = country_means(clean_readings, normalize)
    name = F.upper(F.trim(residence_codes["Name"])) if normalize else residence_codes["Name"]
    named = residence_codes.join(means, name == means["__match"], "left")
    return named.groupBy(F.col("code").cast("double").alias("__code")).agg(
        F.expr("avg(DISTINCT average_temperature)").alias("temperature")
    )


def climate_band(temperature: Column, bounds: Sequence[float] = DEFAULT_BOUNDS) -> Column:
    cold, warm = bounds
    return (
        F.when(temperature.isNull(), "unknown")
        .when(temperature < cold, "cold")
        .when(temperature < warm, "temperate")
        .otherwise("warm")
    )


def _arrivals_per_code(cleaned: DataFrame, *extra: str) -> DataFrame:
    return cleaned.groupBy("i94res", *extra).agg(F.count(F.lit(1)).alias("arrivals"))


def _with_temperature(per_code: DataFrame, temps: DataFrame) -> DataFrame:
    return per_code.join(temps, per_code["i94res"] == temps["__code"], "left").drop("__code")


def climate_bands(
    cleaned: DataFrame,
    residence_codes: DataFrame,
    clean_readings: DataFrame,
    bounds: Sequence[float] = DEFAULT_BOUNDS,
    normalize: bool = False,
) -> DataFrame:
    """Exactly four rows (band, arrivals, countries): cleaned arrival rows per climate band of
    their residence code and the distinct non-NULL codes in the band. Arrivals sum to the cleaned
    row count; NULL, unlisted and unmatched codes are ``unknown``. ``normalize`` matches country
    names after trimming and upper-casing both sides."""
    temps = code_temperatures(residence_codes, clean_readings, normalize)
    banded = _with_temperature(_arrivals_per_code(cleaned), temps).withColumn(
        "band", climate_band(F.col("temperature"), bounds)
    )
    return _per_band(banded)


def _per_band(banded: DataFrame) -> DataFrame:
    """(band, arrivals, countries) for all four bands from per-code rows carrying ``band``."""
    # One wide row of per-band totals, unpivoted: every band appears, even with zero arrivals.
    per_band = []
    for band in CLIMATE_BANDS:
        hit = F.col("band") == band
        arrivals = F.coalesce(F.sum(F.when(hit, F.col("arrivals"))), F.lit(0)).cast("bigint")
        countries = F.count_if(hit & F.col("i94res").isNotNull()).cast("bigint")
        per_band.append(
            F.struct(
                F.lit(band).alias("band"), arrivals.alias("arrivals"), countries.alias("countries")
            )
        )
    wide = banded.agg(F.array(*per_band).alias("__b"))
    return wide.select(F.explode("__b").alias("__r")).select("__r.*")


def climate_bands_from_star(
    fact: DataFrame, country: DataFrame, bounds: Sequence[float] = DEFAULT_BOUNDS
) -> DataFrame:
    """The four climate bands from the written star tables: the same answer as
    :func:`climate_bands`, but the fact contributes one column (``country_residence_code``),
    which a Parquet scan reads alone, instead of the raw arrivals being cleaned again. A code's
    temperature is the mean of the distinct temperatures of its country rows, as in the raw path."""
    per_code = fact.groupBy(F.col("country_residence_code").alias("i94res")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    temps = country.groupBy(F.col("country_code").alias("__code")).agg(
        F.expr("avg(DISTINCT average_temperature)").alias("temperature")
    )
    banded = _with_temperature(per_code, temps).withColumn(
        "band", climate_band(F.col("temperature"), bounds)
    )
    return _per_band(banded)


def climate_correlation_table(
    cleaned: DataFrame,
    residence_codes: DataFrame,
    clean_readings: DataFrame,
    by_state: bool = False,
) -> DataFrame:
    """Pearson correlation, across residence codes with a temperature and at least one arrival,
    between the code's temperature and its arrivals: one row overall, or per destination state."""
    temps = code_temperatures(residence_codes, clean_readings)
    keys = ["i94addr"] if by_state else []
    per_code = _with_temperature(_arrivals_per_code(cleaned, *keys), temps)
    # Codes without a temperature count nowhere, but their states still get a row.
    known = F.col("i94res").isNotNull() & F.col("temperature").isNotNull()
    stats = [
        F.count_if(known).alias("countries"),
        pearson(F.when(known, F.col("temperature")), F.when(known, F.col("arrivals").cast("double"))).alias("correlation"),
    ]
    if not by_state:
        return per_code.agg(*stats)
    return per_code.where(F.col("i94addr").isNotNull()).groupBy(F.col("i94addr").alias("state_code")).agg(*stats)


# A pair of decimal numbers, such as "-73.5, 40.25", and a number with a direction, such as "57.05N".
NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
LONGITUDE_LATITUDE = rf"^\s*({NUMBER})\s*,\s*({NUMBER})\s*$"


def _degrees(value: Column, most: int) -> Column:
    """Degrees written as text, or NULL if they are none or beyond ``most``."""
    number = value.try_cast("double")
    return F.when(F.abs(number) <= most, number)


def _directed(text: str, positive: str, negative: str, most: int) -> Column:
    """Degrees with a direction: ``10.33W`` is -10.33."""
    pattern = rf"^\s*({NUMBER})\s*([{positive}{negative}])\s*$"
    sign = F.when(F.regexp_extract(text, pattern, 2) == negative, -1.0).otherwise(1.0)
    return _degrees(F.regexp_extract(text, pattern, 1), most) * sign


def climate_at_airports(airports: DataFrame, clean_readings: DataFrame) -> DataFrame:
    """Each airport with the nearest city that has readings, however far: its name and country, the
    great-circle distance and the mean of its readings. They are NULL for an airport whose coordinates
    can't be read. Cities with unreadable positions are left out."""
    place = ["City", "Country", "Latitude", "Longitude"]
    cities = clean_readings.groupBy(*place).agg(F.avg("AverageTemperature").alias("average_temperature")).select(
        F.col("City").alias("city"), F.col("Country").alias("country"), F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"),
        _directed("Latitude", "N", "S", 90).alias("latitude"), _directed("Longitude", "E", "W", 180).alias("longitude"), "average_temperature",
    )
    lon, lat = (_degrees(F.regexp_extract("coordinates", LONGITUDE_LATITUDE, i), most) for i, most in ((1, 180), (2, 90)))
    known = lon.isNotNull() & lat.isNotNull()
    located = airports.select("ident", F.when(known, lat).alias("latitude"), F.when(known, lon).alias("longitude"))
    nearest = nearest_places(located, cities, ["city", "country", "lat", "lon"])
    return located.join(nearest, ["latitude", "longitude"], "left").select("ident", "city", "country", "distance_km", "average_temperature")


# ---------------------------------------------------------------------------------------------
# Jobs


def airport_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate at each airport: its nearest city with temperature readings, how far away that is, and the
    city's mean temperature."""
    return climate_at_airports(read_raw(spark, data_dir, "airport_codes"), cleaned_readings(spark, data_dir))


def country_temperature_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per country that doesn't shift because warm or cold cities joined the readings
    late, beside the plain mean. NULL where the cities share too few months to compare them."""
    means = adjusted_means(cleaned_readings(spark, data_dir), "Country", "City", "dt", "AverageTemperature")
    return means.select(
        "Country", F.col("series").alias("cities"), "months", F.col("plain").alias("average_temperature"), F.col("adjusted").alias("adjusted_temperature")
    )


def arrivals_by_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do more travellers come from cold, temperate or warm countries?"""
    return climate_bands(
        cleaned_arrivals(spark, data_dir, "i94res"),
        read_raw(spark, data_dir, "residence_codes"),
        cleaned_readings(spark, data_dir),
    )


def arrivals_by_climate_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate bands with country names matched after trimming and upper-casing, so names
    spelled differently in the code list and in the readings still meet."""
    return climate_bands(
        cleaned_arrivals(spark, data_dir, "i94res"),
        read_raw(spark, data_dir, "residence_codes"),
        cleaned_readings(spark, data_dir),
        normalize=True,
    )


def climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across residence countries between mean temperature and arrivals."""
    return climate_correlation_table(
        cleaned_arrivals(spark, data_dir, "i94res"),
        read_raw(spark, data_dir, "residence_codes"),
        cleaned_readings(spark, data_dir),
    )


def climate_correlation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlation per destination state."""
    return climate_correlation_table(
        cleaned_arrivals(spark, data_dir, "i94res", "i94addr"),
        read_raw(spark, data_dir, "residence_codes"),
        cleaned_readings(spark, data_dir),
        by_state=True,
    )


def residence_codes_with_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed code with its name and the mean temperature of the country of that exact name."""
    codes = read_raw(spark, data_dir, "residence_codes")
    means = country_means(cleaned_readings(spark, data_dir))
    joined = codes.join(means, codes["Name"] == means["__match"], "left")
    return joined.select("code", "Name", "average_temperature")


def country_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all kept readings per country as written, and how many readings it rests on."""
    return cleaned_readings(spark, data_dir).groupBy("Country").agg(
        F.avg("AverageTemperature").alias("average_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


def country_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperature per country, with the number of cities behind each month."""
    return cleaned_readings(spark, data_dir).groupBy("Country", "dt").agg(
        F.count_distinct("City").alias("cities"),
        F.avg("AverageTemperature").alias("average_temperature"),
    )


def matched_country_temperatures(residence_codes: DataFrame, clean_readings: DataFrame) -> DataFrame:
    """Per distinct code and name of ``residence_codes``: the country of the readings that it matches
    despite accents, case and small misspellings, the edit distance and that country's mean temperature; all
    three NULL without a match. Two spellings of a name never share a country."""
    codes = residence_codes.select("code", "Name").distinct().withColumn("__form", name_form("Name"))
    means = clean_readings.groupBy(name_form("Country").alias("form")).agg(F.avg("AverageTemperature").alias("average_temperature"))
    means = stage_table(means, "country-means")
    matches = match_forms(codes.select(F.col("__form").alias("form")), means).join(means, F.col("right") == F.col("form"))
    matches = matches.select(F.col("left").alias("__form"), F.col("right").alias("matched"), "distance", "average_temperature")
    return codes.join(matches, "__form", "left").drop("__form")


def city_temperature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: first and last month, months present, months without a usable reading, and
    months read more than once."""
    raw = read_raw(spark, data_dir, "city_temperatures")
    t = F.col("AverageTemperature")
    per_month = raw.groupBy("City", "Country", "dt").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.max((t.isNotNull() & ~F.isnan(t)).cast("int")).alias("__valid"),
    )
    return per_month.groupBy("City", "Country").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("__valid") == 0).alias("missing"),
        F.count_if(F.col("__rows") > 1).alias("repeated"),
    )


# Arrivals per climate band and visa category, written as Spark SQL over the cleaned arrivals and
# the per-code temperatures, which are bound to the query as DataFrame parameters (no session-wide
# view names, so concurrent jobs cannot collide).
CLIMATE_BAND_BY_VISA_CATEGORY = """
SELECT CASE WHEN t.temperature IS NULL THEN 'unknown'
            WHEN t.temperature < 10 THEN 'cold'
            WHEN t.temperature < 20 THEN 'temperate'
            ELSE 'warm' END AS band,
       a.i94visa,
       CAST(sum(a.arrivals) AS BIGINT) AS arrivals
FROM (SELECT i94res, i94visa, count(*) AS arrivals FROM {arrivals} GROUP BY i94res, i94visa) a
LEFT JOIN {temperatures} t ON a.i94res = t.__code
GROUP BY 1, 2
"""


def climate_band_by_visa_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do business, pleasure and student travellers come from different climates? Arrivals per
    climate band of the residence country and visa category."""
    temps = code_temperatures(
        read_raw(spark, data_dir, "residence_codes"), cleaned_readings(spark, data_dir)
    )
    return spark.sql(
        CLIMATE_BAND_BY_VISA_CATEGORY, arrivals=cleaned_arrivals(spark, data_dir, "i94res", "i94visa"), temperatures=temps
    )
