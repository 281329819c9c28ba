"""Declared schemas of the raw inputs and of the star-schema tables.

Inputs are read under these schemas rather than inferred: inference costs an extra pass over every
file and silently changes types when a file changes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    types = {
        "double": DoubleType(),
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "date": DateType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("`"), types[kind], True))
    return StructType(fields)


# One admission record each, from the monthly arrival files; the files hold only doubles and text.
ARRIVALS = _schema(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string,"
    " arrdate double, i94mode double, i94addr string, depdate double, i94bir double,"
    " i94visa double, count double, dtadfile string, visapost string, occup string,"
    " entdepa string, entdepd string, entdepu string, matflag string, biryear double,"
    " dtaddto string, gender string, insnum string, airline string, admnum double,"
    " fltno string, visatype string"
)

# Monthly mean land temperature per city.
CITY_TEMPERATURES = _schema(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string,"
    " Country string, Latitude string, Longitude string"
)

# One row per city and race; city-level columns repeat on each race row.
CITY_DEMOGRAPHICS = _schema(
    "City string, State string, Median_Age double, Male_Population int, Female_Population int,"
    " Total_Population int, Number_of_Veterans int, Foreign_born int,"
    " Average_Household_Size double, State_Code string, Race string, Count int"
)

# One airport, heliport or landing site each.
AIRPORT_CODES = _schema(
    "ident string, type string, name string, elevation_ft double, continent string,"
    " iso_country string, iso_region string, municipality string, gps_code string,"
    " iata_code string, local_code string, coordinates string"
)

# Lookup of the numeric country codes used by i94cit and i94res.
RESIDENCE_CODES = _schema("code int, Name string")

RAW_TABLES = {
    "arrivals": ARRIVALS,
    "city_temperatures": CITY_TEMPERATURES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
    "residence_codes": RESIDENCE_CODES,
}

# The columns arrivals cleaning drops: almost always empty in the source files.
ARRIVAL_SPARSE_COLUMNS = ("occup", "entdepu", "insnum")

CLEAN_ARRIVALS = StructType([f for f in ARRIVALS.fields if f.name not in ARRIVAL_SPARSE_COLUMNS])

# Star-schema column renames.
FACT_RENAMES = {"cicid": "immigrant_id", "i94res": "country_residence_code", "i94addr": "state_code"}
DEMOGRAPHICS_RENAMES = {
    "Median_Age": "median_age",
    "Male_Population": "male_population",
    "Female_Population": "female_population",
    "Total_Population": "total_population",
    "Number_of_Veterans": "num_of_veterans",
    "Foreign_born": "foreign_born",
    "Average_Household_Size": "avg_household_size",
    "State_Code": "state_code",
}
AIRPORT_RENAMES = {"ident": "id", "iso_country": "country", "iso_region": "region"}


def _renamed(schema: StructType, renames: dict[str, str], **retype) -> StructType:
    out = []
    for f in schema.fields:
        name = renames.get(f.name, f.name)
        out.append(StructField(name, retype.get(name, f.dataType), True))
    return StructType(out)


IMMIGRATION_FACT = _renamed(CLEAN_ARRIVALS, FACT_RENAMES, arrdate=DateType())
IMMIGRATION_CALENDAR = _schema(
    "arrdate date, arrival_day int, arrival_week int, arrival_month int, arrival_year int,"
    " arrival_weekday int, id bigint"
)
COUNTRY = _schema("country_code double, country_name string, average_temperature double")
DEMOGRAPHICS = StructType(
    _renamed(CITY_DEMOGRAPHICS, DEMOGRAPHICS_RENAMES).fields + [StructField("id", LongType(), True)]
)
AIR_TRAFFIC = StructType(
    [f for f in _renamed(AIRPORT_CODES, AIRPORT_RENAMES).fields if f.name != "iata_code"]
)
DAILY_PORT_COUNTS = _schema("arrdate date, i94port string, arrivals bigint")
VISA_TYPE = _schema("visatype string, id bigint, arrivals bigint")

STAR_TABLES = {
    "immigration_fact": IMMIGRATION_FACT,
    "immigration_calendar": IMMIGRATION_CALENDAR,
    "country": COUNTRY,
    "demographics": DEMOGRAPHICS,
    "air_traffic": AIR_TRAFFIC,
}

# The calendar is laid out by these columns on disk.
CALENDAR_PARTITIONS = ("arrival_year", "arrival_month", "arrival_week")
# The fact, when kept by monthly batch, is laid out by these columns.
FACT_PARTITIONS = ("i94yr", "i94mon")

CHECK_REPORT = _schema("table_name string, row_count bigint, passed boolean")
