"""Delimited-text and JSON sources, and the CSV sink.

CSV inputs are read under a declared schema with ``enforceSchema=False``: Spark then checks each
file's header line against the schema's names and fails on a mismatch, instead of binding columns
by position. JSON airport records are parsed per line into a string map, so field-name case and
quoted numbers no longer matter and no inference pass is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from portolan.sources.schemas import AIRPORT_CODES, ARRIVALS, CITY_DEMOGRAPHICS, CITY_TEMPERATURES, RESIDENCE_CODES
from portolan.sources.shared_csv import read_shared_csv


# What the CSV parser puts in place of an empty field: a noncharacter, which no text holds.
NO_VALUE = "\uffff"
# Rows per written CSV file, since each file is read back by one task.
ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    validate_header: bool = True,
) -> DataFrame:
    """Read delimited text with a header line under ``schema``.

    Empty fields become NULL, quoted empty text and the text ``NA`` stay text, and quoted values may
    hold line breaks. Because of those a file is read by one task; :func:`read_shared_csv` deals a large
    file out over many. ``validate_header`` makes every file's header name the schema's columns, in order.
    Quotes inside quoted values are doubled, as in RFC 4180.
    """
    return (
        spark.read.schema(schema)
        .options(**csv_options(sep))
        .option("header", True)
        .option("enforceSchema", not validate_header)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )


def csv_options(sep: str) -> dict[str, str]:
    """How fields are quoted, and what an empty one means."""
    return {"sep": sep, "quote": '"', "escape": '"', "nullValue": NO_VALUE, "emptyValue": ""}


def write_csv(df: DataFrame, path: str, sep: str = ",", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace ``path`` with a CSV folder, one header line per file.

    Leading and trailing blanks are kept (Spark trims them on write by default). NULL is written
    as an empty field and empty text as ``""``, which :func:`read_csv` tells apart.
    Quotes inside values are doubled, as in RFC 4180. With 0 ``rows_per_file``, each task writes one file.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """City temperature readings from comma-separated text with a header."""
    return read_csv(spark, path, CITY_TEMPERATURES, sep=",")


def read_arrivals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Arrival records from comma-separated text with a header, each file shared by many tasks."""
    return read_shared_csv(spark, path, ARRIVALS)


def read_residence_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Residence codes and their names from comma-separated text with a header."""
    return read_csv(spark, path, RESIDENCE_CODES)


def demographics_header_name(column: str) -> str:
    """Header of a demographics column in the source files: blanks where the table has ``_``,
    and a hyphen in ``Foreign-born``."""
    return "Foreign-born" if column == "Foreign_born" else column.replace("_", " ")


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from semicolon-separated text whose headers hold blanks and a hyphen,
    returned under the table's own column names."""
    source = StructType(
        [
            StructField(demographics_header_name(f.name), f.dataType, True)
            for f in CITY_DEMOGRAPHICS.fields
        ]
    )
    df = read_csv(spark, path, source, sep=";")
    return df.toDF(*CITY_DEMOGRAPHICS.names)


def read_source_files(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The five raw tables from their source files, given the path of each by table name."""
    readers = {
        "arrivals": read_arrivals_csv,
        "city_temperatures": read_temperatures_csv,
        "city_demographics": read_demographics_csv,
        "airport_codes": read_airports_json,
        "residence_codes": read_residence_codes_csv,
    }
    return {name: read(spark, paths[name]) for name, read in readers.items()}


_JSON_MAP = MapType(StringType(), StringType())


def _field(record: Column, name: str) -> Column:
    """Value of field ``name`` in a parsed record, matching the key case-insensitively."""
    matches = F.map_values(F.map_filter(record, lambda k, _v: F.lower(k) == name))
    return F.try_element_at(matches, F.lit(1))


def parse_json_records(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Turn JSON object text in ``column`` into rows of ``schema``.

    Each object is parsed into a string map, so a field is found whatever the case of its name,
    a number written as text (``"11"``) casts like a bare number, and an absent field is NULL.
    """
    record = F.from_json(F.col(column), _JSON_MAP)
    parsed = lines.select(record.alias("__rec"))
    cols = []
    for f in schema.fields:
        raw = _field(F.col("__rec"), f.name.lower())
        value = raw if isinstance(f.dataType, StringType) else raw.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return parsed.select(*cols)


def read_airports_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Airport list from JSON: one object per line by default, or, with ``multi_line``, files
    each holding one JSON array of objects (one task per file)."""
    if not multi_line:
        return parse_json_records(spark.read.text(path), AIRPORT_CODES)
    whole = spark.read.text(path, wholetext=True)
    objects = whole.select(
        F.explode(F.from_json("value", "array<string>")).alias("value")
    )
    return parse_json_records(objects, AIRPORT_CODES)
