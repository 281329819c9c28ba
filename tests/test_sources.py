"""Readers and writers: CSV round trips, header validation, tolerant JSON parsing.

Every value below is invented for the tests, including the awkward text.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from portolan.sources import (
    parse_json_records,
    read_airports_json,
    read_csv,
    read_demographics_csv,
    read_temperatures_csv,
    write_csv,
)
from portolan.sources.schemas import AIRPORT_CODES, CITY_DEMOGRAPHICS, CITY_TEMPERATURES
from portolan.sources.text import demographics_header_name


def _tmp(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="portolan-src-"), name)


def test_csv_round_trip_keeps_nulls_blanks_and_text(spark):
    rows = [
        (dt.date(1850, 1, 1), -1.25, None, " Ålesund ", 'Say "hi", twice', "NA", ""),
        (dt.date(2014, 8, 2), 2.0, None, "two\nlines", "a\r\nb; \\", "\r", '"'),
        (dt.date(2014, 8, 1), 1e-12, 0.5, "Zürich", "", "12.3N", None),
        (None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CITY_TEMPERATURES)
    path = _tmp("temps")
    write_csv(df, path)
    back = read_temperatures_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_header_is_validated(spark):
    df = spark.createDataFrame([(1.0, "x")], "a double, b string")
    path = _tmp("wrong")
    write_csv(df, path)
    with pytest.raises(Exception):
        read_csv(spark, path, spark.createDataFrame([], "b double, a string").schema).collect()


def test_demographics_csv_uses_source_headers(spark):
    row = ("Brno", "Moravia", 35.5, 10, 11, 21, 1, 2, 2.5, "MO", "Asian", 5)
    df = spark.createDataFrame([row, tuple([None] * 12)], CITY_DEMOGRAPHICS)
    path = _tmp("dem")
    write_csv(df.toDF(*[demographics_header_name(c) for c in df.columns]), path, sep=";")
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as f:
        header = f.readline().strip()
    assert "Median Age" in header and "Foreign-born" in header and "State Code" in header
    back = read_demographics_csv(spark, path)
    assert back.columns == CITY_DEMOGRAPHICS.names
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([row, tuple([None] * 12)], key=repr)


def test_json_records_tolerate_name_case_and_quoted_numbers(spark):
    lines = [
        '{"ident": "A1", "elevation_ft": "11", "Continent": "NA", "name": "Ödön"}',
        '{"ident": "B2", "elevation_ft": 12.5, "continent": "EU", "iata_code": null}',
        '{"IDENT": "C3", "elevation_ft": "n/a"}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["ident"]: r for r in parse_json_records(df, AIRPORT_CODES).collect()}
    assert got["A1"]["elevation_ft"] == 11.0 and got["A1"]["continent"] == "NA" and got["A1"]["name"] == "Ödön"
    assert got["B2"]["elevation_ft"] == 12.5 and got["B2"]["iata_code"] is None
    assert got["C3"]["elevation_ft"] is None and got["C3"]["type"] is None


def test_json_array_files(spark):
    path = _tmp("airports")
    os.makedirs(path)
    with open(os.path.join(path, "part.json"), "w") as f:
        f.write('[\n  {"ident": "A1", "elevation_ft": 3},\n  {"ident": "B2", "Continent": "AS"}\n]\n')
    got = {r["ident"]: r for r in read_airports_json(spark, path, multi_line=True).collect()}
    assert got["A1"]["elevation_ft"] == 3.0 and got["B2"]["continent"] == "AS"


def test_read_raw_missing_table_raises(spark):
    from portolan.sources import read_raw

    with pytest.raises(AnalysisException):
        read_raw(spark, _tmp("nothing"), "arrivals").collect()
