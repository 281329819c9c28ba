"""Cleaning, deduplication, statistics, profiles and quality reports on rows built here.

All rows below are invented for the tests; they include NULLs, NaN, repeats and hot keys.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from portolan.operators import (
    check_keys,
    check_non_empty,
    clean_airports,
    clean_arrivals,
    clean_demographics,
    clean_temperatures,
    exact_quantiles,
    keep_first,
    pearson,
    profile_categorical,
    profile_numeric,
    sparse_columns,
)
from helpers import data_dir
from portolan.operators.cleaning import clean_arrival_columns
from portolan.sources.schemas import AIRPORT_CODES, ARRIVALS, CITY_DEMOGRAPHICS, CITY_TEMPERATURES
from portolan.sources.tables import read_raw

NAN = float("nan")


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_clean_arrivals_drops_sparse_columns_then_empty_rows(spark):
    rows = [
        _row(ARRIVALS, cicid=1.0, i94port="QNX"),
        _row(ARRIVALS, cicid=1.0, i94port="QNX"),  # identical repeat stays
        _row(ARRIVALS, occup="STU"),  # only a dropped column: removed
        _row(ARRIVALS),  # entirely empty: removed
        _row(ARRIVALS, depdate=NAN),  # NaN is a value: kept
    ]
    raw = spark.createDataFrame(rows, ARRIVALS)
    cleaned = clean_arrivals(raw)
    assert cleaned.columns == [c for c in ARRIVALS.names if c not in ("occup", "entdepu", "insnum")]
    assert cleaned.count() == 3
    assert clean_arrivals(cleaned.withColumns({c: F.lit(None).cast("string") for c in ("occup", "entdepu", "insnum")})).count() == 3


def test_keep_first_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else rnd.choice([None, "x", "y", "z", "w"])
        rows.append((key, rnd.choice([None, 1.0, 2.0, NAN]), rnd.choice([None, "a", "b"]), i))
    df = spark.createDataFrame(rows, "k string, a double, b string, i int")
    got = {r["k"]: tuple(r) for r in keep_first(df, ["k"], count_col="n").collect()}

    def sort_key(r):
        a, b, i = r[1], r[2], r[3]
        a_key = (1, 0.0) if a is None else (0, math.inf if math.isnan(a) else a)
        return (a_key, (b is None, b or ""), i)

    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    assert set(got) == set(groups)
    for k, members in groups.items():
        best = min(members, key=sort_key)
        g = got[k]
        assert g[4] == len(members)
        assert (g[2], g[3]) == (best[2], best[3])
        assert (g[1] is None and best[1] is None) or (
            g[1] is not None and best[1] is not None and (g[1] == best[1] or (math.isnan(g[1]) and math.isnan(best[1])))
        )


def test_clean_temperatures_keeps_lowest_reading_and_is_idempotent(spark):
    import datetime as dt

    d = dt.date(2000, 1, 1)
    rows = [
        (d, 5.0, 0.3, "Aarhus", "Denmark", "57.05N", "10.33E"),
        (d, 4.0, 0.9, "Aarhus", "Denmark", "57.05N", "10.33E"),
        (d, 4.0, None, "Aarhus", "Denmark", "57.05N", "10.33E"),
        (d, None, None, "Aarhus", "Denmark", "57.05N", "10.33E"),
        (d, NAN, 0.1, "Aarhus", " denmark", "57.05N", "10.33E"),
    ]
    df = spark.createDataFrame(rows, CITY_TEMPERATURES)
    once = clean_temperatures(df)
    got = once.collect()
    assert len(got) == 1 and got[0]["AverageTemperature"] == 4.0 and got[0]["AverageTemperatureUncertainty"] == 0.9
    assert sorted(map(tuple, clean_temperatures(once).collect())) == sorted(map(tuple, got))


def test_clean_demographics_drops_incomplete_rows_and_repeats(spark):
    base = dict(City="Ostrava", State="Moravia", Male_Population=10, Female_Population=11,
                Total_Population=21, Number_of_Veterans=1, Foreign_born=2, Average_Household_Size=2.5,
                State_Code="MO", Race="Asian", Count=5)
    rows = [
        _row(CITY_DEMOGRAPHICS, **{**base, "Median_Age": 40.0}),
        _row(CITY_DEMOGRAPHICS, **{**base, "Median_Age": 30.0, "Count": 7}),
        _row(CITY_DEMOGRAPHICS, **{**base, "Median_Age": None, "Race": "White"}),
        _row(CITY_DEMOGRAPHICS, **{**base, "Foreign_born": None, "Race": "Black"}),
        _row(CITY_DEMOGRAPHICS, **{**base, "Average_Household_Size": NAN, "Race": "Other"}),
    ]
    got = clean_demographics(spark.createDataFrame(rows, CITY_DEMOGRAPHICS)).collect()
    by_race = {r["Race"]: r for r in got}
    assert set(by_race) == {"Asian", "White"}
    assert by_race["Asian"]["Median_Age"] == 30.0 and by_race["Asian"]["Count"] == 7


def test_clean_airports_collapses_codeless_airports(spark):
    rows = [
        _row(AIRPORT_CODES, ident="B2", name="Two", iata_code="TWO"),
        _row(AIRPORT_CODES, ident="A1", name="One"),
        _row(AIRPORT_CODES, ident="C3", gps_code="KC", local_code="C"),
        _row(AIRPORT_CODES, ident="D4", gps_code="KC", local_code="C"),
        _row(AIRPORT_CODES, ident="E5", gps_code="KC"),
    ]
    df = spark.createDataFrame(rows, AIRPORT_CODES)
    got = sorted(r["ident"] for r in clean_airports(df).collect())
    assert got == ["A1", "C3", "E5"]
    assert "iata_code" not in clean_airports(df).columns
    wide = sorted(r["ident"] for r in clean_airports(df, ["gps_code", "local_code", "name", "iso_country"]).collect())
    assert wide == ["A1", "B2", "C3", "E5"]


def test_exact_quantiles_match_numpy_with_hot_groups_ties_and_nan(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(5000):
        g = "hot" if i % 3 == 0 else rnd.choice([None, "a", "b", "solo"])
        v = rnd.choice([1.0, 1.0, 1.0, 2.0]) if g == "a" else rnd.gauss(0, 10)
        if rnd.random() < 0.02:
            v = NAN
        if rnd.random() < 0.02:
            v = None
        rows.append((g, v))
    rows.append(("single", 42.0))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    pdf["gk"] = pdf["g"].fillna("<null>")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, num_partitions=6).collect()}
    for gk, part in pdf.groupby("gk"):
        key = None if gk == "<null>" else gk
        for name, p in probs.items():
            want = float(np.percentile(part["v"].to_numpy(), p * 100, method="linear"))
            assert math.isclose(got[key][name], want, rel_tol=1e-9, abs_tol=1e-9), (gk, name)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (NAN,)], "v double")
    got = exact_quantiles(df, [], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (got["q1"], got["q2"], got["q3"]) == (1.75, 2.5, 4.75)


def test_exact_quantiles_of_many_small_groups_and_infinities(spark):
    rows = [(i % 300, float(i)) for i in range(900)] + [(1000, 1.0), (1000, math.inf), (1000, math.inf)]
    got = {r["g"]: (r["m"], r["u"]) for r in exact_quantiles(spark.createDataFrame(rows, "g int, v double"), ["g"], "v", {"m": 0.5, "u": 0.75}).collect()}
    assert got.pop(1000) == (math.inf, math.inf)
    assert got == {g: (g + 300.0, g + 450.0) for g in range(300)}


def test_pruned_arrivals_equal_cleaned_ones(spark):
    raw = read_raw(spark, data_dir("odd"), "arrivals")
    pruned = clean_arrival_columns(raw, ["i94port", "arrdate"])
    want = clean_arrivals(raw).select("i94port", "arrdate")
    assert pruned.exceptAll(want).isEmpty() and want.exceptAll(pruned).isEmpty()
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    first_scan = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert all(c in first_scan for c in ("cicid", "i94port", "arrdate")) and "visatype" not in first_scan


def test_minus_zero_is_no_value_of_its_own(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "v double")
    row = profile_categorical(df).first()
    assert (row["distinct"], row["top"], row["freq"]) == (2, "0.0", 2)


def test_pearson_is_null_for_constant_or_single_rows(spark):
    df = spark.createDataFrame(
        [("c", 1.0, 5.0), ("c", 2.0, 5.0), ("one", 1.0, 1.0), ("ok", 1.0, 2.0), ("ok", 2.0, 4.1), ("ok", 3.0, 5.9)],
        "g string, x double, y double",
    )
    got = {r["g"]: r["r"] for r in df.groupBy("g").agg(pearson("x", "y").alias("r")).collect()}
    assert got["c"] is None and got["one"] is None
    assert math.isclose(got["ok"], float(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]), rel_tol=1e-12)


def test_profile_numeric_example(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, NAN), (10.0, None)], "x double, empty double")
    got = {r["column"]: r for r in profile_numeric(df).collect()}
    x = got["x"]
    assert (x["n"], x["mean"], x["min"], x["max"]) == (4, 4.0, 1.0, 10.0)
    assert math.isclose(x["stddev"], 4.082483, rel_tol=1e-6)
    assert (x["p25"], x["p50"], x["p75"]) == (1.75, 2.5, 4.75)
    e = got["empty"]
    assert e["n"] == 0 and e["mean"] is None and e["p50"] is None


def test_profile_categorical_example(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("b", NAN), ("a", None), (None, 0.0)], "s string, x double")
    df = df.withColumn("empty", F.lit(None).cast("string"))
    got = {r["column"]: tuple(r) for r in profile_categorical(df).collect()}
    assert got["s"] == ("s", 4, 2, "a", 2)
    assert got["x"] == ("x", 3, 2, "1.0", 2)
    assert got["empty"] == ("empty", 0, 0, None, None)


def test_sparse_columns_threshold(spark):
    rows = [(None, 1.0)] * 8 + [("x", NAN)] * 2
    got = {r["column"]: r["missing_share"] for r in sparse_columns(spark.createDataFrame(rows, "s string, d double")).collect()}
    assert got == {"s": 0.8}


def test_check_non_empty_reports_empty_table_as_failed(spark):
    full = spark.createDataFrame([(1,)], "a int")
    empty = spark.createDataFrame([], "a int")
    got = {r["table_name"]: (r["row_count"], r["passed"]) for r in check_non_empty({"f": full, "e": empty}).collect()}
    assert got == {"f": (1, True), "e": (0, False)}


def test_check_keys_counts(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("z",), (None,)], "link string")
    dim = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    got = check_keys(fact, [("d", dim, "key", "link")]).first()
    assert tuple(got) == ("d", 1, 1, 1, 1)


def test_drop_sparse_columns_keeps_requested(spark):
    from portolan.operators import drop_sparse_columns

    df = spark.createDataFrame([(None, 1.0, None)] * 9 + [("x", 2.0, "y")], "a string, b double, c string")
    assert drop_sparse_columns(df).columns == ["b"]
    assert drop_sparse_columns(df, keep=["c"]).columns == ["b", "c"]


def test_require_unique(spark):
    from portolan.operators import require_unique

    require_unique(spark.createDataFrame([(1, "a"), (2, "a"), (None, "b")], "k int, v string"), ["k"], "t")
    with pytest.raises(ValueError, match="t: repeated key k"):
        require_unique(spark.createDataFrame([(None, "a"), (None, "b")], "k int, v string"), ["k"], "t")
