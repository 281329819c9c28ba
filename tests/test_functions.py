"""Column functions: date decoding, calendar parts, missing tests, distributed ids and ranks."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from portolan.functions import (
    any_present,
    calendar_parts,
    is_missing,
    ordered_id,
    rank_within,
    sas_date,
)

NAN = float("nan")


@pytest.mark.parametrize(
    "offset, expected",
    [
        (20545.0, dt.date(2016, 4, 1)),
        (20545.9, dt.date(2016, 4, 1)),
        (20513.0, dt.date(2016, 2, 29)),
        (-0.5, dt.date(1959, 12, 31)),
        (1.0, dt.date(1960, 1, 2)),
        (-715509.0, dt.date(1, 1, 1)),
        (2936549.0, dt.date(9999, 12, 31)),
        (2936549.5, None),
        (-715510.0, None),
        (0.0, None),
        (9.9e7, None),
        (NAN, None),
        (None, None),
    ],
)
def test_sas_date(spark, offset, expected):
    df = spark.createDataFrame([(offset,)], "x double")
    assert df.select(sas_date("x")).first()[0] == expected


def test_sas_date_zero_allowed(spark):
    df = spark.createDataFrame([(0.0,)], "x double")
    assert df.select(sas_date("x", zero_is_null=False)).first()[0] == dt.date(1960, 1, 1)


def test_calendar_parts_pair_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 4, 3),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_parts("d").items()]).collect()
    assert tuple(rows[0]) == (1, 53, 1, 2016, 6)  # Friday
    assert tuple(rows[1]) == (3, 13, 4, 2016, 1)  # Sunday
    assert all(v is None for v in rows[2])


def test_missing_tests_treat_nan_differently(spark):
    df = spark.createDataFrame([(NAN, None), (None, None), (1.0, "NA"), (None, "")], "x double, s string")
    got = df.select(
        is_missing(df, "x").alias("mx"), is_missing(df, "s").alias("ms"), any_present(["x", "s"]).alias("any")
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True),
        (True, True, False),
        (False, False, True),
        (True, False, True),
    ]


def test_ordered_id_is_dense_and_ordered_nulls_last(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, *range(3000)]) for _ in range(4000)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k int, i int")
    got = ordered_id(df, [F.col("k").asc_nulls_last(), F.col("i").asc()], num_partitions=7).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(len(values)))
    by_id = sorted(got, key=lambda r: r["id"])
    keys = [(r["k"] is None, r["k"] or 0, r["i"]) for r in by_id]
    assert keys == sorted(keys)


def test_rank_within_matches_brute_force_with_hot_and_null_groups(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        # A third of the rows share one group, some have a NULL group.
        g = "hot" if i % 3 == 0 else rnd.choice([None, "a", "b", "c"])
        rows.append((g, rnd.randint(0, 50), i))
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = rank_within(
        df, ["g"], [F.col("v").asc(), F.col("i").asc()], rank_col="r", size_col="n", num_partitions=5
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "i"])
    pdf["gk"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["gk", "v", "i"])
    pdf["r"] = pdf.groupby("gk").cumcount()
    pdf["n"] = pdf.groupby("gk")["i"].transform("size")
    want = dict(zip(pdf["i"], zip(pdf["r"], pdf["n"])))
    assert len(got) == len(rows)
    for i, r, n in zip(got["i"], got["r"], got["n"]):
        assert want[i] == (r, n)


def test_weighted_rank_within_counts_multiplicities(spark):
    rnd = random.Random(13)
    rows = [(rnd.choice([None, "hot", "hot", "x"]), float(v), rnd.randint(1, 1000)) for v in range(2500)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = rank_within(
        df, ["g"], [F.col("v").asc()], rank_col="r", size_col="n", num_partitions=4, weight_col="w"
    ).collect()
    pdf = pd.DataFrame(rows, columns=["g", "v", "w"])
    pdf["gk"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["gk", "v"])
    pdf["r"] = pdf.groupby("gk")["w"].cumsum() - pdf["w"]
    pdf["n"] = pdf.groupby("gk")["w"].transform("sum")
    want = {(g, v): (r, n) for g, v, r, n in zip(pdf["gk"], pdf["v"], pdf["r"], pdf["n"])}
    assert len(got) == len(rows)
    for row in got:
        assert want[(row["g"] if row["g"] is not None else "<null>", row["v"])] == (row["r"], row["n"])
