"""Laws the reports obey on the sf0.01 tables: totals reconcile with the cleaned row count,
cleaning is idempotent, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from portolan.operators import (
    clean_airports,
    clean_arrivals,
    clean_demographics,
    clean_temperatures,
    drop_sparse_columns,
    keep_first,
)
from portolan.plans import arrivals, climate, model, places
from portolan.sources import read_raw


@pytest.fixture(scope="module")
def sf(spark):
    return data_dir("sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        climate.arrivals_by_climate,
        places.arrivals_by_state,
        arrivals.arrivals_by_calendar,
        arrivals.arrivals_by_week,
        arrivals.arrivals_by_weekday,
        arrivals.arrivals_by_age_gender,
        arrivals.arrivals_by_residence_country,
        arrivals.arrivals_by_visa_mode,
    ],
)
def test_arrival_totals_reconcile(spark, sf, job):
    total = clean_arrivals(read_raw(spark, sf, "arrivals")).count()
    assert job(spark, sf).agg(F.sum("arrivals")).first()[0] == total


def test_visa_shares_sum_to_one(spark, sf):
    assert abs(arrivals.arrivals_by_visa_mode(spark, sf).agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_cleaning_is_idempotent(spark, sf):
    for clean, table in (
        (clean_temperatures, "city_temperatures"),
        (clean_demographics, "city_demographics"),
        (clean_airports, "airport_codes"),
    ):
        once = clean(read_raw(spark, sf, table))
        if "iata_code" not in once.columns and table == "airport_codes":
            once = once.withColumn("iata_code", F.lit(None).cast("string"))
        twice = clean(once)
        assert twice.count() == clean(read_raw(spark, sf, table)).count()
    arr = clean_arrivals(read_raw(spark, sf, "arrivals"))
    assert clean_arrivals(arr).count() == arr.count()


def test_results_ignore_input_partitioning(spark, sf):
    raw = read_raw(spark, sf, "arrivals")
    a = keep_first(raw, ["cicid"], count_col="n")
    b = keep_first(raw.repartition(13, "i94port"), ["cicid"], count_col="n")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fact = model.build_fact(clean_arrivals(raw))
    c1 = model.build_calendar(fact)
    c2 = model.build_calendar(fact.repartition(11))
    assert c1.exceptAll(c2).count() == 0 and c1.count() == c2.count()


def test_drop_sparse_columns_finds_the_three_sparse_arrival_columns(spark, sf):
    kept = drop_sparse_columns(read_raw(spark, sf, "arrivals"))
    dropped = set(read_raw(spark, sf, "arrivals").columns) - set(kept.columns)
    assert dropped == {"occup", "entdepu", "insnum"}
