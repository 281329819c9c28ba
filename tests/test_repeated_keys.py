"""Rows apart by whether their key is repeated. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from portolan.operators.dedup import distinct_rows, split_repeated
from portolan.plans import cleaning, star

NAN = float("nan")
ROWS = [(1.0, "a"), (1.0, "b"), (2.0, "a"), (0.0, "x"), (-0.0, "x"), (NAN, None), (NAN, None), (None, "n"), (None, "n"), (None, None)]


def test_repeated_keys_are_never_among_the_single_ones(spark):
    df = spark.createDataFrame(ROWS, "k double, v string").unionAll(spark.range(100, 20000).selectExpr("CAST(id AS double)", "'z'"))
    once, several = split_repeated(df, ["k"])
    assert once.columns == several.columns == df.columns
    assert once.where("k < 100 OR k IS NULL OR isnan(k)").collect() == [(2.0, "a")]
    assert once.unionAll(several).exceptAll(df).isEmpty() and once.count() + several.count() == df.count()
    assert several.count() < 100  # hardly any key shares a mark


def test_distinct_rows_equal_those_of_spark(spark):
    df = spark.createDataFrame(ROWS, "k double, v string")
    assert sorted(map(repr, distinct_rows(df).collect())) == sorted(map(repr, df.distinct().collect()))
    assert distinct_rows(df.limit(0)).isEmpty()


def test_single_rows_are_not_shuffled(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("k"), F.lit("text").alias("v"))
    once, _ = split_repeated(df, ["k"])
    exchanges = [line for line in once._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("v#" in line or "k#" in line for line in exchanges)


@pytest.mark.parametrize("job", [cleaning.arrivals_distinct_rows, cleaning.arrivals_one_per_record, star.arrivals_subtotals_from_star])
def test_large_jobs_set_single_rows_apart(spark, job):
    assert "bitmap_construct_agg" in job(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()


def test_subtotals_count_each_traveller_once_per_row(spark):
    draw = random.Random(3)
    months, states = ["2016-01-05", "2016-02-05", None], ["NY", "CA", None]
    numbers = [*map(float, range(200)), *[7.0, 8.0, 9.0, NAN, None] * 40]
    rows = [(draw.choice(months), draw.choice([1.0, 2.0]), draw.choice(states), draw.choice([1.0, None]), n) for n in numbers]
    fact = spark.createDataFrame(rows, "arrdate string, country_residence_code double, state_code string, i94visa double, admnum double")
    got = {tuple(r) for r in star.subtotals(fact.withColumn("arrdate", F.to_date("arrdate"))).collect()}
    want = {}
    for date, country, state, visa, number in rows:
        month = (2016, int(date[5:7])) if date else (None, None)
        for level in range(16):
            used = [level >> i & 1 for i in range(4)]
            name = ", ".join(n for n, u in zip(star.SUBTOTALS, used) if u) or "total"
            key = (name, *(month if used[0] else (None, None)), *(v if u else None for v, u in zip((country, state, visa), used[1:])))
            arrivals, travellers = want.setdefault(key, ([], set()))
            arrivals.append(1)
            travellers |= {number} if number is not None and number == number else set()
    assert got == {(*key, len(arrivals), len(travellers)) for key, (arrivals, travellers) in want.items()}
