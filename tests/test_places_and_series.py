"""Nearest places, visitors present and adjusted means against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.operators import two_way
from portolan.operators.nearest import nearest_places
from portolan.plans.arrivals import present_by_day
from portolan.plans.climate import climate_at_airports


def kilometres(a, b):
    half = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


@pytest.mark.parametrize("crowded", [False, True])
def test_nearest_places_equal_a_full_comparison(spark, crowded):
    draw = random.Random(6)
    spread = 2 if crowded else 90
    places = [(round(draw.uniform(-spread, spread), 2), round(draw.uniform(-2 * spread, 2 * spread), 2), f"p{i}") for i in range(300)]
    places += [(*places[0][:2], "a twin"), (10.0, 179.9, "west of the line"), (None, 5.0, "nowhere")]
    points = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(300)]
    points += [(90.0, 0.0), (-90.0, 180.0), (10.0, -179.9), places[0][:2], (None, None)]
    got = nearest_places(
        spark.createDataFrame(points, "latitude double, longitude double"), spark.createDataFrame(places, "latitude double, longitude double, name string"), ["name"]
    ).collect()
    assert len(got) == len(points) - 1
    for r in got:
        best = min((round(kilometres((r.latitude, r.longitude), p), 7), p[2]) for p in places if p[0] is not None)
        assert abs(r.distance_km - best[0]) < 1e-6 and r.name == best[1]


def test_airports_without_a_position_or_cities(spark):
    airports = spark.createDataFrame([("A", "179.5, 1e1"), ("B", "n/a"), ("C", "10, 95"), ("D", None), ("E", "179.5, 1e1")], "ident string, coordinates string")
    schema = "City string, Country string, Latitude string, Longitude string, AverageTemperature double"
    cities = spark.createDataFrame([("X", "Y", "10.00N", "179.50W", 5.0), ("X", "Y", "10.00N", "179.50W", 7.0), ("Q", "Y", "north", "1E", 9.0)], schema)
    got = {r.ident: r for r in climate_at_airports(airports, cities).collect()}
    assert len(got) == 5 and got["A"].city == got["E"].city == "X" and got["A"].average_temperature == 6
    assert got["A"].distance_km == pytest.approx(kilometres((10, 179.5), (10, -179.5)))
    assert all(got[i][1:] == (None,) * 4 for i in "BCD")
    assert [r[1:] for r in climate_at_airports(airports, cities.limit(0)).collect()] == [(None,) * 4] * 5


def test_visitors_present(spark):
    day = lambda month, n: float((dt.date(2016, month, n) - dt.date(1960, 1, 1)).days)
    rows = [(day(5, 1), day(5, 3)), (day(5, 3), day(5, 4)), (day(5, 2), None), (day(5, 6), day(5, 5)), (None, day(5, 9)), (0.0, day(5, 9)), (day(4, 30), float("nan"))]
    got = present_by_day(spark.createDataFrame(rows, "arrdate double, depdate double")).orderBy("day").collect()
    assert [(r.day.isoformat()[5:], r.present, r.open_stays) for r in got] == [("04-30", 0, 1), ("05-01", 1, 1), ("05-02", 1, 2), ("05-03", 2, 2), ("05-04", 1, 2)]
    over_years = present_by_day(spark.createDataFrame([(day(5, 1), day(5, 1) + 900)], "arrdate double, depdate double"))
    assert over_years.agg(F.count("day"), F.min("present"), F.max("present")).first()[:] == (901, 1, 1)
    assert present_by_day(spark.createDataFrame([], "arrdate double, depdate double")).count() == 0


def solved_directly(rows):
    cities, months = (sorted({r[i] for r in rows}) for i in (0, 1))
    a = np.zeros((len(rows), len(cities) + len(months)))
    for k, (city, month, _) in enumerate(rows):
        a[k, cities.index(city)] = a[k, len(cities) + months.index(month)] = 1
    if np.linalg.matrix_rank(a) < a.shape[1] - 1:
        return None
    effects = np.linalg.lstsq(a, np.array([r[2] for r in rows]), rcond=None)[0]
    return effects[: len(cities)].mean() + effects[len(cities) :].mean()


@pytest.mark.parametrize("together", [256, 3])
def test_adjusted_means_equal_least_squares(spark, together):
    draw, months = random.Random(12), [dt.date(1990 + i // 12, i % 12 + 1, 1) for i in range(40)]
    groups = {"late": [("A", months[0], 10.0), ("A", months[1], 12.0), ("B", months[1], 22.0)], "apart": [("A", months[0], 1.0), ("B", months[1], 2.0)], None: [("A", months[0], 3.0)]}
    for name, cities in (("few", 3), ("many", 150)):
        groups[name] = [(f"c{c}", m, draw.gauss(c, 3)) for c in range(cities) for i, m in enumerate(months) if i >= c % 30 and draw.random() < 0.7]
    groups["chain"] = [(f"c{c}", months[c + i], draw.gauss(0, 5)) for c in range(39) for i in (0, 1)]  # each city shares a month with the next one only
    rows = [(g, *r) for g, found in groups.items() for r in found]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "country string, city string, month date, value double")
    got = {r.country: r for r in two_way.adjusted_means(df, "country", "city", "month", "value", together).collect()}
    assert got.keys() == groups.keys() and got["late"].adjusted == pytest.approx(16)
    for name, found in groups.items():
        want, r = solved_directly(found), got[name]
        assert (r.adjusted is None) if want is None else r.adjusted == pytest.approx(want, abs=1e-6)
        assert (r.series, r.months) == tuple(len({x[i] for x in found}) for i in (0, 1)) and r.plain == pytest.approx(np.mean([x[2] for x in found]))
