"""The nearest place to each point on the globe, found through a grid instead of comparing all pairs.

Points become unit vectors, so neither the date line nor the poles need care. Cubes of three sizes, each
an eighth of the one before, hold the places. A search goes from large cubes to small ones and drops
every cube that lies further away than some place already known. So a point far from everything, or
places crowded into one region, cost hardly more than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table

EARTH_RADIUS_KM = 6371.0
#: Cubes along each axis, by level: edges of about 3200, 400 and 50 km.
GRID = (4, 32, 256)
AXES = ("x", "y", "z")
#: Rounding in squared distances.
SLACK = 1e-12


def _unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _cube(count: int) -> Column:
    """The number of the cube that a vector lies in."""
    steps = [F.least(F.floor((F.col(a) + 1) * (count / 2)), F.lit(count - 1)) for a in AXES]
    return (steps[0] * count + steps[1]) * count + steps[2]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere, from degrees."""
    lat_1, lat_2 = F.radians(lat_a), F.radians(lat_b)
    half = F.sin((lat_2 - lat_1) / 2) ** 2 + F.cos(lat_1) * F.cos(lat_2) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cubes(places: DataFrame, level: int) -> DataFrame:
    """The cubes of a level that hold places: the one around each, its lowest corner, and some place in it."""
    count = GRID[level]
    corner = [(F.floor((F.col(a) + 1) * (count / 2)) * (2 / count) - 1).alias(f"low_{a}") for a in AXES]
    around = _cube(GRID[level - 1]) if level else F.lit(0)
    found = places.select(around.alias("around"), _cube(count).alias("cube"), F.struct(*corner, *AXES).alias("sample"))
    return found.groupBy("around", "cube").agg(F.min("sample").alias("sample"))


def _closest_cubes(candidates: DataFrame, level: int) -> DataFrame:
    """Of each point's candidate cubes, those that may hold its nearest place."""
    edge = 2 / GRID[level]

    def squared(parts: Sequence[Column]) -> Column:
        return reduce(lambda a, b: a + b, [p * p for p in parts])

    low = {a: F.col(f"sample.low_{a}") for a in AXES}
    least = squared([F.greatest(low[a] - F.col(a), F.col(a) - low[a] - edge, F.lit(0.0)) for a in AXES])
    known = squared([F.col(f"sample.{a}") - F.col(a) for a in AXES])
    best = F.min(known).over(Window.partitionBy("latitude", "longitude"))
    return candidates.withColumn("best", best).where(least <= F.col("best") + SLACK).select("latitude", "longitude", *AXES, "cube")


def nearest_places(points: DataFrame, places: DataFrame, order: Sequence[str]) -> DataFrame:
    """For each distinct position of ``points`` (latitude, longitude in degrees): the columns of the row
    of ``places`` (latitude, longitude and others) at the smallest great-circle distance, and that
    ``distance_km``. Ties go to the smallest values of the columns ``order``. Positions that are NULL
    take no part; without places there are no rows.
    """
    here = ["latitude", "longitude"]
    others = [c for c in places.columns if c not in here]
    known = [F.col(c).isNotNull() for c in here]
    placed = stage_table(places.where(known[0] & known[1]).withColumns(_unit_vector(*map(F.col, here))), "places")
    found = points.select(*here).where(known[0] & known[1]).distinct().withColumns(_unit_vector(*map(F.col, here)))
    # the first level has 64 cubes at most, so each point can look at all of them
    first = [(r.cube, r.sample) for r in _cubes(placed, 0).collect()]
    kind = "array<struct<cube: bigint, sample: struct<low_x: double, low_y: double, low_z: double, x: double, y: double, z: double>>>"
    cubes = F.array(*[F.struct(F.lit(c).alias("cube"), F.struct(*[F.lit(v).alias(n) for n, v in s.asDict().items()]).alias("sample")) for c, s in first])
    found = _closest_cubes(found.select("*", F.inline(cubes.cast(kind))), 0)
    for level in range(1, len(GRID)):
        inner = _cubes(placed, level).withColumnRenamed("cube", "inner")
        candidates = found.join(inner, F.col("cube") == F.col("around")).drop("cube", "around").withColumnRenamed("inner", "cube")
        found = _closest_cubes(candidates, level)
    there = placed.select(_cube(GRID[-1]).alias("there"), *[F.col(c).alias(f"__{c}") for c in here], *others)
    distance = great_circle_km(*map(F.col, here), F.col("__latitude"), F.col("__longitude"))
    rest = [c for c in others if c not in order]
    pairs = found.join(there, F.col("cube") == F.col("there")).select(*here, F.struct(distance.alias("distance_km"), *order, *rest).alias("place"))
    return pairs.groupBy(*here).agg(F.min("place").alias("place")).select(*here, "place.*")
