"""Means that don't shift with the set of series behind them.

If warm cities join a table of readings late, the plain mean rises though no place got warmer. Here each
reading is explained by an effect of its city and one of its month, fitted by least squares, and the mean
is taken over all cities in all months, read or not.

City effects follow from month effects, so only the latter have to be found. What a set of cities says
about them fits into a table with at most one row per month. Every task condenses its cities, and the
few condensed tables of a country meet in one task: no task holds all readings of a large country.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package: what runs in tasks travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART = (
    "grp string, months array<int>, linked array<int>, counts array<double>, residuals array<double>, shares array<double>, "
    "means double, series long, readings long, total double, incidence array<double>"
)


@dataclass
class Part:
    """What some series say about the effects of ``months``. ``incidence`` has a column per month; its
    product with itself is what the series have in common. ``linked`` holds equal numbers for months
    that shared series link. The rest are sums over the series: ``counts`` and ``residuals`` by month,
    ``shares`` (each month's share of a series), and the ``means`` of the series."""

    months: np.ndarray
    linked: np.ndarray
    counts: np.ndarray
    residuals: np.ndarray
    shares: np.ndarray
    means: float
    series: int
    readings: int
    total: float
    incidence: np.ndarray

    def __add__(self, other: Part) -> Part:
        months = np.union1d(self.months, other.months)
        size = len(months)
        places = [np.searchsorted(months, p.months) for p in (self, other)]
        linked, sums = np.arange(size), np.zeros((3, size))
        for p, at in zip((self, other), places):
            sums[:, at] += p.counts, p.residuals, p.shares
            for group in np.unique(p.linked):
                joined = np.unique(linked[at[p.linked == group]])
                linked[np.isin(linked, joined)] = joined[0]
        rows = np.zeros((len(self.incidence) + len(other.incidence), size))
        rows[: len(self.incidence), places[0]] = self.incidence
        rows[len(self.incidence) :, places[1]] = other.incidence
        if len(rows) > 2 * size:
            rows = np.linalg.qr(rows, mode="r")
        return Part(
            months, linked, *sums, self.means + other.means, self.series + other.series, self.readings + other.readings, self.total + other.total, rows
        )

    def adjusted_mean(self) -> float | None:
        """The mean over all series and months, or None if not all months are linked."""
        if len(np.unique(self.linked)) > 1:
            return None
        effects = self._month_effects()
        return float((self.means - self.shares @ effects) / self.series + effects.mean())

    def _month_effects(self) -> np.ndarray:
        """Conjugate gradients, scaled by the readings of each month."""
        effects, left = np.zeros(len(self.months)), self.residuals.copy()
        enough = 1e-11 * max(1.0, float(np.abs(left).max()))
        step = scaled = left / self.counts
        size = left @ scaled
        for _ in range(10 * len(effects) + 100):
            if np.abs(left).max() <= enough:
                break
            pushed = self.counts * step - (self.incidence @ step) @ self.incidence
            along = size / (step @ pushed)
            effects += along * step
            left -= along * pushed
            scaled = left / self.counts
            size, before = left @ scaled, size
            step = scaled + size / before * step
        return effects


def read_series(series: list[tuple[list[int], list[float]]]) -> Part:
    """The part of some series, each given by its months, all different, and its values."""
    months = np.unique(np.concatenate([np.array(m) for m, _ in series]))
    linked, sums, rows = np.arange(len(months)), np.zeros((3, len(months))), np.zeros((len(series), len(months)))
    means = total = readings = 0
    for row, (when, values) in zip(rows, series):
        at, values = np.searchsorted(months, when), np.array(values)
        mean, n = values.mean(), len(values)
        sums[:, at] += np.ones(n), values - mean, np.full(n, 1 / n)
        row[at] = n**-0.5
        joined = np.unique(linked[at])
        if len(joined) > 1:
            linked[np.isin(linked, joined)] = joined[0]
        means, total, readings = means + mean, total + values.sum(), readings + n
    return Part(months, linked, *sums, float(means), len(series), readings, float(total), rows)


def adjusted_means(readings: DataFrame, group: str, series: str, month: str, value: str, together: int = 256) -> DataFrame:
    """One row per ``group``: how many ``series`` and months it has, its ``plain`` mean and its ``adjusted``
    one. ``readings`` has one row per group, series and ``month`` (a date), and finite values.

    ``adjusted`` is the mean over all pairs of a series and a month of the sum of their effects, which make
    the squared differences from the readings smallest. It is NULL if the readings don't settle it: some
    series share no month with the others, directly or through further ones.
    """

    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, part, some = None, None, []
        for batch in batches:
            for key, months, values in zip(*[c.to_pylist() for c in batch.columns]):
                if some and (key != name or len(some) >= together):
                    part, some = part + read_series(some) if part else read_series(some), []
                if part and key != name:
                    yield pack(name, part)
                    part = None
                name = key
                some.append((months, values))
        if some:
            yield pack(name, part + read_series(some) if part else read_series(some))

    def pack(name: str | None, p: Part) -> pa.RecordBatch:
        arrays = [np.array(a) for a in (p.months.astype(np.int32), p.linked.astype(np.int32), p.counts, p.residuals, p.shares)]
        row = [name, *arrays, p.means, p.series, p.readings, p.total, p.incidence.ravel()]
        floats, ints = pa.list_(pa.float64()), pa.list_(pa.int32())
        kinds = [pa.string(), ints, ints, floats, floats, floats, pa.float64(), pa.int64(), pa.int64(), pa.float64(), floats]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in PART.split(", ")])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, part = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                key, *values = (c[i] for c in batch.columns)
                arrays, numbers, rows = [v.values.to_numpy() for v in values[:5]], [v.as_py() for v in values[5:9]], values[9].values.to_numpy()
                found = Part(*arrays, *numbers, rows.reshape(-1, len(arrays[0])))
                if part and key.as_py() != name:
                    yield answer(name, part)
                    part = None
                name, part = key.as_py(), part + found if part else found
        if part:
            yield answer(name, part)

    def answer(name: str | None, p: Part) -> pa.RecordBatch:
        row = (name, p.series, len(p.months), p.total / p.readings, p.adjusted_mean())
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["grp", "series", "months", "plain", "adjusted"])

    pair = F.struct(F.unix_date(month).alias("month"), F.col(value).cast("double").alias("value"))
    each = readings.groupBy(F.col(group).alias("grp"), F.col(series).alias("series")).agg(F.collect_list(pair).alias("pairs"))
    spread = each.repartitionByRange("grp", F.xxhash64("series")).sortWithinPartitions("grp")
    parts = spread.select("grp", "pairs.month", "pairs.value").mapInArrow(condense, PART)
    solved = parts.repartition("grp").sortWithinPartitions("grp").mapInArrow(solve, "grp string, series long, months long, plain double, adjusted double")
    return solved.withColumnRenamed("grp", group)
