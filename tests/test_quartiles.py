"""Exact quartiles sort only the values near them. All values are made up."""

from __future__ import annotations

import numpy as np

from portolan.operators import profiling


def test_only_values_near_a_quartile_are_sorted(spark, monkeypatch):
    draw = np.random.default_rng(5)
    columns = {"spread": draw.normal(size=40000), "ties": draw.integers(0, 3, 40000).astype(float), "short": np.full(40000, np.nan)}
    columns["short"][:4] = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    sorted_values, exact = [], profiling.exact_quantiles

    def watched(values, *args):
        sorted_values.append(values.where("v IS NOT NULL").distinct().count())
        return exact(values, *args)

    monkeypatch.setattr(profiling, "exact_quantiles", watched)
    got = {r["column"]: (r.p25, r.p50, r.p75) for r in profiling.profile_numeric(df).collect()}
    for name, values in columns.items():
        np.testing.assert_allclose(got[name], np.nanpercentile(values, [25, 50, 75]), rtol=1e-12)
    assert sorted_values[0] < 1000
