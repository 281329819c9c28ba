"""Date decoding against plain Python date arithmetic on many generated offsets, including NaN,
infinities, zero, fractions and values just outside the date range."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portolan.functions import MAX_DAY_OFFSET, MIN_DAY_OFFSET, sas_date

EPOCH = dt.date(1960, 1, 1)

offsets = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=MIN_DAY_OFFSET - 2, max_value=MAX_DAY_OFFSET + 2),
    st.integers(min_value=-40000, max_value=40000).map(float),
    st.sampled_from([0.0, -0.0, 0.5, -0.5, float(MIN_DAY_OFFSET), float(MAX_DAY_OFFSET)]),
    st.none(),
)


def expected(x):
    if x is None or math.isnan(x) or x == 0 or not (MIN_DAY_OFFSET <= x <= MAX_DAY_OFFSET):
        return None
    return EPOCH + dt.timedelta(days=math.floor(x))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(offsets, min_size=50, max_size=300))
def test_sas_date_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["d"] for r in df.select("i", sas_date("x").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), v
