"""Missing-value tests. A value is missing when it is NULL, or NaN in a floating column.

Text such as ``NA`` or the empty string is data, never missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

_FLOATING = (DoubleType, FloatType)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where column ``name`` of ``df`` is NULL, or NaN when the column is floating."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_present(columns: list[str] | tuple[str, ...]) -> Column:
    """True where at least one of ``columns`` is non-NULL. NaN counts as a value here, unlike
    ``DataFrame.na.drop``, which treats NaN as missing."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
