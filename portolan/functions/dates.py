"""Arrival dates: day offsets counted from 1960-01-01, and the calendar parts derived from them.

Arrival files store dates as a floating count of days since 1960-01-01. Decoding stays a native
expression (no Python UDF), so it is code-generated and constant-folded with the rest of a stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day the offsets count from.
SAS_EPOCH = "1960-01-01"
# Offsets of 0001-01-01 and 9999-12-31, the range a Spark date can hold.
MIN_DAY_OFFSET = -715509
MAX_DAY_OFFSET = 2936549


def _as_col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_day_offset(col: str | Column, zero_is_null: bool = True) -> Column:
    """True where the offset decodes to a date: not NULL or NaN, inside the date range and,
    unless ``zero_is_null`` is False, not exactly 0 (the files write 0 for "no date")."""
    x = _as_col(col)
    ok = x.isNotNull() & ~F.isnan(x) & (x >= MIN_DAY_OFFSET) & (x <= MAX_DAY_OFFSET)
    if zero_is_null:
        ok = ok & (x != 0)
    return ok


def sas_date(col: str | Column, zero_is_null: bool = True) -> Column:
    """Date of a day offset: 1960-01-01 plus floor(offset) days.

    NULL, NaN, 0 and offsets outside -715509..2936549 give NULL, so 20545.9 gives 2016-04-01 and
    -0.5 gives 1959-12-31. The guard runs before the cast, which keeps ANSI mode from raising on
    NaN or overflowing offsets.
    """
    x = _as_col(col)
    days = F.floor(x).cast("int")
    return F.when(
        valid_day_offset(x, zero_is_null), F.date_add(F.lit(SAS_EPOCH).cast("date"), days)
    ).cast("date")


# Calendar parts of the arrival calendar, in table order: day of month, ISO-8601 week,
# month, calendar year (not the ISO week-year) and weekday with Sunday = 1 .. Saturday = 7.
CALENDAR_PARTS = ("arrival_day", "arrival_week", "arrival_month", "arrival_year", "arrival_weekday")


def calendar_parts(date_col: str | Column) -> dict[str, Column]:
    """The five calendar parts of a date column, keyed by their output names."""
    d = _as_col(date_col)
    return {
        "arrival_day": F.dayofmonth(d),
        "arrival_week": F.weekofyear(d),
        "arrival_month": F.month(d),
        "arrival_year": F.year(d),
        "arrival_weekday": F.dayofweek(d),
    }
