"""Column-level helpers: date decoding, calendar parts, missing-value tests and row numbering."""

from portolan.functions.dates import (
    CALENDAR_PARTS,
    MAX_DAY_OFFSET,
    MIN_DAY_OFFSET,
    calendar_parts,
    sas_date,
    valid_day_offset,
)
from portolan.functions.ids import ordered_id, rank_within
from portolan.functions.missing import any_present, is_missing

__all__ = [
    "CALENDAR_PARTS",
    "MAX_DAY_OFFSET",
    "MIN_DAY_OFFSET",
    "any_present",
    "calendar_parts",
    "is_missing",
    "ordered_id",
    "rank_within",
    "sas_date",
    "valid_day_offset",
]
