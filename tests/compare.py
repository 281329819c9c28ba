"""Multiset comparison of query results with tolerance for floating-point aggregates."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 4))
    if v is None:
        return ("~",)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, Decimal):
        a = float(a)
    if isinstance(b, Decimal):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
    w = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{label}: row widths differ"
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs\n got  {a}\n want {b}")
