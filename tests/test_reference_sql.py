"""Every query that has reference SQL beside its code must return the same rows as DuckDB running
that SQL over the same tables, on the small scale and on the table copy with odd rows."""

from __future__ import annotations

import glob
import importlib
import os

import pytest

from compare import assert_same_rows
from helpers import data_dir, duck

PLANS = os.path.join(os.path.dirname(__file__), "..", "portolan", "plans")
MODULES = ["model", "climate", "arrivals", "places", "cleaning", "profiles", "warehouse", "star", "dictionary"]


def _job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"portolan.plans.{m}")
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


def _queries() -> list[str]:
    names = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(PLANS, "*.sql")))
    out = []
    for n in names:
        try:
            _job(n)
        except LookupError:
            continue
        out.append(n)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", _queries())
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    with open(os.path.join(PLANS, f"{name}.sql")) as f:
        sql = f.read()
    want_rel = duck(path).sql(sql)
    want_cols = want_rel.columns
    want = want_rel.fetchall()
    df = _job(name)(spark, path)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols], name
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, f"{name}@{folder}")
