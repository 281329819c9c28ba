"""Plan guards over every report job: no cross join (cartesian product or nested-loop join) and no
row-at-a-time Python evaluation anywhere in the physical plan."""

from __future__ import annotations

import importlib
import inspect

import pytest

from helpers import data_dir

MODULES = ["model", "climate", "arrivals", "places", "cleaning", "profiles"]
HELPERS = {"cleaned_arrivals", "cleaned_readings", "country_dimension"}


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"portolan.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in HELPERS:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out.append(pytest.param(fn, id=f"{m}.{name}"))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_plan_has_no_cross_join_or_python_udf(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, banned
