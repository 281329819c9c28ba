"""Streaming loads over small monthly files built here (all rows made up for the tests): running
counts per day and port with late records, and removal of records delivered again in a later file,
both across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from portolan.sources.schemas import ARRIVALS
from portolan.streaming import read_daily_port_counts, run_to_end, start_daily_port_counts, start_distinct_arrivals

EPOCH = dt.date(1960, 1, 1)


def _offset(day: dt.date) -> float:
    return float((day - EPOCH).days)


def _rec(cicid, mon, day, port, **extra):
    month = None if mon is None else float(mon)
    year = None if mon is None else 2016.0
    values = {"cicid": cicid, "i94yr": year, "i94mon": month, "arrdate": day, "i94port": port, **extra}
    return tuple(values.get(f.name) for f in ARRIVALS.fields)


JAN = [
    _rec(1.0, 1, _offset(dt.date(2016, 1, 5)), "QNX"),
    _rec(2.0, 1, _offset(dt.date(2016, 1, 5)), "QNX"),
    _rec(3.0, 1, 0.0, "NYC"),  # zero offset: no date
    _rec(None, None, None, None),  # entirely empty: dropped by cleaning
]
FEB = [
    _rec(4.0, 2, _offset(dt.date(2016, 2, 1)), "qnx"),
    _rec(5.0, 2, _offset(dt.date(2016, 1, 5)), "QNX"),  # filed late, counts under January 5
    _rec(1.0, 1, _offset(dt.date(2016, 1, 5)), "QNX"),  # delivered again, identical to January's
]
MAR = [
    _rec(6.0, 3, None, None),
    _rec(2.0, 1, _offset(dt.date(2016, 1, 5)), "QNX"),  # delivered again
    _rec(2.0, 1, _offset(dt.date(2016, 1, 5)), "QNX", depdate=20600.0),  # corrected: a new record
]


def _publish(spark, source, name, rows):
    spark.createDataFrame(rows, ARRIVALS).coalesce(1).write.parquet(os.path.join(source, name))


def _run_twice(spark, start):
    root = tempfile.mkdtemp(prefix="portolan-stream-")
    source, out, cp = (os.path.join(root, p) for p in ("in", "out", "cp"))
    glob = os.path.join(source, "*")
    _publish(spark, source, "m01", JAN)
    _publish(spark, source, "m02", FEB)
    run_to_end(start(spark, glob, out, cp))
    _publish(spark, source, "m03", MAR)
    run_to_end(start(spark, glob, out, cp))
    return out


def test_daily_port_counts_include_late_records(spark):
    out = _run_twice(spark, start_daily_port_counts)
    got = {(r["arrdate"], r["i94port"]): r["arrivals"] for r in read_daily_port_counts(spark, out).collect()}
    assert got == {
        (dt.date(2016, 1, 5), "QNX"): 6,
        (None, "NYC"): 1,
        (dt.date(2016, 2, 1), "qnx"): 1,
        (None, None): 1,
    }


def test_redelivered_records_are_dropped(spark):
    out = _run_twice(spark, start_distinct_arrivals)
    got = spark.read.schema(ARRIVALS).parquet(out)
    want = spark.createDataFrame(JAN + FEB + MAR, ARRIVALS).dropDuplicates()
    want = want.where(F.col("cicid").isNotNull() | F.col("i94mon").isNotNull())
    assert got.count() == 7
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_many_copies_of_one_record_are_dropped_before_the_shuffle(spark):
    root = tempfile.mkdtemp(prefix="portolan-stream-")
    source, out, cp = (os.path.join(root, p) for p in ("in", "out", "cp"))
    copy = _rec(9.0, 1, _offset(dt.date(2016, 1, 9)), "QNX", depdate=float("nan"))
    other = _rec(9.0, 1, _offset(dt.date(2016, 1, 9)), "QNX")  # NULL departure, not NaN
    _publish(spark, source, "m01", [copy] * 3000 + [other] * 2 + JAN)
    run_to_end(start_distinct_arrivals(spark, os.path.join(source, "*"), out, cp))
    got = spark.read.schema(ARRIVALS).parquet(out)
    assert got.count() == 5
    assert got.where(F.isnan("depdate")).count() == 1 and got.where(F.col("cicid") == 9.0).count() == 2


def test_seen_records_are_kept_on_disk(spark, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    source, out, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    _publish(spark, source, "m01", JAN)
    run_to_end(start_distinct_arrivals(spark, os.path.join(source, "*"), out, cp))
    kept = [name for _, _, names in os.walk(os.path.join(cp, "state")) for name in names]
    assert any(name.endswith(".zip") for name in kept) and not any(name.endswith(".delta") for name in kept)
    assert spark.conf.get(setting, None) == before
