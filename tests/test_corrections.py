"""Versioned tables and merged corrections, also when a writer stops midway. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from portolan.plans import corrections
from portolan.sources import versions
from portolan.sources.schemas import IMMIGRATION_FACT

NAN = float("nan")


def record(number, month, depdate, port="QNX", year=2016.0):
    row = dict.fromkeys(IMMIGRATION_FACT.names)
    return tuple((row | {"immigrant_id": number, "i94mon": month, "depdate": depdate, "i94port": port, "i94yr": year, "arrdate": dt.date(2016, 1, 2)}).values())


STORED = [record(1.0, 1.0, 10.0), record(2.0, 1.0, None), record(3.0, 2.0, 30.0), record(None, 2.0, 1.0), record(None, 2.0, 1.0), record(NAN, 3.0, 1.0), record(4.0, 3.0, 5.0)]
SENT = [record(1.0, 2.0, 11.0), record(2.0, 1.0, NAN, "AAA"), record(3.0, 2.0, 29.0), record(5.0, 2.0, 1.0, year=NAN), record(None, 1.0, 99.0)]
MERGED = [SENT[0], SENT[1], STORED[2], STORED[3], STORED[4], STORED[5], STORED[6], SENT[3]]


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@pytest.fixture
def fact(spark, tmp_path):
    path = str(tmp_path / "fact")
    versions.replace_table(spark.createDataFrame(STORED, IMMIGRATION_FACT), path, corrections.by_month())
    return path


def test_newest_version_of_each_record_stays(spark, fact):
    before = versions.current_parts(spark, fact)[1]
    sent = spark.createDataFrame(SENT, IMMIGRATION_FACT)
    for batch in (sent, sent.orderBy("i94port"), sent):
        assert rows(corrections.merge_corrections(spark, fact, batch)) == sorted(map(repr, MERGED))
    after = versions.current_parts(spark, fact)[1]
    assert after["2016/3"] == before["2016/3"]  # a month without corrections isn't written again
    assert after["2016/1"] != before["2016/1"]


@pytest.mark.parametrize("stop_at", ["write_parts", "switch"])
def test_a_stop_leaves_the_old_fact(spark, fact, monkeypatch, stop_at):
    reader = versions.read_table(spark, fact, IMMIGRATION_FACT)

    def stopped(*args):
        if stop_at == "write_parts":
            write(*args)
        raise KeyboardInterrupt

    write = versions.write_parts
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(versions, stop_at, stopped)
        corrections.merge_corrections(spark, fact, spark.createDataFrame(SENT, IMMIGRATION_FACT))
    assert rows(versions.read_table(spark, fact, IMMIGRATION_FACT)) == sorted(map(repr, STORED))
    corrections.merge_corrections(spark, fact, spark.createDataFrame(SENT, IMMIGRATION_FACT))
    assert rows(reader) == sorted(map(repr, STORED))  # who reads already keeps the version that was current then


def test_two_writers_cannot_both_replace_a_version(spark, fact):
    number, parts = versions.current_parts(spark, fact)
    versions.switch(spark, fact, parts, number)
    with pytest.raises(RuntimeError, match="has changed"):
        versions.switch(spark, fact, {}, number)
    assert versions.current_parts(spark, fact) == (number + 1, parts)


def test_nothing_to_correct(spark, fact, tmp_path):
    none = spark.createDataFrame([], IMMIGRATION_FACT)
    assert rows(corrections.merge_corrections(spark, fact, none)) == sorted(map(repr, STORED))
    assert corrections.merge_corrections(spark, str(tmp_path / "new"), none).count() == 0
    assert corrections.merge_corrections(spark, str(tmp_path / "new"), spark.createDataFrame(SENT, IMMIGRATION_FACT)).count() == 4


def test_corrections_are_computed_once(spark, fact):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    corrections.merge_corrections(spark, fact, spark.createDataFrame(SENT, IMMIGRATION_FACT).mapInArrow(count, IMMIGRATION_FACT)).count()
    assert seen.value == len(SENT)
