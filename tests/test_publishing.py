"""Readers see whole, valid loads only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from portolan.__main__ import main
from portolan.plans.publishing import RefusedLoad, publish_if_valid, publish_warehouse, read_published
from portolan.plans.warehouse import load_warehouse, table_location, write_fact
from portolan.sources.tables import read_all_raw


def test_readers_keep_the_last_valid_load(spark, tmp_path):
    raw, published = read_all_raw(spark, data_dir("sf0.001")), str(tmp_path / "published")
    early = raw | {"arrivals": raw["arrivals"].where(F.col("i94mon") < 4)}

    def without_late_dates(out):
        load_warehouse(spark, early, out)
        write_fact(raw["arrivals"], table_location(out, "immigration_fact"))

    with pytest.raises(RefusedLoad, match="immigration_calendar"):
        publish_if_valid(spark, published, without_late_dates)
    assert read_published(spark, published) == {}

    report = {r.table_name: r for r in publish_warehouse(spark, early, published).collect()}
    assert len(report) == 5 and all(r.passed for r in report.values())
    assert report["immigration_calendar"].missing_keys == 0 and report["air_traffic"].missing_keys is None
    before = {name: table.count() for name, table in read_published(spark, published).items()}
    assert before == {name: r.row_count for name, r in report.items()}

    with pytest.raises(RefusedLoad) as refused:
        publish_if_valid(spark, published, without_late_dates)
    failed = {r.table_name: r.missing_keys for r in refused.value.report.where("NOT passed").collect()}
    fact, known = (t["arrivals"].where("arrdate <> 0 AND NOT isnan(arrdate)").selectExpr("floor(arrdate) AS d").distinct() for t in (raw, early))
    assert failed["immigration_calendar"] == fact.subtract(known).count() > 0
    with pytest.raises(KeyError):  # a load that stops midway
        publish_warehouse(spark, {k: t for k, t in raw.items() if k != "airport_codes"}, published)
    assert {name: table.count() for name, table in read_published(spark, published).items()} == before

    assert main(["publish", data_dir("sf0.001"), published]) == 0
    assert read_published(spark, published)["immigration_fact"].count() > before["immigration_fact"]
