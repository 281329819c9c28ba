"""Reports and key checks on the written star tables, and reloads without rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from portolan.plans import climate, model, star, warehouse
from portolan.sources import schemas, versions
from portolan.sources.tables import read_all_raw


@pytest.fixture(scope="module")
def stored(spark):
    raw, out = read_all_raw(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="portolan-star-")
    warehouse.load_warehouse(spark, raw, out)
    return raw, out


def test_climate_from_star_equals_the_raw_path(spark):
    path = data_dir("odd")
    got = star.arrivals_by_climate_from_star(spark, path).collect()
    assert sorted(got) == sorted(climate.arrivals_by_climate(spark, path).collect())


def test_a_complete_warehouse_lacks_only_states(spark, stored):
    _, out = stored
    assert {r.dimension for r in star.missing_keys(spark, out).collect()} <= {"demographics"}
    star.require_links(spark, out)


@pytest.mark.parametrize("table, key", [("immigration_calendar", "arrdate"), ("country", "country_code")])
def test_a_missing_date_or_country_fails_the_check(spark, stored, table, key):
    raw, _ = stored
    out = tempfile.mkdtemp(prefix="portolan-star-")
    warehouse.load_arrivals_star(spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], out)
    warehouse.load_demographics(spark, raw["city_demographics"], out)
    dim = warehouse.read_star_table(spark, out, table)
    lost = dim.where(F.col(key).isNotNull()).agg(F.min(key)).first()[0]
    rest = spark.createDataFrame(dim.where(~F.col(key).eqNullSafe(F.lit(lost))).collect(), dim.schema)
    rest.write.mode("overwrite").parquet(warehouse.table_location(out, table))
    with pytest.raises(ValueError, match="lacks"):
        star.require_links(spark, out)


def test_dashboard_rows_sum_to_the_fact(spark):
    path = data_dir("odd")
    table = star.arrivals_dashboard_load(spark, path)
    assert table.agg(F.sum("arrivals")).first()[0] == model.fact_table(spark, path).count()
    keys = ["arrival_year", "arrival_month", "country_code", "state_code", "i94visa"]
    assert table.groupBy(*keys).count().where("count > 1").isEmpty()


def test_an_empty_batch_leaves_the_stored_month(spark, stored):
    raw, _ = stored
    out = tempfile.mkdtemp(prefix="portolan-star-")
    month = raw["arrivals"].where("i94yr = 2016 AND i94mon = 4")

    def reload(batch):
        return warehouse.reload_month(spark, batch, raw["city_temperatures"], raw["residence_codes"], f"{out}/fact", out, 4)

    before = reload(month).count()
    with pytest.raises(ValueError, match="no arrivals"):
        reload(month.limit(0))
    assert versions.read_table(spark, f"{out}/fact", schemas.IMMIGRATION_FACT).count() == before > 0
