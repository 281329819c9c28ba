"""Load pipelines, monthly reload, streaming restart and plan shape, on the smallest tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from portolan.operators.cleaning import clean_arrivals
from portolan.plans import arrivals, climate, model, places, profiles, warehouse
from portolan.plans.corrections import by_month
from portolan.sources import read_all_raw, read_raw, schemas, versions
from portolan.streaming import run_to_end, start_fact_stream


def _out(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="portolan-pipe-"), name)


def _report(df):
    return {r["table_name"]: (r["row_count"], r["passed"]) for r in df.collect()}


def test_full_load_writes_five_tables_and_rerun_replaces_them(spark):
    raw = read_all_raw(spark, data_dir("sf0.001"))
    out = _out("star")
    first = _report(warehouse.load_warehouse(spark, raw, out))
    assert set(first) == set(warehouse.TABLE_FOLDERS) and all(p for _, p in first.values())
    assert first["immigration_fact"][0] == clean_arrivals(raw["arrivals"]).count()
    calendar_dirs = glob.glob(os.path.join(out, "immigration_calendar", "arrival_year=*", "arrival_month=*", "arrival_week=*"))
    assert calendar_dirs
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in calendar_dirs)
    again = _report(warehouse.load_warehouse(spark, raw, out))
    assert again == first
    cal = warehouse.read_star_table(spark, out, "immigration_calendar")
    assert cal.where(F.col("arrdate").isNull()).count() == 1


def test_a_load_stopped_midway_and_run_again_leaves_the_tables_of_a_clean_one(spark):
    raw, clean, again = read_all_raw(spark, data_dir("odd")), _out("clean"), _out("again")
    warehouse.load_warehouse(spark, raw, clean)
    early = raw | {"arrivals": raw["arrivals"].where("i94mon < 4")}
    with pytest.raises(KeyError):  # stops after three tables, with fewer rows than they should have
        warehouse.load_warehouse(spark, {k: v for k, v in early.items() if k != "city_demographics"}, again)
    warehouse.load_warehouse(spark, raw, again)
    for table in warehouse.TABLE_FOLDERS:
        tables = [warehouse.read_star_table(spark, out, table) for out in (clean, again)]
        assert tables[0].count() == tables[1].count() > 0
        assert tables[0].exceptAll(tables[1]).isEmpty() and tables[1].exceptAll(tables[0]).isEmpty(), table


def test_reload_month_replaces_only_that_month(spark):
    raw = read_all_raw(spark, data_dir("sf0.001"))
    out = _out("reload")
    fact_path = os.path.join(out, "fact")
    fact = model.build_fact(clean_arrivals(raw["arrivals"]))
    start = fact.where((F.col("i94mon") <= 3) | ((F.col("i94mon") == 4) & (F.col("immigrant_id") % 2 == 0)))
    versions.replace_table(start, fact_path, by_month())
    before = {(r[0], r[1]): r[2] for r in start.groupBy("i94yr", "i94mon").count().collect()}
    stored = warehouse.reload_month(
        spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], fact_path, out, 4
    )
    after = {(r[0], r[1]): r[2] for r in stored.groupBy("i94yr", "i94mon").count().collect()}
    april = {(r[0], r[1]): r[2] for r in fact.where("i94mon = 4").groupBy("i94yr", "i94mon").count().collect()}
    assert april[(2016.0, 4.0)] > before[(2016.0, 4.0)]
    assert after == {k: n for k, n in before.items() if k[1] != 4} | april
    # The calendar was rebuilt from the whole stored fact, not from April alone.
    cal = warehouse.read_star_table(spark, out, "immigration_calendar")
    assert cal.where(F.col("arrival_month") == 1).count() > 0


def test_reload_month_leaves_nothing_stored_under_other_years(spark):
    raw = read_all_raw(spark, data_dir("sf0.001"))
    out = _out("reload-years")
    fact = model.build_fact(clean_arrivals(raw["arrivals"])).where("i94mon = 4 AND i94yr = 2016").limit(20)
    years = F.explode(F.array(F.lit(2015.0), F.lit(None), F.lit(float("nan")), F.lit(2016.0)))
    start = fact.where("i94mon = 4").withColumn("i94yr", years)
    versions.replace_table(start, out + "/fact", by_month())
    batch = raw["arrivals"].where("i94mon = 4 AND i94yr = 2016")
    for _ in range(2):
        stored = warehouse.reload_month(spark, batch, raw["city_temperatures"], raw["residence_codes"], out + "/fact", out, 4)
        assert [tuple(r) for r in stored.groupBy("i94yr", "i94mon").count().collect()] == [(2016, 4, batch.count())]


def test_fact_stream_survives_restart_without_repeats(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "arrivals")
    root = _out("stream")
    source = os.path.join(root, "in")
    for m in (1, 2):
        raw.where(F.col("i94mon") == m).coalesce(1).write.parquet(os.path.join(source, f"m{m:02d}"))
    glob_path = os.path.join(source, "*")
    fact_path, checkpoint = os.path.join(root, "fact"), os.path.join(root, "cp")
    run_to_end(start_fact_stream(spark, glob_path, fact_path, checkpoint))
    run_to_end(start_fact_stream(spark, glob_path, fact_path, checkpoint))  # nothing new: no repeats
    raw.where(F.col("i94mon") == 3).coalesce(1).write.parquet(os.path.join(source, "m03"))
    run_to_end(start_fact_stream(spark, glob_path, fact_path, checkpoint))
    got = spark.read.schema(schemas.IMMIGRATION_FACT).parquet(fact_path)
    want = model.build_fact(clean_arrivals(raw.where(F.col("i94mon").isin(1, 2, 3))))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        climate.arrivals_by_climate,
        arrivals.arrivals_by_port_month,
        arrivals.stay_length_by_visa_type,
        places.arrivals_by_state,
        model.fact_table,
        profiles.profile_numeric_arrivals,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_joins_are_broadcast_and_aggregated_first(spark):
    plan = _plan(arrivals.arrivals_country_lookup(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    plan = _plan(places.arrivals_by_state(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "partial_count" in plan


def test_scans_are_pruned_and_filters_pushed(spark):
    df = places.airports_by_country_type(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<type:string,elevation_ft:double,iso_country:string,gps_code:string>" in plan
    temps = model.cleaned_readings(spark, data_dir("sf0.001"))
    assert "PushedFilters: [IsNotNull(AverageTemperature)" in _plan(temps)


def test_fact_write_observes_cleaning_counts(spark):
    raw = read_all_raw(spark, data_dir("odd"))
    audit = []
    out = _out("observed")
    warehouse.load_arrivals_star(
        spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], out, audit=audit
    )
    assert audit == [("clean_arrivals", raw["arrivals"].count(), clean_arrivals(raw["arrivals"]).count())]


def test_strict_load_rejects_a_code_with_two_names(spark):
    raw = dict(read_all_raw(spark, data_dir("sf0.001")))
    out = _out("strict")
    # The given lookup lists some codes twice, with two spellings.
    with pytest.raises(ValueError, match="country"):
        warehouse.load_warehouse(spark, raw, out, strict=True)
    raw["residence_codes"] = raw["residence_codes"].dropDuplicates(["code"])
    report = _report(warehouse.load_warehouse(spark, raw, _out("strict-ok"), strict=True))
    assert all(p for _, p in report.values())


def test_climate_bands_from_the_star_match_the_raw_path(spark):
    folder = data_dir("odd")
    raw = read_all_raw(spark, folder)
    out = _out("star-climate")
    warehouse.load_arrivals_star(
        spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], out
    )
    fact = warehouse.read_star_table(spark, out, "immigration_fact")
    from_star = climate.climate_bands_from_star(fact, warehouse.read_star_table(spark, out, "country"))
    assert sorted(map(tuple, from_star.collect())) == sorted(
        map(tuple, climate.arrivals_by_climate(spark, folder).collect())
    )
    scan = _plan(from_star)
    assert "ReadSchema: struct<country_residence_code:double>" in scan


def test_country_dimension_joins_are_broadcast(spark):
    plan = _plan(model.country_dimension(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2


def test_calendar_reads_prune_partitions(spark):
    out = _out("calendar")
    warehouse.dim_calendar(spark, data_dir("sf0.001"), output_dir=out)
    cal = warehouse.read_star_table(spark, out, "immigration_calendar")
    q = cal.where((F.col("arrival_year") == 2016) & (F.col("arrival_month") == 4))
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(arrival_year" in plan
    assert q.count() == q.where(F.month("arrdate") == 4).count() > 0


def test_star_views_answer_spark_sql(spark):
    raw = read_all_raw(spark, data_dir("sf0.001"))
    out = _out("views")
    warehouse.load_warehouse(spark, raw, out)
    names = warehouse.register_star_views(spark, out)
    assert set(names) == set(warehouse.TABLE_FOLDERS)
    n = spark.sql(
        "SELECT count(*) FROM immigration_fact f JOIN immigration_calendar c ON f.arrdate = c.arrdate"
    ).first()[0]
    dated = spark.sql("SELECT count(*) FROM immigration_fact WHERE arrdate IS NOT NULL").first()[0]
    assert n == dated > 0


def test_dedup_pre_aggregates_before_its_shuffle(spark):
    from portolan.operators import keep_first

    rows = [("hot", float(i % 7), i) for i in range(3000)] + [(f"k{i}", 1.0, i) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, v double, i int")
    plan = _plan(keep_first(df, ["k"]))
    partial = plan.index("partial_min")
    shuffle = plan.index("Exchange hashpartitioning(k")
    # The tree prints top-down, so the partial aggregate sits below (after) the exchange.
    assert partial > shuffle
    got = {r["k"]: (r["v"], r["i"]) for r in keep_first(df, ["k"]).collect()}
    assert got["hot"] == (0.0, 0) and len(got) == 1501
