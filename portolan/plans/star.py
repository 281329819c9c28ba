"""Reports and checks on the written star tables, which hold arrivals cleaned once and for all.

The fact contributes only the columns a report uses. Its rows are counted per link value first, and
only those counts meet the dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import cleaning as ops
from portolan.operators.dedup import split_repeated
from portolan.plans import climate, model, places, warehouse
from portolan.sources.locations import new_location
from portolan.sources.schemas import DEMOGRAPHICS_RENAMES
from portolan.sources.sinks import write_parquet
from portolan.sources.tables import read_all_raw, read_raw

#: Columns of the fact that link it to a dimension: dimension, its table, its key, the fact's column.
LINKS = (
    ("calendar", "immigration_calendar", "arrdate", "arrdate"),
    ("country", "country", "country_code", "country_residence_code"),
    ("demographics", "demographics", "state_code", "state_code"),
)
#: Dimensions of the subtotals and their columns.
SUBTOTALS = {"month": ("arrival_year", "arrival_month"), "country": ("country_residence_code",), "state": ("state_code",), "visa": ("i94visa",)}
DASHBOARD_PARTITIONS = ("arrival_year", "arrival_month")


def missing_keys(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every date, country and state of the stored fact that its stored dimension lacks: the
    dimension, the value in the column of the fact's own name, and the fact rows that have it. NULL and
    NaN link to nothing and are not reported."""
    fact = warehouse.read_star_table(spark, output_dir, "immigration_fact")
    rows = []
    for dimension, table, key, link in LINKS:
        used = fact.groupBy(link).agg(F.count(F.lit(1)).alias("fact_rows")).where(F.col(link).isNotNull())
        if dict(fact.dtypes)[link] == "double":
            used = used.where(~F.isnan(link))
        keys = warehouse.read_star_table(spark, output_dir, table).select(F.col(key).alias("__key")).distinct()
        values = [
            (F.col(other) if other == link else F.lit(None).cast(dict(fact.dtypes)[other])).alias(other)
            for *_, other in LINKS
        ]
        missing = used.join(keys, F.col(link) == F.col("__key"), "left_anti")
        rows.append(missing.select(F.lit(dimension).alias("dimension"), *values, "fact_rows"))
    return reduce(DataFrame.unionByName, rows)


def require_links(spark: SparkSession, output_dir: str) -> None:
    """Raise if the stored fact has a date or a country that its stored dimension lacks. States may be
    missing, because only some have listed cities."""
    found = missing_keys(spark, output_dir).where(F.col("dimension") != "demographics").first()
    if found:
        raise ValueError(f"the {found['dimension']} table lacks {found['arrdate'] or found['country_residence_code']}")


def load_strictly(spark: SparkSession, raw: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """The whole load, which raises on an empty table, a repeated country code or a missing key."""
    report = warehouse.load_warehouse(spark, raw, output_dir, strict=True)
    require_links(spark, output_dir)
    return report


def dashboard(fact: DataFrame, country: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per calendar month, residence country, destination state and visa category, with the
    country's names and mean temperature and the state's population beside them."""
    counts = fact.groupBy(
        F.year("arrdate").alias("arrival_year"), F.month("arrdate").alias("arrival_month"),
        F.col("country_residence_code").alias("country_code"), "state_code", "i94visa",
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    codes = country.groupBy(F.col("country_code").alias("__code")).agg(
        F.when(F.count("country_name") > 0, F.array_join(F.array_sort(F.collect_set("country_name")), " | ")).alias("country_names"),
        F.expr("avg(DISTINCT average_temperature)").alias("average_temperature"),
    )
    source_names = demographics.withColumnsRenamed({new: old for old, new in DEMOGRAPHICS_RENAMES.items()})
    states = places.state_population(source_names).select(F.col("state_code").alias("__state"), "population", "foreign_born")
    joined = counts.join(codes, F.col("country_code") == F.col("__code"), "left").join(states, F.col("state_code") == F.col("__state"), "left")
    return joined.drop("__code", "__state")


def subtotals(fact: DataFrame) -> DataFrame:
    """Arrivals and distinct travellers for every combination of the ``SUBTOTALS`` dimensions, from none
    (``total``) to all. ``level`` names the dimensions that a row is for; the columns of the others are NULL.

    Travellers with a single record, who are nearly all, count once wherever their record does, so their
    records are added up by the dimensions' values first. All records of any other traveller meet in one
    task, which finds the rows that the traveller counts in.
    """
    columns = [c for part in SUBTOTALS.values() for c in part]
    traveller = F.when(~F.isnan("admnum"), F.col("admnum")).alias("__traveller")
    dated = fact.withColumns({"arrival_year": F.year("arrdate"), "arrival_month": F.month("arrdate")})
    once, several = split_repeated(dated.select(*columns, traveller), ["__traveller"])
    used = {name: F.col("__level").bitwiseAND(F.lit(1 << i)) != 0 for i, name in enumerate(SUBTOTALS)}

    def by_level(rows: DataFrame) -> DataFrame:
        levels = rows.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SUBTOTALS) - 1))))
        return levels.withColumns({c: F.when(used[name], F.col(c)) for name, part in SUBTOTALS.items() for c in part})

    single = by_level(once.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"), F.count("__traveller").alias("__travellers")))
    # records without a traveller, and those of a very frequent one, are counted before they can meet in one task
    stays = several.groupBy(*columns, "__traveller").agg(F.count(F.lit(1)).alias("__n")).repartition("__traveller")
    met = by_level(stays).groupBy("__traveller", "__level", *columns).agg(F.sum("__n").alias("__n"))
    parts = [single, met.withColumn("__travellers", F.col("__traveller").isNotNull().cast("long"))]
    rows = reduce(DataFrame.unionAll, [p.select("__level", *columns, "__n", "__travellers") for p in parts])
    counts = rows.groupBy("__level", *columns).agg(F.sum("__n").alias("arrivals"), F.sum("__travellers").alias("travellers"))
    level = F.concat_ws(", ", *[F.when(is_used, name) for name, is_used in used.items()])
    return counts.select(F.coalesce(F.nullif(level, F.lit("")), F.lit("total")).alias("level"), *columns, "arrivals", "travellers")


# ---------------------------------------------------------------------------------------------
# Jobs: they first write the star tables they read


def arrivals_by_climate_from_star(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The climate bands, answered from the written fact and country tables."""
    output_dir = output_dir or new_location(spark, "climate-star")
    raw = read_all_raw(spark, data_dir)
    warehouse.write_fact(raw["arrivals"], warehouse.table_location(output_dir, "immigration_fact"))
    fact = warehouse.read_star_table(spark, output_dir, "immigration_fact")
    seen = fact.select(F.col("country_residence_code").alias("country_code"))
    country = model.build_country(seen, raw["residence_codes"], ops.clean_temperatures(raw["city_temperatures"]))
    write_parquet(country, warehouse.table_location(output_dir, "country"))
    return climate.climate_bands_from_star(fact, warehouse.read_star_table(spark, output_dir, "country"))


def arrivals_dashboard_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the table behind the tourism dashboards, laid out by arrival year and month, from the
    written star tables, and return it as stored."""
    output_dir = output_dir or new_location(spark, "dashboard")
    raw = read_all_raw(spark, data_dir)
    warehouse.load_arrivals_star(spark, raw["arrivals"], raw["city_temperatures"], raw["residence_codes"], output_dir)
    warehouse.load_demographics(spark, raw["city_demographics"], output_dir)
    star = [warehouse.read_star_table(spark, output_dir, t) for t in ("immigration_fact", "country", "demographics")]
    table, path = dashboard(*star), f"{output_dir.rstrip('/')}/arrivals_dashboard"
    write_parquet(table, path, partition_by=DASHBOARD_PARTITIONS)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def arrivals_subtotals_from_star(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every subtotal of arrivals and travellers by month, country, state and visa category, answered
    from the written fact."""
    output_dir = output_dir or new_location(spark, "subtotals-star")
    warehouse.write_fact(read_raw(spark, data_dir, "arrivals"), warehouse.table_location(output_dir, "immigration_fact"))
    return subtotals(warehouse.read_star_table(spark, output_dir, "immigration_fact"))
