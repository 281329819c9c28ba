"""Loads that readers see only if every check passes.

A load writes its tables into a folder of its own. They are checked as written, and then one small file
switches readers to all of them at once. A refused load changes nothing for readers.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.quality import check_non_empty
from portolan.plans import star, warehouse
from portolan.sources import schemas, versions
from portolan.sources.sinks import read_parquet, stage_table

#: Tables whose missing keys refuse a load. States may lack demographics, as only some have listed cities.
STRICT_LINKS = ("immigration_calendar", "country")


class RefusedLoad(ValueError):
    """A load that failed its checks. ``report`` has one row per table."""

    def __init__(self, report: DataFrame):
        failed = [r["table_name"] for r in report.where("NOT passed").select("table_name").collect()]
        super().__init__(f"load refused, readers keep the tables they had: {', '.join(sorted(failed))} failed")
        self.report = report


def inspect(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per written star table: ``row_count``, ``missing_keys`` (distinct values of the fact that the table
    lacks; NULL if the fact has no link to it) and ``passed``."""
    tables = {t: warehouse.read_star_table(spark, output_dir, t) for t in warehouse.TABLE_FOLDERS}
    linked = {dimension: table for dimension, table, *_ in star.LINKS}
    missing = star.missing_keys(spark, output_dir).groupBy("dimension").agg(F.count(F.lit(1)).alias("missing_keys"))
    table_of = F.create_map(*[F.lit(x) for pair in linked.items() for x in pair])
    missing = missing.select(table_of[F.col("dimension")].alias("table_name"), "missing_keys")
    checked = check_non_empty(tables).join(missing, "table_name", "left")
    known = F.when(F.col("table_name").isin(*linked.values()), F.coalesce("missing_keys", F.lit(0)))
    sound = ~F.col("table_name").isin(*STRICT_LINKS) | (F.col("missing_keys") == 0)
    return checked.withColumn("missing_keys", known).select("table_name", "row_count", "missing_keys", (F.col("passed") & sound).alias("passed"))


def publish_if_valid(spark: SparkSession, published: str, load: Callable[[str], object]) -> DataFrame:
    """Run ``load``, which writes the five star tables under the folder it is given, and show them to the readers
    of ``published`` if all pass. Returns the report of :func:`inspect`; raises :class:`RefusedLoad` otherwise."""
    number, _ = versions.current_parts(spark, published)
    output_dir = posixpath.join(published, f"load-{uuid.uuid4().hex[:12]}")
    load(output_dir)
    report = stage_table(inspect(spark, output_dir), "load-report")
    if not report.where("NOT passed").isEmpty():
        raise RefusedLoad(report)
    versions.switch(spark, published, {t: warehouse.table_location(output_dir, t) for t in warehouse.TABLE_FOLDERS}, number)
    return report


def publish_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], published: str) -> DataFrame:
    """The whole load from the five raw inputs, shown to readers only if it is valid."""
    return publish_if_valid(spark, published, lambda output_dir: warehouse.load_warehouse(spark, raw, output_dir))


def read_published(spark: SparkSession, published: str) -> dict[str, DataFrame]:
    """The five tables of the newest valid load, all of the same one; none before the first."""
    parts = versions.current_parts(spark, published)[1]
    return {table: read_parquet(spark, folder, schemas.STAR_TABLES[table]) for table, folder in parts.items()}
