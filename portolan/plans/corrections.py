"""Corrected arrival records replace the ones they correct in the stored fact.

Arrival files bring some records again with changes, mostly a later departure. Months that hold none of
the corrected records stay as they are; the others are written anew beside the old ones, and readers go
from the old fact to the new one in a single step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.dedup import keep_first
from portolan.sources import versions
from portolan.sources.schemas import FACT_PARTITIONS, IMMIGRATION_FACT
from portolan.sources.sinks import stage_table


def by_month() -> dict[str, Column]:
    """The fact's layout: whole years and months of the monthly files; missing ones are NULL."""
    return {c: F.when(~F.isnan(c), F.col(c)).cast("int") for c in FACT_PARTITIONS}


def has_number() -> Column:
    return F.col("immigrant_id").isNotNull() & ~F.isnan("immigrant_id")


def newest_versions(records: DataFrame) -> DataFrame:
    """One row per record number: the one with the latest departure, a missing one counting as earliest,
    then the smallest by the other columns in table order, with NaN and then NULL last."""
    aged = records.withColumn("__age", F.when(~F.isnan("depdate"), -F.col("depdate")))
    others = [c for c in records.columns if c not in ("immigrant_id", "depdate")]
    return keep_first(aged, ["immigrant_id"], ["__age", *others, "depdate"]).drop("__age")


def merge_corrections(spark: SparkSession, fact: str, corrections: DataFrame) -> DataFrame:
    """Merge ``corrections`` (fact rows) into the versioned table ``fact`` and return it as stored.

    Afterwards every record number among them has one row, the newest version of what was stored and what
    was sent. Rows without a record number stay as they were; corrections without one are left out, as
    they say nothing about what they correct. Merging the same corrections again changes nothing.
    """
    number, parts = versions.current_parts(spark, fact)
    # stored, as it is used several times, and so that Spark knows how few they are and leaves the fact unshuffled
    sent = stage_table(corrections.where(has_number()).select(*IMMIGRATION_FACT.names), "corrections")
    corrected = sent.select("immigrant_id").distinct()
    stored = versions.read_parts(spark, list(parts.values()), IMMIGRATION_FACT)
    months = stored.join(corrected, "immigrant_id", "left_semi").unionByName(sent).select(*[v.alias(c) for c, v in by_month().items()]).distinct()
    changed = {versions.part_name(m) for m in months.collect()}  # as many as there are monthly files, at most
    if not changed:
        return stored
    old = versions.read_parts(spark, [f for name, f in parts.items() if name in changed], IMMIGRATION_FACT)
    merged = newest_versions(old.join(corrected, "immigrant_id", "left_semi").unionByName(sent))
    rows = old.join(corrected, "immigrant_id", "left_anti").unionByName(merged)
    anew = versions.write_parts(rows, fact, by_month())
    versions.switch(spark, fact, {name: f for name, f in parts.items() if name not in changed} | anew, number)
    return versions.read_table(spark, fact, IMMIGRATION_FACT)
