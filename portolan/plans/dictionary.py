"""Arrival records checked against the data dictionary of their source before they are loaded."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.dates import valid_day_offset
from portolan.functions.missing import is_missing
from portolan.operators.cleaning import clean_arrivals
from portolan.plans import model, warehouse
from portolan.sources.locations import new_location
from portolan.sources.sinks import read_parquet, write_parquet
from portolan.sources.tables import read_raw


#: Columns without which a record is faulty.
REQUIRED = ("cicid",)


def _whole(name: str, low: int, high: int) -> Column:
    return F.col(name).between(low, high) & (F.col(name) % 1 == 0)


def _real_date(name: str, form: str) -> Column:
    return F.col(name).rlike(r"^[0-9]{8}\z") & F.try_to_date(F.col(name), form).isNotNull()


def rules() -> dict[str, Column]:
    """What the dictionary says of a column's values, if there is one."""
    return {
        "i94yr": _whole("i94yr", 1000, 9999),
        "i94mon": _whole("i94mon", 1, 12),
        "i94cit": _whole("i94cit", 100, 999),
        "i94res": _whole("i94res", 100, 999),
        "arrdate": valid_day_offset("arrdate"),
        "i94mode": F.col("i94mode").isin(1, 2, 3, 9),
        "depdate": valid_day_offset("depdate"),
        "i94visa": F.col("i94visa").isin(1, 2, 3),
        "dtadfile": _real_date("dtadfile", "yyyyMMdd"),
        "biryear": _whole("biryear", 1000, 9999),
        "dtaddto": (F.col("dtaddto") == "D/S") | _real_date("dtaddto", "MMddyyyy"),
    }


def with_faults(arrivals: DataFrame) -> DataFrame:
    """``arrivals`` with ``faults``: the columns that lack a required value or break their rule, in table
    order and joined by commas; empty for a sound record."""
    broken = {c: is_missing(arrivals, c) for c in REQUIRED} | {c: ~is_missing(arrivals, c) & ~rule for c, rule in rules().items()}
    return arrivals.withColumn("faults", F.concat_ws(", ", *[F.when(broken[c], c) for c in arrivals.columns if c in broken]))


def split_by_faults(arrivals: DataFrame, fact_path: str, quarantine_path: str) -> DataFrame:
    """Write the sound records of cleaned ``arrivals`` as the fact and the others, unchanged but with their
    ``faults``, as the quarantine. Returns the stored quarantine."""
    checked = with_faults(arrivals)
    write_parquet(model.build_fact(checked.where("faults = ''").drop("faults")), fact_path)
    write_parquet(checked.where("faults <> ''"), quarantine_path)
    return read_parquet(arrivals.sparkSession, quarantine_path, checked.schema)


def arrivals_dictionary_check(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the arrival records that agree with their data dictionary, and return the others with their
    faulty columns named."""
    output_dir = output_dir or new_location(spark, "checked-arrivals")
    arrivals = clean_arrivals(read_raw(spark, data_dir, "arrivals"))
    return split_by_faults(arrivals, warehouse.table_location(output_dir, "immigration_fact"), posixpath.join(output_dir, "quarantine"))
