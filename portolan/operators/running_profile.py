"""A column profile that grows batch by batch.

What is stored after each batch can be merged: counts, extremes and quantile sketches. So a new batch reads its
own rows and the last stored profile, however much came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.profiling import numeric_columns, present, to_long
from portolan.sources import versions

#: Size of the quantile sketches. Ranks are off by about 0.2% of the values, and hardly ever by 0.5%.
SKETCH_SIZE = 2000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATS = ("n", "min", "max", "sketch")


def _profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for c in columns:
        v = present(rows, c).cast("double")
        aggs += [F.count(v).alias(f"n__{c}"), F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}")]
        aggs.append(F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(f"sketch__{c}"))
    return to_long(rows.agg(*aggs), [], STATS, columns)


def add_batch(rows: DataFrame, table: str, batch: str, columns: Sequence[str] | None = None) -> None:
    """Add the rows of one batch to the profile stored at ``table``, which keeps one profile for every batch: of
    its rows and all before it. Raises if ``batch`` was added before, as its rows would count twice."""
    spark = rows.sparkSession
    number, parts = versions.current_parts(spark, table)
    if batch in parts:
        raise ValueError(f"{table} already holds the batch {batch}")
    profile = _profile(rows, list(columns or numeric_columns(rows)))
    if parts:
        before = spark.read.parquet(list(parts.values())[-1]).select("column", *STATS)
        profile = before.unionByName(profile).groupBy("column").agg(
            F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
        )
    stored = versions.write_parts(profile.withColumn("batch", F.lit(batch)), table, {})
    versions.switch(spark, table, parts | {batch: stored[""]}, number)


def read_profiles(spark: SparkSession, table: str) -> DataFrame:
    """Per batch and column, over all rows up to that batch: ``n``, ``min`` and ``max`` of the present values,
    and approximate quartiles, each a value that occurs."""
    stored = spark.read.parquet(*versions.current_parts(spark, table)[1].values())
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for name, p in QUARTILES.items()]
    return stored.select("batch", "column", "n", "min", *quartiles, "max")
