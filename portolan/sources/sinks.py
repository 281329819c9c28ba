"""Parquet sinks: whole-table replacement and partitioned layouts.

Writes go through Spark's file commit protocol: task output stays in a hidden ``_temporary``
folder until the job commits, so a run that dies midway leaves nothing a reader picks up, and the
next ``overwrite`` replaces the table wholesale. Nothing is ever appended by a rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
) -> None:
    """Replace the table at ``path`` with ``df``, optionally laid out by ``partition_by``.

    No shuffle is added for the layout: each task writes its own file per partition value, so a
    partition value holding a large share of the rows is still written by many tasks.
    ``max_records_per_file`` bounds file size for very large tables.
    """
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back under its declared schema.

    The schema matters for partitioned tables: a partition column whose values are all NULL would
    otherwise read back as ``void``, and an empty table could not be read at all. Columns come back
    in the schema's order (Spark would otherwise put partition columns last).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint location and return it read
    back. This cuts the lineage: later passes read the stored rows (only the columns they use)
    instead of recomputing them, and a lost executor cannot make a recomputation differ."""
    from portolan.sources.locations import new_location

    path = new_location(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
