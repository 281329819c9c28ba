"""Spark jobs that turn raw traveller arrival records, city temperatures, city demographics,
airport lists and residence-country codes into a Parquet star schema, and answer questions over it.

Layout:

* ``portolan.functions`` -- column expressions: arrival-date decoding, calendar parts, missing-value
  tests and distributed row numbering.
* ``portolan.sources`` -- declared schemas, readers (Parquet, CSV, JSON) and writers.
* ``portolan.operators`` -- cleaning, deterministic deduplication, lookups, statistics, profiling
  and quality checks.
* ``portolan.plans`` -- star-schema table builders, reports and the load pipelines.
* ``portolan.streaming`` -- Structured Streaming versions of the arrival loads.

Every function takes DataFrames or paths from its caller; nothing reads a fixed location.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
