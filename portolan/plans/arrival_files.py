"""Arrivals from monthly SAS files: those that are new or were replaced since the last run are loaded.

The warehouse is a versioned table (:mod:`portolan.sources.versions`) whose parts are the fact rows of each
file, the calendar, the country table and the log of each run. A run adds one version, so readers see fact,
dimensions and log change together, and a run that stops midway changes nothing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portolan.operators.cleaning import clean_arrivals
from portolan.operators.quality import check_non_empty, require_passed
from portolan.plans import model
from portolan.plans.warehouse import table_location, write_dimensions_from_fact
from portolan.sources import versions
from portolan.sources.sas import describe_files, read_sas
from portolan.sources.schemas import ARRIVALS, IMMIGRATION_FACT, STAR_TABLES
from portolan.sources.sinks import read_parquet

FACT, LOG = "fact ", "log "
DIMENSIONS = ("immigration_calendar", "country")
LOG_SCHEMA = (
    "run int, file_name string, action string, sha256 string, records long, fact_rows long, first_arrival date, last_arrival date"
)


def load_arrival_files(
    spark: SparkSession, files: Sequence[str], readings: DataFrame, residence_codes: DataFrame, warehouse: str, strict: bool = False
) -> DataFrame:
    """Bring ``warehouse`` up to date with ``files`` and return the log of all runs, one row per run and file.

    A file goes by its name, whatever its folder. It is ``loaded`` if the name is new, ``replaced`` if its bytes
    differ from those last loaded under the name, and otherwise ``skipped`` without being decoded. Rows of
    files that aren't among ``files`` any more stay. Calendar and country are rebuilt from the whole fact if
    any file was loaded. Raises if a file holds fewer or more records than it states, and with ``strict`` if a
    table would be empty; the warehouse then stays as it was.
    """
    paths = {posixpath.basename(p): p for p in files}
    if len(paths) < len(files):
        raise ValueError("two arrival files have the same name")
    number, parts = versions.current_parts(spark, warehouse)
    log = _log(spark, parts)
    known = {r.file_name: r.last for r in log.groupBy("file_name").agg(F.max_by(F.struct(*log.columns), "run").alias("last")).collect()}
    found = {posixpath.basename(r.path): r for r in describe_files(spark, files).collect()}  # a short row per file
    changed = [name for name in sorted(found) if name not in known or known[name].sha256 != found[name].sha256]
    stored = {}
    if changed:
        parts = parts | _write_facts(spark, {n: paths[n] for n in changed}, sum(found[n].records for n in changed), warehouse)
        parts = parts | _write_dimensions(spark, parts, readings, residence_codes, warehouse)
        stored = {r.folder: r for r in _per_folder(spark, [parts[FACT + n] for n in changed]).collect()}
    if strict:
        tables = {t: _table(spark, parts, t) for t in ("immigration_fact", *DIMENSIONS)}
        require_passed(check_non_empty(tables))
    run, rows = 1 + max((r.run for r in known.values()), default=0), []
    for name in sorted(found):
        if name in changed:
            new = stored.get(posixpath.basename(parts[FACT + name]))
            counts = (found[name].records, *(new[1:] if new else (0, None, None)))
            rows.append((run, name, "replaced" if name in known else "loaded", found[name].sha256, *counts))
        else:
            rows.append((run, name, "skipped", *known[name][3:]))
    logged = versions.write_parts(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), warehouse, {})
    versions.switch(spark, warehouse, parts | {f"{LOG}{run}": logged[""]}, number)
    return read_load_log(spark, warehouse)


def read_load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """What each run did with each file that it found, and how many fact rows came from it after the run."""
    return _log(spark, versions.current_parts(spark, warehouse)[1])


def read_loaded(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The stored ``immigration_fact``, ``immigration_calendar`` or ``country`` table."""
    return _table(spark, versions.current_parts(spark, warehouse)[1], table)


def check_loaded(spark: SparkSession, warehouse: str) -> DataFrame:
    """Non-empty check of the three stored tables."""
    parts = versions.current_parts(spark, warehouse)[1]
    return check_non_empty({t: _table(spark, parts, t) for t in ("immigration_fact", *DIMENSIONS)})


def _log(spark: SparkSession, parts: dict[str, str]) -> DataFrame:
    folders = [f for name, f in parts.items() if name.startswith(LOG)]
    return spark.read.schema(LOG_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LOG_SCHEMA)


def _table(spark: SparkSession, parts: dict[str, str], table: str) -> DataFrame:
    if table != "immigration_fact":
        return read_parquet(spark, parts[table], STAR_TABLES[table]) if table in parts else spark.createDataFrame([], STAR_TABLES[table])
    return versions.read_parts(spark, [f for name, f in parts.items() if name.startswith(FACT) and f], IMMIGRATION_FACT)


def _write_facts(spark: SparkSession, paths: dict[str, str], records: int, warehouse: str) -> dict[str, str]:
    """Store the fact rows of each file as a part; a file without any has an empty folder name."""
    read = Observation("records_read")
    raw = read_sas(spark, list(paths.values()), ARRIVALS, "_file").observe(read, F.count(F.lit(1)).alias("rows"))
    fact = model.build_fact(clean_arrivals(raw, besides=("_file",)))
    written = versions.write_parts(fact, warehouse, {"file": F.md5("_file")})
    if read.get["rows"] != records:
        versions.discard(spark, list(written.values()))
        raise ValueError(f"the arrival files state {records} records but hold {read.get['rows']}")
    return {FACT + name: written.get(md5(path.encode()).hexdigest(), "") for name, path in paths.items()}


def _write_dimensions(
    spark: SparkSession, parts: dict[str, str], readings: DataFrame, residence_codes: DataFrame, warehouse: str
) -> dict[str, str]:
    folder = posixpath.join(warehouse, f"run-{uuid.uuid4().hex[:12]}")
    write_dimensions_from_fact(spark, _table(spark, parts, "immigration_fact"), readings, residence_codes, folder)
    return {t: table_location(folder, t) for t in DIMENSIONS}


def _per_folder(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Rows and first and last arrival of the fact rows in each folder."""
    facts = versions.read_parts(spark, [f for f in folders if f], IMMIGRATION_FACT)
    if not any(folders):
        return spark.createDataFrame([], "folder string, fact_rows long, first_arrival date, last_arrival date")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder")
    return facts.groupBy(folder).agg(F.count("*").alias("fact_rows"), F.min("arrdate").alias("first_arrival"), F.max("arrdate").alias("last_arrival"))
