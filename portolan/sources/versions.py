"""Tables that change in one step.

A table is a set of named parts, each a folder of Parquet files that never changes. A version is a small
file that lists the parts. Writers put new parts beside the old ones and then add a version, by a
rename that either happens or doesn't. So readers see the table before a change or after it, a stop at
any point leaves it whole, and parts that a change doesn't concern are neither read nor written. Files of
earlier versions stay, for readers that still use them.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSIONS = "_versions"


def _files(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and a function that makes its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def _newest(spark: SparkSession, table: str) -> int:
    """The number of the newest version, 0 if there is none."""
    files, make = _files(spark, table)
    folder = make(posixpath.join(table, VERSIONS))
    if not files.exists(folder):
        return 0
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != "."), default=0)


def current_parts(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """The newest version's number and its parts: the folder of each by name."""
    number = _newest(spark, table)
    if not number:
        return 0, {}
    text = spark.read.text(posixpath.join(table, VERSIONS, f"{number}.json"), wholetext=True).first().value
    return number, json.loads(text)


def write_parts(df: DataFrame, table: str, layout: Mapping[str, Column]) -> dict[str, str]:
    """Store ``df`` as new parts of ``table``, one for each set of values of ``layout`` (expressions by
    name). Returns the folder of each; readers don't see them before :func:`switch`."""
    spark, run = df.sparkSession, posixpath.join(table, f"run-{uuid.uuid4().hex[:12]}")
    if not layout:
        df.write.parquet(run)
        return {"": run}
    df.withColumns({f"_{name}": value for name, value in layout.items()}).write.partitionBy(*[f"_{n}" for n in layout]).parquet(run)
    files, make = _files(spark, run)
    found = files.globStatus(make(posixpath.join(run, *[f"_{name}=*" for name in layout])))
    folders = [f.getPath().toString() for f in found]
    return {part_name([f.split("=", 1)[1] for f in folder.split("/")[-len(layout) :]]): folder for folder in folders}


def part_name(values: Sequence[object]) -> str:
    """The name of the part with these layout values."""
    return "/".join("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values)


def switch(spark: SparkSession, table: str, parts: Mapping[str, str], after: int) -> None:
    """Make ``parts`` the table, in place of version ``after``. Raises if another writer was faster."""
    files, make = _files(spark, table)
    folder = posixpath.join(table, VERSIONS)
    draft = make(posixpath.join(folder, f".{uuid.uuid4().hex}"))
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(dict(parts), indent=0).encode()))
    out.close()
    final = make(posixpath.join(folder, f"{after + 1}.json"))
    if _newest(spark, table) != after or not files.rename(draft, final):
        files.delete(draft, False)
        raise RuntimeError(f"{table} has changed since version {after}: start again from the newest one")


def read_parts(spark: SparkSession, parts: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of some parts."""
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest version of a table, which later changes don't affect."""
    return read_parts(spark, list(current_parts(spark, table)[1].values()), schema)


def replace_table(df: DataFrame, table: str, layout: Mapping[str, Column] | None = None) -> list[str]:
    """Replace all parts of ``table`` by those of ``df``, in one step. Returns their folders."""
    number, _ = current_parts(df.sparkSession, table)
    parts = write_parts(df, table, layout or {})
    switch(df.sparkSession, table, parts, number)
    return list(parts.values())


def discard(spark: SparkSession, folders: Sequence[str]) -> None:
    """Delete parts that the caller has made itself and replaced since."""
    for folder in folders:
        files, make = _files(spark, folder)
        files.delete(make(folder), True)
