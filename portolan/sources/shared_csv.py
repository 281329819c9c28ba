"""Reading one large delimited file with many tasks, even where quoted text holds line breaks.

Spark deals a text file out in blocks of lines, but can't tell whether a block begins inside quoted text.
So the quotes of every block are counted first: an odd number before a block means that it does. A
second pass then puts each block's lines together into records, which Spark's CSV parser takes apart.
The few records that cross from one block into the next are joined at the end.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portolan.sources.sinks import stage_table

# Python workers need not have this package: what runs in tasks travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS = "record string, file string, block long, begins boolean"


def _inside_quotes(lines: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """For each (file, block): whether it begins inside quoted text, and how many lines it has. One small
    row per block of the file, whose size is at least that of Spark's splits."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("quotes").over(W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1))
    counted = blocks.select("file", "block", F.coalesce(before % 2 == 1, F.lit(False)).alias("inside"), "lines")
    return {(r.file, r.block): (r.inside, r.lines) for r in counted.collect()}


class _Block:
    """Puts the lines of one block together. ``held`` are the lines of a record that is still open."""

    def __init__(self, file: str, start: int, inside: bool, lines: int, header: list[str], sep: str) -> None:
        self.file, self.start, self.inside, self.left, self.header, self.sep = file, start, inside, lines, header, sep
        self.held: list[str] = []
        self.begins = not inside
        self.first = start == 0

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        self.left -= len(lines)
        after = (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.inside) % 2 == 1
        before = np.concatenate([[self.inside], after[:-1]])
        self.inside = bool(after[-1])
        whole = ~(before | after)
        if self.first:  # the header line
            self.first = False
            found = next(csv.reader([lines[0].as_py()], delimiter=self.sep), [])
            if found != self.header:
                raise ValueError(f"the header of {self.file} is {found}, not {self.header}")
            whole[0] = False
        yield _batch(lines.filter(pa.array(whole)))
        parts = np.flatnonzero(before | after)
        for i, text in zip(parts.tolist(), lines.take(pa.array(parts)).to_pylist()):
            self.held.append(text)
            if not after[i]:
                yield self.release(crosses=not self.begins)
                self.begins = True

    def release(self, crosses: bool) -> pa.RecordBatch:
        record = pa.array(["\n".join(self.held)])
        self.held = []
        return _batch(record, self.file, self.start, self.begins) if crosses else _batch(record)

    def end(self) -> Iterator[pa.RecordBatch]:
        if self.left:
            raise RuntimeError(f"{self.file} was split differently than a moment ago: set spark.sql.files.minPartitionNum and read it again")
        if self.held:
            yield self.release(crosses=True)


def _batch(records: pa.Array, file: str | None = None, block: int | None = None, begins: bool | None = None) -> pa.RecordBatch:
    n, types = len(records), (pa.string(), pa.int64(), pa.bool_())
    others = [pa.array([v] * n, t) for v, t in zip((file, block, begins), types)]
    return pa.RecordBatch.from_arrays([records, *others], ["record", "file", "block", "begins"])


def read_shared_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """The records of the delimited files at ``path`` under ``schema``, each file shared by many tasks.

    The same rows as :func:`portolan.sources.text.read_csv` gives: an empty field is NULL, quoted empty text
    stays text, quotes within quoted text are doubled, and every file begins with the schema's column
    names. Files are read twice; the records are stored in the shared folder as Parquet.
    """
    from portolan.sources.text import csv_options

    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *place)
    known, header = spark.sparkContext.broadcast(_inside_quotes(lines)), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            value, file, block = batch.columns
            moved = pc.or_(pc.not_equal(block[1:], block[:-1]), pc.not_equal(file[1:], file[:-1]))
            cuts = [0, *(np.flatnonzero(moved.to_numpy(zero_copy_only=False)) + 1).tolist(), len(value)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                key = file[a].as_py(), block[a].as_py()
                if now is None or key != (now.file, now.start):
                    yield from now.end() if now else ()
                    now = _Block(*key, *known.value[key], header, sep)
                yield from now.add(value[a:b])
        yield from now.end() if now else ()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv("record", columns, csv_options(sep))
    crossing = F.col("file").isNotNull()
    found = lines.mapInArrow(run, RECORDS).where(crossing | (F.col("record") != ""))
    stored = stage_table(
        found.select(F.when(~crossing, parsed).alias("row"), F.when(crossing, F.col("record")).alias("record"), "file", "block", "begins"), "csv-records"
    )
    # at most two parts a block: the end of an earlier record, and the beginning of one that goes on
    number = F.sum(F.col("begins").cast("int")).over(W.partitionBy("file").orderBy("block", "begins"))
    parts = stored.where(crossing).select("file", "block", "begins", "record", number.alias("number"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "begins", "record")))
    joined = parts.groupBy("file", "number").agg(F.array_join(F.transform(ordered, lambda p: p.record), "\n").alias("record"))
    return stored.where(~crossing).select("row.*").unionAll(joined.select(parsed.alias("row")).select("row.*"))
