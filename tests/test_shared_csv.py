"""One delimited file read by several tasks gives the same rows as one task does."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from portolan.sources import read_csv, read_shared_csv, write_csv

SCHEMA = "n int, text string, other string, x double"


def made_up_rows(count):
    draw = random.Random(9)
    parts = ["a", '"', "\n", ",", " ", "é", "NA", "\\", "\r", "long text " * 5, "\n\n"]
    text = lambda: None if draw.random() < 0.1 else "".join(draw.choice(parts) for _ in range(draw.randint(0, 8)))
    return [(i, text(), text(), draw.choice([None, 0.1 + i, float("nan")])) for i in range(count)]


@pytest.fixture
def small_blocks(spark):
    """Splits of 2 KB, so that a small file is shared and many records cross from one into the next."""
    names = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("files", [1, 3])
def test_same_rows_as_one_task_reads(spark, small_blocks, tmp_path, files):
    rows = [*made_up_rows(3000), (None, None, None, None), (-1, "over\nmany\n" * 3000 + '"blocks"', "", 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df.coalesce(1) if files == 1 else df.repartition(files), str(tmp_path / "f"), rows_per_file=0)
    lines = spark.read.text(str(tmp_path / "f")).select(F.col("_metadata.file_block_start"))
    assert lines.distinct().count() > 20  # several tasks share a file
    got = [tuple(r) for r in read_shared_csv(spark, str(tmp_path / "f"), df.schema).collect()]
    assert_same_rows(got, rows)
    assert_same_rows(got, [tuple(r) for r in read_csv(spark, str(tmp_path / "f"), df.schema).collect()])


def test_wrong_header_is_refused(spark, tmp_path):
    (tmp_path / "f.csv").write_text("a,c\n1,2\n")
    with pytest.raises(Exception, match="the header of"):
        read_shared_csv(spark, str(tmp_path), spark.createDataFrame([], "a int, b int").schema)


def test_files_with_a_header_only(spark, tmp_path):
    (tmp_path / "f.csv").write_text("a,b\n")
    (tmp_path / "empty.csv").write_text("")
    assert read_shared_csv(spark, str(tmp_path), spark.createDataFrame([], "a int, b int").schema).count() == 0
