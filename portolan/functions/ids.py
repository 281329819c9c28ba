"""Exact row numbering without funnelling a group through one task.

``Window.orderBy(...)`` without a partition, or ``Window.partitionBy(g)`` over a group holding a
third of all rows, sends that whole set to one task. The helpers here number rows the way a
sort-based rank would, but spread the work: rows are range-partitioned on (group, order), each
partition is sorted locally, and every row learns its position from a small table of per-partition
counts.

The partitioned, position-tagged rows are written once to the shared checkpoint folder and read
back before the counts are taken: the range partitioner picks its bounds from a sample, so two
separate evaluations could partition differently and positions would no longer agree with the
counts.

The count table has at most (partitions + groups - 1) rows, because each partition holds a
contiguous run of the (group, order) sequence. These helpers are therefore for few groups: dense
dimension keys (no group at all) or a handful of classes. For millions of small groups an ordinary
``Window.partitionBy`` is the better tool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from portolan.sources.sinks import stage_table

_PID = "__rw_pid"
_POS = "__rw_pos"
_CNT = "__rw_cnt"
_START = "__rw_start"
_BEFORE = "__rw_before"
_SIZE = "__rw_size"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _running_weight(weight_col: str):
    """Per partition (already sorted), the sum of ``weight_col`` over the rows before each row.
    Runs inside each task on Arrow batches; the total carries over from batch to batch."""

    def run(batches):
        before = 0
        for pdf in batches:
            w = pdf[weight_col].astype("int64")
            cum = w.cumsum()
            pdf[_POS] = before + cum - w
            if len(w):
                before += int(cum.iloc[-1])
            yield pdf

    return run


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row inside its group (NULL group values
    equal) when the group is sorted by ``order_cols`` (sort expressions such as
    ``F.col("x").asc_nulls_last()``). Rows that tie on the order receive distinct consecutive
    positions. ``size_col``, if given, receives the group's row count.

    With ``weight_col`` (a non-negative integer column) each row stands for that many rows: its
    rank is the total weight of the rows before it in its group, and the size is the group's
    total weight. This ranks (value, multiplicity) pairs, so a value repeated a billion times is
    one row and cannot pile up in one partition.
    """
    n = _partitions(df, num_partitions)
    group_keys = [F.col(g).asc_nulls_first() for g in group_cols]
    keys = group_keys + list(order_cols)

    # 1. Range-partition on (group, order), sort each partition and tag every row with its
    #    partition and its position inside it; a large group spans many consecutive partitions.
    pid = F.spark_partition_id()
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn(_PID, pid)
    if weight_col is None:
        # monotonically_increasing_id() is (partition << 33) + row index.
        computed = ranged.withColumn(
            _POS, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        )
        weight = F.lit(1)
    else:
        schema = StructType(ranged.schema.fields + [StructField(_POS, LongType(), False)])
        computed = ranged.mapInPandas(_running_weight(weight_col), schema)
        weight = F.col(weight_col)
    tagged = stage_table(computed, "ranked")

    # 2. Per (partition, group) totals: where each group starts inside a partition, and how much
    #    of it sits in earlier partitions.
    counts = tagged.groupBy(_PID, *group_cols).agg(F.sum(weight).cast("long").alias(_CNT))
    before = Window.unboundedPreceding
    in_part = Window.partitionBy(_PID).orderBy(*group_keys).rowsBetween(before, -1)
    in_group = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(before, -1)
    offset_cols = [
        F.col(_PID).alias("__rw_opid"),
        *[F.col(g).alias(f"__rw_g{i}") for i, g in enumerate(group_cols)],
        F.coalesce(F.sum(_CNT).over(in_part), F.lit(0)).alias(_START),
        F.coalesce(F.sum(_CNT).over(in_group), F.lit(0)).alias(_BEFORE),
    ]
    if size_col:
        offset_cols.append(F.sum(_CNT).over(Window.partitionBy(*group_cols)).alias(_SIZE))
    # At most partitions + groups - 1 rows (see the module notes). Stored, so that Spark knows its
    # size and sends it to every task only if it is small.
    offsets = stage_table(counts.select(*offset_cols), "rank-offsets")

    cond = tagged[_PID] == offsets["__rw_opid"]
    for i, g in enumerate(group_cols):
        cond = cond & tagged[g].eqNullSafe(offsets[f"__rw_g{i}"])
    joined = tagged.join(offsets, cond, "inner")
    out = joined.withColumn(rank_col, F.col(_POS) - F.col(_START) + F.col(_BEFORE))
    if size_col:
        out = out.withColumn(size_col, F.col(_SIZE))
    helpers = [_PID, _POS, "__rw_opid", _START, _BEFORE, _SIZE]
    helpers += [f"__rw_g{i}" for i in range(len(group_cols))]
    return out.drop(*helpers)


def ordered_id(
    df: DataFrame,
    order_cols: Sequence[Column],
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a dense 64-bit key ``id_col`` = 0..n-1 following ``order_cols``.

    Unlike ``monotonically_increasing_id()`` the keys are the same on every run over the same
    rows, and unlike a global ``row_number()`` window no single task sees every row.
    """
    return rank_within(df, [], order_cols, rank_col=id_col, num_partitions=num_partitions)
