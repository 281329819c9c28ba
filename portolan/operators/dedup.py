"""Deduplication with a deterministic survivor.

``dropDuplicates(key)`` keeps an arbitrary row per key, which changes from run to run. Here the
survivor is the row smallest by chosen columns, NULLs last, computed as one grouped ``min`` over a
struct. That is an ordinary aggregate: each task first reduces its own rows to one per key
(partial aggregation), so a key holding a third of all rows ships one row per task, not all of
them, to the shuffle.

Where nearly all keys are unique, there is nothing to reduce, and whole rows are sorted and shuffled in
vain. :func:`split_repeated` first sets the rows apart that have no double, by hashes of their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in which repeated keys are marked: 16 MB, however many keys there are.
MARKS = 1 << 27


def split_repeated(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: those whose ``key`` (NULL equal to NULL) surely no other row has, and
    the rest. All rows of a repeated key are in the rest, beside some whose key only shares its mark.

    Only a hash per row is shuffled. The hashes found twice are marked in a bitmap of fixed size, which every
    task gets. ``df`` is read three times in all, so it should be a stored table or near to one.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(MARKS))
    repeated = df.groupBy(F.xxhash64(*key).alias("__hash")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    slots = repeated.select(F.pmod("__hash", F.lit(MARKS)).alias("__slot"))
    placed = slots.select(F.bitmap_bucket_number("__slot").alias("__bucket"), F.bitmap_bit_position("__slot").alias("__bit"))
    marks = placed.repartition("__bucket").groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__marks"))
    looked_up = df.withColumns({"__at": F.bitmap_bucket_number(slot), "__position": F.bitmap_bit_position(slot)}).join(
        F.broadcast(marks), F.col("__at") == F.col("__bucket"), "left"
    )
    byte = F.conv(F.hex(F.expr("substring(__marks, CAST(__position DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (F.col("__position") % 8).cast("int")) == 1, F.lit(False))
    return looked_up.where(~marked).select(*df.columns), looked_up.where(marked).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for large tables with few copies: rows without a double are not shuffled."""
    # adding 0.0 turns -0.0 into the equal 0.0, as grouping does
    doubles = {f.name: F.col(f.name) + 0.0 for f in df.schema.fields if f.dataType.typeName() == "double"}
    once, several = split_repeated(df.withColumns(doubles), df.columns)
    return once.unionAll(several.distinct())


def keep_first(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """One row per distinct ``key`` (NULL equal to NULL, values compared exactly).

    The surviving row is the smallest by ``order`` (default: every non-key column in table order),
    comparing column by column with NULLs after values. Columns and their order are unchanged;
    ``count_col``, if given, is appended with the number of rows that shared the key.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order = list(rest if order is None else order)
    payload = [c for c in rest if c not in order]

    fields = []
    for i, c in enumerate(order):
        # The NULL flag sorts before the value, so non-NULL values (flag false) come first.
        fields.append(F.col(c).isNull().alias(f"__k{i}_null"))
        fields.append(F.col(c).alias(f"__k{i}"))
    for i, c in enumerate(payload):
        fields.append(F.col(c).alias(f"__p{i}"))

    aggs = [F.min(F.struct(*fields)).alias("__best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    best = df.groupBy(*key).agg(*aggs)
    out_cols = []
    for c in df.columns:
        if c in key:
            out_cols.append(F.col(c))
        elif c in order:
            out_cols.append(F.col(f"__best.__k{order.index(c)}").alias(c))
        else:
            out_cols.append(F.col(f"__best.__p{payload.index(c)}").alias(c))
    if count_col:
        out_cols.append(F.col(count_col))
    return best.select(*out_cols)


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows smallest by ``order`` (NULLs last, column by column). Planned as a
    per-task top-n followed by a merge, so no task holds more than ``n`` rows per input split."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
