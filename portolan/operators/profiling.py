"""Column profiles as distributed aggregates returning DataFrames.

Each profile is one wide aggregate over the table (one pass, partial aggregation per task) that is
then unpivoted to one row per column. Only the small result ever leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from portolan.functions.missing import is_floating, is_missing
from portolan.operators.stats import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it like a NULL."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if is_floating(df, name) else c


def to_long(
    wide: DataFrame, ids: Sequence[str], stats: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``<stat>__<column>`` fields of a wide aggregate into one row per column."""
    per_column = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{s}__{c}").alias(s) for s in stats])
        for c in columns
    ]
    return wide.select(*ids, F.explode(F.array(*per_column)).alias("__p")).select(*ids, "__p.*")


def _near_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[tuple[float, float]]]:
    """Per column, ranges of values that hold its exact quartiles: a sketch proposes them, and counting the values
    below and up to each proves them. Columns without proof, such as very short ones, are left out."""
    values = {c: present(df, c).cast("double") for c in columns}
    around = [p + d for p in QUARTILES.values() for d in (-0.001, 0.001)]
    edges = df.agg(*[F.percentile_approx(v, around, 10000).alias(c) for c, v in values.items()]).first()
    ranges = {c: list(zip(edges[c][::2], edges[c][1::2])) for c in columns if edges[c]}
    if not ranges:
        return {}
    counts = [F.count(values[c]).alias(f"n__{c}") for c in ranges]
    for c, found in ranges.items():
        for i, (low, high) in enumerate(found):
            counts += [F.count_if(values[c] < low).alias(f"below{i}__{c}"), F.count_if(values[c] <= high).alias(f"upto{i}__{c}")]
    seen = df.agg(*counts).first()

    def proven(c: str) -> bool:
        at = [p * (seen[f"n__{c}"] - 1) for p in QUARTILES.values()]
        return all(seen[f"below{i}__{c}"] <= math.floor(x) and math.ceil(x) < seen[f"upto{i}__{c}"] for i, x in enumerate(at))

    return {c: found for c, found in ranges.items() if proven(c)}


def _moved_to(ranges: Sequence[tuple[float, float]], v: Column) -> Column:
    """``v`` where it is in one of the ascending ranges, else the nearest range's end below it or, below all of
    them, the first one's beginning. This keeps the order of values, so those inside keep their ranks."""
    inside = reduce(Column.__or__, [v.between(low, high) for low, high in ranges])
    moved = F.when(inside, v)
    for _, high in reversed(ranges):
        moved = moved.when(v > high, F.lit(high))
    return moved.when(v < ranges[0][0], F.lit(ranges[0][0]))


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: n, mean, sample standard deviation (NULL when n < 2), min, exact 25/50/75
    percentiles by linear interpolation, and max, over non-missing values.

    Only values near a quartile are sorted. All others are moved to the edge of that range, where equal values
    are counted together."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for c in columns:
        v = present(df, c)
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.avg(v).cast("double").alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).cast("double").alias(f"min__{c}"),
            F.max(v).cast("double").alias(f"max__{c}"),
        ]
    base = to_long(df.agg(*aggs), [], ["n", "mean", "stddev", "min", "max"], columns)

    near = _near_quartiles(df, columns)
    needed = {c: present(df, c).cast("double") for c in columns}
    needed |= {c: _moved_to(ranges, needed[c]) for c, ranges in near.items()}
    values = to_long(df.select(*[v.alias(f"v__{c}") for c, v in needed.items()]), [], ["v"], columns)
    quartiles = exact_quantiles(values, ["column"], "v", QUARTILES)
    joined = base.join(quartiles, "column", "left")
    return joined.select("column", "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def profile_numeric_approx(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Per numeric column: exact n, min and max, and 25/50/75 percentiles from a mergeable
    quantile sketch (``percentile_approx``); each is an actual value whose rank is within
    n / ``accuracy`` of the exact one. Memory per task is bounded by ``accuracy``, not by n."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for c in columns:
        v = present(df, c).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
            q.alias(f"q__{c}"),
        ]
    long = to_long(df.agg(*aggs), [], ["n", "min", "q", "max"], columns)
    return long.select(
        "column",
        "n",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def profile_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-missing count n, distinct values, the most frequent value as text (ties to
    the smallest text) and its frequency. Numbers are compared by value and shown as text."""
    columns = list(columns or df.columns)
    counts = to_long(
        df.agg(*[F.count(present(df, c)).alias(f"n__{c}") for c in columns]), [], ["n"], columns
    )
    values = to_long(
        df.select(*[present(df, c).alias(f"v__{c}") for c in columns]).select(
            # adding 0.0 turns -0.0 into the equal 0.0
            *[(F.col(f"v__{c}") + 0.0 if df.schema[c].dataType.typeName() in ("double", "float") else F.col(f"v__{c}")).cast("string").alias(f"v__{c}") for c in columns]
        ),
        [],
        ["v"],
        columns,
    ).where(F.col("v").isNotNull())
    freq = values.groupBy("column", "v").agg(F.count(F.lit(1)).alias("freq"))
    top = freq.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("v").alias("v"))).alias("__top"),
    )
    joined = counts.join(top, "column", "left")
    return joined.select(
        "column",
        "n",
        F.coalesce(F.col("distinct"), F.lit(0)).alias("distinct"),
        F.col("__top.v").alias("top"),
        (-F.col("__top.neg")).alias("freq"),
    )


def _missing_wide(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.count_if(is_missing(df, c)).alias(f"missing__{c}") for c in columns]


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): missing values (NULL, or NaN in a floating column), the table's row
    count and the missing share. One aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("rows"), *_missing_wide(df, df.columns))
        long = to_long(wide, ["rows"], ["missing"], df.columns)
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column",
                "missing",
                "rows",
                F.try_divide(F.col("missing"), F.col("rows")).alias("share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def missingness_by_bucket(df: DataFrame, bucket: str | Column, bucket_name: str) -> DataFrame:
    """Per (bucket, column): the bucket's rows and the share of them missing that column. The
    caller picks the bucket, e.g. the monthly batch or a range of row numbers."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    wide = df.groupBy(b.alias(bucket_name)).agg(
        F.count(F.lit(1)).alias("rows"), *_missing_wide(df, df.columns)
    )
    long = to_long(wide, [bucket_name, "rows"], ["missing"], df.columns)
    return long.select(
        bucket_name,
        "column",
        "rows",
        (F.col("missing") / F.col("rows")).alias("missing_share"),
    )


def missing_together(df: DataFrame, sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Per set of so many columns: ``columns`` (their names in table order), the rows in which all of them
    are missing, and that count's share of all rows (NULL for an empty table). Sets that are never missing
    together are listed too.

    Rows are first counted by which columns they lack, so only distinct patterns are taken apart.
    """
    names = df.columns
    words = [range(i, min(i + 62, len(names))) for i in range(0, len(names), 62)]
    bits = [reduce(Column.bitwiseOR, [F.when(is_missing(df, names[i]), 1 << (i - w[0])).otherwise(0).cast("long") for i in w]) for w in words]
    patterns = df.groupBy(*[b.alias(f"__w{k}") for k, b in enumerate(bits)]).agg(F.count(F.lit(1)).alias("__n"))
    lacking = [F.when(F.col(f"__w{k}").bitwiseAND(F.lit(1 << (i - w[0])).cast("long")) != 0, i) for k, w in enumerate(words) for i in w]
    everything = df.sparkSession.range(1).select(F.array(*[F.lit(i) for i in range(len(names))]).alias("__lacking"), F.lit(0).cast("long").alias("__n"))
    counted = patterns.select(F.array_compact(F.array(*lacking)).alias("__lacking"), "__n").unionAll(everything)

    def longer(sets: Column) -> Column:
        later = lambda s: F.filter("__lacking", lambda i: i > F.element_at(s, -1))
        return F.flatten(F.transform(sets, lambda s: F.transform(later(s), lambda i: F.concat(s, F.array(i)))))

    by_size = [F.transform("__lacking", lambda i: F.array(i))]
    while len(by_size) < max(sizes):
        by_size.append(longer(by_size[-1]))
    sets = counted.select(F.explode(F.concat(*[by_size[n - 1] for n in sizes])).alias("__set"), "__n")
    rows = patterns.agg(F.sum("__n").alias("rows")).scalar()
    listed = F.array(*[F.lit(n) for n in names])
    return sets.groupBy("__set").agg(F.sum("__n").alias("missing_together")).select(
        F.transform("__set", lambda i: F.get(listed, i)).alias("columns"), "missing_together", F.try_divide("missing_together", rows).alias("share")
    )


def sparse_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Columns whose missing share is at least ``threshold``, with that share."""
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *_missing_wide(df, df.columns))
    long = to_long(wide, ["rows"], ["missing"], df.columns)
    share = F.try_divide(F.col("missing"), F.col("rows"))
    return long.select("column", share.alias("missing_share")).where(
        F.col("missing_share") >= threshold
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8, keep: Sequence[str] = ()) -> DataFrame:
    """``df`` without the columns whose missing share is at least ``threshold`` (columns in
    ``keep`` always stay). One aggregate pass finds them; only the column names, bounded by the
    schema's width, come back to the driver."""
    sparse = [r["column"] for r in sparse_columns(df, threshold).collect()]
    return df.drop(*[c for c in sparse if c not in keep])
