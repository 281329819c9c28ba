"""Exact grouped percentiles and correlation.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one task's memory,
and a ``Window.partitionBy(group).orderBy(value)`` sends a whole group to one task; both break on a
group holding a third of the rows. :func:`exact_quantiles` never does either:

1. values are first counted per (group, value), so a value repeated a billion times is one row
   after partial aggregation, and the remaining (group, value) keys are unique;
2. those pairs are ranked by :func:`portolan.functions.ids.rank_within` with their counts as
   weights: a range-partitioned sort, so a large group spreads evenly over many tasks, with ranks
   completed from a small table of per-partition totals;
3. only the values whose rank interval holds a needed order statistic are kept and interpolated.

``percentile_approx`` remains the cheaper choice when a bounded rank error is acceptable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.ids import rank_within


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """Per group (NULL group values equal): for each ``name -> p`` in ``probs``, the percentile
    by linear interpolation between order statistics at position p * (n - 1), over the group's
    non-NULL, non-NaN values. Groups without values do not appear.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    values = df.where(v.isNotNull() & ~F.isnan(v)).select(*group_cols, v.cast("double").alias("__v"))

    # 1. One row per distinct (group, value) with its multiplicity.
    counted = values.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c"))

    # 2. Rank interval [start, end] (0-based) of each distinct value inside its group.
    ranked = rank_within(
        counted,
        group_cols,
        [F.col("__v").asc()],
        rank_col="__start",
        size_col="__n",
        num_partitions=num_partitions,
        weight_col="__c",
    ).withColumn("__end", F.col("__start") + F.col("__c") - 1)

    # 3. Keep the values holding a needed order statistic and interpolate.
    def holds(rank: Column) -> Column:
        return (F.col("__start") <= rank) & (rank <= F.col("__end"))

    pos = {name: (F.col("__n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    needed = reduce(
        lambda a, b: a | b, [holds(F.floor(x)) | holds(F.ceil(x)) for x in pos.values()]
    )
    aggs = [F.max("__n").alias("__n")]
    for name, x in pos.items():
        aggs.append(F.max(F.when(holds(F.floor(x)), F.col("__v"))).alias(f"__lo_{name}"))
        aggs.append(F.max(F.when(holds(F.ceil(x)), F.col("__v"))).alias(f"__hi_{name}"))
    picked = ranked.where(needed).groupBy(*group_cols).agg(*aggs)

    out = [F.col(g) for g in group_cols]
    for name, p in probs.items():
        x = (F.col("__n") - 1) * F.lit(float(p))
        lo, hi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        frac = x - F.floor(x)
        out.append(F.when((frac == 0) | (lo == hi), lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate: NULL with fewer than two rows or when either side is
    constant (ANSI-mode ``corr`` would raise on the zero variance instead)."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
