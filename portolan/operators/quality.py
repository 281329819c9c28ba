"""Quality reports: non-empty checks, cleaning audits and key checks between fact and dimensions.

Every report is a small DataFrame built from aggregates, so the counting runs on the executors and
one action collects the whole report. Strict callers can turn a report into an exception with
:func:`require_passed`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: (table_name, row_count, passed), passed exactly when it has rows.
    An empty table reports 0 and false rather than raising."""
    rows = [
        _count(df, "row_count").select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            (F.col("row_count") > 0).alias("passed"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def require_passed(report: DataFrame) -> DataFrame:
    """Raise if any row of a check report failed; otherwise return the report unchanged."""
    failed = [r["table_name"] for r in report.where(~F.col("passed")).select("table_name").collect()]
    if failed:
        raise ValueError(f"quality check failed for: {', '.join(failed)}")
    return report


def require_unique(df: DataFrame, key: Sequence[str], name: str) -> None:
    """Raise if two rows of ``df`` share ``key`` (NULLs equal). Stops at the first repeat found."""
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    if repeated.limit(1).count():
        raise ValueError(f"{name}: repeated key {', '.join(key)}")


def cleaning_audit(steps: Iterable[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per cleaning step (name, input, output): rows before, rows after and rows removed."""
    rows = []
    for name, before, after in steps:
        after_rows = _count(after, "n").scalar()
        rows.append(
            _count(before, "rows_before").select(
                F.lit(name).alias("step"),
                "rows_before",
                after_rows.alias("rows_after"),
                (F.col("rows_before") - after_rows).alias("rows_removed"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def fact_link_counts(fact: DataFrame, links: Sequence[str]) -> DataFrame:
    """Rows of ``fact`` per value of each link column, all links in one pass: a grouping-sets
    aggregate whose rows carry the link columns, ``__n`` and one ``__g<i>`` flag per link (0 on
    the rows grouped by link i). Partial aggregation keeps hot values to one row per task."""
    links = list(links)
    flags = [F.grouping(c).alias(f"__g{i}") for i, c in enumerate(links)]
    return fact.groupingSets([[c] for c in links], *links).agg(
        F.count(F.lit(1)).alias("__n"), *flags
    )


def link_values(counts: DataFrame, links: Sequence[str], link: str) -> DataFrame:
    """The (``__link``, ``__n``) rows of one link from :func:`fact_link_counts`."""
    i = list(links).index(link)
    return counts.where(F.col(f"__g{i}") == 0).select(F.col(link).alias("__link"), "__n")


def check_keys(
    fact: DataFrame,
    links: Iterable[tuple[str, DataFrame, str, str]],
    link_counts: DataFrame | None = None,
) -> DataFrame:
    """Key checks between a fact table and its dimensions.

    ``links`` holds (dimension name, dimension table, key column in the dimension, link column in
    the fact). Per dimension: ``null_keys`` (dimension rows with a NULL key), ``duplicate_keys``
    (distinct non-NULL keys on more than one row), ``orphan_fact_rows`` (fact rows whose non-NULL
    link equals no key) and ``null_fact_links`` (fact rows with a NULL link).

    The fact is reduced once to one row per link value (``link_counts``, from
    :func:`fact_link_counts`, may be passed in when already computed), so the anti-joins that
    find orphans run on tables the size of each dimension's domain, not of the fact.
    """
    links = list(links)
    link_cols = [link for _, _, _, link in links]
    counts = link_counts if link_counts is not None else fact_link_counts(fact, link_cols)
    rows = []
    for name, dim, key, link in links:
        per_key = dim.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
        dim_stats = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).alias(
                "null_keys"
            ),
            F.count_if(F.col("__key").isNotNull() & (F.col("__n") > 1)).alias("duplicate_keys"),
        )
        per_link = link_values(counts, link_cols, link)
        keys = per_key.where(F.col("__key").isNotNull()).select("__key")
        orphans = (
            per_link.where(F.col("__link").isNotNull())
            .join(keys, F.col("__link") == F.col("__key"), "left_anti")
            .agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("n"))
        )
        null_links = per_link.where(F.col("__link").isNull()).agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("n")
        )
        rows.append(
            dim_stats.select(
                F.lit(name).alias("dimension"),
                F.col("null_keys").cast("bigint").alias("null_keys"),
                F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
                orphans.scalar().cast("bigint").alias("orphan_fact_rows"),
                null_links.scalar().cast("bigint").alias("null_fact_links"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
