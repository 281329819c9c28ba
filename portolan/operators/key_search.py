"""Which columns identify a row: every smallest key of a table.

A set of columns is no key exactly if two rows agree on all of them. So each candidate is tried on the
table, and a failed one brings back the columns on which two such rows agree. A key needs a column
outside every set found that way, which rules out most other candidates without reading the table again.
Spark groups the rows; only sets of column names reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Candidates tried in one pass over the table, which copies each row as often.
TOGETHER = 16


def smallest_hitting_sets(families: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """The smallest sets that share an element with every one of ``families``."""
    found = {frozenset()}
    for family in families:
        hit = {s for s in found if s & family}
        grown = {s | {c} for s in found - hit for c in family}
        found = hit | {s for s in grown if not any(h <= s for h in hit)}
    return found


def _agreements(df: DataFrame, candidates: Sequence[frozenset[str]]) -> dict[frozenset[str], frozenset[str]]:
    """For each candidate that is no key: all columns on which some two rows agreeing on it agree."""
    columns = df.columns
    row = F.struct(*columns)
    groups = df.groupingSets([sorted(c, key=columns.index) for c in candidates], *columns).agg(
        F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("__n"), F.min(row).alias("__low"), F.max(row).alias("__high")
    )
    same = F.array_compact(F.array(*[F.when(F.col("__low")[c].eqNullSafe(F.col("__high")[c]), i) for i, c in enumerate(columns)]))
    pairs = groups.where("__n > 1").select("__set", F.struct(F.size(same).alias("size"), same.alias("same")).alias("pair"))
    most = {r["__set"]: r["pair"]["same"] for r in pairs.groupBy("__set").agg(F.max("pair").alias("pair")).collect()}
    left_out = {c: sum(1 << (len(columns) - 1 - i) for i, name in enumerate(columns) if name not in c) for c in candidates}
    return {c: frozenset(columns[i] for i in most[bits]) for c, bits in left_out.items() if bits in most}


def minimal_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """Every set of one or more columns in which no two rows of ``df`` agree and that holds no smaller
    such set; names in table order. NULLs are equal to each other, and so are NaNs. None if a row
    occurs twice; each single column if there is at most one row. For up to 63 columns of types that can be
    ordered. ``df`` is read several times: pass a stored table.
    """
    keys: set[frozenset[str]] = set()
    outside = [frozenset(df.columns)]  # the columns on which two rows differ; a key needs one of each set
    while True:
        tried = sorted(smallest_hitting_sets(outside) - keys, key=lambda s: (len(s), sorted(s)))[:TOGETHER]
        if not tried:
            return sorted((tuple(c for c in df.columns if c in key) for key in keys), key=lambda k: (len(k), k))
        refuted = _agreements(df, tried)
        keys |= set(tried) - refuted.keys()
        outside += {frozenset(df.columns) - agreed for agreed in refuted.values()}
