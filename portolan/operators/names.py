"""Names matched despite accents, letter case and small misspellings, each name at most once.

Close names are found without comparing all pairs. Two names within k edits share at least one of k + 1
pieces of either, moved by k places at most, so only names with a common piece are compared.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table


@cache
def _accents() -> tuple[str, str]:
    """Latin, Greek and Cyrillic letters with accents, and the same letters without."""
    letters = {}
    for code in [*range(0xC0, 0x530), *range(0x1E00, 0x2000)]:
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(unicodedata.combining(m) for m in marks):
            letters[chr(code)] = base
    return "".join(letters), "".join(letters.values())


def name_form(name: str | Column) -> Column:
    """A name without accents, in upper case, without blanks around it; NULL if nothing is left."""
    name = F.col(name) if isinstance(name, str) else name
    plain = F.regexp_replace(F.translate(name, *_accents()), r"\p{Mn}", "")
    return F.nullif(F.trim(F.upper(plain)), F.lit(""))


def close_forms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``left``, ``right``, ``distance``) of the strings in the column ``form`` of both tables whose
    edit distance is at most a fifth of the longer one's length. Strings are distinct and not empty."""
    piece = ["piece * size div (k + 1) AS start", "(piece + 1) * size div (k + 1) - piece * size div (k + 1) AS letters"]
    # a partner is at most a quarter longer, so k edits are possible for size/5 <= k <= size/4
    cut = right.selectExpr("form AS right", "length(form) AS size").selectExpr("*", "explode(sequence(size div 5, size div 4)) AS k")
    cut = cut.selectExpr("*", "explode(sequence(0L, k)) AS piece").selectExpr("*", *piece)
    cut = cut.selectExpr("right", "size", "k", "piece", "substring(right, CAST(start + 1 AS INT), CAST(letters AS INT)) AS text")
    held = left.selectExpr("form AS left", "length(form) AS own").selectExpr("*", "explode(sequence((4 * own + 4) div 5, 5 * own div 4)) AS size")
    held = held.selectExpr("*", "greatest(own, size) div 5 AS k").where("abs(own - size) <= k")
    held = held.selectExpr("*", "explode(sequence(0L, k)) AS piece").selectExpr("*", *piece)
    held = held.selectExpr("*", "explode(sequence(greatest(0L, start - k), least(own - letters, start + k))) AS at")
    held = held.selectExpr("left", "CAST(size AS INT) AS size", "k", "piece", "substring(left, CAST(at + 1 AS INT), CAST(letters AS INT)) AS text")
    pairs = held.join(cut, ["size", "k", "piece", "text"]).select("left", "right").distinct()
    far = F.greatest(F.length("left"), F.length("right"))
    return pairs.withColumn("distance", F.levenshtein("left", "right")).where(F.col("distance") * 5 <= far)


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The pairs (``left``, ``right``, ``distance``) that remain if they are taken by rising distance, then
    left, then right, skipping those with a side already taken.

    Each round takes all pairs that come first on both of their sides, as no earlier pair can block them.
    """
    order = F.struct("distance", "left", "right")
    taken, open_ = pairs.limit(0), stage_table(pairs, "name-pairs")
    while not open_.isEmpty():
        first = [open_.groupBy(side).agg(F.min(order).alias(f"first_{side}")) for side in ("left", "right")]
        ranked = open_.join(first[0], "left").join(first[1], "right")
        won = stage_table(ranked.where((F.col("first_left") == order) & (F.col("first_right") == order)).select(*pairs.columns), "name-pairs")
        taken = taken.unionByName(won)
        open_ = stage_table(open_.join(won.select("left"), "left", "left_anti").join(won.select("right"), "right", "left_anti").select(*pairs.columns), "name-pairs")
    return taken


def match_forms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``left``, ``right``, ``distance``) of the distinct strings in the column ``form`` of both
    tables: equal ones first, then close ones among the rest, each string at most once. NULL matches
    nothing."""
    left, right = (stage_table(side.select("form").where("form IS NOT NULL").distinct(), "name-forms") for side in (left, right))
    equal = left.join(right, "form", "left_semi").selectExpr("form AS left", "form AS right", "0 AS distance")
    rest = close_forms(left.join(right, "form", "left_anti"), right.join(left, "form", "left_anti"))
    return equal.unionByName(one_to_one(rest))
