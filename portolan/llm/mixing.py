"""A training mix with target weights for domains, languages and sources.

The token budget runs down a tree of domains, their languages and their sources. Every node shares
its budget among its children by weight. A child that can't use its share, even repeated for the
allowed number of epochs, leaves the rest to its siblings; only what they all can't use counts
against their parent, whose own siblings then take it. Each source fills its budget from seeded
epochs: whole passes over its documents, then the first documents of one more. The document that only
partly fits stays with a chance equal to the part that fits, so sources of few documents keep their
weight on average.

Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table

LEVELS = ("domain", "lang", "source")
LEAST = W.unboundedPreceding


def count_words(text: Column) -> Column:
    """Tokens of a text where no tokenizer is given: its runs without white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weight_of(level: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node by its name; 1 for names not listed and for NULL."""
    out = F.lit(None).cast("double")
    for name, weight in weights.items():
        out = F.when(F.col(level) == name, float(weight)).otherwise(out)
    return F.coalesce(out, F.lit(1.0))


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` with a ``budget``: the parent's ``available`` budget shared by ``weight``, where no
    node gets more than its ``capacity``.

    Sorted by capacity per weight, the nodes that fill up come first. A node fills up if the budget
    suffices to lift everyone to its level; all others get the same budget per unit of weight.
    """
    level = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    siblings = W.partitionBy(*parent)
    before = siblings.orderBy("level", *LEVELS).rowsBetween(LEAST, -1)
    filled_before, weight_before = F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = nodes.withColumn("level", level).withColumn("all_weight", F.sum("weight").over(siblings))
    ranked = ranked.withColumn(
        "full", (F.col("weight") > 0) & (F.col("available") >= filled_before + F.col("level") * (F.col("all_weight") - weight_before))
    )
    used = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
    left = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    part = F.when(left > 0, (F.col("available") - used) * F.col("weight") / left).otherwise(0.0)
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(F.least(part, "capacity"))
    return ranked.withColumn("budget", budget).drop("level", "all_weight", "full")


def plan_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: Column, epochs: float) -> DataFrame:
    """``leaves`` (domain, lang, source, tokens) with the token ``budget`` of each source."""
    capacity = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    available = capacity.agg(budget.cast("double").alias("available"))
    for depth, level in enumerate(LEVELS, 1):
        path = list(LEVELS[:depth])
        nodes = capacity.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight_of(level, weights.get(level, {})))
        for missing in LEVELS[depth:]:
            nodes = nodes.withColumn(missing, F.lit(None).cast("string"))
        if depth == 1:
            nodes = nodes.join(F.broadcast(available))  # one row
        else:
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in path[:-1]]
            nodes = nodes.alias("n").join(available.alias("p"), same).select("n.*", "p.available")
        shared = share_budget(nodes, path[:-1] or [F.lit(1)])
        available = stage_table(shared.select(*path, F.col("budget").alias("available")), f"budget-by-{level}")
    return available.withColumnRenamed("available", "budget")


def place_in_epoch(seed: int, epoch: Column) -> Column:
    """Where a document stands in an epoch, as a number from 0 to below 2**40."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "doc_id", "text_key"), 24)


def mix(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[str, Mapping[str, float]],
    budget: float = 1.0,
    epochs: float = 2.0,
    seed: int = 17,
    tokens=count_words,
) -> DataFrame:
    """The documents of the mix, with the columns of ``docs`` (doc_id, text, lang, source, ...); a
    document used in several epochs is repeated.

    ``weights`` holds the weight of each domain, lang and source by name (1 if not listed), ``budget``
    the size of the mix in corpora, ``epochs`` how often a document may occur. ``domain`` is computed
    from the columns of ``docs``; NULL is a domain, language or source of its own. Documents without
    tokens fill no budget and come with the whole epochs of their source.

    A source's documents are ordered by a hash. Their tokens are summed over ranges of it, then
    within the one range where the budget ends, so no task sees more than about the square root of
    the largest source.
    """
    leaf = [F.col(f"doc.{c}").cast("string").alias(c) for c in ("lang", "source")]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), domain.cast("string").alias("domain"))
    rows = rows.select("doc", "domain", *leaf, F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("text_key"))
    sizes = stage_table(rows.select(*LEVELS, "doc_id", "text_key", tokens(F.col("doc.text")).alias("tokens")), "token-counts")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    leaves = stage_table(leaves, "source-sizes")
    plan = plan_budgets(leaves, weights, F.coalesce(F.sum("tokens"), F.lit(0)) * float(budget), epochs)

    def on(a: str, b: str) -> list[Column]:
        return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in LEVELS]

    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    plan = leaves.alias("l").join(plan.alias("p"), on("l", "p")).select("l.*", "p.budget").withColumn("whole", whole)
    plan = stage_table(
        plan.select(*LEVELS, "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest"), F.ceil(F.sqrt("n")).cast("long").alias("ranges")),
        "epoch-plan",
    )
    last = place_in_epoch(seed, F.col("whole"))
    placed = sizes.alias("s").join(plan.alias("p"), on("s", "p")).where("p.rest > 0").select("s.*", "whole", "rest", "ranges")
    placed = placed.withColumn("place", last).withColumn("range", F.floor(F.col("place") * F.col("ranges") / F.lit(float(1 << 40))))
    sums = placed.groupBy(*LEVELS, "rest", "range").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(W.partitionBy(*LEVELS).orderBy("range").rowsBetween(LEAST, 0))
    ends = sums.withColumn("so_far", so_far).where(F.col("so_far") > F.col("rest"))
    ends = ends.groupBy(*LEVELS).agg(F.min(F.struct("range", (F.col("rest") - F.col("so_far") + F.col("tokens")).alias("rest"))).alias("end"))
    inside = placed.alias("s").join(ends.alias("e"), [*on("s", "e"), F.col("s.range") == F.col("e.end.range")]).select("s.*", F.col("e.end.rest").alias("room"))
    by_place = W.partitionBy(*LEVELS).orderBy("place")
    running = F.sum("tokens").over(by_place.rangeBetween(LEAST, 0))
    before = F.coalesce(F.sum("tokens").over(by_place.rangeBetween(LEAST, -1)), F.lit(0))
    crossing = inside.withColumn("running", running).withColumn("before", before).where(F.col("running") > F.col("room"))
    crossing = crossing.groupBy(*LEVELS).agg(F.min(F.struct("place", "before", "running", "room")).alias("at"))
    fits = (F.col("at.room") - F.col("at.before")) / (F.col("at.running") - F.col("at.before"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("crossing"), *LEVELS, "at.place"), 11) / F.lit(float(1 << 53))
    cuts = crossing.select(*LEVELS, (F.col("at.place") + (chance < fits).cast("int")).alias("cut"))
    final = stage_table(
        plan.alias("l").join(cuts.alias("c"), on("l", "c"), "left").select("l.*", F.coalesce("cut", F.when(F.col("rest") > 0, F.lit(1 << 40)).otherwise(0)).alias("cut")),
        "mix-plan",
    )
    copies = F.col("whole") + (last < F.col("cut")).cast("int")
    chosen = rows.alias("s").join(final.alias("p"), on("s", "p")).select("s.doc", copies.alias("copies")).where("copies > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
