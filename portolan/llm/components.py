"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of undirected links (a, b); the
    component is the smallest node reachable.

    Each pass hangs every larger neighbour of a node, then every smaller one, on the smallest
    neighbour known, which turns any graph into stars in a logarithmic number of passes. Minima are
    pre-aggregated per task, so a node with very many links costs no more than others. Self-links,
    repeated links and an empty table are fine; links with a NULL end are ignored.
    """
    edges = _stage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        edges = _stage(_hang(_hang(edges, larger=True), larger=False))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) after hanging each node's larger (or smaller) neighbours on its smallest one."""
    if larger:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
        hung = edges.join(lowest, F.col("b") == F.col("node")).select("a", F.col("low").alias("b"))
    else:
        lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hung = (
            edges.join(lowest, F.col("a") == F.col("node"))
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        )
    return hung.where("a > b").distinct()


def _stage(edges: DataFrame) -> DataFrame:
    return stage_table(edges, "components")


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal before and after a pass when nothing moved."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
