"""Approximate nearest neighbours by inner product, from one small-world graph per shard.

Equal vectors are indexed once, with their smallest ids. The vectors are dealt over shards of about
equal size, and each shard becomes one row: a hierarchical navigable small-world graph whose levels
are flat neighbour arrays. Queries then stream past the graph of every shard, some thousands in a task,
and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table

#: Vectors of one shard, which every query visits, and queries of one task. Shards are as large as comparing
#: all vectors of a shard allows.
SHARD_ROWS = 32_768
ASKED_AT_ONCE = 2048
#: Links per node, on every level; how many candidates they are chosen from; nodes handled at once.
LINKS = 32
CHOICES = 48
AT_ONCE = 256
#: Vectors that a search keeps in view, and how many it follows per step.
BEAM = 128
STEP = 4
INDEX = "shard int, ids array<array<bigint>>, vectors array<double>, levels array<int>, links array<int>"


@dataclass(frozen=True)
class Graph:
    """Vectors in order of their highest level: level ``l`` consists of the first ``levels[l]`` ones,
    and ``links[l]`` has a row of neighbours for each (-1: none)."""

    vectors: np.ndarray
    levels: list[int]
    links: list[np.ndarray]


def _diverse(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, close: np.ndarray, keep: int) -> np.ndarray:
    """For each node the neighbours, nearest first, that are nearer to it than to any chosen before."""
    among = x[near] @ x[near].transpose(0, 2, 1)
    chosen, highest = np.zeros(near.shape, bool), np.full(near.shape, -np.inf)
    for c in range(near.shape[1]):
        take = (close[:, c] > highest[:, c]) & (near[:, c] != nodes) & (chosen.sum(1) < keep) & np.isfinite(close[:, c])
        chosen[:, c] = take
        highest = np.where(take[:, None], np.maximum(highest, among[:, c]), highest)
    return chosen


def _link(x: np.ndarray, n: int, above: int) -> np.ndarray:
    """Neighbours of the first ``n`` vectors: diverse near ones among all of them and among the level
    above, and the same links backwards, the nearest first."""
    found = []
    for start in range(0, n, AT_ONCE):
        nodes = np.arange(start, min(n, start + AT_ONCE))
        for pool, keep in ((n, LINKS // 2), (above, LINKS // 4)):
            if pool < 2:
                continue
            close = x[nodes] @ x[:pool].T
            close[nodes[nodes < pool] - start, nodes[nodes < pool]] = -np.inf
            some = min(CHOICES, pool)
            near = np.argpartition(-close, some - 1, axis=1)[:, :some]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1, kind="stable"), 1)
            close = np.take_along_axis(close, near, 1)
            row, column = np.nonzero(_diverse(x, nodes, near, close, keep))
            found.append(np.column_stack([nodes[row], near[row, column]]))
    links = np.full((n, LINKS), -1, np.int32)
    if found:
        pairs = np.concatenate(found)
        pairs = np.unique(np.concatenate([pairs, pairs[:, ::-1]]), axis=0)
        close = np.einsum("ad,ad->a", x[pairs[:, 0]], x[pairs[:, 1]])
        pairs = pairs[np.lexsort((-close, pairs[:, 0]))]
        first = np.searchsorted(pairs[:, 0], np.arange(n))
        place = np.arange(len(pairs)) - first[pairs[:, 0]]
        # of too many links, the nearest half and an even choice of the rest stay
        sizes = np.diff(np.append(first, len(pairs)))[pairs[:, 0]]
        half = LINKS // 2
        spread = half + (place - half) * half // np.maximum(sizes - half, half)
        column = np.where(place < half, place, spread)
        links[pairs[::-1, 0], column[::-1]] = pairs[::-1, 1]
    return links


def _single(vectors: np.ndarray, most: np.ndarray) -> np.ndarray:
    return (vectors / most).astype(np.float32)


def build_graph(vectors: np.ndarray, seed: int = 7) -> tuple[np.ndarray, Graph]:
    """The order in which the graph holds the rows of ``vectors``, and the graph.

    A further coordinate gives all vectors the same length, so that the largest inner product is also
    the smallest distance. Links and searches work in single precision, on vectors scaled to fit."""
    n = len(vectors)
    vectors = _single(vectors, np.abs(vectors).max())
    level = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    order = np.argsort(-level, kind="stable")
    squares = (vectors**2).sum(1)
    x = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])[order]
    levels = [int((level >= l).sum()) for l in range(level.max() + 1)]
    links = [_link(x, m, above) for m, above in zip(levels, [*levels[1:], 0])]
    return order, Graph(vectors[order], levels, links)


def search(graph: Graph, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and inner products of the up to ``BEAM`` best vectors found for each query (-1: none)."""
    x, rows = graph.vectors, np.arange(len(queries))[:, None]
    top = min(graph.levels[-1], BEAM)
    best = np.broadcast_to(np.arange(top), (len(queries), top))
    for size, links in zip(graph.levels[::-1], graph.links[::-1]):
        seen = np.zeros((len(queries), size + 1), bool)
        seen[:, size] = True  # stands for "no neighbour"
        ids = np.full((len(queries), BEAM), size)
        ids[:, : best.shape[1]] = np.where(best < 0, size, best)
        seen[rows, ids] = True
        scores = np.where(ids < size, (x[np.minimum(ids, size - 1)] @ queries[:, :, None])[:, :, 0], -np.inf)
        done = ids == size
        active = np.arange(len(queries))
        while len(active):
            open_scores = np.where(done[active], -np.inf, scores[active])
            follow = np.argpartition(-open_scores, STEP, axis=1)[:, :STEP]
            live = np.take_along_axis(open_scores, follow, 1) > -np.inf
            going = live.any(1)
            active, follow, live = active[going], follow[going], live[going]
            if not len(active):
                break
            here = active[:, None]
            done[here, follow] |= live
            fresh = []
            for k in range(STEP):
                near = np.where(live[:, k : k + 1], links[np.minimum(ids[active, follow[:, k]], size - 1)], -1)
                near = np.where(near < 0, size, near)
                near = np.where(seen[here, near], size, near)
                seen[here, near] = True
                fresh.append(near)
            near = np.concatenate(fresh, axis=1)
            new = np.full(near.shape, -np.inf)
            q, c = np.nonzero(near < size)
            new[q, c] = np.einsum("ad,ad->a", x[near[q, c]], queries[active[q]])
            every = np.concatenate([scores[active], new], axis=1)
            keep = np.argpartition(-every, BEAM - 1, axis=1)[:, :BEAM]
            scores[active] = np.take_along_axis(every, keep, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), keep, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], near == size], axis=1), keep, 1)
        best = np.where(ids == size, -1, ids)
    return best, scores


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, empty or zero, and every component finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One graph per shard over all rows of ``vectors`` (vec_id, vector array<double>), stored in the
    shared folder. Vectors of different lengths lie in different shards. Of equal vectors the
    ``k + 1`` smallest ids are kept: no more can be among the k nearest of anything."""
    same = W.partitionBy("vector").orderBy("vec_id")
    distinct = (
        vectors.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = stage_table(distinct, "distinct-vectors")
    shards = max(1, ceil(distinct.count() / shard_rows))
    shard = F.size("vector") * shards + F.pmod(F.xxhash64("vector"), F.lit(shards))

    def run(table: pa.Table) -> pa.Table:
        rows = table.num_rows
        x = table["vector"].combine_chunks().flatten().to_numpy().reshape(rows, -1)
        order, graph = build_graph(x)
        return pa.table(
            {
                "shard": table["shard"][:1],
                "ids": [table["ids"].take(pa.array(order)).to_pylist()],
                "vectors": [x[order].ravel()],
                "levels": pa.array([graph.levels], pa.list_(pa.int32())),
                "links": [np.concatenate([l.ravel() for l in graph.links])],
            }
        )

    return stage_table(distinct.withColumn("shard", shard.cast("int")).groupBy("shard").applyInArrow(run, INDEX), "graphs")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` (vec_id, embedding) with the
    largest inner product for each row where ``is_query`` holds, itself left out.

    Scores are computed in double precision from the given vectors; ties go to the smaller vec_id. A
    query with fewer candidates gets them all. Vectors that are NULL, empty or zero or hold a NULL or
    non-finite component take no part, and neither do rows without a vec_id; vectors are compared
    with those of their own length. Repeated rows count once.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(_usable(F.col("vector")))
    index = build_index(rows.select("vec_id", "vector"), k, shard_rows)
    sizes = index.select("shard", (F.size("vectors") / F.size("ids")).cast("int").alias("length"))
    asked = rows.where("asks").select("vec_id", "vector").distinct()
    parts = max(1, ceil(asked.count() / ASKED_AT_ONCE))
    asked = asked.join(sizes, F.size("vector") == F.col("length")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    empty = {name: F.lit(None).cast(kind) for name, kind in (("levels", "array<int>"), ("links", "array<int>"))}
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    stream = index.select("shard", F.lit(None).cast("long").alias("query_id"), "ids", "vectors", "levels", "links", copies).unionByName(
        asked.select(
            "shard", "part", F.col("vec_id").alias("query_id"), F.lit(None).cast("array<array<bigint>>").alias("ids"),
            F.col("vector").alias("vectors"), *[c.alias(n) for n, c in empty.items()],
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, ids, vectors = None, [], None
        for batch in batches:
            asks = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(~asks)
            for start, stop in zip([0, *heads], [*heads, len(asks)]):
                if start < stop and not asks[start]:
                    ids, x, levels, links = (batch.column(i)[start] for i in range(2, 6))
                    ids, levels, links = ids.as_py(), levels.as_py(), links.values.to_numpy()
                    cuts = np.cumsum(levels) * LINKS
                    parts = [p.reshape(-1, LINKS) for p in np.split(links, cuts[:-1])]
                    vectors = x.values.to_numpy().reshape(len(ids), -1)
                    graph = Graph(_single(vectors, np.abs(vectors).max()), levels, parts)
                    start += 1
                for a in range(start, stop, 1024):
                    some = batch.slice(a, min(1024, stop - a))
                    queries = some.column(3).flatten().to_numpy().reshape(some.num_rows, -1)
                    yield _answers(some.column(1), queries, graph, vectors, ids, k)

    pairs = "array<struct<lower: double, vec_id: bigint>>"
    found = (
        stream.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("query_id").asc_nulls_first())
        .mapInArrow(run, f"query_id long, found {pairs}")
    )
    merged = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return merged.select("query_id", F.posexplode("found").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.lower")).alias("score")
    )


def _answers(
    asking: pa.Array, queries: np.ndarray, graph: Graph, vectors: np.ndarray, ids: list[list[int]], k: int
) -> pa.RecordBatch:
    """The k best ids of one shard for each query, with negated scores so that they sort upwards. The scores
    of what the search has found are computed anew from the given ``vectors``, in double precision."""
    rows, _ = search(graph, _single(queries, np.abs(queries).max(1, keepdims=True)))
    scores = np.where(rows < 0, -np.inf, (vectors[rows] @ queries[:, :, None])[:, :, 0])
    out = []
    for own, row, score in zip(asking.to_pylist(), rows, scores):
        order = np.argsort(-score, kind="stable")
        hits: list[tuple[float, int]] = []
        for r, s in zip(row[order].tolist(), score[order].tolist()):
            if r < 0 or (len(hits) >= k and -s > max(hits[:k])[0]):
                break
            hits += [(-s, i) for i in ids[r] if i != own]
            hits.sort()
        out.append([{"lower": s, "vec_id": i} for s, i in hits[:k]])
    kind = pa.list_(pa.struct([("lower", pa.float64()), ("vec_id", pa.int64())]))
    return pa.RecordBatch.from_arrays([asking, pa.array(out, kind)], ["query_id", "found"])
