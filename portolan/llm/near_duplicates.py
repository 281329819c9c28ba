"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ.

Two 64-bit fingerprints that differ in at most ``max_distance`` bits agree on at least
``blocks - max_distance`` of their ``blocks`` blocks (the pigeonhole principle). Every fingerprint
is therefore filed once per combination of that many blocks, and only fingerprints in the same file
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.components import connected_components
from portolan.sources.sinks import stage_table

#: Shingles whose bits are counted at once, which bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 16
#: Fingerprints compared in one go; larger files are cut into pieces that meet pairwise.
PIECE = 2048


def simhash(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """Fingerprint of a UTF-8 text: a bit is set if it is set in over half of the XXH64 hashes of the
    text's word shingles (ASCII lower-cased, repeats included). A text with fewer words is one
    shingle; a text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle_words, len(words)) :]
    shingles = (joined[a : b - 1] for a, b in zip(starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        rows = hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, text_keys: bool = False) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text), and with ``text_keys`` a hash of the
    text. The fingerprint is a signed long with the same 64 bits. A NULL text counts as empty."""
    names = ["doc_id", "fingerprint", *(["text_key"] if text_keys else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            values = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values), *batch.columns[2:]], names)

    keys = [text_key().alias("text_key")] if text_keys else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *keys)
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def block_masks(blocks: int, shared: int) -> list[int]:
    """One signed 64-bit mask per combination of ``shared`` out of ``blocks`` nearly equal blocks."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = (sum(c) for c in combinations(parts, shared))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``max_distance`` bits apart: not every
    such pair, but enough of them that the same fingerprints stay connected.

    Files with more than ``PIECE`` fingerprints are cut into pieces by hash, and every two pieces
    are compared in a task of their own, so no task grows with the largest group of copies.
    """
    masks = block_masks(blocks, blocks - max_distance)
    filed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "value"),
    )
    sizes = filed.groupBy("part", "value").agg(F.count("*").alias("n"))
    large = stage_table(
        sizes.where(F.col("n") > PIECE).select("part", "value", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")),
        "large-blocks",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    placed = (
        filed.join(large, ["part", "value"], "left")
        .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
        .select("part", "value", "fingerprint", own.alias("own"), other.alias("other"))
        .groupBy("part", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            flat, offsets = members.flatten().to_numpy(), members.offsets.to_numpy()
            found = [spanning_links(flat[a:b], max_distance) for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])]
            pairs = np.unique(np.concatenate([*found, np.empty((0, 2), np.int64)]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return placed.mapInArrow(run, "a long, b long")


def spanning_links(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs that connect what chains of close fingerprints connect, each with its group's first."""
    bits, left, out = prints.view(np.uint64), np.arange(len(prints)), []
    while len(left) > 1:
        first, left, front = left[0], left[1:], left[:1]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for x in front:
                near |= np.bitwise_count(bits[left] ^ bits[x]) <= max_distance
            front, left = left[near], left[~near]
            out.append(np.column_stack([np.full(len(front), prints[first]), prints[front]]))
    return np.concatenate([*out, np.empty((0, 2), np.int64)])


def join_groups(prints: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """``prints`` (distinct fingerprints) with the ``component`` of each."""
    joined = connected_components(close_links(prints, max_distance, blocks))
    component = F.coalesce("component", "fingerprint").alias("component")
    return prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select(*prints.columns, component)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = 6
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest doc_id reachable over such links, the document's own included.
    Documents without words (NULL, empty, blank) all have fingerprint 0 and are linked like others.
    Repeated rows give repeated results; rows with a NULL doc_id are grouped but never name a group.
    More ``blocks`` make the files smaller and more numerous: raise it for billions of documents.
    """
    per_doc = stage_table(add_fingerprints(docs, shingle_words), "fingerprints")
    prints = stage_table(per_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    grouped = join_groups(prints, max_distance, blocks)
    names = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return per_doc.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = 6
) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, or without any the
    one whose text has the smallest hash. Columns are those of ``docs``. Of rows that repeat both doc_id
    and text one stays."""
    per_doc = add_fingerprints(docs, shingle_words, text_keys=True)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = stage_table(per_doc.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    kept = join_groups(prints, max_distance, blocks).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_key") == F.col("k.text_key"))
    return rows.alias("d").join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("doc.*")
