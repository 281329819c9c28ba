"""Byte-level BPE with a hierarchical-bitmap rank queue.

A rank file lists byte strings by merge rank. Every pre-token starts as single bytes, and the
adjacent pair whose joined bytes have the lowest rank is merged until no pair has one. Here all
pre-tokens of a batch lie in one linked list. A bucket per rank holds the positions whose pair has
that rank, a three-level bitmap finds the lowest filled bucket, and a bucket's positions are merged
together. Entries whose pair has changed since they were filed are stale and skipped. A pre-token
of a million bytes costs little more than a million short ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.batches import by_size, in_pieces

#: White space as the tokenizer's pattern means it (Python's \s also takes U+001C to U+001F).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The split pattern: contractions, then words, numbers and symbols with the blank before them, then white space.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Bytes of new pre-tokens merged in one go, which bounds memory.
MERGED_AT_ONCE = 1 << 22


class RankQueue:
    """Buckets by rank and a bitmap over them in three levels of 64-bit words: ``lowest`` finds the
    first filled bucket by three find-first-set steps."""

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list] = [[] for _ in range(ranks)]
        self.low, self.mid, self.top = [0] * (ranks // 64 + 1), [0] * (ranks // 4096 + 1), 0

    def put(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self.low[rank >> 6] |= 1 << (rank & 63)
            self.mid[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        bucket.append(positions)

    def lowest(self) -> int:
        """The lowest rank with entries, or -1."""
        if not self.top:
            return -1
        i = (self.top & -self.top).bit_length() - 1
        j = i << 6 | (self.mid[i] & -self.mid[i]).bit_length() - 1
        return j << 6 | (self.low[j] & -self.low[j]).bit_length() - 1

    def take(self, rank: int) -> np.ndarray:
        """Empty a bucket and return its positions."""
        found, self.buckets[rank] = self.buckets[rank], []
        self.low[rank >> 6] &= ~(1 << (rank & 63))
        if not self.low[rank >> 6]:
            self.mid[rank >> 12] &= ~(1 << (rank >> 6 & 63))
            if not self.mid[rank >> 12]:
                self.top &= ~(1 << (rank >> 12))
        return found[0] if len(found) == 1 else np.concatenate(found)


def list_pairs(tokens: list[bytes]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """What ``PairRanks`` needs: how many tokens there are, every way to cut one into two others as a
    sorted key with the rank of the whole, and the rank of each single byte."""
    rank = {t: i for i, t in enumerate(tokens)}
    found = {
        rank[t[:k]] * len(tokens) + rank[t[k:]]: i
        for i, t in enumerate(tokens)
        for k in range(1, len(t))
        if t[:k] in rank and t[k:] in rank
    }
    keys = np.array(sorted(found), np.int64)
    ranks = np.array([found[k] for k in keys.tolist()], np.int32)
    return len(tokens), keys, ranks, np.array([rank[bytes([b])] for b in range(256)], np.int32)


class PairRanks:
    """Looks up the rank of two joined tokens."""

    def __init__(self, size: int, keys: np.ndarray, ranks: np.ndarray, single: np.ndarray) -> None:
        self.size, self.keys, self.ranks, self.single = size, keys, ranks, single

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 if it can't merge."""
        if not len(self.keys):
            return np.full(len(left), -1, np.int32)
        want = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[at] == want, self.ranks[at], -1).astype(np.int32)


def merge(words: list[bytes], pairs: PairRanks, one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pre-tokens (none of them empty) in one array, and how many each has.

    Pairs of one rank are merged together, left ones first where they overlap. Should such a merge
    bring up a lower rank inside a pre-token that had others of the same rank, their order matters:
    those pre-tokens are done again ``one_by_one``, with a single merge in each at a time.
    """
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1])
    token = pairs.single[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    after = np.arange(1, total + 1, dtype=np.int32)
    before = np.arange(-1, total - 1, dtype=np.int32)
    after[ends - 1] = -1
    before[ends - lengths] = -1
    rank = np.full(total, -1, np.int32)
    queue = RankQueue(pairs.size)
    again: list[np.ndarray] = []

    def file(at: np.ndarray) -> np.ndarray:
        """Look up the pairs that start at ``at`` and put them into the queue; returns their ranks."""
        ranks = pairs.of(token[at], token[after[at]])
        rank[at] = ranks
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(ranks)] if len(ranks) else [0]
        for a, b in zip(edges, edges[1:]):
            queue.put(int(ranks[a]), at[a:b])
        return ranks

    file(np.flatnonzero(after >= 0).astype(np.int32))
    while (r := queue.lowest()) >= 0:
        at = queue.take(r)
        at = at[rank[at] == r]
        if len(at) > 1:
            at = np.sort(at)
            if one_by_one:
                first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
                if not first.all():
                    queue.put(r, at[~first])
                at = at[first]
            else:
                chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
        elif not len(at):
            continue
        gone = after[at]
        token[at] = r
        rank[gone] = -1
        token[gone] = -1
        then = after[gone]
        after[at] = then
        before[then[then >= 0]] = at[then >= 0]
        rank[at] = -2
        left = before[at]
        left = left[left >= 0]
        touched = np.concatenate([at, left[rank[left] != -2]])
        rank[at] = -1
        touched = touched[after[touched] >= 0]
        if len(touched):
            ranks = file(touched)
            if not one_by_one and len(at) > 1 and len(ranks) and ranks[0] < r:
                several = word[at[1:]][word[at[1:]] == word[at[:-1]]]
                again.append(np.intersect1d(several, word[touched[rank[touched] < r]]))
    kept = token >= 0
    ids, counts = token[kept], np.bincount(word[kept], minlength=len(words))
    if again and len(redo := np.unique(np.concatenate(again))):
        parts = np.split(ids, np.cumsum(counts)[:-1])
        anew, sizes = merge([words[i] for i in redo], pairs, one_by_one=True)
        for i, part in zip(redo.tolist(), np.split(anew, np.cumsum(sizes)[:-1])):
            parts[i] = part
        ids, counts[redo] = np.concatenate(parts), sizes
    return ids, counts


class Encoder:
    """Encodes texts to token ids, remembering up to ``remembered`` stretches of text.

    A text is first cut before each blank that precedes a non-space character: a pre-token always
    starts there, whatever stands around it. Equal stretches are encoded once.
    """

    def __init__(self, pairs: PairRanks, remembered: int = 300_000) -> None:
        self.pairs, self.remembered = pairs, remembered
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN)
        self.cut = regex.compile(rf"(?V1)(?= [^{SPACE}])")
        self.uneven = [" " + chr(c) for c in range(0x3001) if regex.match(f"[{SPACE}]", chr(c))]

    def stretches(self, text: str) -> list[str]:
        if text.endswith(" ") or any(s in text for s in self.uneven):
            return [s for s in self.cut.split(text) if s]
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return [ids for some in by_size(texts) for ids in self._encode(some)]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.stretches(t) for t in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        self.learn(list(set(chain.from_iterable(cut)) - self.known.keys()))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, c)), np.int32) for c in cut]

    def learn(self, new: list[str]) -> None:
        """Encode new stretches; their ids are kept as the bytes of 32-bit integers."""
        size = 0
        some: list[str] = []
        for s in new:
            some.append(s)
            size += len(s)
            if size >= MERGED_AT_ONCE:
                self._learn(some)
                size, some = 0, []
        self._learn(some)

    def _learn(self, new: list[str]) -> None:
        parts = [[s] if s.isalpha() or (s[0] == " " and s[1:].isalpha()) else self.split.findall(s) for s in new]
        number: dict[str, int] = {}
        which = np.array([number.setdefault(p, len(number)) for p in chain.from_iterable(parts)], int)
        ids, counts = merge([p.encode() for p in number], self.pairs)
        starts, sizes = (np.cumsum(counts) - counts)[which], counts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        whole = ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)].astype(np.int32).tobytes()
        cuts = (4 * ends[np.cumsum([0, *map(len, parts)])]).tolist()
        self.known.update(zip(new, map(whole.__getitem__, map(slice, cuts, cuts[1:]))))


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 and rank per line) in the order of their ranks, which run
    from 0 without a gap."""
    if os.path.exists(path):
        with open(path) as f:
            lines = f.read().splitlines()
    else:
        lines = [r.value for r in spark.read.text(path).collect()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): the token ids of the whole text, with
    the strings of special tokens read as ordinary text. A NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(list_pairs(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PairRanks(*shared.value))
        for batch in in_pieces(batches):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``encoded`` (doc_id, ids): the bytes that the ids
    stand for. NULL ids count as none; an id outside the rank file is an error."""
    table = F.split(F.lit(",".join(t.hex() for t in tokens)), ",")
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return encoded.select("doc_id", "ids", F.unhex(F.array_join(F.transform(ids, lambda i: table[i]), "")).alias("decoded"))
