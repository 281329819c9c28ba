"""Exact duplicates by Grace hashing.

Texts are equal if nothing but blanks differs. Each task first groups the texts it reads, so that a
text with millions of copies leaves every task once. Then the distinct texts are dealt over the
cluster by their hash and grouped again. Both times the same code works: an open-addressing table
compares complete texts, and whatever doesn't fit into it goes to spill files by a fresh hash, each
of which is grouped in the same way.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table

#: What normalising deletes: blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of distinct texts that a table holds before it spills, and files that it spills to.
IN_MEMORY = 48 << 20
FILES = 16
#: Bytes of texts in one batch that goes back to Spark.
BATCH = 8 << 20


class Record(NamedTuple):
    """``rows`` copies of a text, the best of which has ``points`` characters and id ``doc_id``."""

    text: bytes
    rows: int
    points: int
    doc_id: int | None
    member: int | None


class Group:
    """The records of one text: their members in order, the rows in all, and which member is best."""

    __slots__ = ("text", "rows", "members", "best", "rank", "doc_id")

    def __init__(self, text: bytes) -> None:
        self.text, self.rows, self.members, self.best, self.rank, self.doc_id = text, 0, [], 0, None, None

    def add(self, r: Record) -> None:
        rank = (-r.points, r.doc_id is None, r.doc_id or 0)
        if self.rank is None or rank < self.rank:
            self.rank, self.best, self.doc_id = rank, len(self.members), r.doc_id
        self.members.append(r.member)
        self.rows += r.rows


class TextTable:
    """Open addressing with linear probing. A slot holds the number of a group; equal hashes are no
    proof, so the complete texts are compared."""

    def __init__(self) -> None:
        self.groups: list[Group] = []
        self.hashes = array("Q")
        self.slots = array("q", [-1]) * 1024
        self.size = 0

    def find(self, text: bytes, hashed: int) -> int:
        """The slot of ``text``, or the free one where it belongs."""
        last = len(self.slots) - 1
        at = hashed & last
        while (g := self.slots[at]) >= 0 and not (self.hashes[g] == hashed and self.groups[g].text == text):
            at = (at + 1) & last
        return at

    def put(self, at: int, text: bytes, hashed: int) -> None:
        self.slots[at] = len(self.groups)
        self.groups.append(Group(text))
        self.hashes.append(hashed)
        self.size += len(text)
        if 2 * len(self.groups) > len(self.slots):
            self.slots = array("q", [-1]) * (2 * len(self.slots))
            last = len(self.slots) - 1
            for g, h in enumerate(self.hashes):
                at = h & last
                while self.slots[at] >= 0:
                    at = (at + 1) & last
                self.slots[at] = g


def group_texts(records: Iterator[Record], in_memory: int = IN_MEMORY, level: int = 0) -> Iterator[Group]:
    """One group per distinct text of ``records``.

    A text that finds its table full is spilled, with all its later copies: the table never gets
    emptier. Every level settles at least one text, so this ends however large a text is."""
    table, files = TextTable(), None
    for r in records:
        hashed = xxhash.xxh3_64_intdigest(r.text, level)
        at = table.find(r.text, hashed)
        if table.slots[at] < 0:
            if table.groups and table.size + len(r.text) > in_memory:
                files = files or [_spill_file() for _ in range(FILES)]
                pickle.dump(tuple(r), files[(hashed >> 40) % FILES], protocol=5)
                continue
            table.put(at, r.text, hashed)
            table.groups[-1].add(r)
        else:
            table.groups[table.slots[at]].add(r)
    yield from table.groups
    del table
    for file in files or ():
        with file:
            yield from group_texts(_spilled(file), in_memory, level + 1)


def _spill_file() -> BinaryIO:
    """A nameless file of this task alone, in the folder where Spark's own shuffles spill."""
    return tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)


def _spilled(file: BinaryIO) -> Iterator[Record]:
    file.seek(0)
    while True:
        try:
            yield Record(*pickle.load(file))
        except EOFError:
            return


def _batches(rows: Iterator[tuple], schema: pa.Schema, weight: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``BATCH`` bytes, as measured by their column ``weight``."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 64 + len(row[weight])
        if size >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def find_duplicates(docs: DataFrame, in_memory: int = IN_MEMORY) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal if they are identical without their blanks (``BLANKS``); a NULL text counts as
    empty, and all empty texts are equal. Of each group exactly one row is ``kept``: the one with the
    most characters in its original text, then the smallest doc_id, NULL last; of repeated rows any
    one. ``keep_id`` is its doc_id, ``text_sha256`` the digest of the text without blanks.
    """
    local = pa.schema(
        [("leader", pa.int64()), ("text", pa.binary()), ("rows", pa.int64()), ("points", pa.int64()), ("doc_id", pa.int64()),
         ("best", pa.int32()), ("members", pa.list_(pa.int64()))]
    )
    merged = pa.schema([("leader", pa.int64()), ("wins", pa.bool_()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        records = (Record(text.translate(None, BLANKS), 1, points, doc_id, doc_id) for doc_id, points, text in rows)
        first = TaskContext.get().partitionId() << 40
        groups = enumerate(group_texts(records, in_memory), first)
        yield from _batches(((i, g.text, g.rows, -g.rank[0], g.doc_id, g.best, g.members) for i, g in groups), local, 1)

    def over_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        records = (Record(text, n, points, doc_id, leader) for leader, text, n, points, doc_id in rows)
        out = (
            (leader, i == g.best, g.doc_id, g.rows, digest)
            for g in group_texts(records, in_memory)
            for digest in [hashlib.sha256(g.text).hexdigest()]
            for i, leader in enumerate(g.members)
        )
        yield from _batches(out, merged, 4)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).cast("long").alias("points"), text.cast("binary").alias("text"))
    found = "leader long, text binary, rows long, points long, doc_id long, best int, members array<long>"
    groups = stage_table(rows.mapInArrow(within_task, found), "texts-by-task")
    distinct = groups.select("leader", "text", "rows", "points", "doc_id").repartition(F.xxhash64("text"))
    whole = distinct.mapInArrow(over_tasks, "leader long, wins boolean, keep_id long, group_size long, text_sha256 string")
    members = groups.select("leader", "best", "members").join(whole, "leader")
    return members.select("wins", "best", "keep_id", "group_size", "text_sha256", F.posexplode("members").alias("place", "doc_id")).select(
        "doc_id", "keep_id", "group_size", (F.col("wins") & (F.col("place") == F.col("best"))).alias("kept"), "text_sha256"
    )
