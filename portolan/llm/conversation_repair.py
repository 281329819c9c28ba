"""Repairing the structure of conversations with the fewest edits.

A conversation should be an optional system turn and then user and assistant in turns, ending with
the assistant. Each turn is kept, given another role or deleted, and turns without text may be
inserted. The cheapest edits are found by the Viterbi algorithm while the turns stream by. Its
backpointers form a tree with reference counts: paths that no state follows any more are freed, and
once all survivors share an ancestor, the edits up to there are final and leave memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: What each edit costs: delete, insert, keep, rerole. A cut-off turn that stays costs 1 more.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF = 1
#: Which role may follow which, by initials; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Inserts that complete a conversation which ends in each state.
ENDINGS = {"": "", "s": "II", "u": "I", "a": ""}
#: Going on from any state instead of another costs at most this much more (say, insert the
#: assistant's turn and delete a system turn), so a state that lags further behind can't win.
LAG = 5
#: Characters that count as blank.
BLANKS = " \t\n\x0b\x0c\r"
STEPS = "conv_id long, edit string, cost int, turn long, old_role string, fault string, role string, text string"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Node:
    """A step of some survivor: its edits (inserts, then what happens to ``turn``). ``refs`` counts the
    steps and survivors that build on it."""

    __slots__ = ("parent", "edits", "turn", "refs")

    def __init__(self, parent: Node | None, edits: str = "", turn: Turn | None = None) -> None:
        self.parent, self.edits, self.turn, self.refs = parent, edits, turn, 0
        if parent:
            parent.refs += 1


def release(node: Node | None) -> None:
    """Give up a survivor, and with it all steps that nothing else builds on."""
    while node:
        node.refs -= 1
        if node.refs:
            return
        node = node.parent


@lru_cache
def moves(initial: str, fault: str | None) -> list[tuple[str, str, str, int]]:
    """(from, to, edits, cost): the cheapest ways to deal with a turn, after inserts if need be."""
    found: dict[tuple[str, str], tuple[int, str]] = {}
    for start in FOLLOWS:
        state, inserts = start, ""
        for _ in range(3):
            ways = [("D", state)]
            if fault not in ("blank", "duplicate"):
                ways += [("R", r) for r in FOLLOWS[state] if r in "ua"]
                ways += [("K", initial)] if initial and initial in FOLLOWS[state] else []
            for edit, to in ways:
                cost = 2 * len(inserts) + COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
                way = (cost, inserts + edit)
                found[start, to] = min(found.get((start, to), way), way)
            state, inserts = ("a" if state == "u" else "u"), inserts + "I"
    return [(a, b, edits, cost) for (a, b), (cost, edits) in found.items()]


def repair(turns: Iterator[Turn]) -> Iterator[tuple]:
    """(edit, cost, turn, old role, fault, role, text) for each edit of the cheapest repair of one
    conversation, in order. Of equally cheap repairs the one whose edits read first in ASCII wins.

    Survivors are ranked by their complete edits since the start. Two of them that have dealt with the
    same turns never begin one with the other, so a tie is settled by the ranks of what they build on
    and then by their last edits: the unresolved edits need not be read again.
    """
    root = Node(None)
    root.refs = 1
    alive = {"": (0, 0, root)}  # state: cost, rank, last step
    state = ""

    def final(node: Node) -> Iterator[tuple]:
        """What the edits of a step do, given the role before them."""
        nonlocal state
        for edit in node.edits:
            turn = node.turn if edit != "I" else None
            cost = COSTS[edit] + (CUT_OFF if turn and turn.fault == "truncated" and edit != "D" else 0)
            source = (turn.turn, turn.role, turn.fault) if turn else (None, None, None)
            if edit == "D":
                yield (edit, cost, *source, None, None)
                continue
            if edit == "K":
                role, state = turn.role, turn.role[0]
            else:
                state = "a" if state == "u" else "u"
                role = {"u": "user", "a": "assistant"}[state]
            yield (edit, cost, *source, role, turn.text if turn else "")

    for turn in turns:
        best: dict[str, tuple] = {}
        for start, to, edits, more in moves(turn.role[:1], turn.fault):
            if start in alive:
                cost, rank, _ = alive[start]
                way = (cost + more, rank, edits, start)
                if to not in best or way < best[to]:
                    best[to] = way
        least = min(best.values())[0] + LAG
        order = sorted((way[1:3], to) for to, way in best.items() if way[0] <= least)
        following = {}
        for rank, (_, to) in enumerate(order):
            cost, _, edits, start = best[to]
            following[to] = (cost, rank, Node(alive[start][2], edits, turn))
            following[to][2].refs = 1
        for *_, node in alive.values():
            release(node)
        alive = following
        if root.refs == 1:
            path = _path(node := next(iter(alive.values()))[2], root)
            while root.refs == 1 and path:
                root = path.pop()
                root.parent = None
                yield from final(root)
    *_, end, node = min((cost + 2 * len(ENDINGS[s]), rank, ENDINGS[s], node) for s, (cost, rank, node) in alive.items())
    for step in reversed(_path(node, root)):
        yield from final(step)
    yield from final(Node(None, end))


def _path(node: Node, root: Node) -> list[Node]:
    """The steps from ``node`` back to ``root``, which is left out."""
    path = []
    while node is not root:
        path.append(node)
        node = node.parent
    return path


def _fault(text: Column, repeated: Column) -> Column:
    """A turn's first fault: no text, a copy of an earlier turn, or no end of a sentence."""
    kept = F.rtrim(text, F.lit(BLANKS))
    return F.when(kept == "", "blank").when(repeated, "duplicate").when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), "truncated")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``conversations`` (conv_id, turn, role, text).

    Turns come in the order of ``turn``, NULLs first, then by role and text. A NULL role or text counts
    as one blank. Blank turns and copies of an earlier turn (same role and text) have to go. One row per
    edit: ``edit`` (D, I, K or R), its ``cost``, the turn it deals with (``turn``, ``old_role``, ``fault``;
    NULL for inserts), and the turn it leaves (``role``, ``text``; NULL for deletions). All edits of a
    conversation follow each other in one partition, in order; rows without conv_id form one.

    A conversation passes through one task as a stream. Memory holds the edits that are still open:
    usually a few turns, but all of them if a conversation never settles, such as one with user turns only.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = [F.col("turn").asc_nulls_first()]
    same = W.partitionBy("conv_id", "role", "text").orderBy(*order)
    checked = (
        rows.repartition("conv_id").withColumn("place", F.row_number().over(same))
        .select("conv_id", "turn", "role", "text", _fault(F.col("text"), F.col("place") > 1).alias("fault"), "place")
        .sortWithinPartitions("conv_id", *order, "role", "text", "place").drop("place")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = ((conv, *step) for conv, turns in _runs(_rows(batches)) for step in repair(Turn(*t) for t in turns))
        yield from _in_batches(steps, STEP_TYPES)

    return checked.mapInArrow(run, STEPS)


STEP_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()), ("turn", pa.int64()), ("old_role", pa.string()),
     ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())]
)
SUMMARY = [("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]]
SUMMARY_TYPES = pa.schema([*SUMMARY, ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _runs(rows: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Neighbouring rows with the same first value: it, and a stream of what else they hold."""
    row = next(rows, None)

    def same(first: int | None) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == first:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        yield row[0], same(row[0])


def _in_batches(rows: Iterator[tuple], types: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``rows``, whose last value is a text, in batches of about ``most`` characters."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 100 + len(row[-1] or "")
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), types)], schema=types)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), types)], schema=types)


def summarise(steps: Iterator[tuple]) -> tuple:
    """Faults, cost, edits and digest of one conversation, from its edits in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    turns, low, high, last, illegal, cost, audit, digest, first = 0, None, None, None, 0, 0, [], hashlib.sha256(), True
    for edit, more, turn, old, fault, role, text in steps:
        audit.append(edit)
        cost += more
        if edit != "I":
            if fault:
                faults[fault] += 1
            if turn is not None and turn != high:
                turns, low, high = turns + 1, turn if low is None else low, turn
            if last is not None and last + old[:1] not in ("su", "ua", "au"):
                illegal += 1
            last = old[:1]
        if edit != "D":
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    gaps = high - low + 1 - turns if turns else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned: missing turn numbers, turns by
    first fault, neighbours with roles that may not follow each other, the cost, the edits in order
    (``audit``), and the SHA-256 of the repaired ``role:text`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((conv, *summarise(steps)) for conv, steps in _runs(_rows(batches))), SUMMARY_TYPES)

    counts = ", ".join(f"{n} long" for n, _ in SUMMARY)
    return repaired.mapInArrow(run, f"{counts}, audit string, repaired_sha256 string")
