"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from portolan.llm import conversation_repair, jobs
from portolan.llm.conversation_repair import Turn

SHAPE = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def faults_of(turns):
    """Made-up turns (turn, role, text) with their first faults, by plain rules."""
    seen, out = set(), []
    for number, role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(Turn(number, role, text, fault))
    return out


def cheapest(turns):
    """(cost, edits, repaired turns) of the best repair, found by trying all edits with up to n + 2 inserts."""
    best = []

    def go(i, cost, edits, roles, out, inserts):
        if best and (cost, edits) > best[0][:2] and cost > best[0][0]:
            return
        if i == len(turns):
            if SHAPE.fullmatch(roles):
                best[:] = [min([*best, (cost, edits, out)])]
        else:
            t = turns[i]
            go(i + 1, cost + 3, edits + "D", roles, out, inserts)
            if t.fault not in ("blank", "duplicate"):
                cut = t.fault == "truncated"
                go(i + 1, cost + cut, edits + "K", roles + (t.role[:1] or "?"), [*out, (t.role, t.text)], inserts)
                for role in ("user", "assistant"):
                    go(i + 1, cost + 2 + cut, edits + "R", roles + role[0], [*out, (role, t.text)], inserts)
        if inserts and len(roles) < len(turns) + 2:
            for role in ("user", "assistant"):
                go(i, cost + 2, edits + "I", roles + role[0], [*out, (role, "")], inserts - 1)

    go(0, 0, "", "", [], 3)
    return best[0]


def made_up_turns(draw, size):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", " "]
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", "One.", "Two. ", "Three.\t"]
    return [(i // 2 if draw.random() < 0.2 else i, draw.choice(roles), draw.choice(texts)) for i in range(size)]


def test_repairs_are_the_cheapest():
    draw = random.Random(11)
    for _ in range(400):
        turns = faults_of(made_up_turns(draw, draw.randint(0, 5)))
        steps = list(conversation_repair.repair(iter(turns)))
        cost, edits, out = cheapest(turns)
        assert (sum(s[1] for s in steps), "".join(s[0] for s in steps)) == (cost, edits), turns
        assert [(s[5], s[6]) for s in steps if s[0] != "D"] == out


def test_long_conversations_take_linear_time_and_free_settled_edits():
    usual = (Turn(i, ("user", "assistant")[i % 2], f"{i}.", None) for i in range(100_000))
    steps = conversation_repair.repair(usual)
    next(steps)
    assert next(usual).turn < 10  # the first edit was final after a few turns
    assert sum(1 for _ in steps) >= 99_990
    began = time.process_time()
    only_user = list(conversation_repair.repair(Turn(i, "user", f"{i}.", None) for i in range(50_000)))
    assert sum(s[1] for s in only_user) == 50_000 and time.process_time() - began < 30


def test_table_with_odd_rows(spark, tmp_path):
    draw = random.Random(2)
    conversations = {c: made_up_turns(draw, draw.randint(1, 5)) for c in range(60)}
    conversations[60] = [(None, "user", "No number."), (2, "assistant", "Two."), (3, "user", "Three."), (7, "assistant", "Seven.")]
    conversations[61] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Ho.")]
    rows = [(c, *t, "x") for c, turns in conversations.items() for t in turns]
    rows += [(62, 1, None, None, "x"), (None, 1, "user", "Who?", "x"), (None, 2, "assistant", "Me.", "x")]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in jobs.conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 64
    assert got[60].gaps == 3 and got[60].audit == "KKKK" and got[61].audit == "KDK" and got[61].duplicate == 1
    assert got[62].audit == "D" and got[62].blank == 1 and got[62].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None].repaired_sha256 == hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest()
    for c in range(60):
        turns = faults_of(sorted(conversations[c]))
        cost, edits, out = cheapest(turns)
        r, numbers = got[c], {t.turn for t in turns}
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert [r.blank, r.duplicate, r.truncated] == [sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        pairs = [a.role[:1] + b.role[:1] for a, b in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_no_conversations(spark):
    assert jobs.conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
